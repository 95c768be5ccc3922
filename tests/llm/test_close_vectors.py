"""The join of close vectors against a comparison of all pairs."""

import math

import numpy as np

from jobsift.llm import close_vectors as C

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string, cell string"


def groups_by_all_pairs(rows):
    def comparable(row):
        vector = row[1]
        return row[2] is not None and vector is not None and any(vector) and all(x is not None and math.isfinite(x) for x in vector)

    def cosine(x, y):
        return math.fsum(a * b for a, b in zip(x, y)) / math.sqrt(math.fsum(a * a for a in x) * math.fsum(b * b for b in y))

    links = {i: set() for i in range(len(rows))}
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if comparable(a) and comparable(b) and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    found = []
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        smallest = min(rows[j][0] for j in reached)
        found.append((rows[i][0], len(links[i]), smallest, rows[i][0] == smallest))
    return sorted(found)


def invented_vectors():
    draw = np.random.default_rng(4)
    vectors = [draw.normal(size=6) for _ in range(120)]
    for centre in list(vectors[:6]):
        vectors += [centre + draw.normal(size=6) * 0.13 for _ in range(25)]
    chain = [np.array([math.cos(k * 0.19), math.sin(k * 0.19), 0, 0, 0, 0]) for k in range(12)]
    vectors += chain + [vectors[3]] * 20 + [vectors[3] * 2.5, vectors[3] * 1e100, -vectors[3]]
    rows = [(1000 - i, [float(x) for x in vector], i % 3 and 1, None, None) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf, 1.0, 0.0, 0.0, 0.0, 0.0], [1.0, 0.0]]
    rows += [(2000 + i, vector, 1, None, None) for i, vector in enumerate(odd)]
    return rows + [(3000, rows[0][1], None, None, None), (3001, rows[0][1], None, None, None), rows[3]]


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = invented_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = groups_by_all_pairs(rows)
    assert sorted(map(tuple, C.close_vectors(table).collect())) == expected
    monkeypatch.setattr(C, "SLICE_ROWS", 16)
    assert len(C.choose_pivots(C.stored(C.distinct_vectors(table), "test-vectors"))) == 2
    assert sorted(map(tuple, C.close_vectors(table).collect())) == expected


def test_cosines_at_the_limit_are_linked():
    own = np.array([[1.0, 0.0]])
    others = np.array([[0.98, math.sqrt(1 - 0.98**2)], [0.98 - 1e-12, math.sqrt(1 - (0.98 - 1e-12) ** 2)]])
    assert C.close_pairs(own, others, 0.98).tolist() == [[True, False]]


def test_an_empty_table_has_no_groups(spark):
    assert C.close_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
