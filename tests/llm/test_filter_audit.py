"""The audit of filters against its SQL statement and on odd rows."""

import numpy as np
import pytest

from jobsift.llm.filter_audit import AUDIT_SQL, audit_filters, document_filter_audit, failed_filters
from jobsift.llm.term_matrix import row_sizes, term_matrix
from tests.frames import assert_same_rows, duck_rows

DOCUMENTS = "doc_id long, text string, lang string, part string, n string"
LABELS = "doc_id long, quality int, toxic int, part string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_equals_its_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    columns, rows = duck_rows(folder, AUDIT_SQL, ["documents", "labels"])
    assert_same_rows(document_filter_audit(spark, folder), columns, rows)


def test_failed_filters_of_odd_documents(spark):
    varied = " ".join(f"w{k}" for k in range(100))
    rows = [
        (3, varied, "en"),
        (1, varied, "de"),
        (1, varied, "de"),
        (None, varied, None),
        (4, None, "en"),
        (5, "", "en"),
        (6, "a " * 100, "en"),
        (7, "AB cd$", "en"),
    ]
    documents = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCUMENTS)
    labels = spark.createDataFrame([(3, 1, None, "x"), (3, None, 1, "x"), (None, 1, 1, "x")], LABELS)
    found = {(r.part, r.failed, r.good, r.toxic): r.n for r in failed_filters(documents, labels).collect()}
    assert found == {
        ("en", "E", True, True): 1,
        ("de", "", False, False): 2,
        ("", "E", False, False): 1,
        ("en", "A", False, False): 1,
        ("en", "AE", False, False): 1,
        ("en", "B", False, False): 1,
        ("en", "ACD", False, False): 1,
    }
    assert audit_filters(documents.limit(0), labels).count() == 0


def test_matrix_holds_every_word_of_every_document(spark):
    rows = [(1, "b a b\tc"), (2, None), (3, "a é é\x0bd")]
    documents = spark.createDataFrame(rows, "facts long, text string").selectExpr("struct(facts as id) as facts", "text")
    matrix, dictionary = term_matrix(documents.repartition(2), ["ab"])
    words = {row.number: row.word.decode() for row in dictionary.collect()}
    assert sorted(words.values()) == ["a", "b", "c", "d", "é"]
    found = {}
    for shard in matrix.collect():
        starts, columns, counts = (np.frombuffer(shard[name], "<i4") for name in ("starts", "columns", "counts"))
        for fact, start, end in zip(shard.facts, starts, starts[1:]):
            entries = zip(columns[start:end], counts[start:end])
            found[fact.id] = {words[shard.numbers[column]]: n for column, n in entries}
    assert found == {1: {"a": 1, "b": 2, "c": 1}, 2: {}, 3: {"a": 1, "é": 2, "d": 1}}
    sizes = {row.facts.id: (row.characters, row.n_words, row.n_distinct) for row in row_sizes(matrix).collect()}
    assert sizes == {1: ([3], 4, 3), 2: ([0], 0, 0), 3: ([1], 4, 3)}
