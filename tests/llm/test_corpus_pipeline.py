"""The stages of the corpus pipeline on invented documents that bring columns of their own."""

import pytest

import corpus_pipeline as P
from tests.llm.test_text_operators import prose

OWN = ["copy", "copies", "size", "source_size", "target", "cleaning", "found_leaks", "leaks", "carried", "document_row"]
SCHEMA = "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{name} string" for name in OWN)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    items = spark.createDataFrame([(1, prose(900, 40) + "."), (None, None)], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark, texts):
    rows = [(doc_id, text, source, len(text or ""), *[f"{name} {i}" for name in OWN]) for i, (doc_id, text, source) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_stages_keep_the_columns_of_the_documents(spark, folder):
    given = [(k, prose(k, 60) + ".", "abc"[k % 3]) for k in range(20)] + [(30, prose(50, 60) + ".", None)]
    table, rows = documents(spark, given)
    for _, stage in P.STAGES[:3]:
        left = stage(spark, table, folder)
        assert left.columns == table.columns
        assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows))
    mixed = P.mix(spark, table, folder)
    assert mixed.columns == table.columns and set(map(tuple, mixed.collect())) <= set(rows)


def test_each_stage_removes_what_it_is_for(spark, folder):
    text = prose(1, 80) + "."
    given = [(1, text, "a"), (1, text, "a"), (2, text + " more", "a"), (1, prose(2, 80) + ".", "a"), (4, None, "a"), (5, "", None)]
    given += [(6, f"{prose(3, 90)} {prose(900, 40)}. {prose(4, 50)}.", "b")]
    table, _ = documents(spark, given)
    ids = lambda stage: sorted(row.doc_id for row in stage(spark, table, folder).collect())
    assert ids(P.quality_rules) == [1, 1, 1, 2, 6]
    found = ids(P.near_duplicates)
    assert found == [1, 4, 5, 6]
    assert ids(P.decontaminate) == [1, 1, 1, 2, 4, 5]
    assert sorted(row.slot for row in P.shard(spark, table, folder).where("shard = 0").collect())[0] == 0
    for _, stage in P.STAGES:
        assert stage(spark, table.limit(0), folder).count() == 0
