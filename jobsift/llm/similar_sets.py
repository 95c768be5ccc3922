"""Exact Jaccard join of documents as sets of word shingles, with set-relation skipping.

Two documents are linked when at least three quarters of their combined five-word shingles are
common to both. Any order of all shingles gives an exact filter: linked sets share one of their
first quarter in that order. Rare shingles come first here, so that widespread passages hardly
ever bring documents together. Frequencies are counted over all documents in a sketch of fixed size.

The index lists, for each shingle, the sets that have it early, and at which position. Three
relations between sets spare most of the comparisons:

* Equal sets are one set with several documents.
* A set that is highly similar to another, its anchor, needs no answers of its own. What it can have
  in common with a third set follows from what the anchor has, give or take the few shingles in
  which the two differ. Only where that leaves a doubt are the sets themselves compared.
* In an index list, the sets of one anchor form a block with its range of sizes and positions. Two
  blocks are skipped whole when no positions in them leave room for enough common shingles, or
  when their sets are connected already.

So a group of thousands of near copies costs one comparison each, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import stored, table
from jobsift.llm.components import components
from jobsift.llm.words import distinct, mix, shingles, word_hashes

SHINGLE_WORDS = 5
COUNTERS, COUNTERS_PER_ROW = 1 << 22, 1 << 10
PROFILE = "doc_id long, n_shingles long, mark_a long, mark_b long, early array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text; A-Z count as a-z."""
    return distinct(shingles(word_hashes(text), SHINGLE_WORDS))


def _marks(found: np.ndarray) -> tuple[int, int]:
    """Two numbers that tell one set of shingles from another."""
    return int(found.sum(dtype=np.uint64).view(np.int64)), int(mix(found ^ np.uint64(77)).sum(dtype=np.uint64).view(np.int64))


def _enough(n_a: Column, n_b: Column) -> Column:
    """The fewest common shingles of linked sets with ``n_a`` and ``n_b``: union / common <= 4 / 3."""
    return F.ceil(3 * (n_a + n_b) / 7)


def _texts(column: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one at a time: only one of them is held twice."""
    return (text.as_py() for text in column)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int32)
    for batch in batches:
        for text in _texts(batch.column("text")):
            np.add.at(counts, (shingle_set(text) % np.uint64(COUNTERS)).astype(np.int64), 1)
    rows = counts.reshape(-1, COUNTERS_PER_ROW)
    used = np.flatnonzero(rows.any(1))
    for part in np.array_split(used, max(1, len(used) // 256)):
        yield pa.record_batch({"row": pa.array(part, pa.int64()), "counts": pa.array([rows[i].tobytes() for i in part], pa.binary())})


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts"), strict=True):
            sums[row] = sums.get(row, np.int32(0)) + np.frombuffer(counts.as_py(), dtype=np.int32)
    for row, total in sums.items():
        yield pa.record_batch({"row": pa.array([row], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_frequencies(documents: DataFrame) -> np.ndarray:
    """How many documents have each shingle, counted in COUNTERS places by hash."""
    partial = documents.select("text").mapInArrow(_count_shingles, "row long, counts binary")
    counts = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), dtype=np.int32)
    for row in partial.repartition("row").mapInArrow(_add_counts, "row long, counts binary").collect():
        counts[row["row"]] = np.frombuffer(row["counts"], dtype=np.int32)
    return counts.ravel()


def _profiles(documents: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Each document's set size, its marks, and its first quarter of shingles from the rarest on."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, early = [], [], []
            for text in _texts(batch.column("text")):
                found = shingle_set(text)
                order = np.lexsort((found, frequencies[(found % np.uint64(COUNTERS)).astype(np.int64)]))
                early.append(found[order[: len(found) // 4 + 1]].view(np.int64))
                sizes.append(len(found))
                marks.append(_marks(found))
            ends = np.cumsum([0, *map(len, early)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "mark_a": pa.array([a for a, _ in marks], pa.int64()),
                    "mark_b": pa.array([b for _, b in marks], pa.int64()),
                    "early": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(early or [ends[:0]]), pa.int64())),
                }
            )

    return documents.select("doc_id", "text").mapInArrow(profile, PROFILE)


def _has_marks(texts: pa.Array, marks_a: pa.Array, marks_b: pa.Array) -> pa.Array:
    wanted = zip(marks_a.to_pylist(), marks_b.to_pylist(), strict=True)
    return pa.array([_marks(shingle_set(text)) == mark for text, mark in zip(_texts(texts), wanted, strict=True)], pa.bool_())


def _common(texts: pa.Array, others: pa.Array) -> pa.Array:
    counts, last, own = [], None, shingle_set(None)
    for text, other in zip(_texts(texts), _texts(others), strict=True):
        if text != last:
            last, own = text, shingle_set(text)
        other_set = shingle_set(other)
        counts.append(len(own) + len(other_set) - len(distinct(np.concatenate([own, other_set]))))
    return pa.array(counts, pa.int64())


def _compare(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``: set numbers) with both sizes and the number of ``common`` shingles."""
    pairs = stored(pairs.distinct(), "set-pairs")
    asked = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    asked = asked.join(sets, "set_id")
    is_own_text = F.arrow_udf(_has_marks, "boolean")("text", "mark_a", "mark_b")
    texts = documents.join(asked, F.col("doc_id") == F.col("set_id")).where(is_own_text)
    texts = texts.select("set_id", "n_shingles", "text").dropDuplicates(["set_id"])
    return (
        pairs.join(texts.toDF("a", "n_a", "text_a"), "a")
        .join(texts.toDF("b", "n_b", "text_b"), "b")
        .select("a", "b", "n_a", "n_b", F.arrow_udf(_common, "long")("text_a", "text_b").alias("common"))
    )


def _linked(compared: DataFrame) -> DataFrame:
    return compared.where(F.col("common") >= _enough(F.col("n_a"), F.col("n_b")))


def _index_lists(sets: DataFrame) -> DataFrame:
    """``token``, ``set_id``, ``n``, ``at`` (position) and ``head`` (the list's smallest set), for lists of two and more."""
    entries = sets.select("set_id", F.col("n_shingles").alias("n"), F.posexplode("early").alias("at", "token"))
    in_list = Window.partitionBy("token")
    listed = entries.withColumn("head", F.min(F.struct("set_id", "n")).over(in_list))
    listed = listed.withColumn("tail", F.max("set_id").over(in_list)).where("head.set_id != tail")
    return listed.select("token", "set_id", "n", "at", F.col("head.set_id").alias("head"), F.col("head.n").alias("head_n"))


def _may_reach(x: str, y: str) -> Column:
    """Whether sets in the blocks ``x`` and ``y`` of one list can have enough shingles in common.

    After the list's own shingle they share at most as many as follow it. Before it stand only early
    shingles of both, so they share at most as many as are in the index lists of several sets.
    """
    before = F.least(F.col(f"{x}.most_before"), F.col(f"{y}.most_before"))
    after = F.least(F.col(f"{x}.most_after"), F.col(f"{y}.most_after"))
    return before + after + 1 >= _enough(F.col(f"{x}.least_n"), F.col(f"{y}.least_n"))


def link_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles of the ``documents`` (``doc_id``, ``text``) with their set, and the sets' components."""
    profiles = stored(_profiles(documents, shingle_frequencies(documents)), "set-profiles")
    sets = (
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy("mark_a", "mark_b", "n_shingles")
        .agg(F.min("doc_id").alias("set_id"), F.first("early").alias("early"))
    )
    lists = stored(_index_lists(sets), "index-lists")
    sets = stored(sets.drop("early"), "sets")

    # What a set can share with any other: besides what follows a list's shingle, only shingles in lists.
    shared_before = F.row_number().over(Window.partitionBy("set_id").orderBy("at")) - 1
    lists = stored(lists.withColumn("shared_before", shared_before), "index-lists")
    reach = lists.groupBy("set_id", "n").agg(F.max(F.col("shared_before") + F.col("n") - F.col("at")).alias("most"))

    # The anchor of a set: among the heads of its lists, the one met most often.
    met = lists.where("set_id != head and 4 * least(n, head_n) >= 3 * greatest(n, head_n)")
    met = met.groupBy("set_id", "head").count()
    anchors = met.groupBy("set_id").agg(F.max(F.struct("count", "head")).alias("best"))
    near = stored(_linked(_compare(anchors.select(F.col("best.head").alias("a"), F.col("set_id").alias("b")), documents, sets)), "anchors")
    connected = stored(components(near), "components")
    relation = stored(
        reach
        .join(near.select(F.col("b").alias("set_id"), F.col("a").alias("anchor"), (F.col("n_b") - F.col("common")).alias("own")), "set_id", "left")
        .join(connected.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("set_id", "n", "most", F.coalesce("anchor", "set_id").alias("anchor"), F.coalesce(F.expr("own - (n - most)"), F.lit(0)).alias("own"), F.coalesce("component", "set_id").alias("component")),
        "set-relations",
    )

    blocks = (
        lists.drop("n").join(relation, "set_id")
        .groupBy("token", "anchor", "component")
        .agg(
            F.min("n").alias("least_n"),
            F.max("shared_before").alias("most_before"),
            F.max(F.col("n") - F.col("at") - 1).alias("most_after"),
        )
    )
    in_list = Window.partitionBy("token")
    blocks = blocks.withColumn("several", F.min("component").over(in_list) != F.max("component").over(in_list))
    blocks = stored(blocks.where("several").drop("several"), "list-blocks")
    met = blocks.alias("x").join(blocks.alias("y"), "token")
    met = met.where((F.col("x.component") < F.col("y.component")) & _may_reach("x", "y"))
    compared = stored(_compare(met.select(F.col("x.anchor").alias("a"), F.col("y.anchor").alias("b")), documents, sets), "compared-anchors")

    # Sets whose anchors are not linked may still be: what they do not have from their anchors adds to it,
    # but for the shingles before their first list, which a linked set never has. A set joins in only if
    # that could be enough for some set of the other anchor.
    member = lambda side: relation.select(*[F.col(name).alias(f"{name}_{side}") for name in ("set_id", "n", "most", "anchor", "own")])
    around = relation.groupBy("anchor").agg(F.min("n").alias("least_n"), F.max("most").alias("most"), F.max("own").alias("own"))
    around = around.select(*[F.col(name).alias(f"{name}_b") for name in around.columns])
    doubtful = (
        compared.where(F.col("common") < _enough(F.col("n_a"), F.col("n_b"))).select("a", "b", "common")
        .join(around, F.col("b") == F.col("anchor_b"))
        .join(
            member("x"),
            (F.col("a") == F.col("anchor_x"))
            & (F.least(F.expr("common + own_x + own_b"), "most_x", "most_b") >= _enough(F.col("n_x"), F.col("least_n_b"))),
        )
        .join(
            member("y"),
            (F.col("b") == F.col("anchor_y"))
            & ((F.col("set_id_x") != F.col("a")) | (F.col("set_id_y") != F.col("b")))
            & (F.least(F.expr("common + own_x + own_y"), "most_x", "most_y") >= _enough(F.col("n_x"), F.col("n_y"))),
        )
    )
    rest = _linked(_compare(doubtful.select(F.col("set_id_x").alias("a"), F.col("set_id_y").alias("b")), documents, sets))
    links = near.select("a", "b").unionByName(_linked(compared).select("a", "b")).unionByName(rest.select("a", "b"))
    return profiles.drop("early"), sets.join(components(links), F.col("set_id") == F.col("node"), "left").select(
        "mark_a", "mark_b", "n_shingles", F.coalesce("component", "set_id").alias("component_id")
    )


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each of the ``documents`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that a chain of links leads to, the document's own if it has
    no link. Without words a document has no shingles and no links. A document whose doc_id is null
    gets the component of an equal text, else null. Repeated rows stay; so do rows that share a
    doc_id but not the text, each with the component of its text.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles, found = link_sets(documents)
    joined = profiles.join(found, ["mark_a", "mark_b", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` without those similar to another with a smaller doc_id, through any chain of links.

    Of rows that share a doc_id one is kept; rows without a doc_id all stay.
    """
    kept = similar_documents(documents).where("doc_id = component_id").select(F.col("doc_id").alias("kept_doc_id")).distinct()
    kept = documents.join(kept, F.col("doc_id") == F.col("kept_doc_id"), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(table(spark, folder, "documents"))
