"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a weight. The mix is to take a given multiple of all words, split over the
sources by weight, but no source more than ``max_repeats`` times. A document of a source that is
taken 1.3 times must appear once or twice: one copy for sure and another with probability 0.3.

Drawing each document alone would miss the target by chance. Instead two documents of a source
are paired and words move from one's extra copy to the other's until one of them is a whole copy
or none. Which way they move is drawn so that each document's expected share stays what it was.
The other one goes on to the next pair. The words taken so far never change, so a source misses
its target by less than one document.

Pairs are formed inside small blocks of documents; each block leaves one undecided document,
and those form the next level's blocks: a reduction tree whose tasks are all small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import bind, free_name, stored, table, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE_OF_ALL = 1.5
MAX_REPEATS = 2.0
BLOCK = 64

UNIT = "struct<key: bigint, size: bigint, mass: double>"
DECISION = "array<struct<key: bigint, extra: int>>"


def _draw(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on nothing but ``keys``."""
    return F.pmod(F.xxhash64(F.lit("mix"), *keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source. ``sizes``: ``source`` and ``source_size``, one row per source.

    Sources in code point order, null last, get the weights in turn. A source's target stops at
    ``max_repeats`` times its size; what is above goes to the others by weight until none is above.
    Windows run over the whole table, which has one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy(F.lit(0))
    # Sources fill up in the order of limit over weight. One is full if the level at which it fills,
    # granted to all sources not yet full, stays within the words to take.
    filling = Window.partitionBy(F.lit(0)).orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("wanted", F.sum("source_size").over(everything) * share)
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("taken_before", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(after))
        .withColumn("full", F.col("taken_before") + F.col("fills_at") * F.col("weight_left") <= F.col("wanted"))
        .withColumn("full_words", F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("full"), F.col("most")).otherwise(
                F.least("most", F.col("weight") * (F.col("wanted") - F.col("full_words")) / F.col("open_weight"))
            ),
        )
        .select("source", "source_size", "target")
    )


def _pair_up(units: Column) -> Column:
    """Pair the units one after another: the decisions made, and the one unit left undecided.

    ``mass`` is the part of the unit's words that its extra copy stands for, from 0 to ``size``.
    """

    def settle(state: Column, key: Column, extra: int, left: Column, mass: Column) -> Column:
        decision = F.array(F.struct(key.alias("key"), F.lit(extra).alias("extra")))
        return F.struct(
            F.concat(state["settled"], decision).cast(DECISION).alias("settled"),
            F.struct(left["key"], left["size"], mass.alias("mass")).cast(UNIT).alias("left"),
        )

    def pair(state: Column, b: Column) -> Column:
        a = state["left"]
        room_a, room_b = a["size"] - a["mass"], b["size"] - b["mass"]
        to_a, to_b = F.least(room_a, b["mass"]), F.least(room_b, a["mass"])
        choose_a = _draw(a["key"], b["key"]) * (to_a + to_b) < to_b
        a_filled = settle(state, a["key"], 1, b, b["mass"] - room_a)
        b_emptied = settle(state, b["key"], 0, a, a["mass"] + b["mass"])
        b_filled = settle(state, b["key"], 1, a, a["mass"] - room_b)
        a_emptied = settle(state, a["key"], 0, b, a["mass"] + b["mass"])
        return F.when(choose_a, F.when(room_a <= b["mass"], a_filled).otherwise(b_emptied)).otherwise(
            F.when(room_b <= a["mass"], b_filled).otherwise(a_emptied)
        )

    start = lambda all_units: F.struct(
        F.array().cast(DECISION).alias("settled"), all_units[0].cast(UNIT).alias("left")
    )
    return bind(units, lambda u: F.aggregate(F.slice(u, 2, F.size(u)), start(u), pair))


def _round_copies(units: DataFrame, largest: int) -> DataFrame:
    """Decide the extra copy of every unit: columns ``key`` and ``extra``.

    ``units``: ``key``, ``source``, ``units_of_source``, ``size`` and ``mass``; ``largest``: the most
    units of one source, which tells how many levels the tree has.
    """
    decided = []
    for level in range(max(1, math.ceil(math.log(max(largest, 2), BLOCK) - 1e-9)) + 1):
        blocks = F.ceil(F.col("units_of_source") / float(BLOCK ** (level + 1)))
        paired = (
            units.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "key"), blocks))
            .groupBy("source", "units_of_source", "block")
            .agg(_pair_up(F.sort_array(F.collect_list(F.struct("key", "size", "mass")))).alias("pairs"))
        )
        paired = stored(paired, "mix-level")
        decided.append(paired.select(F.inline("pairs.settled")))
        units = paired.select("source", "units_of_source", "pairs.left.*")
    last = units.select("key", (_draw(F.col("key")) * F.col("size") < F.col("mass")).cast("int").alias("extra"))
    for level in decided:
        last = last.unionByName(level)
    return last


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE_OF_ALL,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``documents`` with the words of each (``size``), of its source (``source_size``), the source's
    ``target`` and the number of ``copies`` to take; these replace columns of that name.

    Needs columns ``doc_id``, ``text`` and ``source``. Rows that are equal in all three are decided
    together. Documents without words are taken as often as their source for sure, none of their
    words being missed. The draws depend on the rows alone, so reruns agree.
    """
    added = ("size", "source_size", "target", "copies")
    documents = documents.select(*[f"`{name}`" for name in documents.columns if name.lower() not in added])
    key = free_name(documents, "mix_key")
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    units = (
        keyed.select(F.col(key).alias("key"), "source", word_count(F.col("text")).alias("words"))
        .groupBy("key", "source", "words")
        .agg((F.count("*") * F.col("words")).alias("size"))
    )
    units = stored(units, "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units_of_source"))
    sizes = stored(sizes, "mix-sources")
    largest = sizes.agg(F.max("units_of_source")).first()[0] or 0
    targets = source_targets(sizes.select("source", "source_size"), weights, share, max_repeats)
    targets = targets.join(
        sizes.select(F.col("source").alias("named"), "units_of_source"), F.col("source").eqNullSafe(F.col("named"))
    ).drop("named")
    repeats = F.coalesce(F.col("target") / F.col("source_size"), F.lit(0.0))
    planned = (
        units.withColumnRenamed("source", "named")
        .join(targets, F.col("named").eqNullSafe(F.col("source")))
        .withColumn("sure", F.floor(repeats).cast("int"))
        .withColumn("mass", (repeats - F.col("sure")) * F.col("size"))
    )
    rounded = _round_copies(
        planned.where("mass > 0").select("key", "source", "units_of_source", "size", "mass"), largest
    )
    copies = planned.join(rounded.withColumnRenamed("key", "rounded_key"), F.col("key") == F.col("rounded_key"), "left")
    copies = copies.select(
        F.col("key").alias(f"{key}_decided"),
        F.col("words").alias("size"),
        "source_size",
        "target",
        (F.col("sure") + F.coalesce("extra", F.lit(0))).alias("copies"),
    )
    return keyed.join(copies, F.col(key) == F.col(f"{key}_decided")).drop(key, f"{key}_decided")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix of 150% of the corpus, its sources weighted 5, 2, 1."""
    mixed = mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")
