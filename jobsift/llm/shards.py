"""Sharding by Karmarkar-Karp differencing: shards of nearly equal bytes from indivisible groups.

Equal texts form a group that stays in one shard. The differencing method keeps partial
partitions, each with one load per shard. It repeatedly takes the two with the largest spread
between their heaviest and lightest load and adds them in opposite order, heavy to light. That
evens out far better than putting each group on the lightest shard.

One partition of everything would need one task. Here random blocks of groups are differenced in
parallel; what remains of a block is a single partial partition with a small spread. Those are
the entries of the next level's blocks, until one is left. Going back down, each group's load is
followed to its shard.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import free_name, stored, table

SHARDS = 8
BLOCK = 1000
ROWS_PER_RUN = 50_000


def difference(entries: list[list[int]]) -> tuple[list[list[int]], list[int]]:
    """Combine partial partitions into one.

    Returns for every entry the shard that each of its loads ends up in, and the loads of the whole.
    """
    shards = len(entries[0])
    heap, parts = [], []

    def push(loads: list[int], made_of: tuple) -> None:
        order = sorted(range(shards), key=lambda s: (-loads[s], s))
        ranked = [loads[s] for s in order]
        heapq.heappush(heap, (ranked[-1] - ranked[0], len(parts), ranked))
        parts.append((order, made_of))

    for loads in entries:
        push(loads, ())
    while len(heap) > 1:
        (_, a, heavy), (_, b, light) = heapq.heappop(heap), heapq.heappop(heap)
        push([x + y for x, y in zip(heavy, reversed(light), strict=True)], (a, b))
    _, top, ranked = heap[0]
    places: dict[int, list[int]] = {top: list(range(shards))}  # shard of each ranked load
    for part in range(top, -1, -1):
        order, made_of = parts[part]
        shard_of = [0] * shards
        for rank, place in enumerate(places.pop(part)):
            shard_of[order[rank]] = place
        if made_of:
            places[made_of[0]], places[made_of[1]] = shard_of, shard_of[::-1]
        else:
            entries[part] = shard_of
    return entries, ranked


def _difference_block(keys: tuple, block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("entry")
    shard_of, loads = difference([[int(x) for x in row] for row in block["loads"]])
    whole = [None] * len(block)
    whole[0] = loads
    return pd.DataFrame({"entry": block["entry"], "block": keys[0], "shard_of": shard_of, "whole": whole})


def balance(groups: DataFrame, shards: int) -> DataFrame:
    """``shard`` of each of the ``groups``, which have a distinct ``entry`` (long) and ``bytes``."""
    count = groups.count()
    level = groups.select("entry", F.array(F.col("bytes"), *[F.lit(0).cast("long")] * (shards - 1)).alias("loads"))
    levels = []
    while True:
        count = math.ceil(count / BLOCK)
        block = F.pmod(F.xxhash64(F.lit(len(levels)), "entry"), F.lit(max(count, 1)))
        paired = level.withColumn("block", block).groupBy("block").applyInPandas(
            _difference_block, "entry long, block long, shard_of array<int>, whole array<long>"
        )
        levels.append(stored(paired, "shard-level"))
        if count <= 1:
            break
        level = levels[-1].where("whole is not null").select(F.col("block").alias("entry"), F.col("whole").alias("loads"))
    places = levels[-1].select("entry", "shard_of")
    for lower in reversed(levels[:-1]):
        above = places.select(F.col("entry").alias("block"), F.col("shard_of").alias("shard_above"))
        follow = F.transform("shard_of", lambda load: F.get("shard_above", load))
        places = lower.join(above, "block").select("entry", follow.alias("shard_of"))
    return places.select("entry", F.get("shard_of", F.lit(0)).alias("shard"))


def _slots(rows: DataFrame, rows_in_all: int, shard: str, slot: str, order: list[Column]) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in runs short enough for one task each."""
    run = free_name(rows, "run")
    runs = max(1, math.ceil(rows_in_all / ROWS_PER_RUN))
    rows = rows.withColumn(run, F.pmod(F.xxhash64(*order), F.lit(runs)))
    before = Window.partitionBy("counted_shard").orderBy("counted_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(F.col(shard).alias("counted_shard"), F.col(run).alias("counted_run"))
        .count()
        .select("counted_shard", "counted_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("run_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, run).orderBy(*order))
    return (
        rows.withColumn(slot, within.cast("long") - 1)
        .join(starts, (F.col(shard) == F.col("counted_shard")) & (F.col(run) == F.col("counted_run")))
        .withColumn(slot, F.col(slot) + F.col("run_start"))
        .drop(run, "counted_shard", "counted_run", "run_start")
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with ``size``, ``text_crc32``, ``shard`` and ``slot``, which replace columns of that name.

    Needs ``doc_id`` and ``text``. ``size`` is the text's UTF-8 bytes plus one. Equal texts share a
    shard (null and empty texts are two groups); the shards' sizes are as equal as differencing makes
    them. ``slot`` numbers a shard's rows from 0. Repeated rows get a slot each.
    """
    added = ("size", "text_crc32", "shard", "slot")
    documents = documents.select(*[f"`{name}`" for name in documents.columns if name.lower() not in added])
    entry = free_name(documents, "text_group")
    text = F.col("text")
    rows = (
        documents.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)
        .withColumn("text_crc32", F.crc32(F.coalesce(text, F.lit("")).cast("binary")))
        .withColumn(entry, F.xxhash64(text, F.col("text_crc32"), text.isNull()))
    )
    groups = rows.groupBy(F.col(entry).alias("entry")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    groups = stored(groups, "shard-groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    placed = balance(groups, shards).withColumnRenamed("entry", f"{entry}_placed")
    placed = rows.join(placed, F.col(entry) == F.col(f"{entry}_placed")).drop(f"{entry}_placed")
    return _slots(placed, total, "shard", "slot", [F.col("doc_id"), F.col(entry)]).drop(entry)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document for eight readers that should finish together."""
    placed = shard_documents(table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
