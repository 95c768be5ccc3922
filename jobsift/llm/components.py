"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.columns import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of a link.

    ``links``: columns ``a`` and ``b``, both long; direction and repeats do not matter. Nodes are moved
    to the smallest neighbour, first from above and then from below, until all hang on their root.
    The number of rounds grows with the logarithm of the longest chain; each is a few joins on node
    number, and minima are taken before shuffling, so a node with very many links is no burden.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to")
    links = stored(links.distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component")).unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("root"))
        above = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("root").alias("to"))
        above = above.distinct()
        lowest = above.groupBy("node").agg(F.min("to").alias("root"))
        below = above.join(lowest, "node").where("to != root").select(F.col("to").alias("node"), F.col("root").alias("to"))
        links = stored(below.unionByName(lowest.select("node", F.col("root").alias("to"))).distinct(), "links")
