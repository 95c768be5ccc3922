"""Choosing the towns whose surroundings hold the most postings, one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS, planar_distance
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import write_table

SUGGESTION = "suggestion int, town string, latitude double, longitude double, postings long"


def towns_in_reach(postings: DataFrame, radius: float) -> DataFrame:
    """Every pair of a town and a point with postings less than ``radius`` from its centre.

    Towns (``formatted_location``) lie at the mean of their postings. They meet points over a grid of cells
    one radius wide, so only neighbours are compared, and postings at one point are counted before.
    """
    points = postings.groupBy("latitude", "longitude").agg(F.count("*").alias("n"))
    towns = (
        postings.where(F.col("formatted_location").isNotNull())
        .groupBy(F.col("formatted_location").alias("town"))
        .agg(F.avg("latitude").alias("town_latitude"), F.avg("longitude").alias("town_longitude"))
    )
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    cells = towns.withColumn("o", F.explode(around)).select(
        *towns.columns,
        (F.floor(F.col("town_latitude") / radius) + F.col("o.a")).alias("cell_y"),
        (F.floor(F.col("town_longitude") / radius) + F.col("o.b")).alias("cell_x"),
    )
    placed = points.withColumns(
        {"cell_y": F.floor(F.col("latitude") / radius), "cell_x": F.floor(F.col("longitude") / radius)}
    )
    distance = planar_distance(F.col("latitude"), F.col("longitude"), F.col("town_latitude"), F.col("town_longitude"))
    return placed.join(cells, ["cell_y", "cell_x"]).where(distance < radius).drop("cell_y", "cell_x")


def best_towns(postings: DataFrame, count: int, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Up to ``count`` towns, each the one with the most postings within ``radius`` that no earlier one has.

    ``postings`` needs finite coordinates. Ties go to the name that is first in code point order. The pairs of
    towns and points are written once; every choice is an aggregate over what is left of them.
    """
    spark = postings.sparkSession
    path = new_work_dir(spark, "towns-in-reach")
    write_table(towns_in_reach(postings, radius), path)
    left, chosen = spark.read.parquet(path), []
    for suggestion in range(1, count + 1):
        reach = left.groupBy("town", "town_latitude", "town_longitude").agg(F.sum("n").alias("postings"))
        best = reach.orderBy(F.desc("postings"), "town").first()
        if best is None:
            break
        chosen.append((suggestion, *best))
        centre = F.lit(best.town_latitude), F.lit(best.town_longitude)
        left = left.where(planar_distance(F.col("latitude"), F.col("longitude"), *centre) >= radius)
    return spark.createDataFrame(chosen, SUGGESTION)
