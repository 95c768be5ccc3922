"""Nearest-metro assignment and the other posting-to-metro relations.

The metros are laid out in a grid of cells as wide as the radius. Each cell holds the centres of
its own and the eight neighbouring cells in one array, so a posting finds every centre in range in
the one row of its cell: a left join on the cell, which never multiplies postings. Spark broadcasts
the cells when they are few, and splits a crowded cell's postings when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS, centres_in_range, nearest_centre, planar_distance, usable


def _with_centres(df: DataFrame, metros: DataFrame, radius: float, lat: str, lon: str) -> DataFrame:
    """``df`` with ``centres``: the metros around each row, null where there are none."""
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    cells = (
        metros.withColumn("_o", F.explode(around))
        .groupBy(
            (F.floor(F.col("metro_lat") / radius) + F.col("_o.a")).alias("_cell_lat"),
            (F.floor(F.col("metro_lon") / radius) + F.col("_o.b")).alias("_cell_lon"),
        )
        .agg(F.collect_list(F.struct("metro_ord", "metro", "metro_lat", "metro_lon")).alias("centres"))
    )
    located = usable(F.col(lat), F.col(lon))
    return (
        df.withColumn("_cell_lat", F.when(located, F.floor(F.col(lat) / radius)))
        .withColumn("_cell_lon", F.when(located, F.floor(F.col(lon) / radius)))
        .join(cells, ["_cell_lat", "_cell_lon"], "left")
        .drop("_cell_lat", "_cell_lon")
    )


def assign_nearest_metro(
    df: DataFrame, metros: DataFrame, radius: float = DEFAULT_RADIUS, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Add metro_ord, metro and distance of the closest metro strictly within ``radius``.

    Null, NaN or out-of-range coordinates give nulls. Ties go to the smaller metro_ord.
    """
    best = nearest_centre(F.col(lat), F.col(lon), F.col("centres"), radius)
    return (
        _with_centres(df, metros, radius, lat, lon)
        .withColumn("_best", best)
        .select(
            *[F.col(c) for c in df.columns],
            F.col("_best.metro_ord").alias("metro_ord"),
            F.col("_best.metro").alias("metro"),
            F.col("_best.distance").alias("distance"),
        )
    )


def distances_to_metros(postings: DataFrame, metros: DataFrame) -> DataFrame:
    """(jobkey, metro_ord, distance) for every posting with usable coordinates and every metro."""
    lat, lon = F.col("latitude"), F.col("longitude")
    distance = planar_distance(lat, lon, F.col("metro_lat"), F.col("metro_lon"))
    return postings.where(usable(lat, lon)).crossJoin(metros).select("jobkey", "metro_ord", distance.alias("distance"))


def overlapping_metros(postings: DataFrame, metros: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Postings within ``radius`` of two or more metros, with those metros by distance."""
    in_range = F.array_sort(centres_in_range(F.col("latitude"), F.col("longitude"), F.col("centres"), radius))
    return (
        _with_centres(postings, metros, radius, "latitude", "longitude")
        .select("jobkey", in_range.alias("_r"))
        .where(F.size("_r") >= 2)
        .select(
            "jobkey",
            F.size("_r").cast("int").alias("in_range"),
            F.transform("_r", lambda s: s["metro_ord"]).alias("metro_ords"),
        )
    )
