"""Location list and request grid: which searches a scrape request stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.session import checkpoint_root

# Country whose gazetteer towns make the default location list (exact text).
DEFAULT_COUNTRY = "United States"


def location_label(name, subcountry):
    """'name, subcountry', with empty text for a missing subcountry; repeats and padding kept."""
    return F.concat(name, F.lit(", "), F.coalesce(subcountry, F.lit("")))


def country_locations(gazetteer: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """One row (location) per gazetteer row of ``country``, compared exactly."""
    return gazetteer.where(F.col("country") == F.lit(country)).select(
        location_label(F.col("name"), F.col("subcountry")).alias("location")
    )


def dense_index(df: DataFrame, order_col: str, index_col: str = "index") -> DataFrame:
    """Add a 0-based index in ``order_col`` order without moving all rows into one task.

    Rows are range-partitioned and sorted by the column; each partition numbers its own rows,
    and a per-partition count (one row per partition) gives the offsets.
    """
    checkpoint_root(df.sparkSession)
    # Offsets and numbers must see the same partitions, so these are fixed first.
    ranged = df.repartitionByRange(order_col).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col)) - 1
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def request_grid(runs: DataFrame, gazetteer: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """(run_id, request_ord, search_title, search_location) for every search of each scrape request.

    A non-empty location list is used as given, in order, nulls and repeats included. An empty
    or missing list means every distinct location label of ``country``, in code-point order.
    """
    scrapes = runs.where(F.col("task") == "scrape")
    listed = scrapes.where(F.size("locations") > 0).select(
        "run_id",
        F.col("job_title").alias("search_title"),
        F.posexplode("locations").alias("request_ord", "search_location"),
    )
    everywhere = scrapes.where(F.col("locations").isNull() | (F.size("locations") == 0)).select(
        "run_id", F.col("job_title").alias("search_title")
    )
    labels = dense_index(
        country_locations(gazetteer, country).distinct().withColumnRenamed("location", "search_location"),
        "search_location",
        "request_ord",
    )
    # Each such request searches every label: the grid is their product by definition.
    expanded = labels.crossJoin(everywhere)
    return listed.select(
        "run_id", F.col("request_ord").cast("bigint"), "search_title", "search_location"
    ).unionByName(expanded.select("run_id", "request_ord", "search_title", "search_location"))


def search_coverage(grid: DataFrame, responses: DataFrame) -> DataFrame:
    """Requested vs landed searches, with the landed page count and whether the labels agree."""
    landed = responses.groupBy("run_id", "request_ord").agg(
        F.min("search_location").alias("_landed_location"),
        F.countDistinct("result_start").alias("landed_pages"),
    )
    requested = grid.select("run_id", "request_ord", F.col("search_location").alias("_requested_location"), F.lit(True).alias("_req"))
    both = requested.join(landed.withColumn("_land", F.lit(True)), ["run_id", "request_ord"], "full")
    is_req = F.coalesce(F.col("_req"), F.lit(False))
    is_land = F.coalesce(F.col("_land"), F.lit(False))
    return both.select(
        "run_id",
        "request_ord",
        F.when(is_req, F.col("_requested_location")).otherwise(F.col("_landed_location")).alias("search_location"),
        is_req.alias("requested"),
        is_land.alias("landed"),
        F.coalesce(F.col("landed_pages"), F.lit(0)).cast("bigint").alias("landed_pages"),
        F.when(is_req & is_land, F.col("_requested_location").eqNullSafe(F.col("_landed_location")))
        .otherwise(F.lit(True))
        .alias("location_matches"),
    )
