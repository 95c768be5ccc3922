"""Quarantine of refused searches and unreadable hit dates while landed pages arrive.

Only pages with an error or an unreadable date reach the streaming state. It holds one entry for each search
that has such pages, with the unreadable dates of each, so a page landing twice counts once and sound searches
leave nothing behind. Each micro-batch writes the searches whose entry changed; the quarantine is the newest row
of each search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.operators.ingest import SEARCH_KEY, page_facts
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import attempt_path, committed_versions, write_table
from jobsift.streaming.common import arriving, run_batches


def search_state(pages: DataFrame) -> DataFrame:
    """Per search with problems: its first error page and the unreadable dates of each of its pages."""
    facts = page_facts(pages).where(F.col("error").isNotNull() | (F.col("bad_hits") > 0))
    return facts.groupBy(*SEARCH_KEY).agg(
        F.min("search_title").alias("search_title"),
        F.min("search_location").alias("search_location"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("result_start", "error"))).alias("first_error"),
        F.collect_set(F.struct("result_start", "bad_hits")).alias("bad_pages"),
    )


def as_quarantine(state: DataFrame) -> DataFrame:
    return state.select(
        *SEARCH_KEY,
        "search_title",
        "search_location",
        F.when(F.col("first_error").isNotNull(), F.lit("error")).otherwise(F.lit("bad_date")).alias("reason"),
        F.col("first_error.error").alias("error"),
        F.aggregate("bad_pages", F.lit(0).cast("long"), lambda total, page: total + page["bad_hits"]).alias("bad_hits"),
    )


def quarantine_from(spark: SparkSession, root: str) -> DataFrame:
    """The newest quarantine row of each search written under ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise ValueError(f"no quarantine written under {root}")
    rows = spark.read.parquet(*versions.values())
    newest = Window.partitionBy(*SEARCH_KEY).orderBy(F.col("_batch").desc())
    return rows.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r", "_batch")


def response_errors_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Quarantine searches as their pages arrive in ``base_dir``; returns the final quarantine."""
    work_dir = work_dir or new_work_dir(spark, "response_errors_stream")
    root = f"{work_dir}/quarantine"
    pages = arriving(spark, base_dir, "search_responses", max_files_per_trigger)

    def each_batch(updated: DataFrame, batch_id: int) -> None:
        if batch_id in committed_versions(spark, root):
            return
        rows = as_quarantine(updated).withColumn("_batch", F.lit(batch_id))
        write_table(rows, attempt_path(root, batch_id))

    run_batches(search_state(pages), f"{work_dir}/checkpoint", each_batch, output_mode="update")
    return quarantine_from(spark, root)
