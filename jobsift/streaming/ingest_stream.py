"""Ingest of landed search pages as they arrive, applying runs in order of their last landing.

Each micro-batch stores its pages under its batch id, with one row for each run in it. The runs seen so far
are ordered by the latest landed_at among their pages, then run_id, and given to a posting store, which merges
only from the first changed run on: usually the batch's own runs, at the end of the order. A late page moves
its run to the end and has the runs after its old place merged again, from the batches that hold their pages.
A retried or restarted batch finds its pages stored and its runs merged, and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.plans.posting_store import LandedRun, PostingStore
from jobsift.schemas import SEARCH_RESPONSES
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import committed_versions, write_once
from jobsift.sources.tables import read_jobs
from jobsift.streaming.common import arriving, run_batches

LANDINGS = "batch_id long, run_id long, last_landed long, pages long"


def landings(pages: DataFrame, batch_id: int) -> DataFrame:
    """What a batch brought of each run: its latest landing and its number of pages."""
    return pages.groupBy(F.lit(batch_id).cast("long").alias("batch_id"), "run_id").agg(
        F.max(F.unix_micros("landed_at")).alias("last_landed"), F.count("*").alias("pages")
    )


def landing_order(batches: DataFrame) -> tuple[list[LandedRun], dict[int, list[int]]]:
    """The runs by latest landed_at then run_id, and the batches that hold the pages of each.

    One small row per run: this is the control flow of the merge, not data.
    """
    per_run = batches.groupBy("run_id").agg(
        F.max("last_landed").alias("ordered_at"), F.sum("pages").alias("pages"), F.collect_set("batch_id").alias("batches")
    )
    rows = per_run.orderBy(F.col("ordered_at").asc_nulls_last(), "run_id").collect()
    return [LandedRun(r.run_id, r.ordered_at, r.pages) for r in rows], {r.run_id: r.batches for r in rows}


def ingest_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge search pages arriving in ``base_dir`` into its stored postings; returns the current table."""
    work_dir = work_dir or new_work_dir(spark, "ingest_stream")
    store = PostingStore(spark, read_jobs(spark, base_dir), f"{work_dir}/postings")

    def stored_batches(name: str, batch_ids) -> list[str]:
        return [committed_versions(spark, f"{work_dir}/{name}/{batch_id}")[0] for batch_id in sorted(batch_ids)]

    def each_batch(pages: DataFrame, batch_id: int) -> None:
        landed = spark.read.schema(SEARCH_RESPONSES).parquet(write_once(spark, f"{work_dir}/landed/{batch_id}", lambda: pages))
        write_once(spark, f"{work_dir}/landings/{batch_id}", lambda: landings(landed, batch_id))
        seen = spark.read.schema(LANDINGS).parquet(*stored_batches("landings", range(batch_id + 1)))
        runs, batches = landing_order(seen)

        def pages_of(run_ids: list[int]) -> DataFrame:
            folders = stored_batches("landed", {batch for run_id in run_ids for batch in batches[run_id]})
            return spark.read.schema(SEARCH_RESPONSES).parquet(*folders).where(F.col("run_id").isin(run_ids))

        store.merge(runs, pages_of)

    run_batches(arriving(spark, base_dir, "search_responses", max_files_per_trigger), f"{work_dir}/checkpoint", each_batch)
    return store.table()
