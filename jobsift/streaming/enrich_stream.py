"""Enrichment as crawled pages arrive: pending postings are labelled from the first page for their url.

Each micro-batch labels its distinct pages once and writes, under its batch id, the postings
it finishes: pending postings of the stored table whose url matches and that no earlier batch
labelled. Postings already finished and pages for unknown urls change nothing. The current
table is the stored table with every committed batch applied; it is assembled at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import enrich as E
from jobsift.schemas import JOBS_COLUMNS
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import attempt_path, committed_versions, write_once, write_table
from jobsift.sources.tables import read_jobs, read_jobs_at
from jobsift.streaming.common import arriving, run_batches

LABEL_COLUMNS = ["jobkey", "html_posting", "degree_classification", "batch_id"]


def apply_batch_labels(jobs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """The postings table with the labelled postings of ``labels`` finished."""
    if labels is None:
        return jobs.select(*JOBS_COLUMNS)
    done = labels.select(
        "jobkey", F.col("html_posting").alias("_html"), F.col("degree_classification").alias("_label"),
        F.lit(True).alias("_done"),
    )
    merged = jobs.join(done, "jobkey", "left")
    hit = F.coalesce(F.col("_done"), F.lit(False))
    return merged.select(
        *[
            F.when(hit, F.col("_html")).otherwise(F.col(c)).alias(c)
            if c == "html_posting"
            else F.when(hit, F.col("_label")).otherwise(F.col(c)).alias(c)
            if c == "degree_classification"
            else (F.col(c) | hit).alias(c)
            if c == "finished_processing"
            else F.col(c)
            for c in JOBS_COLUMNS
        ]
    )


def enrich_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Label the stored postings from crawled pages arriving in ``base_dir``; returns the current table."""
    work_dir = work_dir or new_work_dir(spark, "enrich_stream")
    root = f"{work_dir}/labels"
    jobs = read_jobs(spark, base_dir)
    todo = E.pending(jobs.select("jobkey", "url", "finished_processing")).select("jobkey", "url")

    def each_batch(pages: DataFrame, batch_id: int) -> None:
        earlier = {k: v for k, v in committed_versions(spark, root).items() if k < batch_id}
        if batch_id in committed_versions(spark, root):
            return
        still = todo
        if earlier:
            still = still.join(spark.read.parquet(*earlier.values()).select("jobkey"), "jobkey", "left_anti")
        labelled = E.label_pages(E.pages_for(still, pages.select("url", "html")))
        rows = still.join(labelled, "url").select(
            "jobkey",
            F.col("html").alias("html_posting"),
            F.col("label").alias("degree_classification"),
            F.lit(batch_id).alias("batch_id"),
        )
        write_table(rows, attempt_path(root, batch_id))

    run_batches(arriving(spark, base_dir, "posting_pages", max_files_per_trigger), f"{work_dir}/checkpoint", each_batch)
    versions = committed_versions(spark, root)
    labels = spark.read.parquet(*versions.values()) if versions else None
    out = f"{work_dir}/jobs-{max(versions) if versions else 0:06d}"
    return read_jobs_at(spark, write_once(spark, out, lambda: apply_batch_labels(jobs, labels)))
