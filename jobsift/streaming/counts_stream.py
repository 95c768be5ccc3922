"""Degree-by-metro counts kept current while postings arrive as a stream.

The metro table is static and folded into one broadcast row, so arriving postings are assigned
without a shuffle; the counts are streaming state, and each micro-batch writes the complete
counts under its batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS
from jobsift.operators import analysis as A
from jobsift.operators import metros as M
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import attempt_path, committed_versions, write_table
from jobsift.sources.tables import read_metros
from jobsift.streaming.common import arriving, run_batches


def degree_counts_stream(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    radius: float = DEFAULT_RADIUS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Counts of finished, labelled postings per (label, metro or 'others') over arriving postings."""
    work_dir = work_dir or new_work_dir(spark, "degree_counts_stream")
    root = f"{work_dir}/counts"
    metros = read_metros(spark, base_dir)
    jobs = (
        arriving(spark, base_dir, "jobs", max_files_per_trigger)
        .select("jobkey", "latitude", "longitude", "degree_classification", "finished_processing")
        .where(F.col("finished_processing") & F.col("degree_classification").isNotNull())
    )
    counts = A.degree_metro_counts(A.metro_or_others(M.assign_nearest_metro(jobs, metros, radius)))

    def each_batch(full: DataFrame, batch_id: int) -> None:
        if batch_id not in committed_versions(spark, root):
            write_table(full, attempt_path(root, batch_id))

    run_batches(counts, f"{work_dir}/checkpoint", each_batch, output_mode="complete")
    versions = committed_versions(spark, root)
    return spark.read.parquet(versions[max(versions)])
