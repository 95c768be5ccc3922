"""Readers for the stored tables, always with a declared schema.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder. Columns are
selected right after the scan by the callers, so Parquet only returns what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "jobs")


def read_jobs_at(spark: SparkSession, path: str) -> DataFrame:
    """Read a postings table written by one of the jobs (any folder, not only ``jobs.parquet``)."""
    return spark.read.schema(schemas.JOBS).parquet(path)


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_responses")


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posting_pages")


def read_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_runs")


def read_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gazetteer")


def read_metros(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metros")
