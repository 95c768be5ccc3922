"""Overviews and checks of the stored postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import quality as Q
from jobsift.sources.tables import read_jobs, read_runs


def postings_per_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored (search title, search location) pair: postings, finished and pending."""
    jobs = read_jobs(spark, base_dir).select("search_title", "search_location", "finished_processing")
    return Q.postings_per_pair(jobs)


def degree_mix_by_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree label counts per stored search title."""
    jobs = read_jobs(spark, base_dir).select("search_title", "finished_processing", "degree_classification")
    return Q.degree_mix(jobs)


def jobs_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (posting, rule) violation of the stored postings table."""
    return Q.rule_violations(read_jobs(spark, base_dir))


def title_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search titles typed in several spellings of one normalised form."""
    jobs = read_jobs(spark, base_dir).select("search_title")
    return Q.title_variants(jobs, read_runs(spark, base_dir).select("job_title"))
