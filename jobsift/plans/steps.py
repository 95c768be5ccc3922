"""The building blocks of the larger jobs, each runnable on its own over a folder of tables.

They are the same functions the reports, the merge and the enrichment compose; exposing them
lets a user inspect one step's output, or reuse it, on the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS
from jobsift.functions.styles import degree_color, degree_rank
from jobsift.functions.titles import ML_SEARCH_TITLE
from jobsift.operators import analysis as A
from jobsift.operators import enrich as E
from jobsift.operators import locations as L
from jobsift.operators import metros as M
from jobsift.plans.ordered_merge import new_rows
from jobsift.plans.scrape import merged_store
from jobsift.schemas import JOBS_COLUMNS
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import write_table
from jobsift.sources.tables import read_gazetteer, read_jobs, read_jobs_at, read_metros, read_pages


def jobs_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored postings table, read with its declared schema."""
    return read_jobs(spark, base_dir)


def gazetteer_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gazetteer's name, country and subdivision, read with a declared schema."""
    return read_gazetteer(spark, base_dir).select("name", "country", "subcountry")


def metro_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metro areas with their list order (which breaks distance ties) and centres."""
    return read_metros(spark, base_dir)


def location_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gazetteer row's search label 'name, subdivision' (empty text for a missing one)."""
    g = read_gazetteer(spark, base_dir)
    return g.select("geonameid", L.location_label(F.col("name"), F.col("subcountry")).alias("location"))


def country_filter(spark: SparkSession, base_dir: str, country: str = L.DEFAULT_COUNTRY) -> DataFrame:
    """Gazetteer rows of one country, compared exactly."""
    return read_gazetteer(spark, base_dir).where(F.col("country") == F.lit(country))


def search_scope_filter(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE) -> DataFrame:
    """Finished postings whose search_title array holds the title exactly."""
    jobs = read_jobs(spark, base_dir).select(
        "jobkey", "jobtitle", "latitude", "longitude", "degree_classification", "search_title", "finished_processing"
    )
    return A.finished_with_title(jobs, title).drop("finished_processing")


def analysis_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four fields the analysis reads, per posting (the page HTML is never read)."""
    return read_jobs(spark, base_dir).select("jobkey", "jobtitle", "latitude", "longitude", "degree_classification")


def pending_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings not yet finished, across all search titles."""
    return E.pending(read_jobs(spark, base_dir).select("jobkey", "url", "search_title", "finished_processing")).drop(
        "finished_processing"
    )


def non_empty_guard(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE) -> DataFrame:
    """One row: whether any finished posting has the title (the analyse command fails without one)."""
    jobs = read_jobs(spark, base_dir).select("search_title", "finished_processing")
    found = A.finished_with_title(jobs, title).limit(1).count() > 0
    return spark.createDataFrame([(title, found)], "search_title string, has_finished_postings boolean")


def others_bucket(spark: SparkSession, base_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Each posting's metro, or 'others' when no metro is in range or it has no usable coordinates."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "latitude", "longitude")
    return A.metro_or_others(M.assign_nearest_metro(jobs, read_metros(spark, base_dir), radius)).select("jobkey", "metro")


def _report_counts(spark: SparkSession, base_dir: str, title: str, radius: float) -> DataFrame:
    jobs = read_jobs(spark, base_dir).select(
        "jobkey", "jobtitle", "latitude", "longitude", "degree_classification", "search_title", "finished_processing"
    )
    assigned = M.assign_nearest_metro(A.analysis_input(jobs, title), read_metros(spark, base_dir), radius)
    return A.with_metro_totals(A.degree_metro_counts(A.metro_or_others(assigned)))


def metro_total(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per metro of the analyse report ('others' included): its count of labelled postings."""
    return _report_counts(spark, base_dir, title, radius).select("metro", "total").distinct()


def distinct_degree_metro(
    spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """The distinct (label, metro, metro total) rows of the analyse report."""
    return _report_counts(spark, base_dir, title, radius).select("degree_classification", "metro", "total").distinct()


def sort_by_total(spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Metros of the analyse report with their rank by total ascending, then name."""
    bars = A.bar_dataset(_report_counts(spark, base_dir, title, radius).select("degree_classification", "metro", "n"))
    return bars.select("metro", "total", "metro_rank").distinct()


def degree_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels present on stored postings with their display rank (null for unknown labels)."""
    labels = read_jobs(spark, base_dir).select("degree_classification").where(F.col("degree_classification").isNotNull()).distinct()
    return labels.select("degree_classification", degree_rank(F.col("degree_classification")).alias("degree_rank"))


def degree_style(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels present on stored postings with their chart colour (null for unknown labels)."""
    labels = read_jobs(spark, base_dir).select("degree_classification").where(F.col("degree_classification").isNotNull()).distinct()
    return labels.select("degree_classification", degree_color(F.col("degree_classification")).alias("color"))


def posting_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """New postings of all landed runs as they enter the table: provenance, not finished."""
    return new_rows(merged_store(spark, base_dir).changes())


def jobs_append(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored postings with the new postings of all landed runs appended, written to a new folder."""
    out_dir = out_dir or new_work_dir(spark, "jobs_append")
    write_table(read_jobs(spark, base_dir).unionByName(posting_init(spark, base_dir)), out_dir)
    return read_jobs_at(spark, out_dir)


def jobs_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed updates enrichment makes: body, label and finished flag of each labelled posting."""
    jobs = read_jobs(spark, base_dir).select(*JOBS_COLUMNS)
    todo = E.pending(jobs.select("jobkey", "url", "finished_processing"))
    labelled = E.label_pages(E.pages_for(todo, read_pages(spark, base_dir).select("url", "html")))
    return todo.join(labelled, "url").select(
        "jobkey",
        F.col("html").alias("html_posting"),
        F.col("label").alias("degree_classification"),
        F.lit(True).alias("finished_processing"),
    )
