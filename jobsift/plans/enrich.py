"""Enrichment jobs: page text, degree evidence and labels, and the labelled postings table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.degrees import labels_with_forms
from jobsift.functions.html import text_nodes
from jobsift.operators import enrich as E
from jobsift.session import new_work_dir
from jobsift.sources.tables import read_jobs, read_jobs_at, read_pages
from jobsift.sources.snapshots import write_table

log = logging.getLogger(__name__)


def html_text_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct crawled page's text nodes in document order."""
    return E.page_nodes(read_pages(spark, base_dir))


def degree_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct page, the nodes that mention an undergraduate degree, a master's or a doctorate."""
    return E.page_evidence(read_pages(spark, base_dir))


def degree_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct page, its degree label (the fetch status is not looked at)."""
    return E.label_pages(read_pages(spark, base_dir).select("url", "html")).select(
        "url", F.col("label").alias("degree_classification")
    )


def reclassify_finished(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished postings whose stored label is stale under today's rules."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "finished_processing", "html_posting", "degree_classification")
    return E.stale_labels(jobs)


def ignored_degree_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """How labels would change if common spellings that the rules overlook, such as "Master's", were evidence.

    Per spelling, today's label and the label with that spelling alone, the finished postings whose page has it.
    """
    jobs = read_jobs(spark, base_dir).where(F.col("finished_processing") & F.col("html_posting").isNotNull())
    found = jobs.select(text_nodes("html_posting").alias("nodes")).select(F.inline(labels_with_forms(F.col("nodes"))))
    return found.groupBy("form", "label", "new_label").agg(F.count("*").alias("postings"))


def pending_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: the number of stored postings not yet finished."""
    return E.pending(read_jobs(spark, base_dir).select("finished_processing")).agg(
        F.count(F.lit(1)).alias("pending")
    )


def attach_page_body(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pending posting with its crawled page body and status, null when never fetched."""
    todo = E.pending(read_jobs(spark, base_dir).select("jobkey", "url", "finished_processing"))
    return E.attach_pages(todo, read_pages(spark, base_dir)).select("jobkey", "url", "html", "http_status")


def unfetched_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending postings that no crawled page covers (null url included)."""
    todo = E.pending(read_jobs(spark, base_dir).select("jobkey", "url", "posted_at", "finished_processing"))
    urls = read_pages(spark, base_dir).select("url").distinct()
    return todo.join(urls, "url", "left_anti").select("jobkey", "url", "posted_at")


def backlog_by_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search title: pending postings, how many have a crawled page, how many do not."""
    todo = E.pending(read_jobs(spark, base_dir).select("jobkey", "url", "search_title", "finished_processing"))
    urls = read_pages(spark, base_dir).select("url").distinct().withColumn("_fetchable", F.lit(1))
    flagged = todo.join(urls, "url", "left").select(
        F.explode(F.array_distinct("search_title")).alias("search_title"),
        F.coalesce(F.col("_fetchable"), F.lit(0)).alias("_fetchable"),
    )
    return (
        flagged.where(F.col("search_title").isNotNull())
        .groupBy("search_title")
        .agg(F.count(F.lit(1)).alias("pending"), F.sum("_fetchable").cast("bigint").alias("fetchable"))
        .withColumn("unfetched", F.col("pending") - F.col("fetchable"))
    )


def error_pages_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending postings that enrichment would label from an error page or an empty body."""
    todo = E.pending(read_jobs(spark, base_dir).select("jobkey", "url", "finished_processing"))
    bad = read_pages(spark, base_dir).where((F.col("http_status") != 200) | (F.col("html") == ""))
    labelled = E.label_pages(E.pages_for(todo, bad))
    return todo.join(labelled, "url").select("jobkey", "url", "http_status", "label")


def enrich_table(spark: SparkSession, jobs: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Label every pending posting of ``jobs`` from ``pages`` and write the result to ``out_dir``.

    The backlog size is logged first. The input is never overwritten; the written table is
    read back and returned.
    """
    backlog = E.pending(jobs).count()
    log.info("enrichment backlog: %d pending posting(s)", backlog)
    write_table(E.apply_labels(jobs, pages), out_dir)
    return read_jobs_at(spark, out_dir)


def enrich_pending(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The postings table with every pending posting that has a crawled page labelled."""
    out_dir = out_dir or new_work_dir(spark, "enrich_pending")
    return enrich_table(spark, read_jobs(spark, base_dir), read_pages(spark, base_dir), out_dir)


def label_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The postings table with stale labels of finished postings re-derived from their stored page.

    A finished posting whose stored page gives another label under today's rules gets that
    label; postings without a stored page, pending postings and every other field are kept.
    The table is written to ``out_dir`` (never over the input) and read back.
    """
    out_dir = out_dir or new_work_dir(spark, "label_refresh")
    jobs = read_jobs(spark, base_dir)
    stale = E.stale_labels(
        jobs.where(F.col("html_posting").isNotNull()).select(
            "jobkey", "finished_processing", "html_posting", "degree_classification"
        )
    ).select("jobkey", F.col("new_label").alias("_new"))
    refreshed = jobs.join(stale, "jobkey", "left").select(
        *[
            F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == "degree_classification" else F.col(c)
            for c in jobs.columns
        ]
    )
    log.info("refreshing stale labels of finished postings into %s", out_dir)
    write_table(refreshed, out_dir)
    return read_jobs_at(spark, out_dir)
