"""Enrichment steps: attach crawled pages to pending postings and label them.

Pages are reduced to one row per url before anything else (rows sharing a url are copies), so a
page shared by many postings is parsed and classified once. The postings side is never
aggregated by url: the page join is an equi join on url, whose hot keys adaptive execution
splits on the postings side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.degrees import classify_nodes, evidence
from jobsift.functions.html import text_nodes
from jobsift.schemas import JOBS_COLUMNS


def pending(jobs: DataFrame) -> DataFrame:
    """Postings not yet finished, across all search titles."""
    return jobs.where(~F.col("finished_processing"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per url (rows sharing a url are identical copies)."""
    return pages.dropDuplicates(["url"])


def page_nodes(pages: DataFrame) -> DataFrame:
    """(url, pos, node): the decoded text nodes of each distinct page, 0-based position."""
    return (
        distinct_pages(pages.select("url", "html"))
        .select("url", F.posexplode(text_nodes("html")).alias("pos", "node"))
        .select("url", F.col("pos").cast("int").alias("pos"), "node")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """(url, undergrad, ms, phd): the nodes of each distinct page that are evidence per level."""
    return (
        distinct_pages(pages.select("url", "html"))
        .withColumn("nodes", text_nodes("html"))
        .select("url", evidence(F.col("nodes")).alias("_e"))
        .select("url", "_e.undergrad", "_e.ms", "_e.phd")
    )


def label_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with their degree label (http_status is not looked at)."""
    labelled = distinct_pages(pages).withColumn("_nodes", text_nodes("html"))
    return labelled.withColumn("label", classify_nodes(F.col("_nodes"))).drop("_nodes")


def attach_pages(postings: DataFrame, pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each posting with its page's columns (null when no page has its url). No row is added or lost."""
    page_cols = columns or ["html", "http_status"]
    return postings.join(
        distinct_pages(pages.select("url", *page_cols)).withColumn("_has_page", F.lit(True)),
        "url",
        "left",
    )


def pages_for(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages whose url some posting has (urls de-duplicated before the semi join)."""
    return pages.join(postings.select("url").distinct(), "url", "left_semi")


def apply_labels(jobs: DataFrame, pages: DataFrame) -> DataFrame:
    """The postings table after enrichment.

    A pending posting whose url has a page gets the page as html_posting, its label and
    finished_processing = true; other pending postings and all finished ones are unchanged.
    """
    todo = pending(jobs)
    labelled = label_pages(pages_for(todo, pages.select("url", "html"))).select(
        "url", F.col("html").alias("_html"), "label", F.lit(True).alias("_has_page")
    )
    matched = todo.join(labelled, "url", "left")
    has_page = F.coalesce(F.col("_has_page"), F.lit(False))
    updated = matched.select(
        *[
            F.when(has_page, F.col("_html")).otherwise(F.col(c)).alias(c)
            if c == "html_posting"
            else F.when(has_page, F.col("label")).otherwise(F.col(c)).alias(c)
            if c == "degree_classification"
            else (F.col(c) | has_page).alias(c)
            if c == "finished_processing"
            else F.col(c)
            for c in JOBS_COLUMNS
        ]
    )
    return jobs.where(F.col("finished_processing")).select(*JOBS_COLUMNS).unionByName(updated)


def stale_labels(jobs: DataFrame) -> DataFrame:
    """Finished postings whose stored label differs from today's rules (nulls compared as values)."""
    finished = jobs.where(F.col("finished_processing")).withColumn("_nodes", text_nodes("html_posting"))
    return (
        finished.select(
            "jobkey",
            F.col("degree_classification").alias("stored_label"),
            classify_nodes(F.col("_nodes")).alias("new_label"),
        )
        .where(~F.col("stored_label").eqNullSafe(F.col("new_label")))
    )
