"""The scrape command: merge every landed run, in request order, then label pending postings.

The ordered merge itself lives in ``jobsift.plans.ordered_merge``: it stages the landed pages
once and reaches the result of applying the runs one after another by a few whole-table passes.
This module orders the runs, writes the merged table and derives the audits of a merge: the
per-run counts, the changed postings and the new postings per search.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.geo import DEFAULT_RADIUS
from jobsift.functions.titles import ML_SEARCH_TITLE
from jobsift.operators import ingest as I
from jobsift.operators.analysis import analysis_input, degree_metro_counts, metro_or_others
from jobsift.operators.locations import DEFAULT_COUNTRY, country_locations
from jobsift.operators.metros import assign_nearest_metro
from jobsift.plans.enrich import enrich_table
from jobsift.plans.ordered_merge import STATE_COLUMNS, OrderedMerge, with_changes
from jobsift.plans.posting_store import LandedRun, PostingStore
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import attempt_path, committed_versions, write_once
from jobsift.sources.tables import (
    read_gazetteer,
    read_jobs,
    read_jobs_at,
    read_metros,
    read_pages,
    read_responses,
    read_runs,
)

log = logging.getLogger(__name__)


def landed_runs(responses: DataFrame, runs: DataFrame, order_by: str = "requested_at") -> list[LandedRun]:
    """The runs present in ``responses``, by ``runs.<order_by>`` then run_id (unknown runs last).

    One small row per run: the order of the merge, never data rows.
    """
    landed = responses.groupBy("run_id").agg(F.countDistinct("request_ord", "result_start").alias("pages"))
    at = F.unix_micros(order_by).alias("ordered_at")
    ordered = landed.join(runs.select("run_id", at), "run_id", "left").orderBy(F.col("ordered_at").asc_nulls_last(), "run_id")
    return [LandedRun(*row) for row in ordered.select(*LandedRun._fields).collect()]


def run_order(responses: DataFrame, runs: DataFrame) -> list[int]:
    """The run_ids present in ``responses``, in the order of their requests."""
    return [run.run_id for run in landed_runs(responses, runs)]


def landed_searches(
    spark: SparkSession, base_dir: str, title: str | None = None, locations: list[str] | None = None
) -> DataFrame:
    """Landed search pages: all, or those of one search title, of some searched locations, or both (compared exactly)."""
    responses = read_responses(spark, base_dir)
    if title is not None:
        responses = responses.where(F.col("search_title") == F.lit(title))
    return responses if locations is None else responses.where(F.col("search_location").isin(locations))


def ingest_in_order(
    spark: SparkSession, jobs: DataFrame, responses: DataFrame, order: list[int], work_dir: str
) -> tuple[DataFrame, OrderedMerge, DataFrame]:
    """Merge the runs of ``order`` as if applied one after another.

    Returns the next postings table (written to ``work_dir/jobs``), the merge and its admitted
    page keys. Running again with the same ``work_dir`` resumes where it stopped.
    """
    state = jobs.select(*STATE_COLUMNS)
    known = lambda keys: state.join(keys, "jobkey", "left_semi")
    merge = OrderedMerge(spark, work_dir, order, known, lambda searches: I.marks(state, searches))
    merge.stage(responses)
    admitted = merge.passes()
    changes = write_once(spark, f"{work_dir}/changes", lambda: merge.changes(admitted))
    out = write_once(spark, f"{work_dir}/jobs", lambda: with_changes(jobs, spark.read.parquet(changes)))
    return read_jobs_at(spark, out), merge, admitted


def merged_store(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    title: str | None = None,
    locations: list[str] | None = None,
) -> PostingStore:
    """The stored postings with every landed scrape run merged, in request order (see ``incremental_ingest``)."""
    store = PostingStore(spark, read_jobs(spark, base_dir), work_dir or new_work_dir(spark, "postings"))
    responses = landed_searches(spark, base_dir, title, locations)
    store.merge(landed_runs(responses, read_runs(spark, base_dir)), lambda ids: responses.where(F.col("run_id").isin(ids)))
    return store


def incremental_ingest(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    title: str | None = None,
    locations: list[str] | None = None,
) -> DataFrame:
    """Merge every landed scrape run, in request order, into the stored postings table.

    ``title`` and ``locations`` restrict the merge to their searches. ``work_dir`` keeps what was merged, the
    skipped searches and every version of the table. A later call with the same ``work_dir`` reads and merges
    only runs that landed since, and those that come after them in the order.
    """
    return merged_store(spark, base_dir, work_dir, title, locations).table()


def run_summary(merge: OrderedMerge, admitted_pages: DataFrame) -> DataFrame:
    """Per run: searches, skipped, pages landed and admitted, hits admitted, new and known postings."""
    pages = merge._read("pages")
    problems = merge._read("quarantine")
    landed = pages.groupBy("run_id").agg(
        F.countDistinct("request_ord").alias("searches"), F.count(F.lit(1)).alias("pages_landed")
    )
    skipped = problems.groupBy("run_id").agg(F.count(F.lit(1)).alias("skipped"))
    skipped_searches = problems.select(*I.SEARCH_KEY, F.lit(True).alias("left_out"))
    admitted = pages.join(admitted_pages, I.PAGE_KEY).join(skipped_searches, I.SEARCH_KEY, "left")
    # A page without results has the size -1 or null, depending on the session.
    hits = F.when(F.col("left_out") | (F.size("results") < 0), 0).otherwise(F.coalesce(F.size("results"), F.lit(0)))
    n_admitted = admitted.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_admitted"), F.sum(hits).cast("bigint").alias("hits_admitted")
    )
    zero = F.lit(0).cast("bigint")
    return (
        landed.join(skipped, "run_id", "left")
        .join(n_admitted, "run_id", "left")
        .join(merge.run_counts(admitted_pages), "run_id", "left")
        .select(
            "run_id",
            "searches",
            F.coalesce("skipped", zero).alias("skipped"),
            "pages_landed",
            F.coalesce("pages_admitted", zero).alias("pages_admitted"),
            F.coalesce("hits_admitted", zero).alias("hits_admitted"),
            F.coalesce("new_postings", zero).alias("new_postings"),
            F.coalesce("known_postings", zero).alias("known_postings"),
        )
    )


def new_per_search(merge: OrderedMerge, admitted_pages: DataFrame) -> DataFrame:
    """Per run and search: the postings that search inserted first (the progress report)."""
    searches = merge._read("pages").groupBy(*I.SEARCH_KEY).agg(
        F.min("search_title").alias("search_title"), F.min("search_location").alias("search_location")
    )
    t = merge.touched(merge.admitted_hits(admitted_pages)).where(~F.col("stored"))
    inserted = t.groupBy(F.col("_w.run_id").alias("run_id"), F.col("_w.request_ord").alias("request_ord")).agg(
        F.count(F.lit(1)).alias("new_postings")
    )
    return inserted.join(searches, I.SEARCH_KEY).select(*I.SEARCH_KEY, "search_title", "search_location", "new_postings")


def ingest_run_summary(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The counts behind an incremental ingest, per applied run."""
    work_dir = work_dir or new_work_dir(spark, "incremental_ingest")
    responses = read_responses(spark, base_dir)
    order = run_order(responses, read_runs(spark, base_dir))
    _, merge, admitted = ingest_in_order(spark, read_jobs(spark, base_dir), responses, order, work_dir)
    return run_summary(merge, admitted)


def _appended(new: str, old: str):
    """Elements of array ``new`` after its first size(old) elements (provenance only appends)."""
    n_old = F.coalesce(F.size(F.col(old)), F.lit(0))
    n_new = F.coalesce(F.size(F.col(new)), F.lit(0))
    return F.when(n_new > n_old, F.slice(F.col(new), n_old + 1, n_new - n_old)).otherwise(
        F.array().cast("array<string>")
    )


def changes(jobs: DataFrame, merged: DataFrame, touched: DataFrame) -> DataFrame:
    """(jobkey, change, added_titles, added_locations) for postings the merge created or extended.

    Only the ``touched`` keys (those with admitted hits) are compared, so untouched stored rows
    are never joined.
    """
    after = merged.select("jobkey", "search_title", "search_location").join(touched, "jobkey", "left_semi")
    before = jobs.select(
        "jobkey", F.col("search_title").alias("_old_t"), F.col("search_location").alias("_old_l"), F.lit(True).alias("_stored")
    ).join(touched, "jobkey", "left_semi")
    both = after.join(before, "jobkey", "left")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    added_t = F.when(stored, _appended("search_title", "_old_t")).otherwise(F.col("search_title"))
    added_l = F.when(stored, _appended("search_location", "_old_l")).otherwise(F.col("search_location"))
    return (
        both.select(
            "jobkey",
            F.when(stored, F.lit("provenance")).otherwise(F.lit("new")).alias("change"),
            added_t.alias("added_titles"),
            added_l.alias("added_locations"),
        )
        .where((F.col("change") == "new") | (F.size("added_titles") > 0) | (F.size("added_locations") > 0))
    )


def ingest_changes(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Audit of an incremental ingest: the postings it created and those whose provenance grew."""
    work_dir = work_dir or new_work_dir(spark, "incremental_ingest")
    jobs = read_jobs(spark, base_dir)
    responses = read_responses(spark, base_dir)
    order = run_order(responses, read_runs(spark, base_dir))
    merged, merge, admitted = ingest_in_order(spark, jobs, responses, order, work_dir)
    touched = merge.admitted_hits(admitted).select("jobkey").distinct()
    return changes(jobs, merged, touched)


def scrape_task(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    title: str | None = None,
    locations: list[str] | None = None,
) -> DataFrame:
    """The scrape command end to end: ordered merge of all landed runs, then enrichment.

    ``title`` and ``locations`` restrict the merge to their searches; all pending postings are labelled.
    Writes the quarantine, the new postings per search, the merged table and the final table
    under ``work_dir``; the backlog size is logged before labelling. A restart with the same
    ``work_dir`` resumes, and finishes only what is still pending.
    """
    work_dir = work_dir or new_work_dir(spark, "scrape_task")
    return _merge_and_label(spark, base_dir, work_dir, landed_searches(spark, base_dir, title, locations))


def _merge_and_label(spark: SparkSession, base_dir: str, work_dir: str, responses: DataFrame) -> DataFrame:
    order = run_order(responses, read_runs(spark, base_dir))
    merged, merge, admitted = ingest_in_order(spark, read_jobs(spark, base_dir), responses, order, f"{work_dir}/ingest")
    log.info("quarantined searches are under %s/ingest/quarantine", work_dir)
    new_postings = write_once(spark, f"{work_dir}/new_per_search", lambda: new_per_search(merge, admitted))
    log.info("new postings per search are under %s", new_postings)
    done = committed_versions(spark, f"{work_dir}/jobs")
    if done:
        return read_jobs_at(spark, done[0])
    return enrich_table(spark, merged, read_pages(spark, base_dir), attempt_path(f"{work_dir}/jobs", 0))


def scrape_command(
    spark: SparkSession,
    base_dir: str,
    work_dir: str | None = None,
    title: str = ML_SEARCH_TITLE,
    locations: list[str] | None = None,
) -> DataFrame:
    """The scrape command for one title: merge what its searches found, then label all pending postings.

    Without ``locations``, the searches of every United States location count. Works like ``scrape_task``.
    """
    responses = landed_searches(spark, base_dir, title, locations or None)
    if not locations:
        country = country_locations(read_gazetteer(spark, base_dir), DEFAULT_COUNTRY)
        responses = responses.join(country.select(F.col("location").alias("search_location")), "search_location", "left_semi")
    return _merge_and_label(spark, base_dir, work_dir or new_work_dir(spark, "scrape_command"), responses)


def missed_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings that searches returned but no merge took in, and whether a skipped search or the paging rule lost them."""
    pages = I.distinct_pages(read_responses(spark, base_dir))
    hits = I.with_posted_at(I.hits(pages)).where(F.col("jobkey").isNotNull())
    skipped = I.search_problems(I.page_facts(pages)).select(*I.SEARCH_KEY, F.lit(True).alias("skipped"))
    lost = hits.select(*I.SEARCH_KEY, "jobkey", "posted_at").join(skipped, I.SEARCH_KEY, "left").groupBy("jobkey").agg(
        F.count("*").alias("hits"),
        F.max("posted_at").alias("newest_posted_at"),
        F.when(F.count("skipped") == F.count("*"), "skipped").otherwise("not_admitted").alias("reason"),
    )
    kept = read_jobs(spark, base_dir).select("jobkey").unionByName(merged_store(spark, base_dir).changes().select("jobkey"))
    return lost.join(kept, "jobkey", "left_anti")


def report_changes(
    spark: SparkSession, base_dir: str, title: str = ML_SEARCH_TITLE, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """The analyse report of one title before and after a scrape: postings per label and metro, 0 where there are none."""
    columns = ["jobkey", "jobtitle", "latitude", "longitude", "degree_classification", "search_title", "finished_processing"]
    tables = {"n_before": read_jobs(spark, base_dir), "n_after": scrape_task(spark, base_dir)}
    tables = {name: jobs.select(*columns) for name, jobs in tables.items()}
    # Finished postings stay finished, so the later table lacks the title only if both do.
    analysis_input(tables["n_after"], title)
    reports = []
    for name, jobs in tables.items():
        postings = assign_nearest_metro(analysis_input(jobs, title, check=False), read_metros(spark, base_dir), radius)
        reports.append(degree_metro_counts(metro_or_others(postings)).withColumnRenamed("n", name))
    both = reports[0].join(reports[1], ["degree_classification", "metro"], "full")
    return both.select("degree_classification", "metro", *[F.coalesce(name, F.lit(0)).alias(name) for name in tables])
