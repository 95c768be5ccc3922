"""Ingest steps: landed search pages -> admitted hits -> one winner per posting -> table changes.

A search is (run_id, request_ord). Landed pages are reduced to one row per
(run_id, request_ord, result_start) by a shuffle on that page key, so even a search holding a
large share of all pages is spread over many tasks. The per-search steps then work on small
data only: problems per search are partial (map-side) aggregates, and admission prefixes are a
window over page metadata without the hit arrays. Hits are exploded from the pages without a
shuffle and shuffled once, on jobkey, where the winning hit and the provenance of each posting
are partial aggregates too (a hot posting key is combined before the shuffle).

Admission is decided per page by its first hit: a page passes when it has no error, the
search's total (from its page 0) is known, its offset is below that total, and either the
search has no mark or the first hit's date is later than the mark. A page is admitted when it
and every earlier page of its search pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.dates import parse_posted_at
from jobsift.schemas import HIT_PAYLOAD, JOBS_COLUMNS

SEARCH_KEY = ["run_id", "request_ord"]
PAGE_KEY = ["run_id", "request_ord", "result_start"]


def distinct_pages(responses: DataFrame) -> DataFrame:
    """One row per landed page; identical copies of a page count once (rows equal on the page key
    are copies, so any one of them stands for all)."""
    return responses.dropDuplicates(PAGE_KEY)


def hits(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per hit of every page, with its 0-based position and the page's request fields."""
    keep = keep or []
    return pages.select(
        *keep,
        "run_id",
        "request_ord",
        "search_title",
        "search_location",
        "result_start",
        F.col("totalResults").alias("total_results"),
        F.posexplode("results").alias("pos", "_h"),
    ).select(
        *keep,
        "run_id",
        "request_ord",
        "search_title",
        "search_location",
        "result_start",
        F.col("pos").cast("int").alias("pos"),
        "total_results",
        *[F.col(f"_h.{f}").alias(f) for f in ["jobkey", "jobtitle", "company", "formatted_location", "url", "date",
                                               "latitude", "longitude", "snippet", "sponsored", "expired"]],
    )


def with_posted_at(hit_rows: DataFrame) -> DataFrame:
    return hit_rows.withColumn("posted_at", parse_posted_at(F.col("date")))


def bad_dates(dates):
    """Number of unreadable ones among the ``dates`` of a page's hits."""
    # A page without results has the size -1 or null, depending on the session.
    return F.greatest(F.size(F.filter(dates, lambda date: parse_posted_at(date).isNull())), F.lit(0))


def page_facts(pages: DataFrame) -> DataFrame:
    """What admission asks of each page: its request, total and error, its first hit's date, its unreadable dates.

    Of the hits only the dates are read. Taken before copies of a page are removed, it keeps the
    scan and the shuffle narrow.
    """
    dates = F.col("results.date")
    return pages.select(
        *PAGE_KEY,
        "search_title",
        "search_location",
        "totalResults",
        "error",
        parse_posted_at(F.get(dates, 0)).alias("first_posted_at"),
        bad_dates(dates).alias("bad_hits"),
    )


def search_problems(facts: DataFrame) -> DataFrame:
    """Searches an ingest must skip: a page with an error, or a hit whose date is unreadable.

    reason is 'error' when any page has an error, else 'bad_date'; error is the text of the
    error page with the smallest offset; bad_hits counts the hits with unreadable dates.
    """
    per_search = facts.groupBy(*SEARCH_KEY).agg(
        F.min("search_title").alias("search_title"),
        F.min("search_location").alias("search_location"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("result_start", "error"))).alias("_first_error"),
        F.sum("bad_hits").cast("bigint").alias("bad_hits"),
    )
    return per_search.where(F.col("_first_error").isNotNull() | (F.col("bad_hits") > 0)).select(
        *SEARCH_KEY,
        "search_title",
        "search_location",
        F.when(F.col("_first_error").isNotNull(), F.lit("error")).otherwise(F.lit("bad_date")).alias("reason"),
        F.col("_first_error.error").alias("error"),
        "bad_hits",
    )


def provenance_pairs(jobs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(search_title, search_location, posted_at) for every title x location pair of each posting.

    The two arrays are matched independently, so a pair never searched together counts too.
    Null elements and repeats within an array are ignored.
    """
    keep = keep or []
    titled = jobs.select(
        *keep,
        "posted_at",
        "search_location",
        F.explode(F.array_distinct(F.filter("search_title", lambda t: t.isNotNull()))).alias("search_title"),
    )
    return titled.select(
        *keep,
        "search_title",
        F.explode(F.array_distinct(F.filter("search_location", lambda t: t.isNotNull()))).alias("search_location"),
        "posted_at",
    )


def marks(jobs: DataFrame, searches: DataFrame | None = None) -> DataFrame:
    """Newest posted_at per stored (search_title, search_location) pair.

    ``searches`` (columns search_title, search_location) restricts the pairs to those a batch
    searches, so the title x location expansion is cut down before the aggregation.
    """
    pairs = provenance_pairs(jobs)
    if searches is not None:
        wanted = searches.select("search_title", "search_location").distinct()
        pairs = pairs.join(wanted, ["search_title", "search_location"], "left_semi")
    return pairs.groupBy("search_title", "search_location").agg(F.max("posted_at").alias("mark"))


def admission_prefixes(facts: DataFrame) -> DataFrame:
    """Per distinct page, what its admission depends on apart from the mark.

    A page is admitted under mark m when every page of its search up to it passes the checks
    that need no mark (no error, page 0's total known, offset below it) and, if m is not null,
    every first-hit date up to it is readable and later than m. So per page it suffices to
    keep: ``prefix_ok`` (all earlier-or-equal pages pass the mark-free checks),
    ``prefix_min_first`` (the earliest first-hit date among them) and ``prefix_null_first``
    (whether one of them has no readable first date). ``skipped`` tells whether any page of the
    search has a problem, which keeps all its hits out under every mark.
    """
    search = Window.partitionBy(*SEARCH_KEY)
    upto = search.orderBy("result_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meta = facts.withColumn("_total", F.max(F.when(F.col("result_start") == 0, F.col("totalResults"))).over(search))
    mark_free = F.coalesce(
        F.col("error").isNull() & F.col("_total").isNotNull() & (F.col("result_start") < F.col("_total")),
        F.lit(False),
    )
    return meta.select(
        *PAGE_KEY,
        "search_title",
        "search_location",
        "first_posted_at",
        F.min(mark_free).over(upto).alias("prefix_ok"),
        F.min("first_posted_at").over(upto).alias("prefix_min_first"),
        F.max(F.col("first_posted_at").isNull()).over(upto).alias("prefix_null_first"),
        F.max(F.col("error").isNotNull() | (F.col("bad_hits") > 0)).over(search).alias("skipped"),
    )


def admitted_under(mark: str = "mark"):
    """Whether a page with admission prefixes is admitted under the mark in column ``mark``."""
    m = F.col(mark)
    return F.col("prefix_ok") & (
        m.isNull() | (~F.col("prefix_null_first") & F.coalesce(F.col("prefix_min_first") > m, F.lit(False)))
    )


def page_admission(facts: DataFrame, search_marks: DataFrame) -> DataFrame:
    """Per distinct page: its search's mark, its first hit's parsed date and whether it is admitted.

    ``search_marks`` has one mark per (search_title, search_location).
    """
    return (
        admission_prefixes(facts)
        .join(search_marks, ["search_title", "search_location"], "left")
        .select(*PAGE_KEY, "skipped", "mark", "first_posted_at", admitted_under().alias("admitted"))
    )


def admitted_hits(pages: DataFrame, admission: DataFrame) -> DataFrame:
    """Hits on admitted pages of searches without problems, with their parsed dates."""
    admitted = admission.where("admitted and not skipped").select(*PAGE_KEY, "mark")
    return with_posted_at(hits(pages.join(admitted, PAGE_KEY), keep=["mark"]))


def winners(admitted: DataFrame) -> DataFrame:
    """One hit per (run_id, jobkey): smallest request_ord, then largest result_start, then largest pos."""
    order = F.struct(-F.col("request_ord"), F.col("result_start"), F.col("pos"))
    payload = F.struct(
        "request_ord", "result_start", "pos", "search_title", "search_location", "posted_at", *HIT_PAYLOAD
    )
    return (
        admitted.where(F.col("jobkey").isNotNull())
        .groupBy("run_id", "jobkey")
        .agg(F.max_by(payload, order).alias("_w"))
        .select("run_id", "jobkey", "_w.*")
    )


def first_seen(admitted: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Per ``key``: ``new_titles`` and ``new_locations`` of the searches that admitted it, by first search in ``order``.

    Every title and location is reduced to its first search before anything is collected, so a
    posting that very many searches found takes no more room than its provenance does.
    """
    title = F.struct(F.lit(True).alias("is_title"), F.col("search_title").alias("value"))
    location = F.struct(F.lit(False).alias("is_title"), F.col("search_location").alias("value"))
    values = admitted.select(*key, F.struct(*order).alias("first"), F.inline(F.array(title, location)))
    firsts = values.groupBy(*key, "is_title", "value").agg(F.min("first").alias("first"))

    def in_order(wanted):
        found = F.array_sort(F.collect_list(F.when(wanted, F.struct("first", "value"))))
        return F.transform(found, lambda x: x["value"])

    return firsts.groupBy(*key).agg(
        in_order(F.col("is_title")).alias("new_titles"), in_order(~F.col("is_title")).alias("new_locations")
    )


def run_provenance(admitted: DataFrame) -> DataFrame:
    """Per (run_id, jobkey): the titles and locations of the searches that admitted it, in request order."""
    return first_seen(admitted.where(F.col("jobkey").isNotNull()), ["run_id", "jobkey"], ["request_ord"])


def extend(stored: str, new: str):
    """``stored`` followed by the values of ``new`` it lacks, in their order (exact comparison)."""
    old = F.coalesce(F.col(stored), F.array().cast("array<string>"))
    added = F.concat(old, F.filter(F.col(new), lambda x: F.array_position(old, x) == 0))
    return F.when(F.col(new).isNull(), F.col(stored)).otherwise(added)


def new_posting_rows(win: DataFrame, prov: DataFrame) -> DataFrame:
    """Full postings rows for winners whose key is not stored (caller filters), from the winning hit."""
    return win.join(prov, ["run_id", "jobkey"]).select(
        "jobkey",
        "jobtitle",
        "company",
        "formatted_location",
        "url",
        "posted_at",
        "latitude",
        "longitude",
        "snippet",
        "sponsored",
        "expired",
        F.col("new_titles").alias("search_title"),
        F.col("new_locations").alias("search_location"),
        F.lit(False).alias("finished_processing"),
        F.lit(None).cast("string").alias("html_posting"),
        F.lit(None).cast("string").alias("degree_classification"),
    )


def merge_run(jobs: DataFrame, win: DataFrame, prov: DataFrame) -> DataFrame:
    """The postings table after one run: stored rows gain provenance, new keys become rows.

    Stored rows change only in their two arrays. The run's changes are small next to the
    stored table, so the stored side is joined without being aggregated.
    """
    updates = prov.select("jobkey", "new_titles", "new_locations")
    stored = jobs.join(updates, "jobkey", "left").select(
        *[
            extend("search_title", "new_titles").alias(c)
            if c == "search_title"
            else extend("search_location", "new_locations").alias(c)
            if c == "search_location"
            else F.col(c)
            for c in JOBS_COLUMNS
        ]
    )
    fresh = new_posting_rows(win.join(jobs.select("jobkey"), "jobkey", "left_anti"), prov)
    return stored.unionByName(fresh)
