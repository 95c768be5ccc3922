"""Analysis steps: which postings a report counts, and the degree-by-metro datasets.

Counting always happens before any window: the windows for metro totals and ranks run over the
aggregated (label, metro) rows, whose number is bounded by labels x metros, never over postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.styles import degree_color, degree_rank
from jobsift.functions.titles import ML_TITLE_PATTERN, TITLE_PATTERNS, relevance_for_search, title_matches

OTHERS = "others"


class NoFinishedPostings(ValueError):
    """Raised when a report's search title matches no finished posting."""


def title_relevance(jobs: DataFrame, pattern: str = ML_TITLE_PATTERN) -> DataFrame:
    """(jobkey, jobtitle, relevant): whether each posting's title passes the relevance rule."""
    return jobs.select("jobkey", "jobtitle", title_matches(F.col("jobtitle"), pattern).alias("relevant"))


def finished_with_title(jobs: DataFrame, title: str) -> DataFrame:
    """Finished postings whose search_title array holds ``title`` exactly."""
    return jobs.where(F.col("finished_processing") & F.array_contains("search_title", F.lit(title)))


def analysis_input(jobs: DataFrame, title: str, patterns: dict[str, str] | None = None, check: bool = True) -> DataFrame:
    """The postings a report for ``title`` counts: finished, found by the title, relevant.

    Fails with NoFinishedPostings when no finished posting has the title, before the title
    relevance filter is applied (that filter only exists for some search titles).
    """
    patterns = TITLE_PATTERNS if patterns is None else patterns
    found = finished_with_title(jobs, title).select(
        "jobkey", "jobtitle", "latitude", "longitude", "degree_classification"
    )
    if check and found.isEmpty():
        raise NoFinishedPostings(
            f"no finished posting was found by the search title {title!r}; run the scrape and enrichment first"
        )
    pattern = patterns.get(title)
    if pattern is not None:
        found = found.where(F.coalesce(F.col("jobtitle").rlike(pattern), F.lit(False)))
    return found


def postings_by_title(jobs: DataFrame, titles: DataFrame | None = None, patterns: dict[str, str] | None = None) -> DataFrame:
    """Finished postings, once under each distinct title of their search_title, after the title filter.

    ``titles`` (column search_title) limits the titles to report on; by default every title.
    """
    keep = [c for c in jobs.columns if c not in ("search_title", "finished_processing")]
    exploded = jobs.where(F.col("finished_processing")).select(
        *keep,
        F.explode(F.array_distinct("search_title")).alias("search_title"),
    ).where(F.col("search_title").isNotNull())
    if titles is not None:
        exploded = exploded.join(titles.select("search_title").distinct(), "search_title", "left_semi")
    return exploded.where(relevance_for_search(F.col("search_title"), F.col("jobtitle"), patterns))


def metro_or_others(assigned: DataFrame, include_others: bool = True) -> DataFrame:
    """Replace a missing metro by 'others', or drop the posting when others are left out."""
    if include_others:
        return assigned.withColumn("metro", F.coalesce(F.col("metro"), F.lit(OTHERS)))
    return assigned.where(F.col("metro").isNotNull())


def degree_metro_counts(assigned: DataFrame, by: list[str] | None = None) -> DataFrame:
    """n per (by..., degree_classification, metro), null labels left out; no zero rows."""
    by = by or []
    return (
        assigned.where(F.col("degree_classification").isNotNull())
        .groupBy(*by, "degree_classification", "metro")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_metro_totals(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add total: the metro's count over all labels (within each ``by`` group)."""
    by = by or []
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy(*by, "metro")).cast("bigint"))


def bar_dataset(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The stacked-bar rows: counts with totals, metro_rank, degree_rank and color.

    metro_rank is the dense rank of metros by total ascending, then metro name by code point.
    """
    by = by or []
    totals = with_metro_totals(counts, by)
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy("total", "metro"))
    return totals.select(
        *by,
        "degree_classification",
        "metro",
        "n",
        "total",
        rank.cast("int").alias("metro_rank"),
        degree_rank(F.col("degree_classification")).alias("degree_rank"),
        degree_color(F.col("degree_classification")).alias("color"),
    )


def map_points(postings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map dataset: every posting with a label, its point, title and colour."""
    return postings.where(F.col("degree_classification").isNotNull()).select(
        *(keep or []),
        "jobkey",
        "degree_classification",
        "longitude",
        "latitude",
        "jobtitle",
        degree_color(F.col("degree_classification")).alias("color"),
    )


def outside_points(assigned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map dataset of labelled postings with no metro in range, without titles."""
    return assigned.where(F.col("degree_classification").isNotNull() & F.col("metro").isNull()).select(
        *(keep or []),
        "jobkey",
        "degree_classification",
        "latitude",
        "longitude",
        degree_color(F.col("degree_classification")).alias("color"),
    )
