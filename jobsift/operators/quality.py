"""Checks and overviews of the stored postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions.styles import DEGREE_ORDER


def _present(col: str):
    return F.filter(col, lambda x: x.isNotNull())


def _repeated(col: str):
    return F.size(F.array_distinct(_present(col))) < F.size(_present(col))


def rule_violations(jobs: DataFrame) -> DataFrame:
    """(jobkey, rule) for every rule a posting breaks.

    Rules: finished_without_label, label_outside_set, pending_with_result,
    repeated_provenance (a value twice in either array) and empty_provenance.
    """
    label = F.col("degree_classification")
    finished = F.col("finished_processing")
    rules = [
        ("finished_without_label", finished & label.isNull()),
        ("label_outside_set", label.isNotNull() & ~label.isin(*DEGREE_ORDER)),
        ("pending_with_result", ~finished & (F.col("html_posting").isNotNull() | label.isNotNull())),
        ("repeated_provenance", _repeated("search_title") | _repeated("search_location")),
        ("empty_provenance", (F.size("search_title") == 0) | (F.size("search_location") == 0)),
    ]
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return jobs.select("jobkey", F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))


def postings_per_pair(jobs: DataFrame) -> DataFrame:
    """Per (search_title, search_location) pair of each posting's arrays: postings, finished, pending."""
    titled = jobs.select(
        "finished_processing", "search_location", F.explode(F.array_distinct(_present("search_title"))).alias("search_title")
    )
    pairs = titled.select(
        "finished_processing",
        "search_title",
        F.explode(F.array_distinct(_present("search_location"))).alias("search_location"),
    )
    return pairs.groupBy("search_title", "search_location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col("finished_processing"), 1)).alias("finished"),
        F.count(F.when(~F.col("finished_processing"), 1)).alias("pending"),
    )


def degree_mix(jobs: DataFrame) -> DataFrame:
    """Finished, labelled postings per (search_title, degree label), each title counted once per posting."""
    return (
        jobs.where(F.col("finished_processing") & F.col("degree_classification").isNotNull())
        .select("degree_classification", F.explode(F.array_distinct(_present("search_title"))).alias("search_title"))
        .groupBy("search_title", "degree_classification")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def title_form(spelling):
    """Lower-cased (Unicode), trimmed, with every run of white space made one space."""
    collapsed = F.regexp_replace(F.lower(spelling), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def title_variants(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Spellings of search titles whose normalised form has two or more spellings."""
    in_jobs = (
        jobs.select(F.explode(F.array_distinct(_present("search_title"))).alias("spelling"))
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    in_runs = (
        runs.where(F.col("job_title").isNotNull())
        .groupBy(F.col("job_title").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("runs"))
    )
    spellings = in_jobs.join(in_runs, "spelling", "full").select(
        "spelling",
        title_form(F.col("spelling")).alias("form"),
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
    )
    forms = spellings.groupBy("form").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return spellings.join(forms.select("form"), "form", "left_semi").select("spelling", "form", "postings", "runs")
