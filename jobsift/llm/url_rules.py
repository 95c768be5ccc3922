"""Allow and block rules for page addresses, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the beginning of a path. It fits that host and all its subdomains, when
the page's path begins with the rule's path. Of several fitting rules the longest wins.

Each address is expanded into the expressions that a rule could equal: suffixes of its host
combined with prefixes of its path, at the lengths that occur among the rules. Expressions and
rules meet in an equi-join on the first 32 bits of their SHA-256 digest; the full digest then
confirms the match. Only distinct addresses are expanded, so a page address that fills a third
of the table costs as much as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import free_name, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX_DIGITS = 8
DEFAULT_VERDICT = "allow"

# Host, path and verdict of the rules that the crawl's pages are judged by.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or number sign, A-Z lower-cased."""
    after = F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.when(F.instr(url, "://") > 0, host).otherwise("")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or number sign."""
    after = F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url))
    return F.when(F.instr(url, "://") > 0, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(F.octet_length(host).cast("string"), F.lit(":"), host, path), 256)


def _expressions(lengths: Column) -> Column:
    """Digests of the host suffixes and path prefixes whose lengths occur among the rules."""
    host, path = F.col("host"), F.col("path")

    def fits(size: Column) -> Column:
        n, m = size["host_length"], size["path_length"]
        dot = F.substring(host, F.length(host) - n, F.lit(1)) == "."
        return (m <= F.length(path)) & ((n == F.length(host)) | (n < F.length(host)) & dot)

    def expression(size: Column) -> Column:
        n, m = size["host_length"], size["path_length"]
        suffix = F.substring(host, F.length(host) - n + F.lit(1), n)
        return _digest(suffix, F.substring(path, F.lit(1), m))

    return F.transform(F.filter(lengths, fits), expression)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``, which replace any of that name.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. ``rule`` is the winning rule's host and
    path, null where none fits; the verdict is then ``default``. The longest rule wins; among equally
    long ones that with the longer host, then ``block`` before ``allow``. Rules without a host or
    with a null are left out. Addresses that are null or lack ``://`` have an empty host and path and
    fit no rule. Without rules every page gets the default. Repeated rows stay.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
    rules = rules.where(F.col("host") != "").select(
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
        _digest(F.col("host"), F.col("path")).alias("digest"),
        F.substring(_digest(F.col("host"), F.col("path")), 1, PREFIX_HEX_DIGITS).alias("prefix"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            F.col("verdict").alias("verdict"),
            F.concat("host", "path").alias("rule"),
        ).alias("match"),
    )
    # One short array: the pairs of lengths are far fewer than the rules.
    lengths = rules.agg(F.collect_set(F.struct("host_length", "path_length")).alias("lengths"))

    kept = [name for name in pages.columns if name.lower() not in ("host", "path", "rule", "verdict")]
    address = free_name(pages, "address")
    judged = pages.withColumn(address, F.col(f"`{url}`")).select(*[f"`{name}`" for name in kept], f"`{address}`")
    expressions = (
        judged.select(F.col(f"`{address}`").alias("address"))
        .where(F.instr("address", "://") > 0)
        .distinct()
        .select("address", url_host(F.col("address")).alias("host"), url_path(F.col("address")).alias("path"))
        .join(F.broadcast(lengths))
        .select("address", F.explode(_expressions(F.col("lengths"))).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    won = (
        expressions.join(rules.select("prefix", F.col("digest").alias("rule_digest"), "match"), "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy(F.col("address").alias(f"{address}_won"))
        .agg(F.max("match").alias(f"{address}_match"))
    )
    match = F.col(f"`{address}_match`")
    return judged.join(won, F.col(f"`{address}`") == F.col(f"`{address}_won`"), "left").select(
        *[f"`{name}`" for name in kept],
        F.coalesce(url_host(F.col(f"`{address}`")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col(f"`{address}`")), F.lit("")).alias("path"),
        match["rule"].alias("rule"),
        F.coalesce(match["verdict"], F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the address rules allow into the corpus, and the rule that decided."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
