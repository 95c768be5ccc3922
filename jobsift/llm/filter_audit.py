"""How filters for training text overlap: what each one removes, wherever it stands in the order.

Five filters are judged once for each document. Every order of them is then worked out from the number of
documents that fail the same filters, a small table whatever the size of the corpus.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import table
from jobsift.llm.term_matrix import row_sizes, term_matrix

# A: too short; B: too repetitive; C: too many capitals; D: holds a symbol of markup or code; E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = "#$%&*|"

# The same audit as DuckDB SQL over the tables documents and labels.
AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), judged AS (
  SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, {
    'A': len(words) < 100,
    'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'),
    'E': doc_id > min(doc_id) OVER (PARTITION BY text)
  } AS f
  FROM texts t LEFT JOIN labels l USING (doc_id)
), fails AS (
  SELECT part, good, toxic, (CASE WHEN f.A THEN 'A' ELSE '' END) || (CASE WHEN f.B THEN 'B' ELSE '' END)
    || (CASE WHEN f.C THEN 'C' ELSE '' END) || (CASE WHEN f.D THEN 'D' ELSE '' END)
    || (CASE WHEN f.E THEN 'E' ELSE '' END) AS failed, count(*) AS n
  FROM judged GROUP BY ALL
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT part, good, toxic, failed, n, filter_order, step, filter_order[step] AS filter,
    contains(failed, filter_order[step]) AS fails_here,
    translate(failed, filter_order[:step - 1], '') <> failed AS gone
  FROM fails, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step)
), counted AS (
  SELECT part, filter_order, step, filter,
    coalesce(sum(n) FILTER (NOT gone AND NOT fails_here), 0) AS kept,
    coalesce(sum(n) FILTER (NOT gone AND fails_here), 0) AS removed,
    coalesce(sum(n) FILTER (gone AND fails_here), 0) AS redundant,
    coalesce(sum(n) FILTER (failed = filter), 0) AS unique_fails,
    coalesce(sum(n) FILTER (NOT gone AND fails_here AND good), 0) AS good_lost,
    coalesce(sum(n) FILTER (NOT gone AND fails_here AND toxic), 0) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT part, filter_order, step::INTEGER AS step, kept::BIGINT AS kept, removed::BIGINT AS removed,
  redundant::BIGINT AS redundant, unique_fails::BIGINT AS unique_fails, good_lost::BIGINT AS good_lost,
  toxic_lost::BIGINT AS toxic_lost, (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
"""


def _failing(**filters: Column) -> Column:
    """The letters of the filters that are true, in alphabetical order."""
    return F.concat(*[F.when(failed, F.lit(name)).otherwise("") for name, failed in filters.items()])


def failed_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (letters of the failed filters), ``good``, ``toxic`` and ``n``, the number of such documents.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, ``labels`` has ``doc_id``, ``quality`` and ``toxic``.
    """
    text = F.coalesce("text", F.lit(""))
    facts = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("digest"),
        F.length(text).alias("length"),
    )
    matrix, _ = term_matrix(documents.select("text", facts.alias("facts")), [ascii_uppercase, SYMBOLS])
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words")
    capitals = 100 * F.get("characters", F.lit(0)) > MAX_CAPITALS_PERCENT * F.col("facts.length")
    symbols = F.get("characters", F.lit(1)) > 0
    judged = row_sizes(matrix).select(
        "facts.doc_id",
        "facts.part",
        "facts.digest",
        _failing(A=short, B=repetitive, C=capitals, D=symbols).alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    kind = ["part", "failed", "good", "toxic"]
    judged = judged.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted before their text's groups meet, so a text with very many copies is no burden.
    judged = judged.groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("n"))
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "n")
    texts = judged.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(first).alias("first"))
    name = F.struct("first.no_id", "first.doc_id")
    is_first = name.eqNullSafe(F.min(name).over(Window.partitionBy("digest")))
    originals = F.when(is_first, F.col("first.n")).otherwise(0)
    texts = texts.withColumn("originals", originals)
    split = F.array(
        F.struct(F.lit("").alias("copy"), F.col("originals").alias("documents")),
        F.struct(F.lit("E").alias("copy"), (F.col("n") - F.col("originals")).alias("documents")),
    )
    split = texts.select(*kind, F.inline(split)).where("documents > 0").withColumn("failed", F.concat("failed", "copy"))
    return split.groupBy(*kind).agg(F.sum("documents").alias("n"))


def every_order(failed: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, from the counts of ``failed_filters``."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = failed.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumn("fails", F.col("failed").contains(F.col("filter")))
    steps = steps.withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') != failed"))

    def documents(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    fails, removed = F.col("fails"), F.col("fails") & ~F.col("gone")
    counted = steps.groupBy("part", "filter_order", "step", "filter").agg(
        documents(~F.col("gone") & ~fails).alias("kept"),
        documents(removed).alias("removed"),
        documents(F.col("gone") & fails).alias("redundant"),
        documents(F.col("failed") == F.col("filter")).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"),
        documents(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return counted.withColumn("shapley", shapley).drop("filter")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each step of every order, for each language of ``documents``.

    Returns ``part`` (the language; null: an empty string), ``filter_order``, ``step`` and counts of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but gone before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed, and labelled so), and
    ``shapley``, all that the filter removes over the 120 orders.

    A null text is an empty one. Of equal texts all but those with the smallest ``doc_id`` are copies; a null
    ``doc_id`` counts as the largest and has no label. Rows that repeat a ``doc_id`` are counted each. Columns
    not named above are not looked at, and an empty table gives no rows.
    """
    return every_order(failed_filters(documents, labels))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all stored documents."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
