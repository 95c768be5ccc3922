"""A learned relevance score of a job title for any search title.

The analysis filters machine-learning postings with a fixed title pattern and keeps every posting of
other searches. This model learns from the stored postings which words a search's job titles have more
often than others do. It is nothing but counts, kept as tables: postings per search, per word, and per word
and search. Scores are joins with them, so the number of searches and words is not bound by memory.

A relevance is how much likelier the search is for a posting with these words than for any posting: 1 is
chance, and a posting counts as relevant from there on. Where nothing speaks for or against a posting,
because its job title has no known words or because no titled posting came from the search, it is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.titles import ML_SEARCH_TITLE, ML_TITLE_PATTERN
from jobsift.models.text import clean_text
from jobsift.session import new_work_dir
from jobsift.sources.snapshots import write_table
from jobsift.sources.tables import read_jobs

# Relevance at or above which a posting counts as relevant (1 = chance level).
RELEVANT_AT = 1.0
# Every search is taken to have this many more postings, with the words of postings in general.
SMOOTHING = 1.0


@dataclass
class RelevanceCounts:
    """Numbers of (posting, search title) pairs: in all, by ``search_title``, by ``word``, and by both."""

    pairs: int
    searches: DataFrame
    words: DataFrame
    words_of_searches: DataFrame


def posting_pairs(jobs: DataFrame) -> DataFrame:
    """One row per posting and search title that found it, postings without a job title included."""
    return jobs.select(
        "jobkey",
        clean_text(F.col("jobtitle")).alias("text"),
        F.explode(F.array_distinct(F.filter("search_title", lambda t: t.isNotNull()))).alias("search_title"),
    )


def training_pairs(jobs: DataFrame) -> DataFrame:
    return posting_pairs(jobs.where(F.col("jobtitle").isNotNull()))


def _words(text: str) -> Column:
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda word: word != ""))


def fit_relevance_model(jobs: DataFrame) -> RelevanceCounts:
    """Count the words of the postings' job titles, in all and under each of their search titles."""
    spark = jobs.sparkSession
    # Postings share their job titles, so these are counted before they are taken apart.
    titles = training_pairs(jobs).groupBy("search_title", "text").agg(F.count("*").alias("n"))
    path = new_work_dir(spark, "relevance-counts")
    by_word = titles.select("search_title", F.explode(_words("text")).alias("word"), "n")
    write_table(by_word.groupBy("search_title", "word").agg(F.sum("n").alias("n_both")), f"{path}/words_of_searches")
    write_table(titles.groupBy("search_title").agg(F.sum("n").alias("n_search")), f"{path}/searches")
    both, searches = (spark.read.parquet(f"{path}/{name}") for name in ("words_of_searches", "searches"))
    write_table(both.groupBy("word").agg(F.sum("n_both").alias("n_word")), f"{path}/words")
    pairs = searches.agg(F.sum("n_search")).first()[0] or 0
    return RelevanceCounts(pairs, searches, spark.read.parquet(f"{path}/words"), both)


def _relevance(model: RelevanceCounts, titles: DataFrame, counted: int) -> DataFrame:
    """``titles`` (``text`` and ``search_title``, each pair once) with their ``relevance``.

    ``counted`` is 1 if the postings scored are among those of the model: each is then left out of its own score.
    """
    words = titles.select("text", "search_title", F.explode(_words("text")).alias("word"))
    found = (
        words.join(model.words, "word")
        .join(model.searches, "search_title")
        .join(model.words_of_searches, ["search_title", "word"], "left")
    )
    of_all = (F.col("n_word") - counted) / (model.pairs - counted)
    of_search = (F.coalesce("n_both", F.lit(counted)) - counted + SMOOTHING * of_all) / (F.col("n_search") - counted + SMOOTHING)
    lift = F.when(F.col("n_word") > counted, F.log(of_search / of_all))
    scores = found.groupBy("text", "search_title").agg(F.exp(F.sum(lift)).alias("relevance"))
    return titles.join(scores, ["text", "search_title"], "left").withColumn("relevance", F.coalesce("relevance", F.lit(1.0)))


def score_pairs(model: RelevanceCounts, pairs: DataFrame, counted: bool = False) -> DataFrame:
    """(jobkey, search_title, relevance, relevant) for each of the (posting, search title) pairs.

    Say ``counted`` if the model was fitted on these postings, so that none speaks for itself.
    """
    scores = _relevance(model, pairs.select("text", "search_title").distinct(), int(counted))
    return pairs.join(scores, ["text", "search_title"]).select(
        "jobkey", "search_title", "relevance", (F.col("relevance") >= RELEVANT_AT).alias("relevant")
    )


def likeliest_search(model: RelevanceCounts, titles: DataFrame) -> DataFrame:
    """The search title that most likely finds each different ``text``, among those that share a word with it."""
    texts = titles.select("text").distinct()
    shared = texts.select("text", F.explode(_words("text")).alias("word")).join(model.words_of_searches, "word")
    scores = _relevance(model, shared.select("text", "search_title").distinct(), 0).join(model.searches, "search_title")
    best = F.max_by("search_title", F.struct(F.col("relevance") * F.col("n_search"), "search_title"))
    return scores.groupBy("text").agg(best.alias("search_title"))


def held_out_accuracy(jobs: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """Share of held-out titled postings whose likeliest search found them: by the model, and by always
    naming the search with the most postings."""
    train, test = jobs.where(F.col("jobtitle").isNotNull()).randomSplit([1 - fraction, fraction], seed=seed)
    model = fit_relevance_model(train)
    asked = test.select("search_title", clean_text(F.col("jobtitle")).alias("text"))
    named = asked.join(likeliest_search(model, asked).withColumnRenamed("search_title", "named"), "text", "left")
    usual = model.searches.orderBy(F.desc("n_search"), "search_title").first()
    right = lambda search: F.avg(F.coalesce(F.array_contains("search_title", search), F.lit(False)).cast("double"))
    return tuple(named.agg(right(F.col("named")), right(F.lit(usual.search_title))).first())


def agreement_with_pattern(scored: DataFrame, jobs: DataFrame) -> float:
    """Share of machine-learning postings on which the learned cut-off and the fixed pattern agree."""
    ml = scored.where(F.col("search_title") == ML_SEARCH_TITLE).join(jobs.select("jobkey", "jobtitle"), "jobkey")
    row = ml.agg(
        F.avg((F.col("relevant") == F.coalesce(F.col("jobtitle").rlike(ML_TITLE_PATTERN), F.lit(False))).cast("double"))
    ).first()
    return float(row[0]) if row and row[0] is not None else float("nan")


def title_relevance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learned relevance of every stored posting to each of its search titles, judged by the other postings."""
    jobs = read_jobs(spark, base_dir).select("jobkey", "jobtitle", "search_title")
    return score_pairs(fit_relevance_model(jobs), posting_pairs(jobs), counted=True)
