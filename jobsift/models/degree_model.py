"""A learned degree label for pending postings whose page was never fetched.

The rules need the posting's page. For postings without one, a text classifier trained on
finished postings (title and search snippet -> stored label) gives a label and its
probability, so such postings can still be counted, clearly marked as predicted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.styles import DEGREE_ORDER
from jobsift.models.text import clean_text, text_classifier
from jobsift.operators import enrich as E
from jobsift.sources.tables import read_jobs, read_pages


def training_rows(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("finished_processing") & F.col("degree_classification").isin(*DEGREE_ORDER)).select(
        "jobkey", clean_text(F.col("jobtitle"), F.col("snippet")).alias("text"), "degree_classification"
    )


def fit_degree_model(jobs: DataFrame, seed: int = 7):
    """Fit the classifier on all finished, labelled postings."""
    return text_classifier("degree_classification").fit(training_rows(jobs))


def label_names(model) -> list[str]:
    return list(model.stages[0].labels)


def predict_labels(model, postings: DataFrame) -> DataFrame:
    """(jobkey, predicted_label, probability) for each posting with a title or snippet."""
    names = F.array(*[F.lit(n) for n in label_names(model)])
    # The first stage numbers the known labels of training rows; postings to predict have none.
    scored = PipelineModel(model.stages[1:]).transform(
        postings.select("jobkey", clean_text(F.col("jobtitle"), F.col("snippet")).alias("text"))
    )
    probs = vector_to_array("probability")
    return scored.select(
        "jobkey",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_label"),
        F.array_max(probs).alias("probability"),
    )


def held_out_accuracy(jobs: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(model accuracy, majority-label accuracy) on a random held-out share of finished postings."""
    rows = training_rows(jobs)
    train, test = rows.randomSplit([1 - fraction, fraction], seed=seed)
    model = text_classifier("degree_classification").fit(train)
    scored = predict_labels(model, jobs.join(test.select("jobkey"), "jobkey")).join(
        test.select("jobkey", "degree_classification"), "jobkey"
    )
    stats = scored.agg(
        F.avg((F.col("predicted_label") == F.col("degree_classification")).cast("double")).alias("acc")
    ).first()
    majority = train.groupBy("degree_classification").count().orderBy(F.desc("count")).first()[0]
    base = test.agg(F.avg((F.col("degree_classification") == majority).cast("double"))).first()[0]
    return float(stats.acc or 0.0), float(base or 0.0)


def degree_label_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted labels for pending postings that no crawled page covers."""
    jobs = read_jobs(spark, base_dir).select(
        "jobkey", "jobtitle", "snippet", "url", "finished_processing", "degree_classification"
    )
    model = fit_degree_model(jobs)
    urls = read_pages(spark, base_dir).select("url").distinct()
    unfetched = E.pending(jobs).join(urls, "url", "left_anti")
    return predict_labels(model, unfetched)
