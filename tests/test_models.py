"""Learned models: held-out accuracy on rows the test builds, and sanity on the stored tables."""

import random

from pyspark.sql import functions as F

from jobsift.models import degree_model, relevance_model
from jobsift.sources.tables import read_jobs

# Made-up postings for the test: the title or snippet names the degree for most rows.
WORDS = {"undergrad": "bachelor", "ms": "masters", "phd": "doctorate", "unknown": "flexible"}


def _made_up_jobs(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.choice(list(WORDS))
        title = f"Engineer {WORDS[label]}" if i % 3 else None
        snippet = f"<b>{WORDS[label]}</b> &amp; more" if i % 3 == 0 else ("team" if i % 5 else None)
        rows.append((f"k{i:04d}", title, snippet, True, label))
    rows.append(("odd-null", None, None, True, "unknown"))
    return spark.createDataFrame(rows, "jobkey string, jobtitle string, snippet string, finished_processing boolean, degree_classification string")


def test_degree_model_beats_majority_on_held_out_rows(spark):
    acc, base = degree_model.held_out_accuracy(_made_up_jobs(spark), fraction=0.25, seed=5)
    assert acc > 0.8 and acc > base + 0.3


def test_degree_model_labels_every_unfetched_pending_posting(spark, sf001):
    out = degree_model.degree_label_model(spark, sf001).collect()
    assert out
    assert {r.predicted_label for r in out} <= {"undergrad", "ms", "ms/phd", "phd", "unknown"}
    assert all(0.0 <= r.probability <= 1.0 for r in out)


def test_relevance_model_ranks_true_titles_above_chance_on_held_out_postings(spark, sf001):
    jobs = read_jobs(spark, sf001).select("jobkey", "jobtitle", "search_title")
    train, test = jobs.randomSplit([0.8, 0.2], seed=11)
    model = relevance_model.fit_relevance_model(train)
    scored = relevance_model.score_pairs(model, relevance_model.training_pairs(test))
    mean = scored.agg(F.avg("relevance")).first()[0]
    assert mean > 1.0


def test_relevance_model_names_the_search_of_held_out_postings(spark, sf001):
    right, usual = relevance_model.held_out_accuracy(read_jobs(spark, sf001))
    assert right > 0.9 and right > usual + 0.2


def test_a_posting_does_not_speak_for_itself(spark):
    # Made-up postings for the test.
    known = [(f"k{i}", title, [title]) for i, title in enumerate(["data engineer", "nurse"] * 5)]
    table = spark.createDataFrame([*known, ("alone", "nurse", ["data engineer"])], "jobkey string, jobtitle string, search_title array<string>")
    pairs = relevance_model.posting_pairs(table)
    counted = {r.jobkey: r.relevance for r in relevance_model.score_pairs(relevance_model.fit_relevance_model(table), pairs, counted=True).collect()}
    others = relevance_model.fit_relevance_model(table.where("jobkey != 'alone'"))
    apart = relevance_model.score_pairs(others, pairs.where("jobkey = 'alone'")).first().relevance
    assert abs(counted["alone"] - apart) < 1e-9 and apart < 1 < counted["k0"]


def test_relevance_model_scores_every_pair(spark):
    # Made-up postings for the test: one has no title, one was found by a search that training never saw.
    known = [(f"k{i}", title, [title]) for i, title in enumerate(["data engineer", "nurse"] * 10)]
    rows = [*known, ("untitled", None, ["nurse", "data engineer"]), ("unseen", "nurse", ["nurse", "astronaut"])]
    schema = "jobkey string, jobtitle string, search_title array<string>"
    model = relevance_model.fit_relevance_model(spark.createDataFrame(known, schema))
    scored = relevance_model.score_pairs(model, relevance_model.posting_pairs(spark.createDataFrame(rows, schema))).collect()
    relevance = {(r.jobkey, r.search_title): r.relevance for r in scored}
    assert len(scored) == 24 and None not in relevance.values()
    assert relevance["unseen", "astronaut"] == relevance["untitled", "nurse"] == 1.0 < relevance["unseen", "nurse"]


def test_title_relevance_covers_every_stored_posting(spark, sf001):
    pairs = read_jobs(spark, sf001).select("jobkey", F.explode(F.array_distinct("search_title")).alias("search_title")).dropna()
    scored = relevance_model.title_relevance_model(spark, sf001).select("jobkey", "search_title")
    assert scored.count() == pairs.count() and pairs.exceptAll(scored).count() == 0
