"""Document quality by attention-based multiple-instance learning.

Labels are given for whole documents, while what makes a document bad may be one passage of it.
So a document is a bag of passages. Every passage is encoded from its characters and words; a
gated attention network learns from the document labels which passages matter; their weighted
sum is what the document is scored by.

Learning takes a bounded sample of labelled documents whose passages are measured by Spark; the
small network is then fitted in memory and sent to the executors, where every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import bucket, labelled_sample, table
from jobsift.llm.words import hashed_words, utf8

PASSAGE_WORDS = 50
SAMPLE_PER_LABEL = 1500
ACCEPT = 0.7
HIDDEN, GATE = 12, 6
STEPS, RATE, DECAY = 400, 0.03, 1e-3

# Kinds of bytes: capitals, digits, sentence marks, shouting, list bars, other marks, parts of non-ASCII letters.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"|", b"#*$%&<>@=~^_+/\\{}[]`", bytes(range(128, 256))]
FEATURES = len(KINDS) + 5
_KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)
for _kind, _members in enumerate(KINDS):
    _KIND_OF[list(_members)] = _kind


def passages(text: str | None) -> np.ndarray:
    """One row of measures per passage of fifty words; a single row of zeros for a text without words."""
    data = utf8(text)
    starts, ends, hashes = hashed_words(data)
    if not len(starts):
        return np.zeros((1, FEATURES), dtype=np.float32)
    first = np.arange(0, len(starts), PASSAGE_WORDS)
    sizes = np.diff(np.append(first, len(starts)))
    kinds = _KIND_OF[np.frombuffer(data, dtype=np.uint8)]
    lengths = np.add.reduceat(ends - starts, first)
    shares = [np.add.reduceat(kinds == k, starts[first], dtype=np.int64) / lengths for k in range(len(KINDS))]
    passage = np.repeat(np.arange(len(first), dtype=np.uint64), sizes)
    words = np.sort((passage << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.append(True, words[1:] != words[:-1])
    distinct = np.bincount((words[new] >> np.uint64(40)).astype(np.int64), minlength=len(first)) / sizes
    stutter = np.add.reduceat(np.append(False, hashes[1:] == hashes[:-1]), first, dtype=np.int64) / sizes
    more = [distinct, stutter, lengths / sizes / 10, np.log1p(sizes) / 4, np.ones(len(first))]
    return np.stack([*shares, *more], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class PassageAttention:
    """Encoder, gated attention and classifier over bags of passages."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "attend": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weigh": (GATE,), "judge": (HIDDEN,), "bias": (1,)}
        self.mean, self.spread = mean, spread
        self.weights = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}

    def forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``rows``: passages of all bags; ``first``: the first passage of each bag."""
        w = self.weights
        rows = (rows - self.mean) / self.spread
        bag = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        code = np.tanh(rows @ w["encode"])
        attend, gate = np.tanh(code @ w["attend"]), _sigmoid(code @ w["gate"])
        strength = (attend * gate) @ w["weigh"]
        strength = np.exp(strength - np.maximum.reduceat(strength, first)[bag])
        attention = strength / np.add.reduceat(strength, first)[bag]
        whole = np.add.reduceat(attention[:, None] * code, first)
        score = _sigmoid(whole @ w["judge"] + w["bias"][0])
        return dict(rows=rows, bag=bag, code=code, attend=attend, gate=gate, attention=attention, whole=whole, score=score)

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(rows, first)
        wrong = (f["score"] - labels) / len(labels)
        to_whole = np.outer(wrong, w["judge"])[f["bag"]]
        to_attention = (to_whole * f["code"]).sum(1)
        mean = np.add.reduceat(f["attention"] * to_attention, first)[f["bag"]]
        to_strength = f["attention"] * (to_attention - mean)
        to_gated = np.outer(to_strength, w["weigh"])
        to_attend = to_gated * f["gate"] * (1 - f["attend"] ** 2)
        to_gate = to_gated * f["attend"] * f["gate"] * (1 - f["gate"])
        to_code = f["attention"][:, None] * to_whole + to_attend @ w["attend"].T + to_gate @ w["gate"].T
        return {
            "encode": f["rows"].T @ (to_code * (1 - f["code"] ** 2)),
            "attend": f["code"].T @ to_attend,
            "gate": f["code"].T @ to_gate,
            "weigh": (f["attend"] * f["gate"]).T @ to_strength,
            "judge": f["whole"].T @ wrong,
            "bias": np.array([wrong.sum()]),
        }

    def fit(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> None:
        """Adam over the whole sample."""
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        square = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, STEPS + 1):
            for name, g in self.gradients(rows, first, labels).items():
                g = g + DECAY * self.weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.999 * square[name] + 0.001 * g * g
                size = np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8
                self.weights[name] -= RATE * mean[name] / (1 - 0.9**step) / size


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [passages(text).ravel().tolist() for text in batch["text"]]
        if rows:
            yield pd.DataFrame({"label": batch["label"], "rows": rows})


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> PassageAttention | None:
    """Fit on about ``per_label`` documents of each label.

    ``documents``: ``doc_id`` and ``text``; ``labels``: ``doc_id`` and ``label``, 0 or 1. Null labels teach
    nothing. None if there is no labelled document.
    """
    sample = labelled_sample(labels, "label", "doc_id", per_label)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    measured = texts.select("label", "text").mapInPandas(_measure, "label int, rows array<float>").collect()
    if not measured:
        return None
    measured.sort(key=lambda row: (row["label"], row["rows"]))
    bags = [np.array(row["rows"], dtype=np.float64).reshape(-1, FEATURES) for row in measured]
    rows, first = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
    model = PassageAttention(rows.mean(0), rows.std(0) + 1e-3)
    model.fit(rows, first, np.array([row["label"] for row in measured], dtype=np.float64))
    return model


def quality_score(model: PassageAttention | None) -> Callable[[Column], Column]:
    """A column function: the probability of label 1 for a text; 0.5 for every text without a model.

    Null and empty texts are scored as one empty passage.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        return pd.Series([float(model.forward(passages(text), np.array([0]))["score"][0]) for text in texts])

    return score


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels; the rest is held out."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(bucket(F.col("doc_id"), 4) != 2)
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    model = learn_quality(documents, labels)
    held_out = (bucket(F.col("doc_id"), 4) == 2).alias("held_out")
    scored = documents.select("doc_id", held_out, quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
