"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place, so ``abc`` and ``cba`` differ. The vectors of all
trigrams of a text add up to its profile. A language's prototype is the sum of the profiles of
texts known to be in it; a text gets the language whose prototype has the largest cosine with it.

Learning takes a bounded sample of labelled texts. What reaches the driver is one vector per
language and task, and what reaches the executors is one vector per language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import bucket, labelled_sample, table

DIMENSIONS = 1024
SAMPLE_PER_LANGUAGE = 1000
UNKNOWN = "und"

PIECE_CHARS = 1 << 20
TRIGRAMS_AT_ONCE = 1 << 13
GAP = ord(" ")
_letters: dict[int, np.ndarray] = {}


def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a letter, given by its code point; the same in every process."""
    vector = _letters.get(letter)
    if vector is None:
        if len(_letters) > 20_000:
            _letters.clear()
        bits = np.random.default_rng([7, letter]).integers(0, 2, DIMENSIONS, dtype=np.int8)
        vector = _letters[letter] = bits * np.int8(2) - np.int8(1)
    return vector


def _letters_only(text: str) -> np.ndarray:
    """Code points of the lower-cased text, every run of other characters as one gap."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.unique(points)
    other = kinds[[not chr(x).isalpha() for x in kinds]]
    points = np.where(np.isin(points, other), np.uint32(GAP), points)
    keep = np.ones(len(points), dtype=bool)
    keep[1:] = (points[1:] != GAP) | (points[:-1] != GAP)
    return points[keep]


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of letters and gaps in the whole text, and how often each occurs."""
    codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, len(text), PIECE_CHARS):
        points = _letters_only(f" {text[max(0, start - 2) : start + PIECE_CHARS]} ").astype(np.int64)
        found, n = np.unique((points[:-2] << 42) | (points[1:-1] << 21) | points[2:], return_counts=True)
        if not len(codes):
            codes, counts = found, n
        else:
            codes, place = np.unique(np.concatenate([codes, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    return codes, counts


def _trigram_vectors(codes: np.ndarray) -> np.ndarray:
    """One row per trigram: the product of its letters' vectors, rotated by their places."""
    product = np.ones((len(codes), DIMENSIONS), dtype=np.int8)
    for place, shift in enumerate((42, 21, 0)):
        letters, row = np.unique((codes >> shift) & ((1 << 21) - 1), return_inverse=True)
        if len(letters):
            product *= np.stack([np.roll(letter_vector(int(x)), place) for x in letters])[row]
    return product.astype(np.float32)


def profiles(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The unit-length profile of each text; all zeros for a text without letters."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def bundle() -> Iterator[np.ndarray]:
        known = np.unique(np.concatenate([codes for codes, _ in waiting]))
        vectors = np.concatenate(
            [_trigram_vectors(known[i : i + TRIGRAMS_AT_ONCE]) for i in range(0, len(known), TRIGRAMS_AT_ONCE)]
            or [np.zeros((0, DIMENSIONS), np.float32)]
        )
        for codes, counts in waiting:
            total = counts.astype(np.float32) @ vectors[np.searchsorted(known, codes)]
            yield total / max(float(np.linalg.norm(total)), 1e-9)

    for text in texts:
        has_letters = bool(text) and any(map(str.isalpha, text))
        waiting.append(trigrams(text) if has_letters else (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        size += len(waiting[-1][0])
        if size > 16 * TRIGRAMS_AT_ONCE:
            yield from bundle()
            waiting, size = [], 0
    if waiting:
        yield from bundle()


def _sum_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, profile in zip(batch["label"], profiles(batch["text"].tolist()), strict=True):
            sums[label] = sums.get(label, 0) + profile
    if sums:
        yield pd.DataFrame({"label": list(sums), "total": [x.tolist() for x in sums.values()]})


def learn_prototypes(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One unit vector per language. ``labelled``: ``doc_id``, ``text`` and ``lang``; null languages teach nothing.

    About ``per_language`` texts of each language are read.
    """
    sample = labelled_sample(labelled, "lang", "doc_id", per_language)
    partial = sample.select(F.col("lang").alias("label"), "text").mapInPandas(
        _sum_profiles, "label string, total array<float>"
    )
    totals: dict[str, np.ndarray] = {}
    for row in partial.collect():
        totals[row["label"]] = totals.get(row["label"], 0) + np.array(row["total"], dtype=np.float64)
    return {label: total / max(np.linalg.norm(total), 1e-9) for label, total in sorted(totals.items())}


def language_of(prototypes: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A column function: the text's language ``lang_pred`` and the cosine ``score``, 0 at least.

    A null text, one without letters, or any text when nothing was learned is ``und`` with score 0.
    Of equally close languages the first by name wins.
    """
    names = [*prototypes]
    closest = np.stack([*prototypes.values()]).astype(np.float32) if names else np.zeros((0, DIMENSIONS), np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = []
        for profile in profiles(texts.tolist()):
            cosines = closest @ profile
            if not len(cosines) or not profile.any():
                found.append((UNKNOWN, 0.0))
            else:
                best = int(cosines.argmax())
                found.append((names[best], float(min(1.0, max(0.0, cosines[best])))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return identify


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; the rest is held out."""
    documents = table(spark, folder, "documents")
    held_out = bucket(F.col("doc_id"), 3) == 1
    prototypes = learn_prototypes(documents.where(~held_out).select("doc_id", "text", "lang"))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(prototypes)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
