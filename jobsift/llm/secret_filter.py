"""Secret scan: find credential-like strings, and tell real ones from false alarms with a random forest.

A scan by pattern alone reports every long string of letters and digits, and every value that is
assigned to a password, key or token, however short. The forest is trained on
findings that people have labelled. It judges a candidate by its length, by how often the kind of
character changes within it, by how much of it consists of known words, by its path, and by the
words around it.

The scan runs where the documents are and returns only the candidates, a small part of the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.columns import stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=\-]{16,}")
# An assignment, and ahead of it the value: in quotes, or up to a space or separator.
ASSIGNED = re.compile(r"""(?:={1,3}>?|:=?)(?=[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;=:][^\s"',;]*)))""")
# The name of a credential at the end of what stands before the assignment, perhaps with its type.
KEY_NAME = re.compile(r"""(?:passw|pass|pwd|phrase|secret|token|key|auth|cred)[\w.\-]*["'\]]*\s*(?::\s*\w+\s*)?$""", re.IGNORECASE)
AROUND = 60
WORD_PLACES = 24
DICTIONARY_WORDS = 20_000
WORD_PARTS = 32
TREES, DEPTH = 40, 8
ACCEPT = 0.5

SCAN = "doc_id long, path string, start long, candidate string, before string, after string"
_KINDS = [re.compile(x) for x in ("[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]")]


def _spans(text: str) -> list[tuple[int, int]]:
    found = {m.span() for m in CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0])}
    for m in ASSIGNED.finditer(text):
        if KEY_NAME.search(text[max(0, m.start() - AROUND) : m.start()]):
            found.add(m.span(m.lastindex))
    return sorted(found)


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, path, text in zip(batch["doc_id"], batch["path"], batch["text"], strict=True):
            for start, end in _spans(text or ""):
                rows.append((doc_id, path, start, text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND]))
        if rows:
            yield pd.DataFrame(rows, columns=["doc_id", "path", "start", "candidate", "before", "after"])


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every string that may be a credential, and the text around it.

    These are strings of 16 or more letters, digits and ``+/_=-`` with a digit in them, and values of any
    length and kind that are assigned to a credential's name, as in ``password = "..."``.

    ``documents``: ``doc_id`` (a whole number), ``path`` and ``text``. ``start`` counts characters from 0.
    Null texts have none; a null doc_id stays null.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("path").cast("string").alias("path"), "text")
    return rows.where(F.col("text").isNotNull()).mapInPandas(_scan, SCAN)


def frequent_words(documents: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The words of 4 to 12 letters a-z that occur most often in all texts, equally frequent ones by name."""
    found = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0)))
    counts = documents.select(found.alias("word")).groupBy("word").count().where("count > 1")
    # Each of a fixed number of parts puts its first words forward; one task chooses among those, not the driver.
    ranked = Window.partitionBy(F.pmod(F.hash("word"), F.lit(WORD_PARTS))).orderBy(F.desc("count"), "word")
    first = counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= words).repartition(1)
    return [row["word"] for row in first.orderBy(F.desc("count"), "word").limit(words).collect()]


def word_coverage(candidate: str, dictionary: frozenset[str]) -> float:
    """Share of the candidate's characters inside dictionary words, the longest word first from the left."""
    text, covered, at = candidate.lower(), 0, 0
    while at < len(text):
        size = next((n for n in range(12, 3, -1) if text[at : at + n] in dictionary and at + n <= len(text)), 0)
        covered += size
        at += size or 1
    return covered / max(1, len(text))


def _measures(candidate: str, path: str | None, before: str, after: str, dictionary: frozenset[str]) -> list[float]:
    kinds = [next(k for k, kind in enumerate(_KINDS) if kind.match(c)) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    words = [0.0] * (2 * WORD_PLACES)
    for offset, near in ((0, re.findall(r"\w+|[=:\"']", before.lower())[-4:]), (WORD_PLACES, re.findall(r"\w+", (path or "").lower()))):
        for word in near:
            words[offset + zlib.crc32(word.encode("utf-8", "replace")) % WORD_PLACES] = 1.0
    size = max(1, len(candidate))
    return [
        float(len(candidate)),
        changes / size,
        *(kinds.count(k) / size for k in range(len(_KINDS))),
        len(set(candidate)) / size,
        word_coverage(candidate, dictionary),
        float(before.endswith(("\"", "'"))),
        float(after.startswith(("\"", "'"))),
        *words,
    ]


def _features(dictionary: list[str]) -> Column:
    known = frozenset(dictionary)

    def measure(candidates: pd.Series, paths: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        rows = zip(candidates, paths, before, after, strict=True)
        return pd.Series([_measures(c or "", p, b or "", a or "", known) for c, p, b, a in rows], dtype=object)

    return array_to_vector(F.pandas_udf(measure, "array<double>")("candidate", "path", "before", "after"))


def learn_filter(findings: DataFrame, dictionary: list[str], seed: int = 11) -> RandomForestClassificationModel:
    """Train on labelled ``findings``: ``candidate``, ``path``, ``before``, ``after`` and ``is_secret`` (boolean).

    Findings without a label or candidate are left out; both kinds must occur.
    """
    known = findings.where("is_secret is not null and candidate is not null")
    rows = known.select(_features(dictionary).alias("features"), F.col("is_secret").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed)
    return forest.fit(stored(rows, "labelled-findings"))


def judge_candidates(candidates: DataFrame, forest: RandomForestClassificationModel, dictionary: list[str]) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability of a real secret, and ``is_secret``."""
    judged = forest.transform(candidates.withColumn("features", _features(dictionary)))
    judged = judged.withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    judged = judged.withColumn("is_secret", F.col("score") >= ACCEPT)
    return judged.drop("features", "rawPrediction", "probability", "prediction")


def scan_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Candidates in the ``documents``, judged by a forest trained on the labelled ``findings``.

    Without any labelled finding there is nothing to learn from: ``score`` and ``is_secret`` are then null.
    Texts that are null or hold no candidate give no rows, and repeated rows are judged one by one.
    """
    if findings.where("is_secret is not null and candidate is not null").isEmpty():
        unknown = {"score": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")}
        return find_candidates(documents).withColumns(unknown)
    dictionary = frequent_words(documents)
    return judge_candidates(find_candidates(documents), learn_filter(findings, dictionary), dictionary)
