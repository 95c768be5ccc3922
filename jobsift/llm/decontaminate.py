"""Benchmark decontamination: find test items inside training documents.

The test items form a small BM25 index. Every training document is read in overlapping passages,
long enough that any item lies whole in one of them, and each passage is a query. Block-max WAND
retrieves every item above a threshold: items stand in blocks, and the most that each term can add
within a block tells which blocks, and which items of the others, need no look. Items found are then
verified: most of the question's five-word shingles must stand in the passage, and most of the
answer's. An item's threshold is the least score that a passage can have and still pass that test, so
the scores save work and decide nothing.

The index goes to the documents, which are never shuffled. It holds a bounded number of items; a
larger benchmark is searched one part after another. Word frequencies and lengths are those of the
whole benchmark, so its parts give the same answers as one index would.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from jobsift.llm.columns import free_name, stored, table
from jobsift.llm.words import distinct, shingles, word_hashes

K1, B = 1.2, 0.75
MIN_OVERLAP = 0.75
SHINGLE_WORDS = 5
ITEMS_PER_BLOCK, MOST_BLOCKS = 8, 128
ITEMS_AT_ONCE = 5000
ROUNDING = 1e-5
MAX_HASH = (1 << 64) - 1

FOUND = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass
class Benchmark:
    """What scores need to know of all items: their number, lengths, and how many ``holders`` each word has."""

    items: int
    mean_words: float
    longest: int
    holders: dict[int, int] | None


def least_score(adds: np.ndarray, parts: tuple[np.ndarray, np.ndarray]) -> float:
    """A bound below the score of every passage that has MIN_OVERLAP of both parts' shingles.

    ``adds`` is what each distinct word adds to the item's score of 1. A passage that lacks some words of a part
    lacks as many of its shingles at least: those that begin with one before a shingle that is there, and those
    that end with one after it. Where shingles repeat, one may stand for two words.
    """
    missing = 0
    for part in parts:
        found = shingles(part, SHINGLE_WORDS)
        different = len(distinct(found))
        missing += math.floor((1 - MIN_OVERLAP) * different) * (1 if different == len(found) else 2)
    kept = np.sort(adds)[: max(1, len(adds) - missing)]
    return float(kept.sum())


class ItemIndex:
    """Postings of (item, part of the item's best score), in blocks of items."""

    def __init__(self, items: list[tuple[int, str, str | None]], whole: Benchmark | None = None):
        texts = [(item, word_hashes(question), word_hashes(answer)) for item, question, answer in items]
        texts = [x for x in texts if len(x[1])]
        self.ids = [item for item, _, _ in texts]
        self.parts = [(question, answer) for _, question, answer in texts]
        words = [np.concatenate([question, answer]) for _, question, answer in texts]
        counted = [np.unique(x, return_counts=True) for x in words]
        self.terms, df = np.unique(np.concatenate([x[0] for x in counted] or [np.zeros(0, np.uint64)]), return_counts=True)
        whole = whole or Benchmark(len(words), sum(map(len, words)) / max(1, len(words)), max(map(len, words), default=0), None)
        if whole.holders is not None:
            df = np.array([whole.holders[term] for term in self.terms.tolist()])
        self.longest = whole.longest
        idf = np.log(1 + (whole.items - df + 0.5) / (df + 0.5))
        # Items stand in blocks; for each term and block, its postings there and the most one of them adds.
        blocks = max(1, math.ceil(len(words) / self.block_items(len(words))))
        self.best = np.zeros((len(self.terms), blocks), dtype=np.float32)
        self.postings: dict[tuple[int, int], list] = defaultdict(list)
        self.least = []
        for item, (terms, n) in enumerate(counted):
            at = np.searchsorted(self.terms, terms)
            adds = idf[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words[item]) / whole.mean_words))
            adds /= adds.sum()
            self.least.append(least_score(adds, self.parts[item]))
            block = item // self.block_items(len(words))
            for term, part in zip(at.tolist(), (adds / self.least[item]).tolist(), strict=True):
                self.postings[block, term].append((item, part))
                self.best[term, block] = max(self.best[term, block], part)

    @staticmethod
    def block_items(items: int) -> int:
        return max(ITEMS_PER_BLOCK, math.ceil(items / MOST_BLOCKS))

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """The index's number of each word, -1 for words that no item has."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Every item that reaches its threshold for the distinct query ``terms``, with its score.

        Postings are divided by the threshold, so all items share the threshold 1. Scores are parts of the
        item's best score.
        """
        found = []
        for block in np.flatnonzero(self.best[terms].sum(0) >= 1 - ROUNDING).tolist():
            inside = [(self.postings[block, t], float(self.best[t, block])) for t in terms.tolist() if self.best[t, block]]
            found += self._search_block(inside, 1 - ROUNDING)
        return [(item, score * self.least[item]) for item, score in found]

    @staticmethod
    def _search_block(lists: list[tuple[list, float]], least: float) -> list[tuple[int, float]]:
        """WAND over one block: ``lists`` has each term's postings and the most that one of them adds."""
        found = []
        waiting = [(postings[0][0], k, 0) for k, (postings, _) in enumerate(lists)]
        while waiting:
            waiting.sort()
            bound = 0.0
            for item, k, _ in waiting:  # the first item that could still reach the threshold
                bound += lists[k][1]
                if bound >= least:
                    break
            else:
                break
            score, left = 0.0, []
            for at_item, k, at in waiting:
                postings = lists[k][0]
                while at < len(postings) and postings[at][0] < item:
                    at += 1
                if at < len(postings) and postings[at][0] == item:
                    score += postings[at][1]
                    at += 1
                if at < len(postings):
                    left.append((postings[at][0], k, at))
            if score >= least:
                found.append((item, score))
            waiting = left
        return found


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's distinct shingles that the passage has; 1 for an empty part."""
    size = min(SHINGLE_WORDS, len(part))
    if not size:
        return 1.0
    wanted = distinct(shingles(part, size))
    return float(np.isin(wanted, shingles(passage, size)).mean()) if len(passage) >= size else 0.0


def leaks_in(text: str | None, index: ItemIndex) -> list[tuple[int, float, float, float]]:
    """(item_id, score, question overlap, answer overlap) of every item inside ``text``, best passage each."""
    words = word_hashes(text)
    step = max(index.longest, 1)
    terms = index.term_numbers(words)
    found: dict[int, tuple] = {}
    for start in range(0, max(1, len(words) - step), step):
        inside = distinct(terms[start : start + 2 * step])
        passage = words[start : start + 2 * step]
        for item, score in index.search(inside[inside >= 0]):
            question, answer = (overlap(part, passage) for part in index.parts[item])
            if question >= MIN_OVERLAP and answer >= MIN_OVERLAP:
                best = found.get(index.ids[item], (0, 0.0, 0.0, 0.0))
                found[index.ids[item]] = max(best, (index.ids[item], min(score, 1.0), question, answer))
    return [found[item] for item in sorted(found)]


def leak_finder(index: ItemIndex) -> Callable[[Column], Column]:
    """A column function: the items of ``index`` inside a text."""

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, x, strict=True)) for x in leaks_in(text, index)] for text in texts], dtype=object)

    return find


def with_leaks(documents: DataFrame, items: DataFrame, column: str = "leaks") -> DataFrame:
    """``documents`` with one more column: the test items that each whole ``text`` contains.

    ``items``: ``item_id`` (a whole number), ``question`` and ``answer``; a null answer is not asked
    for. Items without an id or without words are left out. Null and empty texts contain nothing;
    without items nothing is found. Repeated rows stay.
    """
    items = items.select(F.col("item_id").cast("long"), "question", "answer").where("item_id is not null").distinct()
    items = stored(items.withColumn("words", F.concat(_hashes("question"), _hashes("answer"))), "benchmark-items")
    items = items.where(_hashes("question") != F.array().cast("array<long>"))
    size = F.size("words")
    count, mean, longest = items.agg(F.count("*"), F.avg(size), F.max(size)).first()
    holders = items.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    holders = stored(holders, "benchmark-words")
    parts = max(1, math.ceil(count / ITEMS_AT_ONCE))
    found = free_name(documents, "leaks_found")
    documents = documents.withColumn(found, F.array().cast(FOUND))
    for number in range(parts):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == number)
        words = part.select(F.explode("words").alias("word")).distinct().join(holders, "word").collect()
        whole = Benchmark(count, mean or 0.0, longest or 0, {row["word"] & MAX_HASH: row["count"] for row in words})
        texts = sorted((row.item_id, row.question or "", row.answer) for row in part.drop("words").collect())
        leaks = leak_finder(ItemIndex(texts, whole))(F.col("text"))
        documents = documents.withColumn(found, F.concat(found, leaks))
        if parts > 1:  # so that one part's index is held at a time
            documents = stored(documents, "searched-documents")
    return documents.withColumn(column, F.array_sort(found)).drop(found)


@F.pandas_udf(ArrayType(LongType()))
def _hashes(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: word_hashes(text).view(np.int64))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """A benchmark of plain texts as test items: the text is the question, and there is no answer."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, one row per document and item."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    searched = with_leaks(documents, benchmark_items(table(spark, folder, "benchmark")))
    return searched.select("doc_id", F.inline("leaks"))
