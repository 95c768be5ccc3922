"""Line-first cleaning: drop failing lines, then reject documents that lose too much of their text.

Each line is judged on its own by three rules:

* punctuation: marks and symbols take up too large a part of it (``###``, ``!!`` after every word);
* navigation: it is a row of links, many short items between separators;
* boilerplate: a short line with a stock phrase of licences, cookie notices and page footers.

Failing lines are removed. A document is kept if enough of its text remains and it passes the
base rules: at least 10 words, and at most a fifth of them in word runs that occur repeatedly.

Everything is a column expression over one row, so nothing is shuffled and a document's cost
depends only on its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import WORD, bind, table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN_WORDS = 5

# Share of ASCII marks among a line's characters; prose has about one mark in thirty characters.
MAX_MARK_SHARE = 0.18
NOT_MARKS = r"[^!-/:-@\[-`{-~]+"
# A row of links has at least this many separators, and one for every few words.
MIN_SEPARATORS = 3
WORDS_PER_SEPARATOR = 4
SEPARATOR = r" [|·›»] "
# Stock phrases make a line boilerplate only if it is short: prose may mention them.
BOILERPLATE_WORDS = 25
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under the|terms of (use|service)|privacy policy|cookie policy"
    r"|we use cookies|enable javascript|subscribe to our newsletter"
)
MIN_KEPT_SHARE = 0.5


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule."""
    marks = F.length(F.regexp_replace(line, NOT_MARKS, ""))
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    words = F.regexp_count(line, F.lit(WORD))
    return (
        (marks > F.length(line) * MAX_MARK_SHARE) & (marks > 3)
        | (separators >= MIN_SEPARATORS) & (separators * WORDS_PER_SEPARATOR >= words)
        | line.rlike(BOILERPLATE) & (words <= BOILERPLATE_WORDS)
    )


def _covered(starts: Column) -> Column:
    """Number of words in the runs that begin at the ascending positions ``starts``."""
    first = F.struct(F.lit(-RUN_WORDS).alias("last"), F.lit(0).alias("total"))
    step = lambda seen, at: F.struct(
        at.alias("last"), (seen["total"] + F.least(F.lit(RUN_WORDS), at - seen["last"])).alias("total")
    )
    return F.aggregate(starts, first, step, lambda seen: seen["total"])


def _in_repeated_runs(runs: Column) -> Column:
    """``runs``: hash of the word run at each position. Words covered by runs found twice or more."""
    ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    repeated = lambda all_runs: F.filter(
        all_runs,
        lambda x, i: F.coalesce(F.get(all_runs, i - 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.get(all_runs, i + 1)["run"] == x["run"], F.lit(False)),
    )
    return _covered(F.sort_array(F.transform(bind(ordered, repeated), lambda x: x["at"])))


def repeated_words(words: Column) -> Column:
    """Number of words inside runs of five words that occur at least twice in ``words``."""

    def over_runs(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - RUN_WORDS)
        runs = F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(RUN_WORDS)]))
        return bind(
            runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_in_repeated_runs(r))
        )

    counted = bind(F.transform(words, lambda w: F.xxhash64(w)), over_runs)
    return F.when(F.size(words) < RUN_WORDS + 1, 0).otherwise(counted).cast("long")


def measure_text(text: Column) -> Column:
    """Struct of a text's measures, its cleaned form and the verdict; see ``clean_documents``."""
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    total = lambda found: F.length(F.array_join(found, ""))
    of_words = bind(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            total(w).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = bind(
        F.split(text, "\n"),
        lambda found: bind(
            F.struct(
                F.filter(found, lambda line: line.rlike(WORD)).alias("worded"),
                F.filter(found, lambda line: ~line_fails(line)).alias("passing"),
            ),
            lambda lines: F.struct(
                (F.size(lines["worded"]) - F.size(F.array_distinct(lines["worded"]))).cast("long").alias("n_dup_lines"),
                F.array_join(lines["passing"], "\n").alias("clean_text"),
                (total(lines["passing"]) / F.greatest(total(found), F.lit(1))).alias("kept_share"),
            ),
        ),
    )
    symbols = (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long")
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), symbols.alias("n_symbols"))


def clean_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one more column ``cleaning``, a struct of

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: measures of the
    whole text; ``base_failed``; ``clean_text``: the lines that pass; ``kept_share``: their share of
    the text; ``kept``: the verdict.

    Every row is judged by itself: repeated rows get equal answers, a null or empty text has no
    words and is not kept, and other columns pass through unread.
    """
    found = bind(
        measure_text(F.col(f"`{text}`")),
        lambda m: bind(
            (m["words"]["n_words"] < MIN_WORDS)
            | (100 * m["words"]["n_repeat_words"] > MAX_REPEATED_PERCENT * m["words"]["n_words"]),
            lambda failed: F.struct(
                m["words"]["n_words"].alias("n_words"),
                m["words"]["word_chars"].alias("word_chars"),
                m["n_symbols"].alias("n_symbols"),
                m["lines"]["n_dup_lines"].alias("n_dup_lines"),
                m["words"]["n_repeat_words"].alias("n_repeat_words"),
                failed.alias("base_failed"),
                m["lines"]["clean_text"].alias("clean_text"),
                m["lines"]["kept_share"].alias("kept_share"),
                (~failed & (m["lines"]["kept_share"] >= MIN_KEPT_SHARE)).alias("kept"),
            ),
        ),
    )
    return documents.withColumn("cleaning", found)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: which to keep in the corpus, and why not the others."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share"]
    judged = clean_documents(table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[F.col("cleaning")[name].alias(name) for name in names])
