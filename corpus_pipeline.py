"""From raw documents to balanced training shards, in five stages.

Each stage is a function of (spark, documents, folder of tables) and returns what is left of its
input. A stage's result is written as Parquet and read again by the next one, so a lost executor
or a restart costs one stage at most. All but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.columns import stored, table
from jobsift.llm.decontaminate import benchmark_items, with_leaks
from jobsift.llm.line_rules import clean_documents
from jobsift.llm.shards import shard_documents
from jobsift.llm.similar_sets import one_of_each
from jobsift.llm.source_mix import mix_sources


READ = ("doc_id", "text", "source")


def keep_columns(documents: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``step`` leaves of the ``documents``, with their own columns and no others.

    The step sees the columns of READ by name and the others under numbered names, so whatever it adds can't
    replace a column that has the same name.
    """
    carried = {name: name if name in READ else f"carried_{i}" for i, name in enumerate(documents.columns)}
    left = step(documents.select(*[F.col(f"`{name}`").alias(number) for name, number in carried.items()]))
    return left.select(*[F.col(number).alias(name) for name, number in carried.items()])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that are junk or lose too much text.

    Each row is judged by itself; a null or empty text is removed. ``n_chars``, if present, follows the text.
    """

    def clean(documents: DataFrame) -> DataFrame:
        # Exploding a list of one or none keeps the verdict and the text from being worked out twice.
        passing = F.filter(F.array("cleaning"), lambda cleaning: cleaning["kept"])
        kept = clean_documents(documents).withColumn("cleaning", F.explode(passing))
        return kept.withColumn("text", F.col("cleaning.clean_text"))

    kept = keep_columns(docs, clean)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Of rows that share a doc_id one stays; rows without a doc_id and texts without words are similar to none.
    """
    return keep_columns(docs, one_of_each)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain a benchmark item; null and empty texts contain none."""
    items = benchmark_items(table(spark, folder, "benchmark"))
    return keep_columns(docs, lambda documents: with_leaks(documents, items).where(F.size("leaks") == 0))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's weight asks for: not at all, once or twice.

    Rows equal in doc_id, source and text are taken equally often. A null source is one of its own.
    """
    copies = lambda mixed: mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return keep_columns(docs, lambda documents: copies(mix_sources(documents)))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in eight shards of nearly equal bytes, equal texts together.

    Adds ``size``, ``text_crc32``, ``shard`` and ``slot``, which replace columns of these names. Null and empty
    texts are placed like others.
    """
    return shard_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
