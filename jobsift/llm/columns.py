"""Column expressions and small DataFrame steps that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import new_work_dir
from jobsift.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bucket(key: Column, remainders: int) -> Column:
    """crc32 of ``key`` written as text, modulo ``remainders``: a fixed split into folds."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % remainders


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it (in any case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps start from the copy."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each non-null label, chosen by a hash of ``key``.

    Labels with fewer rows are taken whole. Only one count per label reaches the driver.
    """
    known = rows.where(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    if not counts:
        return known
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return known.where(draw < share[F.col(label)])
