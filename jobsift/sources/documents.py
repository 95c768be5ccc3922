"""Readers for the formats the data arrives in: JSON search answers and the gazetteer's CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobsift import schemas
from jobsift.operators.ingest import distinct_pages
from jobsift.sources.snapshots import write_table

UNREADABLE = "unreadable_text"

GAZETTEER_FIELDS = "name string, country string, subcountry string, geonameid bigint"
GAZETTEER_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Stands for an empty field without quotes, so that a quoted empty text stays a text.
    "nullValue": "\x00",
    "encoding": "UTF-8",
}


def read_gazetteer_csv(spark: SparkSession, path: str) -> DataFrame:
    """The towns of a CSV file without a header line, fields by position, every text as it stands.

    A town without a subcountry gets an empty text. Quoted fields may hold line breaks, so one task
    reads one file.
    """
    towns = spark.read.schema(GAZETTEER_FIELDS).options(**GAZETTEER_OPTIONS).csv(path)
    return towns.select("geonameid", "name", "country", F.coalesce("subcountry", F.lit("")).alias("subcountry"))


def load_response_documents(spark: SparkSession, path: str, unreadable_dir: str) -> DataFrame:
    """The landed pages in the JSON documents under ``path``, one document a line, each page once.

    Documents that cannot be read give no page; their text is written to ``unreadable_dir``.
    """
    fields = StructType([*schemas.SEARCH_RESPONSES.fields, StructField(UNREADABLE, StringType())])
    documents = spark.read.text(path).where(F.trim("value") != "")
    parsed = documents.select("value", F.from_json("value", fields, {"columnNameOfCorruptRecord": UNREADABLE}).alias("page"))
    readable = F.col("page").isNotNull() & F.col(f"page.{UNREADABLE}").isNull()
    write_table(parsed.where(~readable).select(F.col("value").alias("document")), unreadable_dir)
    return distinct_pages(parsed.where(readable).select("page.*").drop(UNREADABLE))
