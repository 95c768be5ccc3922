"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job from silently changing shape when a file carries an
extra or a missing column, and it lets the streaming jobs read arriving files at all.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOBS = StructType(
    [
        StructField("jobkey", StringType(), False),
        StructField("jobtitle", StringType()),
        StructField("company", StringType()),
        StructField("formatted_location", StringType()),
        StructField("url", StringType()),
        StructField("posted_at", TimestampType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("snippet", StringType()),
        StructField("sponsored", BooleanType()),
        StructField("expired", BooleanType()),
        StructField("search_title", ArrayType(StringType())),
        StructField("search_location", ArrayType(StringType())),
        StructField("finished_processing", BooleanType()),
        StructField("html_posting", StringType()),
        StructField("degree_classification", StringType()),
    ]
)

JOBS_COLUMNS = [f.name for f in JOBS.fields]

HIT = StructType(
    [
        StructField("jobkey", StringType()),
        StructField("jobtitle", StringType()),
        StructField("company", StringType()),
        StructField("formatted_location", StringType()),
        StructField("url", StringType()),
        StructField("date", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("snippet", StringType()),
        StructField("sponsored", BooleanType()),
        StructField("expired", BooleanType()),
    ]
)

HIT_PAYLOAD = [f.name for f in HIT.fields if f.name not in ("jobkey", "date")]

SEARCH_RESPONSES = StructType(
    [
        StructField("run_id", LongType()),
        StructField("request_ord", LongType()),
        StructField("search_title", StringType()),
        StructField("search_location", StringType()),
        StructField("result_start", LongType()),
        StructField("totalResults", LongType()),
        StructField("error", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("results", ArrayType(HIT)),
    ]
)

POSTING_PAGES = StructType(
    [
        StructField("url", StringType()),
        StructField("html", StringType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampType()),
    ]
)

SEARCH_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("task", StringType()),
        StructField("job_title", StringType()),
        StructField("locations", ArrayType(StringType())),
        StructField("requested_at", TimestampType()),
        StructField("verbose", BooleanType()),
    ]
)

GAZETTEER = StructType(
    [
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("subcountry", StringType()),
        StructField("geonameid", LongType()),
    ]
)

METROS = StructType(
    [
        StructField("metro_ord", IntegerType()),
        StructField("metro", StringType()),
        StructField("metro_lat", DoubleType()),
        StructField("metro_lon", DoubleType()),
    ]
)

TABLES = {
    "jobs": JOBS,
    "search_responses": SEARCH_RESPONSES,
    "posting_pages": POSTING_PAGES,
    "search_runs": SEARCH_RUNS,
    "gazetteer": GAZETTEER,
    "metros": METROS,
}
