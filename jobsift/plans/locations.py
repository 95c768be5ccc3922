"""Location jobs: the stored location list, the request grid and its coverage by landed pages."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from jobsift.operators import locations as L
from jobsift.session import checkpoint_root
from jobsift.sources.snapshots import attempt_path, committed_versions, write_table
from jobsift.sources.tables import read_gazetteer, read_responses, read_runs

log = logging.getLogger(__name__)

LOCATION_LIST = StructType([StructField("location", StringType())])

# CSV options under which every label round-trips exactly: every field quoted, quotes doubled,
# no white space trimmed on either side.
CSV_OPTIONS = {
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "false",
    "encoding": "UTF-8",
}


def locations_materialize(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    country: str = L.DEFAULT_COUNTRY,
    fmt: str = "parquet",
) -> DataFrame:
    """The location list of ``country``, built once and stored at ``target``.

    Without a ``target``, calls for the same tables folder, country and format share one copy under
    the shared folder. When ``target`` already holds a committed list it is read and returned as stored, never
    rebuilt or refreshed; what a stopped call left there is passed over. ``fmt`` is 'parquet' or 'csv' (quoted so labels keep their commas,
    quotes and padding).
    """
    if target is None:
        source = hashlib.sha256(f"{base_dir.rstrip('/')}\n{country}\n{fmt}".encode()).hexdigest()[:16]
        target = f"{checkpoint_root(spark)}/jobsift/locations-{source}"
    def write(path: str) -> None:
        labels = L.country_locations(read_gazetteer(spark, base_dir), country)
        if fmt == "csv":
            labels.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        else:
            write_table(labels, path)

    done = committed_versions(spark, target)
    path = done[0] if done else attempt_path(target, 0)
    if not done:
        write(path)
        log.info("location list written to %s", path)
    if fmt == "csv":
        return spark.read.schema(LOCATION_LIST).options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(LOCATION_LIST).parquet(path)


def request_grid(spark: SparkSession, base_dir: str, country: str = L.DEFAULT_COUNTRY) -> DataFrame:
    """Every scrape request expanded into its ordered searches."""
    return L.request_grid(read_runs(spark, base_dir), read_gazetteer(spark, base_dir), country)


def search_coverage(spark: SparkSession, base_dir: str, country: str = L.DEFAULT_COUNTRY) -> DataFrame:
    """Requested searches against landed ones, with page counts and label agreement."""
    grid = L.request_grid(read_runs(spark, base_dir), read_gazetteer(spark, base_dir), country)
    return L.search_coverage(grid, read_responses(spark, base_dir).select("run_id", "request_ord", "search_location", "result_start"))
