"""Arriving files as a stream, and running a stream until the files present are consumed.

A table's arriving files are the Parquet files named ``<table>*.parquet`` in one folder; the
stored table itself is the first such file. Each is read with the table's declared schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobsift import schemas


def arriving(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    each_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process every file present now, one micro-batch at a time, then stop.

    Progress lives in ``checkpoint``: a restarted call resumes after the last finished batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(each_batch)
        .start()
    )
    query.awaitTermination()
