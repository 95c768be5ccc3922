"""Writers for postings snapshots and side outputs.

Every table version goes to a folder of its own; nothing is written over an input. A folder is
complete once Spark's commit has written its ``_SUCCESS`` marker, which is how a restarted job
tells a finished batch from one that was cut short.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Rows per output file for postings snapshots; keeps files near a few hundred MB at scale.
MAX_RECORDS_PER_FILE = 2_000_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new folder ``path`` (fails if it already exists)."""
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark output (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def folder_bytes(spark: SparkSession, files: list[str]) -> int:
    """Size on disk of ``files``, looked up folder by folder."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = {file.rsplit("/", 1)[0] for file in files}
    paths = [jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    return sum(path.getFileSystem(conf).getContentSummary(path).getLength() for path in paths)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def attempt_path(root: str, seq: int, tag: str = "") -> str:
    """A fresh folder for one attempt at version ``seq`` under ``root``."""
    import uuid

    middle = f"-{tag}" if tag else ""
    return f"{root}/{seq:06d}{middle}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """version -> folder of its committed attempt, for folders named by ``attempt_path``."""
    done: dict[int, str] = {}
    for name in list_children(spark, root):
        head = name.split("-")[0]
        if not head.isdigit():
            continue
        seq = int(head)
        path = f"{root}/{name}"
        if seq not in done and is_complete(spark, path):
            done[seq] = path
    return done


def write_once(spark: SparkSession, root: str, build: Callable[[], DataFrame]) -> str:
    """Folder under ``root`` that holds the committed result of ``build``.

    A result committed earlier is used as it is. What a stopped attempt left is passed over.
    """
    done = committed_versions(spark, root)
    if done:
        return done[max(done)]
    path = attempt_path(root, 0)
    write_table(build(), path)
    return path
