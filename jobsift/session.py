"""Session settings and the shared work folder.

Jobs that write (snapshots, quarantine, map datasets, checkpoints) write under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a cluster. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a cluster may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "jobsift", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder; a cluster session without it is an
    error, since a machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="jobsift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the SparkContext's folder; point it at the same root.
        sc.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared root for one job run."""
    return f"{checkpoint_root(spark)}/jobsift/{name}-{uuid.uuid4().hex[:12]}"
