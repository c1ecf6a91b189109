"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows may hold long texts; a batch of 10,000 would take an executor's memory outside the heap.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, so it must be a folder that every
    executor can reach (HDFS, object store, shared mount).  Where it is unset, a local session
    gets a new temporary folder; on a cluster that is an error, as executors could not read it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local") \
            and not spark.sparkContext.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="trailstar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


_RUN_FOLDERS: dict[str, str] = {}


def run_folder(spark: SparkSession) -> str:
    """A folder under the checkpoint root that belongs to this application run."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_FOLDERS:
        _RUN_FOLDERS[app] = f"{checkpoint_root(spark)}/trailstar-{app}-{uuid.uuid4().hex[:8]}"
    return _RUN_FOLDERS[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one staged table of this run."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:10]}"
