"""Session settings and shared working folders.

Jobs that write intermediate files (round trips, staged reports, streaming
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session with no such setting gets a private temporary folder, so a cluster
job never writes to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a registry job wants on a large cluster.  Adaptive execution sizes
# shuffle partitions from the data and splits skewed join partitions at run
# time; a single hot state or practice address must not pin one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "provider-analytics", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh temporary folder, registered as
    its checkpoint directory; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="provider-analytics-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the checkpoint root, so that what follows starts from stored rows."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_path(spark: SparkSession, label: str) -> str:
    """A fixed folder path under the checkpoint root, where each run adds a new snapshot."""
    return f"{checkpoint_root(spark)}/{label}"
