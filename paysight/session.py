"""Session helpers: shared work folders for sinks, streams and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    which is then registered as the session's checkpoint folder; on a cluster
    a missing setting is an error, because executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="paysight-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's tables under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path


# Settings the reports are designed for on a large cluster: adaptive execution
# re-plans joins from runtime sizes, coalesces small shuffle partitions and
# splits skewed ones; times are kept in UTC; streaming state lives in RocksDB
# rather than on the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "paysight", master: str | None = None, **settings) -> SparkSession:
    """A session with the recommended settings; keyword settings override them.

    Use keys with dots replaced by double underscores, for example
    ``spark__sql__shuffle__partitions="2000"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    merged = dict(CLUSTER_SETTINGS)
    merged.update({key.replace("__", "."): str(value) for key, value in settings.items()})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
