"""Session settings and the shared storage location of written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the engine is designed for: adaptive execution re-plans joins and partition
# counts from measured sizes, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming state (all-time hourly and duplicate counts) lives in RocksDB on local
    # disk, checkpointed with the query, rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "portico", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus ``conf``); the UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.  When neither
    is set, a local session gets a fresh temporary folder; a cluster session stops with an
    error, since its executors could not see each other's local files.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="portico-"))
    return context.getCheckpointDir()


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), "portico", f"{label}-{uuid.uuid4().hex[:12]}")
