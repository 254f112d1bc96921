"""Session settings the jobs are tuned for, and the shared working folder.

Jobs that write (the stored fact, quarantine tables, streaming checkpoints, upsert targets)
need a folder that every executor can reach.  That folder is the cluster's checkpoint folder,
``spark.checkpoint.dir``; the library reads it from the session and only falls back to a
folder under the SQL warehouse when the session names none.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins and shuffle partition counts from
# runtime sizes and splits skewed join partitions (one product holds a large share of all order
# lines); times are UTC wall clocks; streaming state lives in RocksDB (off-heap, spills to local
# disk, checkpointed incrementally) because deduplication and join state grows with the data.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut the lineage of iterative jobs; Spark removes them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ovenworks", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_driver_local(master: str, folder: str) -> bool:
    """Whether only the driver's machine can be sure to see a folder: a local path on a cluster."""
    return not re.fullmatch(r"local(\[.*\])?", master) and re.match(r"file:|/|[^:]*$", folder) is not None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set under the warehouse if it has none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    try:
        context = spark.sparkContext
    except Exception:
        # A remote session has no local SparkContext: use the folder under the warehouse.
        return root
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if is_driver_local(context.master, root):
        raise ValueError(f"executors can't reach {root}: set spark.checkpoint.dir to a shared folder")
    context.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of one job under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ovenworks/{purpose}/{run_id or uuid.uuid4().hex}"
