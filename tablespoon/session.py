"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts
# from runtime sizes and splits skewed join partitions (one customer places about a tenth
# of all orders); timestamps are naive local times, so the session zone is pinned.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "tablespoon",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings above.

    On a cluster leave ``master`` unset and let the launcher choose it; give
    ``shuffle_partitions`` as roughly shuffle bytes / 128 MB for the largest stage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots, outcome tables and streaming checkpoints below it, so
    the folder must be visible to every executor (HDFS, object store, NFS).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | Callable[[], str]) -> str:
    """Use the configured checkpoint folder, or ``fallback`` (a path, or a function
    that makes one) when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = fallback() if callable(fallback) else fallback
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job.

    Every run writes to its own folder and never over its input, so a rerun after
    a failure starts clean and a half-written run is never read by mistake.
    """
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
