"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables or cut lineage put their output under the folder that
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "salarium",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a SparkSession with the settings these jobs expect.

    AQE is on so that joins are re-planned from runtime sizes, small shuffle
    partitions are coalesced and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory set on the context).
    Raises when neither is set: on a cluster the folder must be shared storage,
    so it has to be configured, never guessed.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and written tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a table folder under ``<checkpoint dir>/salarium``."""
    return "/".join([checkpoint_root(spark), "salarium", *parts])


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (never reused, never cleared)."""
    return workspace(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_local_checkpoint_dir(spark: SparkSession, root: str) -> None:
    """Set a checkpoint folder when none is configured, in local runs only: on a
    cluster other machines don't see ``root``, so jobs there ask for a shared one."""
    if not spark.sparkContext.master.startswith("local"):
        return
    if not spark.conf.get(_CHECKPOINT_KEY, None) and not spark.sparkContext.getCheckpointDir():
        os.makedirs(root, exist_ok=True)
        spark.sparkContext.setCheckpointDir(root)
