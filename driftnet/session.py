"""Session construction and the shared working folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "driftnet", partitions: int = 8) -> SparkSession:
    """A session with the settings every job assumes: UTC clock, AQE, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs keep their stores, snapshots and checkpoints under ``spark.checkpoint.dir``. When a
    local session has none, a private folder is made for it; a cluster session without the
    setting is an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="driftnet-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, or Spark's usual one where it is chosen automatically."""
    setting = spark.conf.get("spark.sql.shuffle.partitions", "200")
    return int(setting) if setting.isdigit() else 200


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
