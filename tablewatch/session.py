"""Session helpers: a tuned local session and shared work folders for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tablewatch",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC session time, AQE with skew-join
    splitting, and no web UI. On a cluster, pass the cluster's master and let its own
    ``spark.checkpoint.dir`` stand."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or a directory already set on the context).
    Only a local-mode session without one gets a fresh folder of its own; a cluster session
    without a shared checkpoint folder is an error, because a machine-local folder would not
    survive the loss of an executor."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can all reach")
    folder = tempfile.mkdtemp(prefix="tablewatch-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
