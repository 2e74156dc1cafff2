"""Session settings and the shared folder jobs write intermediate data to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry at any scale: adaptive execution (runtime
# re-planning, partition coalescing, skew splits, size-checked broadcasts), UTC
# as the session zone and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "postmill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Intermediate tables and stream checkpoints go there, never to a
    machine-local folder, so they survive the loss of an executor. A session
    in local mode without the setting gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postmill-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/postmill/{label}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for names (views, databases) owned by one run."""
    return uuid.uuid4().hex[:12]


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where a plan reads the same intermediate result more than once
    (a self-join, a union of two branches): without it each branch recomputes
    the whole upstream, scans and shuffles included. The checkpoint also cuts
    the lineage, so a lost executor never forces a recomputation from the
    sources.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
