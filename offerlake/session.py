"""Session settings the library relies on, and the shared work folder.

All times are read and reported in UTC, so plans pin the session time zone.
Outputs that plans write for themselves (streaming checkpoints, written
tables) go under the cluster's shared checkpoint folder, taken from the
session's ``spark.checkpoint.dir``. Where that is unset, a local run creates and
registers a fresh local folder, and a run on a cluster fails with a clear error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates and months are UTC throughout)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str = "offerlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the library expects: UTC, adaptive execution on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, registered if unset."""
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="offerlake-")
    context.setCheckpointDir(local)
    return context.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/offerlake/{purpose}-{uuid.uuid4().hex}"
