"""Spark session defaults and output locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive timestamps read as UTC wall clock,
# adaptive execution for skew and partition sizing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wayledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_defaults(spark)
    return spark


def apply_session_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on (safe on an existing session)."""
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.execution.arrow.pyspark.enabled",
    ):
        spark.conf.set(key, SESSION_DEFAULTS[key])


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and checkpoints.

    The cluster names its shared folder in ``spark.checkpoint.dir``; when that is
    unset, the warehouse folder is used.  Without either, a job on several machines
    would scatter its files over local disks, so it fails here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_cluster = not spark.sparkContext.master.startswith("local")
        if on_cluster and (root.startswith("file:") or "://" not in root):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``Dataset.checkpoint()`` has a reliable folder; return it."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_root(spark), "wayledger-checkpoints")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "wayledger-runs", job, uuid.uuid4().hex)
