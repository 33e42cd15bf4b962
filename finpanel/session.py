"""Spark session and shared work-folder helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "finpanel", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for the warehouse jobs.

    Adaptive execution coalesces shuffle partitions towards 128 MB each
    (sized by bytes rather than spread for the most tasks) and splits skewed
    join partitions. On a cluster the initial shuffle partition count is
    high, so that even the raw-fact shuffles of a very large input start with
    partitions that fit in executor memory; a local master gets twice its
    core count. Scans split files at 256 MB. Session time is UTC. Any `conf`
    given overrides these settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(2 * (os.cpu_count() or 4)) if (master or "").startswith("local") else "2000",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where jobs keep
    checkpoints, stream progress and their published tables.

    A local session without the setting gets a fresh folder of its own; a
    cluster session without it is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running warehouse jobs")
    folder = tempfile.mkdtemp(prefix="finpanel-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared work folder."""
    return "/".join([shared_work_dir(spark), "finpanel", *parts])


__all__ = ["build_session", "shared_work_dir", "job_folder"]
