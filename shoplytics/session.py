"""Spark session setup and the shared working folder.

All times in this library are UTC instants. Parsing, windowing and calendar
bucketing are written so they do not depend on the session time zone, but
sessions built here pin it to UTC anyway so that displayed values read as UTC.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state for the long-running aggregates.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``shuffle_partitions`` should track the cluster's cores and data size; a
    stateful streaming query keeps the value from its first checkpoint. For
    large batch inputs set it high (a few times the cores) and let adaptive
    execution coalesce small partitions and split skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state, sinks and models.

    Taken from ``spark.checkpoint.dir``. When that is unset on a local master
    (tests, a laptop), a fresh temporary folder is made and registered; on a
    cluster an unset value is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="shoplytics-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the working folder for one job run."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def kept_path(spark: SparkSession, kind: str, source: str) -> str:
    """Where a model or table derived from the table at ``source`` is kept: the same place in every run."""
    return os.path.join(work_dir(spark), kind, hashlib.sha1(source.encode()).hexdigest()[:16])
