"""Readers for the shop's tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder (a
single file or a directory of part files). Readers return lazy DataFrames, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw messages as a stream source delivers them.
EVENT_MESSAGES = "event_messages"
# Append-only history written by the streaming funnel job.
FUNNEL_SNAPSHOTS = "funnel_snapshots"
# Append-only history written by the streaming event-count job.
TREND_SNAPSHOTS = "trend_snapshots"
# Churn scores appended by each dashboard refresh.
STORED_PREDICTIONS = "stored_predictions"
# Labelled sessions for churn training.
TRAINING_SESSIONS = "training_sessions"
# Scoring requests as received.
SCORE_REQUESTS = "score_requests"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def utc_instant(wall_clock: Column) -> Column:
    """A timestamp without time zone, read as a UTC wall clock, as an instant.

    Independent of the session time zone: the wall clock is first moved from
    UTC into the session zone, then cast (which reads it in that zone).
    """
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall_clock).cast("timestamp")


def as_utc_instants(df: DataFrame) -> DataFrame:
    """Turn every ``timestamp_ntz`` column (stored UTC wall clocks) into a timestamp."""
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    return df.withColumns({name: utc_instant(F.col(name)) for name in ntz}) if ntz else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder; stored UTC wall clocks become timestamps."""
    return as_utc_instants(spark.read.parquet(table_path(folder, name)))


def read_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw messages of the event topic."""
    return read_table(spark, folder, EVENT_MESSAGES)


def read_funnel_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FUNNEL_SNAPSHOTS)


def read_trend_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TREND_SNAPSHOTS)


def read_stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STORED_PREDICTIONS)


def read_training_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled sessions."""
    return read_table(spark, folder, TRAINING_SESSIONS)


def read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests as received."""
    return read_table(spark, folder, SCORE_REQUESTS)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole database table, split into parallel range reads when a
    numeric ``partition_column`` and its bounds are given. Credentials come
    from ``properties``."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Run a query in the database and read its result (for example a pushed-down top-k)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def table_stamp(spark: SparkSession, path: str) -> str:
    """Size and modification time of every file of a table, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, stamps = fs.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        stamps.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return ",".join(sorted(stamps))
