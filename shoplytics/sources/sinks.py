"""Sinks: Parquet tables, idempotent per-batch appends, JDBC tables, console.

A streaming micro-batch can be replayed after a failure. Every per-batch sink
here is keyed by the batch id, so writing a batch again replaces its rows
instead of adding a second copy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
BatchWriter = Callable[[DataFrame, int], None]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as a Parquet table."""
    df.write.mode(mode).parquet(path)
    return path


def append_batch(df: DataFrame, path: str | BatchWriter, batch_id: int) -> None:
    """Store one micro-batch under its own ``batch_id`` partition.

    Dynamic partition overwrite replaces only that partition, so a replayed
    batch leaves exactly one copy of its rows. Instead of a path, a writer
    that takes the rows and the batch id can be given, such as
    :func:`jdbc_writer`.
    """
    if callable(path):
        return path(df, batch_id)
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN)
     .parquet(path))


def read_batches(spark, path: str) -> DataFrame:
    """All rows written by :func:`append_batch`, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_batch(spark, path: str) -> DataFrame:
    """The rows of the newest batch written by :func:`append_batch`.

    The filter is on the partition column, so only that batch's files are read.
    """
    batches = read_batches(spark, path)
    newest = batches.agg(F.max(BATCH_COLUMN)).first()[0]
    return batches.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_id: int | None = None) -> None:
    """Append rows to a JDBC table, optionally stamped with ``batch_id``.

    Credentials come from ``properties``; none are built in. To make a
    replayed batch idempotent, delete that batch id in the target first.
    """
    out = df if batch_id is None else df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    out.write.jdbc(url, table, mode="append", properties=properties or {})


def jdbc_writer(url: str, table: str, properties: dict[str, str] | None = None) -> BatchWriter:
    """A job output that appends every micro-batch, stamped with its id, to a database table."""
    return lambda df, batch_id: append_jdbc(df, url, table, properties, batch_id)


def print_batch(df: DataFrame) -> None:
    """Print every row whole, as a line of JSON.

    The executors write the lines and compress them some thousands at a time.
    The console takes these blocks one partition after the other, however
    large the batch.
    """
    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = "".join(f"{line}\n" for line in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"lines": [zlib.compress(text.encode(), 1)]})

    lines = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    blocks = lines.mapInArrow(compressed, "lines binary").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks.count()  # makes all partitions at once; the loop below asks for one at a time
        for block in blocks.toLocalIterator(prefetchPartitions=True):
            print(zlib.decompress(block[0]).decode(), end="")
    finally:
        blocks.unpersist()


VERSION_PREFIX = "version="


def versioned_path(path: str, version: int) -> str:
    return os.path.join(path, f"{VERSION_PREFIX}{version}")


def _committed_versions(spark, path: str) -> list[int]:
    """Versions of a table whose write finished (a _SUCCESS marker exists)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def read_versioned(spark, path: str) -> DataFrame | None:
    """The newest committed version of a table, or None if there is none."""
    versions = _committed_versions(spark, path)
    return spark.read.parquet(versioned_path(path, versions[-1])) if versions else None


def write_version(table: DataFrame, path: str) -> int:
    """Replace a table by a new version of it and return the version's number.

    Readers see the version before until the new one is complete. Older
    versions stay, for readers that still use them.
    """
    version = max(_committed_versions(table.sparkSession, path), default=0) + 1
    table.write.mode("overwrite").parquet(versioned_path(path, version))
    return version


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish a ``value`` column as keyless Kafka messages (needs the Kafka connector)."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def publish_to_folder(messages: DataFrame, path: str) -> str:
    """Write a ``value`` column as text lines, one message per line."""
    messages.select("value").write.mode("overwrite").text(path)
    return path
