"""Tables that micro-batches revise: a batch rewrites only the partitions it touches.

The rows of those partitions are first written whole beside the table, then put
in their place. A batch that stopped half-way is finished from that copy when
it is replayed, so its events are never added twice and no partition is lost. A
table therefore belongs to one stream and its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.sinks import BATCH_COLUMN, path_exists

HOUR = "event_hour"  # hours since 1970 of a row's window


def _place_staged(spark: SparkSession, path: str, by: list[str], batch_id: int) -> bool:
    """Put what a batch has staged in its place; False if it hasn't staged anything yet."""
    staging = f"{path.rstrip('/')}-staging"
    own = f"{staging}/{BATCH_COLUMN}={batch_id}"
    if not (path_exists(spark, own) and path_exists(spark, f"{staging}/_SUCCESS")):
        return False
    (spark.read.parquet(own).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))
    return True


def revise_partitions(spark: SparkSession, path: str, by: list[str], batch_id: int, revised: Callable[[], DataFrame],
                      spread: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Put the rows that ``revised`` returns in place of all partitions (by the columns ``by``) in which they lie.

    ``spread`` deals the rows to tasks; by default one task writes all of a partition.
    """
    if not _place_staged(spark, path, by, batch_id):
        rows = revised()
        rows = spread(rows) if spread else rows.repartition(*by)
        (rows.withColumn(BATCH_COLUMN, F.lit(batch_id))
         .write.mode("overwrite").partitionBy(BATCH_COLUMN).parquet(f"{path.rstrip('/')}-staging"))
        _place_staged(spark, path, by, batch_id)


def merge_by_hour(changes: DataFrame, path: str, combined: dict[str, Column], batch_id: int) -> None:
    """Merge a batch's rows into a table that is partitioned by the hour of ``window_start``.

    Rows that agree in all columns but those of ``combined`` become one, in
    which each of these is what its aggregate makes of the stored and the new
    values, such as a sum of counts. Nulls agree with nulls.
    """
    spark = changes.sparkSession
    hour = F.floor(F.unix_seconds("window_start") / 3600)
    changes = changes.withColumn(HOUR, hour).persist()
    try:
        hours = [row[0] for row in changes.select(HOUR).distinct().collect()]

        def merged() -> DataFrame:
            rows = changes
            if path_exists(spark, path):
                rows = rows.unionByName(spark.read.schema(changes.schema).parquet(path).where(F.col(HOUR).isin(hours)))
            keys = [c for c in changes.columns if c not in combined]
            return rows.groupBy(*keys).agg(*(total.alias(name) for name, total in combined.items()))

        revise_partitions(spark, path, [HOUR], batch_id, merged)
    finally:
        changes.unpersist()


def read_merged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table kept by :func:`merge_by_hour`; none if no batch has written to it yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, {HOUR} bigint").parquet(path).drop(HOUR)


EVENT_KEYS = ["event_day", "user_id", "product_id", "event_type", "event_time"]
ARCHIVE_PARTITIONS = ["event_day", "bucket"]
ARCHIVE_SCHEMA = "user_id int, product_id int, event_type string, event_time timestamp, event_day date, bucket int"
BUCKETS = 16  # parts of a day, by the events' hash
MAX_FILES = 16  # a bucket to which so many batches have added is rewritten in one go
TASK_ROWS = 250_000  # events that a task compares or writes, about


def read_event_archive(spark: SparkSession, path: str) -> DataFrame:
    """The events stored by :func:`archive_batch`; none if no batch has written any yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def _by_place(rows: DataFrame, largest: int, total: int) -> DataFrame:
    """Deal archive rows to tasks by day and bucket, in as many parts as the ``largest`` of these needs."""
    parts = -(-largest // TASK_ROWS)
    part = F.pmod(F.xxhash64("event_time", "user_id"), F.lit(max(parts, 1)))
    return rows.repartition(_tasks(rows.sparkSession, total), *ARCHIVE_PARTITIONS, part)


def _tasks(spark: SparkSession, rows: int) -> int:
    return max(-(-rows // TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions")))


def archive_batch(events: DataFrame, path: str, batch_id: int, buckets: int = BUCKETS, max_files: int = MAX_FILES,
                  rows: int = 0) -> None:
    """Add those of ``events`` that the archive, partitioned by day and bucket, doesn't hold yet.

    Events are compared only with the buckets in which they would lie. Each
    batch adds a file to these, or several if it is large; a bucket to which
    ``max_files`` batches have added is instead written anew together with the
    batch's events. ``buckets`` can't change once the archive exists. A batch
    that is replayed adds nothing twice. ``rows``, about the number of events,
    sets how many tasks share them, so that a large batch needs no more memory
    in a task than a small one.
    """
    spark = events.sparkSession
    _place_staged(spark, path, ARCHIVE_PARTITIONS, batch_id)
    bucket = F.pmod(F.xxhash64(*EVENT_KEYS), F.lit(buckets)).cast("int")
    place = F.concat_ws("/", *ARCHIVE_PARTITIONS)
    keys = [*EVENT_KEYS, "bucket"]
    fresh = (events.select(*EVENT_KEYS).withColumn("bucket", bucket)
             .repartition(_tasks(spark, rows), *keys).distinct().persist())
    try:
        places = {row["place"]: row["count"] for row in fresh.groupBy(place.alias("place")).count().collect()}
        stored = read_event_archive(spark, path).where(place.isin([*places]))
        new = fresh.join(stored, keys, "left_anti")
        full = {}
        if path_exists(spark, path):
            written = F.regexp_replace("_metadata.file_name", r"^part-\d+-", "")  # the same in all files of one batch
            files = stored.select(place.alias("place"), written.alias("written")).groupBy("place").agg(
                F.count_distinct("written").alias("batches"), F.count(F.lit(1)).alias("events"))
            full = {row["place"]: row["events"] + places[row["place"]] for row in files.where(F.col("batches") >= max_files).collect()}
        added = {name: count for name, count in places.items() if name not in full}
        (_by_place(new.where(~place.isin([*full])), max(added.values(), default=0), sum(added.values()))
         .write.mode("append").partitionBy(*ARCHIVE_PARTITIONS).parquet(path))
        if full:  # last, as it takes away files that the comparison above reads
            revise_partitions(spark, path, ARCHIVE_PARTITIONS, batch_id,
                              lambda: stored.where(place.isin([*full])).unionByName(new.where(place.isin([*full]))),
                              lambda rows: _by_place(rows, max(full.values()), sum(full.values())))
    finally:
        fresh.unpersist()
