"""Stream sources: the event topic and scoring requests.

Production reads the topic from Kafka. The same message layout (``partition``,
``offset``, ``timestamp``, ``value``, ...) can also arrive as Parquet files in
a folder, which lets a stored table be replayed as a stream; both give the
same streaming DataFrame, so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.tables import as_utc_instants


def read_kafka_messages(spark: SparkSession, brokers: str, topic: str,
                        starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                        min_partitions: int | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Spark Kafka connector on the classpath).

    ``starting_offsets`` is ``earliest``, ``latest`` or Kafka's JSON offset
    map; a restarted query resumes from its checkpoint instead. Messages that
    left the topic unread fail the query, unless ``options`` sets
    ``failOnDataLoss`` to false.
    ``min_partitions`` splits topic partitions into more read tasks when the
    topic has fewer partitions than the cluster has cores.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table as they appear.

    The schema is taken from the files once, when the query is defined. Each
    file is processed exactly once over the query's life; the checkpoint
    remembers which.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if not _is_directory(spark, path):
        # A file stream watches a folder; a single-file table is named by a
        # one-item glob of its folder instead.
        parent, name = path.rstrip("/").rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_utc_instants(reader.parquet(path))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def from_offsets(messages: DataFrame, starting_offsets: dict[int, int] | None) -> DataFrame:
    """Keep messages at or after a starting offset of their partition.

    Partitions missing from the map start at their beginning. Used for file
    replays; Kafka applies its own ``startingOffsets``.
    """
    if not starting_offsets:
        return messages
    start = F.lit(0).cast("bigint")
    for partition, offset in starting_offsets.items():
        start = F.when(F.col("partition") == partition, F.lit(offset).cast("bigint")).otherwise(start)
    return messages.where(F.col("offset") >= start)
