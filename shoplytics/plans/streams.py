"""Named streaming queries, run over a stored table replayed as a stream.

Each function starts its streaming job on the folder's table with an
``availableNow`` trigger, waits until the stream has consumed everything
present, and returns the job's output read back from its sink. Every run uses
a new run folder for checkpoint and output under the shared working folder;
the same jobs run unchanged against Kafka through
:func:`shoplytics.sources.streams.read_kafka_messages`.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import kpis
from shoplytics.plans.churn import REQUEST_RESULT_COLUMNS, saved_session_model, score_requests
from shoplytics.session import run_dir
from shoplytics.sources.merged import read_event_archive, read_merged
from shoplytics.sources.sinks import BATCH_COLUMN, latest_batch, read_batches
from shoplytics.sources.streams import from_offsets, read_file_stream
from shoplytics.sources.tables import EVENT_MESSAGES, SCORE_REQUESTS, table_path
from shoplytics.streaming import jobs

# Files that a replay reads in one micro-batch.
MAX_FILES_PER_TRIGGER = 200
PRODUCT_SUMMARY = "struct<sketch: binary, maxItemsTracked: int, itemDataType: int, itemDataTypeDDL: string>"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start stateful queries with ``partitions`` state partitions (default: the cores).

    A streaming query fixes its shuffle and state partition count when its
    checkpoint is created; a replay of a stored table sizes it to the cluster
    rather than to whatever the session default is. The session setting is
    restored once the query has started.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(spark: SparkSession, start) -> None:
    """Start a query (``start()`` returns it) and wait until it has read everything."""
    with state_partitions(spark):
        query = start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _messages(spark: SparkSession, folder: str, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    stream = read_file_stream(spark, table_path(folder, EVENT_MESSAGES), MAX_FILES_PER_TRIGGER)
    return from_offsets(stream, starting_offsets)


def event_console_stream(spark: SparkSession, folder: str,
                         starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Every message decoded once with the fixed four-field schema, as printed."""
    base = run_dir(spark, "event_console_stream")
    output = os.path.join(base, "events")
    messages = _messages(spark, folder, starting_offsets)
    _run(spark, lambda: jobs.console_events(messages, os.path.join(base, "checkpoint"), output,
                                            trigger="available_now"))
    return read_batches(spark, output).drop(BATCH_COLUMN)


def clean_event_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event once, from an archive partitioned by UTC day; invalid messages are set aside."""
    base = run_dir(spark, "clean_event_archive")
    archive = os.path.join(base, "events")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.archive_events(messages, os.path.join(base, "checkpoint"), archive,
                                            os.path.join(base, "quarantine"), trigger="available_now"))
    return read_event_archive(spark, archive).select("event_day", "user_id", "product_id", "event_type", "event_time")


def product_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per product and raw type: the last stored snapshot."""
    base = run_dir(spark, "product_counts_stream")
    output = os.path.join(base, "event_counts")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.running_product_counts(messages, checkpoint, output, trigger="available_now"))
    return latest_batch(spark, output).orderBy(F.col("event_count").desc())


def event_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts per raw type, late events included: the last snapshot."""
    base = run_dir(spark, "event_trends_stream")
    output = os.path.join(base, "event_trends")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.trend_snapshots(messages, checkpoint, output, trigger="available_now"))
    return latest_batch(spark, output).orderBy("window_start", F.col("event_type").asc_nulls_first())


def funnel_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per minute and raw type: the last stamped snapshot."""
    base = run_dir(spark, "funnel_stream")
    output = os.path.join(base, "funnel_summary")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.funnel_snapshots(messages, checkpoint, output, trigger="available_now"))
    return latest_batch(spark, output).select("window_start", "window_end", "event_type", "unique_users",
                                              "batch_time")


def funnel_stream_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per minute and raw type, as merged into the funnel table."""
    base = run_dir(spark, "funnel_stream_exact")
    target = os.path.join(base, "funnel_exact")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.exact_funnel(messages, checkpoint, target, trigger="available_now"))
    return read_merged(spark, target, "window_start timestamp, window_end timestamp, event_type string, unique_users bigint")


def trend_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed per-window count table after adding every batch's counts to the hours it touched."""
    base = run_dir(spark, "trend_table_upsert")
    target = os.path.join(base, "event_trends")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.upsert_trends(messages, checkpoint, target, trigger="available_now"))
    return read_merged(spark, target, "window_start timestamp, window_end timestamp, event_type string, count bigint")


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated users of every hour and of the 24 hours up to its end, per normalized type, from stored minute summaries."""
    base = run_dir(spark, "rolling_active_users")
    target = os.path.join(base, "user_summaries")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.user_summaries(messages, os.path.join(base, "checkpoint"), target, trigger="available_now"))
    return kpis.rolling_users(read_merged(
        spark, target, "window_start timestamp, window_end timestamp, event_type string, users binary"))


def weekly_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each day, the ten most frequent products of the week up to its end, from stored daily summaries."""
    base = run_dir(spark, "weekly_top_products")
    target = os.path.join(base, "product_summaries")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.product_summaries(messages, os.path.join(base, "checkpoint"), target, trigger="available_now"))
    return kpis.rolling_top_products(read_merged(spark, target, f"window_start timestamp, products {PRODUCT_SUMMARY}"))


def trend_stream_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute counts per raw type with a two-minute lateness limit, each window once."""
    base = run_dir(spark, "trend_stream_watermarked")
    output = os.path.join(base, "event_trends")
    checkpoint = os.path.join(base, "checkpoint")
    messages = _messages(spark, folder)
    _run(spark, lambda: jobs.watermarked_trends(messages, checkpoint, output, trigger="available_now"))
    return spark.read.schema("event_type string, count bigint, window_start timestamp, "
                             "window_end timestamp").parquet(output)


def streaming_churn_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Churn scores of every event-time minute from sketches the stream keeps."""
    model = saved_session_model(spark, folder)
    base = run_dir(spark, "streaming_churn_scoring")
    output = os.path.join(base, "window_scores")
    checkpoint = os.path.join(base, "checkpoint")
    _run(spark, lambda: jobs.streaming_churn(_messages(spark, folder), model, checkpoint, output,
                                             trigger="available_now"))
    return latest_batch(spark, output)


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests validated and scored as they arrive, one row per request."""
    model = saved_session_model(spark, folder)
    base = run_dir(spark, "score_request_stream")
    output = os.path.join(base, "scored")
    requests = read_file_stream(spark, table_path(folder, SCORE_REQUESTS), MAX_FILES_PER_TRIGGER)
    checkpoint = os.path.join(base, "checkpoint")
    _run(spark, lambda: jobs.request_scoring(requests, lambda batch: score_requests(model, batch), checkpoint,
                                             output, trigger="available_now"))
    return read_batches(spark, os.path.join(output, "all")).select(*REQUEST_RESULT_COLUMNS)
