"""Structured Streaming jobs over the event topic and scoring requests.

Each job takes a streaming DataFrame of raw messages (from Kafka or a file
replay), reuses the batch operators for decoding and aggregation, and writes
through an idempotent sink keyed by the micro-batch id. All jobs checkpoint,
so a stopped query resumes its state and offsets; a replayed batch replaces
its own output instead of adding to it.

The snapshot jobs run in complete mode with no watermark, as the
dashboards expect: late events of any age revise their window, at the price
of state that grows with the number of windows. ``upsert_trends``,
``user_summaries`` and ``product_summaries`` take events of any age too but keep
no state: they merge each batch's partial results into a stored table.
``watermarked_trends`` drops events that come too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.churn import risk_level, round_probability
from shoplytics.functions.events import normalize_event_type, utc_day
from shoplytics.operators import kpis
from shoplytics.operators.events import EVENT_FIELDS, decode_events, decode_raw_events, invalid_messages
from shoplytics.operators.model import predict
from shoplytics.schema import WINDOW_WIDTH
from shoplytics.sources.merged import archive_batch, merge_by_hour
from shoplytics.sources.sinks import BatchWriter, append_batch, print_batch

TRIGGERS = {"available_now": {"availableNow": True}, "once": {"once": True}}
# Decoded fields the jobs read: the JSON reader converts only these.
TREND_FIELDS = ("event_type", "event_time")
USER_TIME_FIELDS = ("user_id", "event_type", "event_time")


def _start(writer, trigger: str | None, name: str | None) -> StreamingQuery:
    """Start a query. ``trigger``: None (as fast as possible), 'available_now',
    'once', or a processing-time interval such as '10 seconds'."""
    if trigger in TRIGGERS:
        writer = writer.trigger(**TRIGGERS[trigger])
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _foreach_batch(stream: DataFrame, mode: str, checkpoint: str,
                   handler: Callable[[DataFrame, int], None], trigger: str | None,
                   name: str | None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    return _start(writer, trigger, name)


def console_events(messages: DataFrame, checkpoint: str, output: str | BatchWriter, printed: bool = True,
                   trigger: str | None = None) -> StreamingQuery:
    """Print every decoded message, untruncated, and emit it once to the output table.

    A batch that is replayed after a stop is printed again but stored once.
    Rows carry the four payload fields as sent (the time as text). No state.
    """
    decoded = decode_raw_events(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not printed:
            return append_batch(batch, output, batch_id)
        rows = batch.persist()  # decoded once for both
        try:
            print_batch(rows)
            append_batch(rows, output, batch_id)
        finally:
            rows.unpersist()

    return _foreach_batch(decoded, "append", checkpoint, handle, trigger, "event_console")


def running_product_counts(messages: DataFrame, checkpoint: str, output: str | BatchWriter,
                           trigger: str | None = None) -> StreamingQuery:
    """Keep all-time counts per (product, raw type); store the whole sorted table each batch."""
    counts = kpis.product_event_counts(decode_events(messages, fields=("product_id", "event_type")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.orderBy(F.col("event_count").desc()), output, batch_id)

    return _foreach_batch(counts, "complete", checkpoint, handle, trigger, "product_counts")


def trend_snapshots(messages: DataFrame, checkpoint: str, output: str | BatchWriter, width: str = WINDOW_WIDTH,
                    trigger: str | None = None) -> StreamingQuery:
    """Count events per window and raw type; store the whole result each batch.

    No watermark: a late event of any age revises its window.
    """
    trends = kpis.event_trends(decode_events(messages, fields=TREND_FIELDS), width)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.orderBy("window_start"), output, batch_id)

    return _foreach_batch(trends, "complete", checkpoint, handle, trigger, "event_trends")


def funnel_snapshots(messages: DataFrame, checkpoint: str, output: str | BatchWriter, width: str = WINDOW_WIDTH,
                     trigger: str | None = None) -> StreamingQuery:
    """Estimate distinct users per window and raw type; store each batch's snapshot.

    Every row of a snapshot carries the same ``batch_time``, the processing
    time at which the batch was written.
    """
    funnel = kpis.funnel_summary(decode_events(messages, fields=USER_TIME_FIELDS), width)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("batch_time", F.current_timestamp())
        append_batch(stamped, output, batch_id)

    return _foreach_batch(funnel, "complete", checkpoint, handle, trigger, "funnel_summary")


def archive_events(messages: DataFrame, checkpoint: str, archive: str, quarantine: str | BatchWriter,
                   trigger: str | None = None) -> StreamingQuery:
    """Keep every valid event once in a day-partitioned archive; set invalid messages aside.

    Events are compared by their decoded values, with the type normalized, so
    a message sent again in any spelling adds nothing, however late it comes.
    """
    decoded = decode_events(messages, keep=("partition", "offset"), with_reason=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # decoded once for both tables
        try:
            append_batch(invalid_messages(rows), quarantine, batch_id)
            valid = rows.dropna(subset=list(EVENT_FIELDS))
            archive_batch(valid.withColumn("event_type", normalize_event_type(F.col("event_type")))
                          .withColumn("event_day", utc_day(F.col("event_time"))), archive, batch_id, rows=rows.count())
        finally:
            rows.unpersist()

    return _foreach_batch(decoded, "append", checkpoint, handle, trigger, "event_archive")


def exact_funnel(messages: DataFrame, checkpoint: str, target: str, width: str = WINDOW_WIDTH,
                 trigger: str | None = None) -> StreamingQuery:
    """Exact distinct users per window and raw type, merged into a keyed table.

    Users are first deduplicated per (window, type) in the state store (state
    spread over many keys, unlike one growing set per group), then counted.
    A count only ever grows, so the larger of the stored and the new one holds.
    """
    windowed = kpis.time_window(decode_events(messages, fields=USER_TIME_FIELDS), width)
    firsts = windowed.dropDuplicates(["window_start", "window_end", "event_type", "user_id"])
    counts = (firsts.groupBy("window_start", "window_end", "event_type")
              .agg(F.count("user_id").alias("unique_users")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_by_hour(batch, target, {"unique_users": F.max("unique_users")}, batch_id)

    return _foreach_batch(counts, "update", checkpoint, handle, trigger, "funnel_exact")


def upsert_trends(messages: DataFrame, checkpoint: str, target: str, width: str = WINDOW_WIDTH,
                  trigger: str | None = None) -> StreamingQuery:
    """Keep a keyed table of counts per window and raw type current, however late events come.

    Each batch's own counts are added to the hours they belong to; no state is kept.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = kpis.event_trends(decode_events(batch, fields=TREND_FIELDS), width)
        merge_by_hour(counts, target, {"count": F.sum("count")}, batch_id)

    return _foreach_batch(messages, "append", checkpoint, handle, trigger, "trend_upsert")


def user_summaries(messages: DataFrame, checkpoint: str, target: str, width: str = WINDOW_WIDTH,
                   trigger: str | None = None) -> StreamingQuery:
    """Keep a table of mergeable summaries of each window's distinct users, by normalized type."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        summaries = kpis.user_sketches(decode_events(batch, fields=USER_TIME_FIELDS), width)
        merge_by_hour(summaries, target, {"users": F.hll_union_agg("users")}, batch_id)

    return _foreach_batch(messages, "append", checkpoint, handle, trigger, "user_summaries")


def product_summaries(messages: DataFrame, checkpoint: str, target: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a table of mergeable summaries of each UTC day's most frequent products."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        summaries = kpis.product_sketches(decode_events(batch, fields=("product_id", "event_time")))
        merge_by_hour(summaries, target, {"products": kpis.merged_products("products")}, batch_id)

    return _foreach_batch(messages, "append", checkpoint, handle, trigger, "product_summaries")


def watermarked_trends(messages: DataFrame, checkpoint: str, output: str, width: str = WINDOW_WIDTH,
                       lateness: str = "2 minutes", trigger: str | None = None) -> StreamingQuery:
    """Count events per window and raw type, emitting each window once when it closes.

    A window closes when the watermark (the latest event time seen minus
    ``lateness``) passes its end; events arriving after that are dropped and
    the window's state is freed. The file sink commits each batch exactly once.
    """
    events = decode_events(messages, fields=TREND_FIELDS).withWatermark("event_time", lateness)
    windowed = events.groupBy(F.window("event_time", width).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("count"))
    rows = windowed.select("event_type", "count", F.col("w.start").alias("window_start"),
                           F.col("w.end").alias("window_end"))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _start(writer, trigger, "trend_watermarked")


def streaming_churn(messages: DataFrame, model: PipelineModel, checkpoint: str, output: str,
                    width: str = WINDOW_WIDTH, trigger: str | None = None) -> StreamingQuery:
    """Score every event-time window with the churn model as the stream grows.

    The stream keeps one distinct-user sketch per window and stage (views and
    cart adds); each batch scores the current windows with the model, loaded
    once by the caller, and stores the scored snapshot.
    """
    staged = kpis.time_window(decode_events(messages, fields=USER_TIME_FIELDS), width).withColumn(
        "stage", normalize_event_type(F.col("event_type")))
    per_window = staged.groupBy("window_start", "window_end").agg(
        F.approx_count_distinct(F.when(F.col("stage") == "click", F.col("user_id")), kpis.SKETCH_RSD)
        .alias("num_views"),
        F.approx_count_distinct(F.when(F.col("stage") == "add_to_cart", F.col("user_id")), kpis.SKETCH_RSD)
        .alias("num_cart_adds"),
    )
    features = per_window.withColumn(
        "session_duration",
        (F.unix_micros(F.col("window_end")) - F.unix_micros(F.col("window_start"))) / F.lit(1e6))

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = predict(model, batch).select(
            "window_start", "window_end", "num_views", "num_cart_adds", "session_duration",
            round_probability(F.col("probability")).alias("churn_probability"),
            risk_level(F.col("probability")).alias("churn_risk_level"))
        append_batch(scored, output, batch_id)

    return _foreach_batch(features, "complete", checkpoint, handle, trigger, "churn_scoring")


def request_scoring(requests: DataFrame, score: Callable[[DataFrame], DataFrame], checkpoint: str,
                    output: str, trigger: str | None = None) -> StreamingQuery:
    """Validate and score requests as they arrive; no state.

    ``score`` maps a batch of requests to result rows (with ``valid`` and
    ``reason``). Each batch is stored whole under ``output/all``, rejected
    requests under ``output/quarantine`` and scored ones under
    ``output/results``, all keyed by batch id.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        results = score(batch).persist()
        try:
            append_batch(results, f"{output}/all", batch_id)
            append_batch(results.where(~F.col("valid")).select("request_id", "reason"),
                         f"{output}/quarantine", batch_id)
            append_batch(results.where(F.col("valid")), f"{output}/results", batch_id)
        finally:
            results.unpersist()

    return _foreach_batch(requests, "append", checkpoint, handle, trigger, "request_scoring")
