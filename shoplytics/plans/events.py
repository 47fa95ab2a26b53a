"""Named queries over the raw event log (``event_messages``).

Each function takes ``(spark, folder)``, reads the tables it needs from the
folder and returns a lazy DataFrame with the query's columns. The raw table is
read with only the columns a query uses; decoding, windowing and aggregation
are built-in expressions planned by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.events import encode_event_json, utc_day
from shoplytics.operators import events as ev
from shoplytics.operators import features, kpis, sessions
from shoplytics.operators.ranking import with_positions
from shoplytics.session import run_dir
from shoplytics.sources.sinks import publish_to_folder, write_table
from shoplytics.sources.tables import read_event_messages


def _events(spark: SparkSession, folder: str, keep: tuple[str, ...] = (),
            fields: tuple[str, ...] = ev.EVENT_FIELDS) -> DataFrame:
    return ev.decode_events(read_event_messages(spark, folder), keep=keep, fields=fields)


# Decoded fields per query family: the reader converts only these.
PRODUCT_FIELDS = ("product_id", "event_type")
FUNNEL_FIELDS = ("user_id", "product_id", "event_type")
TREND_FIELDS = ("event_type", "event_time")
USER_TIME_FIELDS = ("user_id", "event_type", "event_time")


def parse_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into typed event fields; bad messages as null rows."""
    return _events(spark, folder, keep=("partition", "offset"))


def invalid_event_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine invalid messages with the first reason each fails.

    The rows are written to the ``quarantine`` folder (a new run folder when
    none is given) and read back from there.
    """
    target = quarantine or os.path.join(run_dir(spark, "invalid_event_messages"), "quarantine")
    write_table(ev.invalid_messages(read_event_messages(spark, folder)), target)
    return spark.read.parquet(target)


def event_type_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw event-type spelling, its normalized form and how often it occurs."""
    return ev.event_type_audit(_events(spark, folder, fields=("event_type",)))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered more than once, by retries or replays."""
    return ev.duplicate_payloads(read_event_messages(spark, folder))


def event_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delay of event time behind record time, per UTC hour of record time."""
    return ev.lateness_profile(read_event_messages(spark, folder))


def product_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per product and raw event type over the whole log."""
    return kpis.product_event_counts(_events(spark, folder, fields=PRODUCT_FIELDS))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """All product and type counts ranked from the most frequent down."""
    counts = kpis.product_event_counts(_events(spark, folder, fields=PRODUCT_FIELDS))
    order = [F.col("event_count").desc(), F.col("product_id").asc_nulls_first(),
             F.col("event_type").asc_nulls_first()]
    ranked = with_positions(counts, order)
    # Sorting on the ranking order reuses the range partitioning: no shuffle.
    return ranked.select("position", "product_id", "event_type", "event_count").orderBy(*order)


def event_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Events per one-minute window and raw type, in time order."""
    trends = kpis.event_trends(_events(spark, folder, fields=TREND_FIELDS))
    return trends.orderBy("window_start", F.col("event_type").asc_nulls_first())


def event_trends_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Events per one-minute window and type, each distinct payload once.

    Payloads are reduced to distinct values before decoding, so a retried or
    replayed message is neither parsed nor counted twice.
    """
    payloads = ev.distinct_payloads(read_event_messages(spark, folder))
    trends = kpis.event_trends(ev.decode_events(payloads, fields=TREND_FIELDS))
    return trends.orderBy("window_start", F.col("event_type").asc_nulls_first())


def funnel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per one-minute window and raw type (sketch)."""
    return kpis.funnel_summary(_events(spark, folder, fields=USER_TIME_FIELDS))


def funnel_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users per one-minute window and raw type."""
    return kpis.funnel_summary_exact(_events(spark, folder, fields=USER_TIME_FIELDS))


def funnel_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per funnel stage per minute and the stage-to-stage ratios."""
    return kpis.funnel_conversion_rates(_events(spark, folder, fields=USER_TIME_FIELDS))


def user_engagement_features(spark: SparkSession, folder: str) -> DataFrame:
    """One churn feature row per user, with the low-engagement label."""
    return features.user_engagement_features(_events(spark, folder, fields=USER_TIME_FIELDS))


def product_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: funnel events and distinct clickers, carters and buyers."""
    return kpis.product_funnel_counts(_events(spark, folder, fields=FUNNEL_FIELDS))


def window_features_from_events(spark: SparkSession, folder: str) -> DataFrame:
    """One churn feature row per minute straight from events, labelled by purchases."""
    return features.window_features_from_events(_events(spark, folder, fields=USER_TIME_FIELDS))


def daily_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and raw type: events, distinct users and distinct products."""
    return kpis.daily_event_summary(_events(spark, folder))


def hourly_product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour, the ten most-clicked products."""
    return kpis.hourly_product_leaderboard(_events(spark, folder, fields=("product_id", *TREND_FIELDS)))


def daily_active_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per UTC day and raw type (sketch)."""
    return kpis.daily_active_users_approx(_events(spark, folder, fields=USER_TIME_FIELDS))


def event_replay_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replay timed events as one producer-format JSON message each.

    Messages are written as text lines to ``target`` (a new run folder when
    none is given), with no key, and read back from there.
    """
    timed = _events(spark, folder).where(F.col("event_time").isNotNull())
    messages = timed.select(encode_event_json(F.col("user_id"), F.col("product_id"),
                                              F.col("event_type"), F.col("event_time")).alias("value"))
    out = target or os.path.join(run_dir(spark, "event_replay_publish"), "messages")
    publish_to_folder(messages, out)
    return spark.read.text(out)


def product_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: distinct users at each funnel stage and the stage-to-stage ratios."""
    return kpis.product_conversion_rates(_events(spark, folder, fields=FUNNEL_FIELDS))


def late_arrivals_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute window: events, and those recorded more than two minutes after it closed."""
    return kpis.late_arrivals_per_window(_events(spark, folder, keep=("timestamp",), fields=("event_time",)))


def product_trend_window(spark: SparkSession, folder: str) -> DataFrame:
    """Events per product, one-minute window and normalized type, for a product's trend chart."""
    return kpis.product_trends(_events(spark, folder, fields=("product_id", "event_type", "event_time")))


def funnel_stage_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and one-minute window, seconds from the first click to cart and purchase."""
    return kpis.stage_latency(_events(spark, folder, fields=("user_id", "event_type", "event_time")))


def next_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products that users most often turn to next."""
    return sessions.next_products(_events(spark, folder, fields=("user_id", "product_id", "event_time")))


def write_decoded_events(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Decode the raw log once into a typed table partitioned by UTC event day.

    Many reports over the same log can then scan typed columns (with filter
    pushdown and partition pruning on ``day``) instead of decoding JSON each
    time. Messages without an event time go to the ``day=null`` partition
    (Spark's default partition name). Returns the written table.
    """
    decoded = _events(spark, folder, keep=("partition", "offset", "timestamp"))
    with_day = decoded.withColumn("day", utc_day(F.col("event_time")))
    with_day.write.mode("overwrite").partitionBy("day").parquet(target)
    return spark.read.parquet(target)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products in users' carts that they haven't bought since."""
    return kpis.abandoned_carts(_events(spark, folder))


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each day's new users come back each number of days later."""
    return kpis.retention_cohorts(_events(spark, folder, fields=("user_id", "event_time")))
