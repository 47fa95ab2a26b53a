"""Reducing append-only snapshot history tables.

A streaming job in complete mode appends its whole result every micro-batch,
so one (window, type) has many rows. These operators collapse that history.
They are keyed aggregates; the look-back for count regressions is a
two-level prefix scan over slices of batch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.churn import risk_level
from shoplytics.functions.events import normalize_event_type, utc_day

WINDOW_KEYS = ["window_start", "window_end"]


def funnel_regroup_sum(funnel: DataFrame) -> DataFrame:
    """Sum ``unique_users`` per window and normalized type; null types dropped.

    Spellings that differ only in case or outer white space merge. Every
    snapshot and repeated row is added, as the live scorer does.
    """
    return (funnel.withColumn("event_type", normalize_event_type(F.col("event_type")))
            .where(F.col("event_type").isNotNull())
            .groupBy(*WINDOW_KEYS, "event_type")
            .agg(F.sum("unique_users").alias("unique_users")))


def latest_snapshot(funnel: DataFrame, type_column: str = "event_type") -> DataFrame:
    """Per (window, type): the row with the greatest batch_time.

    Ties on batch_time keep the largest ``unique_users``. One ``max`` over a
    struct per group: map-side partial aggregation, no sort, no window.
    """
    latest = F.max(F.struct("batch_time", "unique_users")).alias("_latest")
    return (funnel.groupBy(*WINDOW_KEYS, type_column).agg(latest)
            .select(*WINDOW_KEYS, type_column,
                    F.col("_latest.unique_users").alias("unique_users"),
                    F.col("_latest.batch_time").alias("batch_time")))


# Batch-time span of one slice when looking back over a group's snapshots.
REGRESSION_SLICE_MICROS = 60 * 1_000_000


def count_regressions(funnel: DataFrame, slice_micros: int = REGRESSION_SLICE_MICROS) -> DataFrame:
    """Snapshot rows whose count fell below an earlier snapshot of the same group.

    Groups are (window_start, raw event_type); null types are skipped.
    ``previous_max`` is the largest count among rows with a strictly earlier
    batch_time. Repeated rows are reduced first, so each distinct
    (window, type, batch_time, count) is reported once.

    The running maximum is a two-level prefix scan, so a group holding a large
    share of all snapshots is not funnelled through one task: snapshots are
    cut into slices of batch time; within a slice a window function looks
    back over earlier rows, and across slices a prefix maximum over per-slice
    maxima (one row per slice) supplies everything before the slice.
    """
    group = ["window_start", "event_type"]
    rows = (funnel.where(F.col("event_type").isNotNull())
            .select(*group, "batch_time", "unique_users").distinct()
            .withColumn("_at", F.unix_micros(F.col("batch_time")))
            .withColumn("_slice", F.floor(F.col("_at") / F.lit(slice_micros))))
    within = Window.partitionBy(*group, "_slice").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_slice", F.max("unique_users").over(within))
    earlier_slices = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (rows.groupBy(*group, "_slice").agg(F.max("unique_users").alias("_slice_max"))
              .withColumn("_before", F.max("_slice_max").over(earlier_slices))
              .select(*group, "_slice", "_before"))
    joined = rows.join(slices, [*group, "_slice"])
    previous = F.greatest(F.col("_in_slice"), F.col("_before"))
    return (joined.withColumn("previous_max", previous)
            .where(F.col("unique_users") < F.col("previous_max"))
            .select("window_start", "event_type", "batch_time", "unique_users", "previous_max"))


def trend_history_collapse(trends: DataFrame) -> DataFrame:
    """Per (window, raw type): the largest count, rows seen and distinct counts."""
    return trends.groupBy(*WINDOW_KEYS, "event_type").agg(
        F.max("count").alias("max_count"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("count").alias("distinct_counts"),
    )


def prediction_drift(predictions: DataFrame) -> DataFrame:
    """How far each window's churn probability moved since the last refresh that held the window."""
    refreshed = (predictions.groupBy("batch_time", *WINDOW_KEYS)
                 .agg(F.max("churn_probability").alias("churn_probability")))
    earlier = Window.partitionBy(*WINDOW_KEYS).orderBy("batch_time")
    return (refreshed.withColumn("previous_batch_time", F.lag("batch_time").over(earlier))
            .withColumn("previous_probability", F.lag("churn_probability").over(earlier))
            .withColumn("drift", F.col("churn_probability") - F.col("previous_probability")))


def trend_alerts(trends: DataFrame, look_back: int = 60, factor: int = 3) -> DataFrame:
    """Windows whose event count is over ``factor`` times their type's median before, or under its like part.

    The median is that of the ``look_back`` windows just before; windows with
    fewer before them give no alert. A window counts with its largest snapshot.
    """
    counts = (trends.where(F.col("event_type").isNotNull())
              .withColumn("event_type", normalize_event_type(F.col("event_type")))
              .groupBy("event_type", *WINDOW_KEYS).agg(F.max("count").alias("count")))
    before = Window.partitionBy("event_type").orderBy(*WINDOW_KEYS).rowsBetween(-look_back, -1)
    alert = (F.when(F.col("count") > factor * F.col("baseline"), "spike")
             .when(factor * F.col("count") < F.col("baseline"), "drop"))
    earlier = counts.withColumn("before", F.sort_array(F.collect_list("count").over(before)))  # look_back at most
    full = earlier.where(F.size("before") == look_back)
    median = (F.get("before", F.lit((look_back - 1) // 2)) + F.get("before", F.lit(look_back // 2))) / 2
    return full.withColumn("baseline", median).withColumn("alert", alert).where(F.col("alert").isNotNull()).drop("before")


def compact_funnel(funnel: DataFrame, keep_hours: int = 24) -> DataFrame:
    """The funnel history without old snapshots that newer ones of the same window and raw type replace.

    All rows of the last ``keep_hours`` before the newest batch stay. Of older
    ones the latest stays (of several the one with most users), if its group
    has no newer row.
    """
    newest = funnel.agg(F.max("batch_time")).first()[0]
    recent = F.col("batch_time") >= F.lit(newest) - F.expr(f"INTERVAL {keep_hours} HOURS")
    columns = [*WINDOW_KEYS, "event_type", "unique_users", "batch_time"]
    last = (funnel.groupBy(*WINDOW_KEYS, "event_type").agg(F.max(F.struct("batch_time", "unique_users")).alias("last"))
            .select(*WINDOW_KEYS, "event_type", "last.*"))
    return funnel.where(recent).select(*columns).union(last.where(~recent).select(*columns))


def churn_outcomes(predictions: DataFrame, windows: DataFrame) -> DataFrame:
    """Per day and risk level, how many windows with a prediction ended without a purchase.

    ``predictions`` has one row per window, as has ``windows`` with ``num_purchases``.
    """
    matched = predictions.join(windows.select(*WINDOW_KEYS, "num_purchases"), WINDOW_KEYS)
    return (matched.groupBy(utc_day(F.col("window_start")).alias("day"), risk_level(F.col("churn_probability")).alias("churn_risk_level"))
            .agg(F.count("*").alias("windows"), F.count_if(F.col("num_purchases") == 0).alias("churned"),
                 F.avg((F.col("num_purchases") == 0).cast("int")).alias("churn_rate"), F.avg("churn_probability").alias("mean_probability")))


def audit_trends(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Windows and raw types whose stored count differs from the event log's, with ``missing`` events."""
    both = (logged.select(*WINDOW_KEYS, "event_type", F.col("count").alias("logged"), F.lit(0).cast("long").alias("stored"))
            .union(stored.select(*WINDOW_KEYS, "event_type", F.lit(0), "max_count")))
    return (both.groupBy(*WINDOW_KEYS, "event_type").agg(F.max("logged").alias("logged"), F.max("stored").alias("stored"))
            .withColumn("missing", F.col("logged") - F.col("stored")).where("missing <> 0"))
