"""Named queries over the snapshot history tables the streaming jobs write.

``funnel_snapshots`` and ``trend_snapshots`` receive a streaming aggregate's
whole result every micro-batch; ``stored_predictions`` receives the scored
windows of every dashboard refresh. These queries reduce, reshape and rank
that history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.functions.churn import risk_level, round_probability
from shoplytics.operators import features, history
from shoplytics.operators.events import decode_events
from shoplytics.operators.kpis import event_trends
from shoplytics.operators.ranking import newest_rows
from shoplytics.session import kept_path
from shoplytics.sources.sinks import read_versioned, write_version
from shoplytics.sources.tables import (
    FUNNEL_SNAPSHOTS, read_event_messages, read_funnel_snapshots, read_stored_predictions, read_trend_snapshots, table_path)

DASHBOARD_ROWS = 100


def funnel_regroup_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel history summed per window and normalized event type."""
    return history.funnel_regroup_sum(read_funnel_snapshots(spark, folder))


def funnel_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest written count per window and raw event type."""
    return history.latest_snapshot(read_funnel_snapshots(spark, folder))


def window_features_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Churn features per window from the latest snapshot of each stage."""
    return features.window_features_latest(read_funnel_snapshots(spark, folder))


def window_features_summed(spark: SparkSession, folder: str) -> DataFrame:
    """Churn features per window from all history rows summed per stage."""
    return features.window_features_summed(read_funnel_snapshots(spark, folder))


def training_windows_no_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Churn training rows per window: mean stage counts, no-purchase label."""
    return features.training_windows_no_purchase(read_funnel_snapshots(spark, folder))


def funnel_count_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """History rows whose count fell below an earlier snapshot (lost state)."""
    return history.count_regressions(read_funnel_snapshots(spark, folder))


def trend_history_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """Event-count history collapsed to one row per window and type."""
    return history.trend_history_collapse(read_trend_snapshots(spark, folder))


def latest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 funnel history rows, as the dashboard lists them."""
    order = [F.col("window_end").desc(), F.col("window_start").desc(), F.col("batch_time").desc(),
             F.col("event_type").asc_nulls_first(), F.col("unique_users").desc()]
    rows = newest_rows(read_funnel_snapshots(spark, folder), order, DASHBOARD_ROWS)
    return rows.select("position", "window_start", "window_end", "event_type", "unique_users", "batch_time")


def latest_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 event-count history rows, as the dashboard lists them."""
    order = [F.col("window_end").desc(), F.col("window_start").desc(),
             F.col("event_type").asc_nulls_first(), F.col("count").desc()]
    rows = newest_rows(read_trend_snapshots(spark, folder), order, DASHBOARD_ROWS)
    return rows.select("position", "event_type", "count", "window_start", "window_end")


PREDICTION_ORDER = ["window_end", "batch_time", "window_start", "churn_probability", "num_views",
                    "num_cart_adds", "churn_risk", "session_duration"]


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 stored churn predictions, as the dashboard lists them."""
    order = [F.col(c).desc() for c in PREDICTION_ORDER]
    rows = newest_rows(read_stored_predictions(spark, folder), order, DASHBOARD_ROWS)
    return rows.select("position", "num_views", "num_cart_adds", "session_duration", "window_start",
                       "window_end", "churn_risk", "churn_probability", "batch_time")


def churn_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 100 stored predictions reversed into an oldest-first series."""
    newest = latest_predictions(spark, folder)
    oldest_first = Window.orderBy(F.col("position").desc())
    return (newest.select(F.row_number().over(oldest_first).cast("int").alias("position"),
                          "window_end", "churn_probability")
            .orderBy("position"))


def latest_prediction_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent stored score of each window, and how often it was stored.

    One ``max`` over a struct ordered by the tie-break columns picks the row,
    so the reduction is a map-side-combined aggregate, not a sort.
    """
    preds = read_stored_predictions(spark, folder)
    best = F.max(F.struct("batch_time", "churn_probability", "num_views", "num_cart_adds",
                          "session_duration")).alias("_best")
    reduced = preds.groupBy("window_start", "window_end").agg(best, F.count(F.lit(1)).alias("refreshes"))
    return reduced.select("window_start", "window_end",
                          *[F.col(f"_best.{c}").alias(c) for c in
                            ("num_views", "num_cart_adds", "session_duration", "churn_probability",
                             "batch_time")],
                          "refreshes")


def prediction_risk_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored probability with its risk tier and two-place rounding."""
    preds = read_stored_predictions(spark, folder)
    return preds.select("window_start", "window_end", "batch_time",
                        round_probability(F.col("churn_probability")).alias("probability"),
                        risk_level(F.col("churn_probability")).alias("risk_level"))


def prediction_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dashboard refresh: windows stored, counts per risk tier, mean score."""
    preds = read_stored_predictions(spark, folder).withColumn(
        "_level", risk_level(F.col("churn_probability")))
    return preds.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("_level") == "High", True)).alias("high"),
        F.count(F.when(F.col("_level") == "Medium", True)).alias("medium"),
        F.count(F.when(F.col("_level") == "Low", True)).alias("low"),
        F.avg("churn_probability").alias("mean_probability"),
        F.max("window_end").alias("newest_window_end"),
    )


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per refresh and window, the change of the stored churn probability."""
    return history.prediction_drift(read_stored_predictions(spark, folder))


def event_trend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Windows with far more or fewer events than their type had in the hour before."""
    return history.trend_alerts(read_trend_snapshots(spark, folder))


def funnel_history_compaction(spark: SparkSession, folder: str, history_path: str | None = None) -> DataFrame:
    """Write the funnel history without replaced old snapshots as the new version of its compacted table, and return it.

    A reader of that table sees the version before until the new one is complete.
    """
    path = history_path or kept_path(spark, "funnel_history", table_path(folder, FUNNEL_SNAPSHOTS))
    write_version(history.compact_funnel(read_funnel_snapshots(spark, folder)), path)
    return read_versioned(spark, path)


def churn_prediction_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How often windows of each predicted risk level really ended without a purchase, per day."""
    return history.churn_outcomes(latest_prediction_per_window(spark, folder), window_features_latest(spark, folder))


def trend_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and types whose stored event counts differ from the event log."""
    events = decode_events(read_event_messages(spark, folder), fields=("event_type", "event_time"))
    return history.audit_trends(event_trends(events), trend_history_collapse(spark, folder))
