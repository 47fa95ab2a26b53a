"""Churn feature tables built from funnel history or from events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.churn import label_low_engagement, label_no_purchase
from shoplytics.functions.events import normalize_event_type, seconds_between
from shoplytics.operators.history import WINDOW_KEYS, funnel_regroup_sum, latest_snapshot
from shoplytics.operators.kpis import distinct_users, stage_pivot, time_window
from shoplytics.schema import STAGE_FEATURES, STAGES, WINDOW_WIDTH

COUNT_FEATURES = [STAGE_FEATURES[s] for s in STAGES]


def _window_rows(wide: DataFrame, counts_type: str) -> DataFrame:
    return wide.select(
        *WINDOW_KEYS,
        *[F.col(c).cast(counts_type).alias(c) for c in COUNT_FEATURES],
        seconds_between(F.col("window_start"), F.col("window_end")).alias("session_duration"),
    )


def window_features_latest(funnel: DataFrame) -> DataFrame:
    """One feature row per window from the latest snapshot of each stage.

    Types are normalized, null types dropped; per (window, type) the row with
    the greatest batch_time wins (largest count on ties). Stages missing from a
    window count 0; other types only make the window's row exist.
    """
    normalized = (funnel.withColumn("stage", normalize_event_type(F.col("event_type")))
                  .where(F.col("stage").isNotNull()))
    latest = latest_snapshot(normalized, type_column="stage")
    return _window_rows(stage_pivot(latest, WINDOW_KEYS, "unique_users"), "bigint")


def window_features_summed(funnel: DataFrame) -> DataFrame:
    """One feature row per window, summing every history row per stage."""
    summed = funnel_regroup_sum(funnel).withColumnRenamed("event_type", "stage")
    return _window_rows(stage_pivot(summed, WINDOW_KEYS, "unique_users"), "bigint")


def training_windows_no_purchase(funnel: DataFrame) -> DataFrame:
    """Training rows per window: mean stage counts over all snapshots, labelled.

    Only exact spellings of the stages count (no normalization). ``churned`` is
    1 when the window has no purchase.
    """
    typed = funnel.where(F.col("event_type").isNotNull())
    means = typed.groupBy(*WINDOW_KEYS).agg(*[
        F.coalesce(F.avg(F.when(F.col("event_type") == s, F.col("unique_users"))), F.lit(0.0))
        .alias(STAGE_FEATURES[s]) for s in STAGES])
    return _window_rows(means, "double").withColumn(
        "churned", label_no_purchase(F.col("num_purchases")))


def window_features_from_events(events: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """One feature row per event-time window, with exact distinct users per stage.

    Every window with any event gets a row; ``churned`` is 1 when no user
    purchased in it.
    """
    staged = time_window(events, width).withColumn("stage", normalize_event_type(F.col("event_type")))
    per_stage = distinct_users(staged, [*WINDOW_KEYS, "stage"])
    wide = _window_rows(stage_pivot(per_stage, WINDOW_KEYS, "unique_users"), "bigint")
    return wide.withColumn("churned", label_no_purchase(F.col("num_purchases")))


def user_engagement_features(events: DataFrame) -> DataFrame:
    """One feature row per user over the whole log, with the low-engagement label.

    Stage counts include repeats and events without a time; the duration is
    the span between the user's first and last timed event (null with none).
    """
    staged = (events.where(F.col("user_id").isNotNull())
              .withColumn("stage", normalize_event_type(F.col("event_type"))))
    per_user = staged.groupBy("user_id").agg(
        *[F.count(F.when(F.col("stage") == s, True)).alias(STAGE_FEATURES[s]) for s in STAGES],
        seconds_between(F.min("event_time"), F.max("event_time")).alias("session_duration"),
    )
    return per_user.withColumn(
        "churn", label_low_engagement(F.col("num_views"), F.col("num_cart_adds")))


def churn_features(funnel: DataFrame, snapshots: str = "latest") -> DataFrame:
    """One feature row per window from funnel history.

    ``snapshots`` says how repeated snapshots of a (window, stage) combine:
    ``latest`` keeps the newest, ``sum`` adds them all (normalized types) and
    ``mean`` averages them (exact type spellings, with the no-purchase label).
    """
    if snapshots == "latest":
        return window_features_latest(funnel)
    if snapshots == "sum":
        return window_features_summed(funnel)
    if snapshots == "mean":
        return training_windows_no_purchase(funnel)
    raise ValueError(f"snapshots must be 'latest', 'sum' or 'mean', not {snapshots!r}")
