"""A churn model that learns day by day: naive Bayes over binned session features.

All it knows are counts of churned and staying sessions for each bin, so a new
day is learned by adding its counts, and what the model knew before any day is
a running sum over the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.events import utc_day
from shoplytics.operators.model import usable_rows

FINE_COUNTS = 64  # view counts below this have a bin each; larger ones share bins by magnitude
SHARE_BINS = 20


def _bins() -> Column:
    views = F.greatest(F.col("num_views"), F.lit(0))
    share = F.col("num_cart_adds") / (views + 1)
    return F.array(
        F.struct(F.lit("views").alias("feature"),
                 F.when(views < FINE_COUNTS, views).otherwise(FINE_COUNTS + F.floor(F.log2(views))).alias("bin")),
        F.struct(F.lit("cart_share").alias("feature"), F.floor(share * SHARE_BINS).alias("bin")),
        F.struct(F.lit("duration").alias("feature"),
                 F.floor(F.log2(F.greatest(F.col("session_duration"), F.lit(0)) + 1)).alias("bin")))


def daily_counts(sessions: DataFrame) -> DataFrame:
    """Sessions, churned and staying ones per day and combination of bins; incomplete sessions are left out."""
    return (usable_rows(sessions).where("started_at IS NOT NULL")
            .groupBy(utc_day(F.col("started_at")).alias("day"), _bins().alias("bins"))
            .agg(F.count("*").alias("sessions"), F.count_if(F.col("churn") == 1).alias("churned"),
                 F.count_if(F.col("churn") == 0).alias("stayed")))


def bin_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """The model itself: churned and staying sessions for each bin of each feature (and ``keys``)."""
    return (counts.select(*keys, "churned", "stayed", F.inline("bins")).groupBy(*keys, "feature", "bin")
            .agg(F.sum("churned").alias("churned"), F.sum("stayed").alias("stayed")))


def _odds(churned: str, stayed: str) -> Column:
    return F.ln((F.col(churned) + 1) / (F.col(stayed) + 1))


def score_sessions(sessions: DataFrame, model: DataFrame) -> DataFrame:
    """``(session_id, churn_probability, prediction)`` of complete sessions, by a model made with :func:`bin_counts`.

    A session counts as churning from more than even odds. A bin that the model
    has never seen speaks for neither side.
    """
    everyone = model.where("feature = 'views'").agg(  # each session has one bin of each feature
        F.coalesce(F.sum("churned"), F.lit(0)).alias("all_churned"), F.coalesce(F.sum("stayed"), F.lit(0)).alias("all_stayed")).first()
    prior = F.ln(F.lit((everyone["all_churned"] + 1) / (everyone["all_stayed"] + 1)))
    known = model.select("feature", "bin", _odds("churned", "stayed").alias("odds"))
    score = F.sum(F.coalesce("odds", F.lit(0.0)) - prior) + prior
    # Sessions with the same bins score alike, so only combinations of bins are looked up.
    binned = usable_rows(sessions).select("session_id", _bins().alias("bins"))
    scored = (binned.select("bins").distinct().select("bins", F.inline("bins")).join(known, ["feature", "bin"], "left")
              .groupBy("bins").agg(score.alias("score")))
    return binned.join(scored, "bins").select(
        "session_id", (1 / (1 + F.exp(-F.col("score")))).alias("churn_probability"), (F.col("score") > 0).cast("int").alias("prediction"))


def test_then_learn(counts: DataFrame) -> DataFrame:
    """Per day, how well the model of all earlier days predicts it: ``day, sessions, learned_from, accuracy``.

    ``accuracy`` is null while the earlier days don't hold both labels.
    """
    def earlier(name: str, *keys: str) -> Column:
        before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(name).over(before), F.lit(0))

    days = counts.groupBy("day").agg(*(F.sum(name).alias(name) for name in ("sessions", "churned", "stayed")))
    days = days.select("day", "sessions", earlier("sessions").alias("learned_from"),  # a row for each day
                       earlier("churned").alias("all_churned"), earlier("stayed").alias("all_stayed"))
    known = bin_counts(counts, "day").select(
        "day", "feature", "bin", earlier("churned", "feature", "bin").alias("bin_churned"),
        earlier("stayed", "feature", "bin").alias("bin_stayed"))
    evidence = _odds("bin_churned", "bin_stayed") - _odds("all_churned", "all_stayed")
    scored = (counts.select("day", "bins", "churned", "stayed", F.inline("bins"))
              .join(known, ["day", "feature", "bin"]).join(days, "day")
              .groupBy("day", "bins").agg(
                  (F.sum(evidence) + F.first(_odds("all_churned", "all_stayed"))).alias("score"),
                  F.first("churned").alias("churned"), F.first("stayed").alias("stayed")))
    right = scored.groupBy("day").agg(F.sum(F.when(F.col("score") > 0, F.col("churned")).otherwise(F.col("stayed"))).alias("right"))
    able = (F.col("all_churned") > 0) & (F.col("all_stayed") > 0)
    return days.join(right, "day").select(
        "day", "sessions", "learned_from", F.when(able, F.col("right") / F.col("sessions")).alias("accuracy"))
