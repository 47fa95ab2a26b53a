"""Named churn queries: labels, splits, training, evaluation and scoring.

Models, their reports and predictions are kept under the shared working folder
(``spark.checkpoint.dir``), in a place of their own for each table they come from.
Scoring queries load "the saved churn model": the forest trained on the
labelled sessions of the same folder, trained once and reused while those
sessions are unchanged.
"""

from __future__ import annotations

import time
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.churn import label_low_engagement
from shoplytics.functions.events import normalize_event_type
from shoplytics.operators import daily_learning
from shoplytics.operators import model as m
from shoplytics.operators.events import decode_events
from shoplytics.operators.features import training_windows_no_purchase as windows_no_purchase
from shoplytics.operators.features import window_features_summed as summed_features
from shoplytics.operators.requests import validate_requests
from shoplytics.operators.sessions import user_sessions
from shoplytics.operators.user_churn import DAY, USER_FEATURES, user_quarters, users_at_moments
from shoplytics.schema import FEATURES
from shoplytics.session import kept_path, run_dir
from shoplytics.sources.sinks import read_versioned, write_table, write_version
from shoplytics.sources.tables import (
    EVENT_MESSAGES,
    FUNNEL_SNAPSHOTS,
    TRAINING_SESSIONS,
    read_event_messages,
    read_funnel_snapshots,
    read_score_requests,
    read_training_sessions,
    table_path, table_stamp,
)

LIVE_WINDOWS = 100
# Bumped when training changes, so older saved models are not reused.
MODEL_VERSION = "forest-v5"


def _labelled_sessions(spark: SparkSession, folder: str) -> DataFrame:
    sessions = read_training_sessions(spark, folder)
    return sessions.withColumn("churn_rule",
                               label_low_engagement(F.col("num_views"), F.col("num_cart_adds")))


def session_low_engagement_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The low-engagement rule recomputed per session, against the stored label."""
    labelled = _labelled_sessions(spark, folder)
    return labelled.select("session_id", "churn_rule", "churn",
                           (F.col("churn_rule") == F.col("churn")).alias("agrees"))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report of the stored labels against the low-engagement rule as predictions."""
    labelled = _labelled_sessions(spark, folder).where(F.col("churn_rule").isNotNull())
    return m.classification_report(labelled, label="churn", prediction="churn_rule")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's side of the seeded 80/20 split, keyed by session id."""
    sessions = read_training_sessions(spark, folder).select("session_id")
    return m.assign_split(sessions, F.col("session_id"))


def report_path(model_path: str) -> str:
    """Where the hold-out report of the model at ``model_path`` is written."""
    return f"{model_path.rstrip('/')}-report"


def _fit_and_report(train_rows: DataFrame, key, label: str, model_path: str) -> DataFrame:
    split = m.assign_split(train_rows, key)
    model = m.fit_forest(split.where(F.col("split") == "train"), label)
    held_out = m.predict(model, split.where(F.col("split") == "test"))
    report = m.classification_report(held_out, label=label, prediction="prediction")
    stored = train_rows.sparkSession.read.parquet(write_table(report, report_path(model_path)))
    m.save_model(model, model_path)
    return stored


def train_churn_from_sessions(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the forest on labelled sessions, let it replace the saved one, write and return its hold-out report.

    Sessions with a missing feature are dropped; single-class data is refused.
    """
    usable = m.usable_rows(read_training_sessions(spark, folder))
    path = model_path or session_model_path(spark, folder)
    return _fit_and_report(usable, F.col("session_id"), "churn", path)


def train_churn_from_funnel(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the forest on funnel windows labelled by no purchase, let it replace the saved one, write and return its report.

    Reads the whole funnel history; the hold-out split is keyed by window start.
    """
    rows = windows_no_purchase(read_funnel_snapshots(spark, folder))
    path = model_path or kept_path(spark, "funnel_churn_model", table_path(folder, FUNNEL_SNAPSHOTS))
    return _fit_and_report(rows, F.unix_micros(F.col("window_start")), "churned", path)


def session_model_path(spark: SparkSession, folder: str) -> str:
    """Where the session-trained model for this folder's sessions is saved."""
    source = table_path(folder, TRAINING_SESSIONS)
    return kept_path(spark, "session_churn_model", f"{MODEL_VERSION}|{source}|{table_stamp(spark, source)}")


def saved_session_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the session-trained model, training and saving it first if absent."""
    path = session_model_path(spark, folder)
    if m.current_model(spark, path) is None:
        train_churn_from_sessions(spark, folder, model_path=path)
    return m.load_model(path)


def score_training_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable session scored by the saved model: class-1 probability and class."""
    model = saved_session_model(spark, folder)
    usable = m.usable_rows(read_training_sessions(spark, folder))
    return m.predict(model, usable).select("session_id", "probability", "prediction")


def evaluate_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well the saved model predicts the stored labels of all usable sessions."""
    model = saved_session_model(spark, folder)
    usable = m.usable_rows(read_training_sessions(spark, folder))
    return m.classification_report(m.predict(model, usable), label="churn", prediction="prediction")


def validate_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's parsed features or the reason it is rejected."""
    checked = validate_requests(read_score_requests(spark, folder))
    return checked.select("request_id", "valid", "reason", *FEATURES)


REQUEST_RESULT_COLUMNS = ["request_id", "valid", "reason", *FEATURES, "churn_probability",
                          "churn_risk_level"]


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Validate requests and score the valid ones; rejected rows keep nulls."""
    checked = validate_requests(requests)
    return m.score_churn(model, checked).select(*REQUEST_RESULT_COLUMNS)


def score_request_batch(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate and score a table of requests with the saved model.

    Rejected requests go to ``<output>/quarantine`` with their reason, scored
    ones to ``<output>/results``; the query returns both, one row per request.
    """
    model = saved_session_model(spark, folder)
    out = output or run_dir(spark, "score_request_batch")
    results = score_requests(model, read_score_requests(spark, folder))
    write_table(results, os.path.join(out, "all"))
    stored = spark.read.parquet(os.path.join(out, "all"))
    write_table(stored.where(~F.col("valid")).select("request_id", "reason"), os.path.join(out, "quarantine"))
    write_table(stored.where(F.col("valid")), os.path.join(out, "results"))
    return stored


LIVE_COLUMNS = ["num_views", "num_cart_adds", "session_duration", "window_start", "window_end",
                "churn_risk_level", "churn_probability", "batch_time"]


def live_churn_batch(model: PipelineModel, funnel: DataFrame, n: int = LIVE_WINDOWS) -> DataFrame:
    """Score the ``n`` newest windows of funnel history, stamped with one batch time.

    Whole windows are chosen after the features are built, so a window's
    stages are never cut apart.
    """
    keys = ["window_start", "window_end"]
    typed = funnel.where(normalize_event_type(F.col("event_type")).isNotNull())
    # The newest windows are picked from the window keys alone; at most n keys
    # come back, so broadcasting them to select the history rows is bounded.
    newest_keys = (typed.select(*keys).distinct()
                   .orderBy(F.col("window_end").desc(), F.col("window_start").desc()).limit(n))
    recent = typed.join(F.broadcast(newest_keys), keys, "left_semi")
    wide = summed_features(recent)
    scored = m.score_churn(model, wide)
    return scored.withColumn("batch_time", F.current_timestamp()).select(*LIVE_COLUMNS)


def live_churn_scoring(spark: SparkSession, folder: str, predictions: str | None = None) -> DataFrame:
    """Score the newest 100 funnel windows and append them to the predictions table.

    Nothing is written when there is no window. The query returns the rows
    this run appended.
    """
    model = saved_session_model(spark, folder)
    batch = live_churn_batch(model, read_funnel_snapshots(spark, folder))
    target = predictions or kept_path(spark, "window_predictions", table_path(folder, FUNNEL_SNAPSHOTS))
    # The batch is materialized once, so the stored rows and the returned rows
    # share one batch time.
    staged = os.path.join(run_dir(spark, "live_churn_batch"), "scored")
    write_table(batch, staged)
    written = spark.read.parquet(staged)
    if not written.isEmpty():
        write_table(written, target, mode="append")
    return written


def session_churn_scoring(spark: SparkSession, folder: str, predictions: str | None = None) -> DataFrame:
    """Every user session in the event log with its churn score, appended to a predictions table.

    The query returns the rows this run appended.
    """
    model = saved_session_model(spark, folder)
    events = decode_events(read_event_messages(spark, folder), fields=("user_id", "event_type", "event_time"))
    scored = m.score_churn(model, user_sessions(events)).select(
        "user_id", "session_start", "session_end", "num_views", "num_cart_adds", "num_purchases",
        "session_duration", "churn_probability", "churn_risk_level")
    staged = os.path.join(run_dir(spark, "session_churn_scoring"), "scored")
    write_table(scored, staged)
    written = spark.read.parquet(staged)
    if not written.isEmpty():
        write_table(written, predictions or kept_path(spark, "session_predictions", table_path(folder, EVENT_MESSAGES)), mode="append")
    return written


def user_churn_prediction(spark: SparkSession, folder: str, predictions: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Each user active in the log's last day, with the probability of buying nothing in the day after it.

    A forest learns from earlier moments of the log and is saved. Events count
    from when they were recorded, so nothing is used before it was known. While
    the log doesn't show users of both kinds, no model is saved and the
    probabilities are null. Scored users are appended to a predictions table
    with the end of the log as ``known_until``; the query returns this run's.
    """
    messages, source = read_event_messages(spark, folder), table_path(folder, EVENT_MESSAGES)
    out = run_dir(spark, "user_churn_prediction")
    now = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    events = decode_events(messages, keep=("timestamp",), fields=("user_id", "event_type"))
    quarters = spark.read.parquet(write_table(user_quarters(events, now), os.path.join(out, "quarters")))
    oldest = quarters.agg(F.max("quarter")).first()[0] or 0
    # The first day of the log lacks part of what was known; it serves only if there is nothing later.
    past = users_at_moments(quarters, DAY, max(DAY, oldest - DAY + 1))
    users = users_at_moments(quarters, 0, 0)
    try:
        model = m.fit_forest(past, "churned", features=USER_FEATURES)
    except m.SingleClassError:
        scored = users.withColumn("probability", F.lit(None).cast("double"))
    else:
        m.save_model(model, model_path or kept_path(spark, "user_churn_model", source))
        scored = m.predict(model, users)
    known_until = F.timestamp_micros(F.lit(now)).alias("known_until")
    written = spark.read.parquet(write_table(
        scored.select("user_id", F.col("probability").alias("churn_probability"), known_until), os.path.join(out, "scored")))
    if not written.isEmpty():
        write_table(written, predictions or kept_path(spark, "user_predictions", source), mode="append")
    return written.select("user_id", "churn_probability")


def online_churn_training(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Test the daily churn model on each day's sessions, then let it learn them.

    The model after the last day replaces the saved one, which :func:`daily_model_scores` loads.
    """
    base = run_dir(spark, "online_churn_training")
    counts = spark.read.parquet(write_table(
        daily_learning.daily_counts(read_training_sessions(spark, folder)), os.path.join(base, "daily_counts")))
    write_version(daily_learning.bin_counts(counts), model_path or daily_model_path(spark, folder))
    return daily_learning.test_then_learn(counts)


def daily_model_path(spark: SparkSession, folder: str) -> str:
    """Where the model that :func:`online_churn_training` learns from this folder's sessions is kept."""
    return kept_path(spark, "daily_churn_model", table_path(folder, TRAINING_SESSIONS))


def daily_model_scores(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Every complete session scored by the saved daily churn model, which is learned first if there is none."""
    path = model_path or daily_model_path(spark, folder)
    if read_versioned(spark, path) is None:
        online_churn_training(spark, folder, path)
    return daily_learning.score_sessions(read_training_sessions(spark, folder), read_versioned(spark, path))


def churn_model_release(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Retrain the session model and release it only if it predicts the held-out sessions at least as well as the current one.

    ``model``, ``sessions``, ``accuracy`` and ``serving`` of the candidate and, if there is one, the current model.
    """
    path = model_path or session_model_path(spark, folder)
    split = m.assign_split(m.usable_rows(read_training_sessions(spark, folder)), F.col("session_id"))
    held_out = split.where(F.col("split") == "test")
    models = {"current": m.load_model(path)} if m.current_model(spark, path) else {}
    models["candidate"] = m.fit_forest(split.where(F.col("split") == "train"), "churn")
    saved = m.save_candidate(models["candidate"], path)
    right = {}
    for name, model in models.items():
        right[name] = m.predict(model, held_out).agg(
            F.count("*").alias("sessions"), F.avg((F.col("prediction") == F.col("churn")).cast("int")).alias("accuracy")).first()
    better = "current" not in right or (right["candidate"]["accuracy"] or 0) >= (right["current"]["accuracy"] or 0)
    if better:
        m.release(spark, saved)
    serving = "candidate" if better else "current"
    return spark.createDataFrame([(name, r["sessions"], r["accuracy"], name == serving) for name, r in right.items()],
                                 "model string, sessions bigint, accuracy double, serving boolean")


def refresh_live_scoring(spark: SparkSession, folder: str, predictions: str, period_seconds: float = 10.0,
                         refreshes: int | None = None) -> int:
    """Re-run :func:`live_churn_scoring` every ``period_seconds``, appending to ``predictions``.

    Runs ``refreshes`` times (forever when None); each refresh is one
    distributed job with its own batch time. Returns the refreshes done.
    """
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        live_churn_scoring(spark, folder, predictions=predictions)
        done += 1
        if refreshes is not None and done >= refreshes:
            break
        time.sleep(max(0.0, period_seconds - (time.monotonic() - started)))
    return done
