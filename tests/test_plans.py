"""Physical plans: no Python in the hot path, pruned scans, one decode per message."""

from __future__ import annotations

import os

import pytest

from shoplytics.plans import churn, events, history

BATCH_QUERIES = [
    events.parse_event_messages, events.event_type_audit, events.duplicate_payloads,
    events.event_lateness_profile, events.product_event_counts, events.top_products, events.event_trends,
    events.event_trends_deduplicated, events.funnel_summary, events.funnel_summary_exact,
    events.funnel_conversion_rates, events.user_engagement_features, events.product_funnel_counts,
    events.window_features_from_events, events.daily_event_summary, events.hourly_product_leaderboard,
    events.daily_active_users_approx, events.product_conversion_rates, events.late_arrivals_per_window,
    history.funnel_regroup_sum, history.funnel_latest_snapshot, history.window_features_latest,
    history.window_features_summed, history.training_windows_no_purchase, history.funnel_count_regressions,
    history.trend_history_collapse, history.latest_funnel, history.latest_trends, history.latest_predictions,
    history.churn_trend_series, history.latest_prediction_per_window, history.prediction_risk_levels,
    history.prediction_batch_summary, churn.session_low_engagement_labels, churn.classification_report,
    churn.train_test_split, churn.validate_score_requests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_udfs_in_plans(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "odd")))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_event_scans_read_only_the_columns_they_use(spark, data_root):
    plan = _plan(events.event_trends(spark, os.path.join(data_root, "odd")))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas
    for line in read_schemas:
        schema = line.split("ReadSchema: ")[1]
        assert "topic" not in schema and "key:" not in schema and "timestamp_type" not in schema


def test_payload_is_decoded_once_per_message(spark, data_root):
    plan = _plan(events.event_trends(spark, os.path.join(data_root, "odd")))
    assert plan.count("from_json(") == 1


def test_command_line_lists_every_query():
    from shoplytics.__main__ import named_queries

    names = set(named_queries())
    assert {"event_trends", "top_products", "train_churn_from_sessions", "score_request_stream"} <= names
    assert {"latest_funnel", "event_console_stream", "online_churn_training", "weekly_top_products"} <= names
    assert not {"session_model_path", "kept_path", "refresh_live_scoring", "read_event_messages"} & names

