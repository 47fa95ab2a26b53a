"""Every query with reference SQL returns exactly what the SQL returns.

Runs on the small dirty folder (nulls, repeats, malformed payloads) and on
the smallest regular scale.
"""

from __future__ import annotations

import os

import pytest

from shoplytics.plans import churn, churn_sql, event_sql, events, history, history_sql, streams
from tests.compare import diff
from tests.conftest import duck_for

CASES = {
    "parse_event_messages": (events.parse_event_messages, event_sql.PARSED_EVENT_MESSAGES_SQL),
    "invalid_event_messages": (events.invalid_event_messages, event_sql.INVALID_EVENT_MESSAGES_SQL),
    "event_type_audit": (events.event_type_audit, event_sql.EVENT_TYPE_AUDIT_SQL),
    "duplicate_payloads": (events.duplicate_payloads, event_sql.DUPLICATE_PAYLOADS_SQL),
    "event_lateness_profile": (events.event_lateness_profile, event_sql.EVENT_LATENESS_PROFILE_SQL),
    "product_event_counts": (events.product_event_counts, event_sql.PRODUCT_EVENT_COUNTS_SQL),
    "top_products": (events.top_products, event_sql.TOP_PRODUCTS_SQL),
    "event_trends": (events.event_trends, event_sql.EVENT_TRENDS_SQL),
    "event_trends_deduplicated": (events.event_trends_deduplicated, event_sql.EVENT_TRENDS_DEDUPLICATED_SQL),
    "funnel_summary_exact": (events.funnel_summary_exact, event_sql.FUNNEL_SUMMARY_EXACT_SQL),
    "funnel_conversion_rates": (events.funnel_conversion_rates, event_sql.FUNNEL_CONVERSION_RATES_SQL),
    "user_engagement_features": (events.user_engagement_features, event_sql.USER_ENGAGEMENT_FEATURES_SQL),
    "product_funnel_counts": (events.product_funnel_counts, event_sql.PRODUCT_FUNNEL_COUNTS_SQL),
    "window_features_from_events": (events.window_features_from_events,
                                    event_sql.WINDOW_FEATURES_FROM_EVENTS_SQL),
    "daily_event_summary": (events.daily_event_summary, event_sql.DAILY_EVENT_SUMMARY_SQL),
    "hourly_product_leaderboard": (events.hourly_product_leaderboard,
                                   event_sql.HOURLY_PRODUCT_LEADERBOARD_SQL),
    "funnel_regroup_sum": (history.funnel_regroup_sum, history_sql.FUNNEL_REGROUP_SUM_SQL),
    "funnel_latest_snapshot": (history.funnel_latest_snapshot, history_sql.FUNNEL_LATEST_SNAPSHOT_SQL),
    "window_features_latest": (history.window_features_latest, history_sql.WINDOW_FEATURES_LATEST_SQL),
    "window_features_summed": (history.window_features_summed, history_sql.WINDOW_FEATURES_SUMMED_SQL),
    "training_windows_no_purchase": (history.training_windows_no_purchase,
                                     history_sql.TRAINING_WINDOWS_NO_PURCHASE_SQL),
    "funnel_count_regressions": (history.funnel_count_regressions, history_sql.FUNNEL_COUNT_REGRESSIONS_SQL),
    "trend_history_collapse": (history.trend_history_collapse, history_sql.TREND_HISTORY_COLLAPSE_SQL),
    "latest_funnel": (history.latest_funnel, history_sql.LATEST_FUNNEL_SQL),
    "latest_trends": (history.latest_trends, history_sql.LATEST_TRENDS_SQL),
    "latest_predictions": (history.latest_predictions, history_sql.LATEST_PREDICTIONS_SQL),
    "churn_trend_series": (history.churn_trend_series, history_sql.CHURN_TREND_SERIES_SQL),
    "latest_prediction_per_window": (history.latest_prediction_per_window,
                                     history_sql.LATEST_PREDICTION_PER_WINDOW_SQL),
    "prediction_risk_levels": (history.prediction_risk_levels, history_sql.PREDICTION_RISK_LEVELS_SQL),
    "prediction_batch_summary": (history.prediction_batch_summary, history_sql.PREDICTION_BATCH_SUMMARY_SQL),
    "session_low_engagement_labels": (churn.session_low_engagement_labels,
                                      churn_sql.SESSION_LOW_ENGAGEMENT_LABELS_SQL),
    "classification_report": (churn.classification_report, churn_sql.CLASSIFICATION_REPORT_SQL),
    "train_test_split": (churn.train_test_split, churn_sql.TRAIN_TEST_SPLIT_SQL),
    "validate_score_requests": (churn.validate_score_requests, churn_sql.VALIDATE_SCORE_REQUESTS_SQL),
    "product_conversion_rates": (events.product_conversion_rates, event_sql.PRODUCT_CONVERSION_RATES_SQL),
    "late_arrivals_per_window": (events.late_arrivals_per_window, event_sql.LATE_ARRIVALS_PER_WINDOW_SQL),
    "abandoned_carts": (events.abandoned_carts, event_sql.ABANDONED_CARTS_SQL),
    "user_retention_cohorts": (events.user_retention_cohorts, event_sql.USER_RETENTION_COHORTS_SQL),
    "trend_history_audit": (history.trend_history_audit, event_sql.TREND_HISTORY_AUDIT_SQL),
    "funnel_history_compaction": (history.funnel_history_compaction, history_sql.FUNNEL_HISTORY_COMPACTION_SQL),
    "churn_prediction_outcomes": (history.churn_prediction_outcomes, history_sql.CHURN_PREDICTION_OUTCOMES_SQL),
}

STREAM_CASES = {
    "event_console_stream": (streams.event_console_stream, event_sql.EVENT_CONSOLE_STREAM_SQL),
    "product_counts_stream": (streams.product_counts_stream, event_sql.PRODUCT_EVENT_COUNTS_SQL),
    "event_trends_stream": (streams.event_trends_stream, event_sql.EVENT_TRENDS_SQL),
    "funnel_stream_exact": (streams.funnel_stream_exact, event_sql.FUNNEL_SUMMARY_EXACT_SQL),
    "trend_table_upsert": (streams.trend_table_upsert, event_sql.TREND_TABLE_UPSERT_SQL),
}

FOLDERS = ["odd", "sf0.001"]


def _check(spark, data_root, folder, fn, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    actual = fn(spark, path).toPandas()
    expected = duck_for(path).sql(sql).df()
    problem = diff(actual, expected)
    assert not problem, problem


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    _check(spark, data_root, folder, fn, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_result_matches_reference_sql(spark, data_root, name):
    fn, sql = STREAM_CASES[name]
    _check(spark, data_root, "odd", fn, sql)
