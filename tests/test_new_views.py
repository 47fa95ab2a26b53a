"""Product trends, stage latency, prediction drift and trend alerts on small rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from shoplytics.operators import history, kpis

NOON = datetime(2026, 10, 5, 12)


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def test_product_trends_merge_spellings_and_keep_null_types(spark):
    rows = [(1, " Click", at(1)), (1, "click　", at(59)), (1, None, at(5)), (1, "", at(5)), (1, "click", at(60)),
            (None, "click", at(1)), (2, "click", None)]
    found = kpis.product_trends(spark.createDataFrame(rows, "product_id int, event_type string, event_time timestamp"))
    assert {(r["product_id"], r["window_start"], r["event_type"], r["count"]) for r in found.collect()} == {
        (1, NOON, "click", 2), (1, NOON, None, 1), (1, NOON, "", 1), (1, at(60), "click", 1)}


def test_stage_latency_counts_from_the_first_click(spark):
    rows = [(1, "purchase", at(1)), (1, "click", at(2)), (1, "CLICK", at(3)), (1, "add_to_cart", at(4.5)), (1, "purchase", at(61)),
            (2, "add_to_cart", at(1)), (3, "click", at(7)), (3, "purchase", at(7)), (None, "click", at(1))]
    found = kpis.stage_latency(spark.createDataFrame(rows, "user_id int, event_type string, event_time timestamp"))
    assert {(r["user_id"], r["first_click"], r["seconds_to_cart"], r["seconds_to_purchase"]) for r in found.collect()} == {
        (1, at(2), 2.5, None), (3, at(7), None, 0.0)}


def test_prediction_drift_skips_refreshes_without_the_window(spark):
    rows = [(at(0), NOON, at(60), 0.5), (at(0), NOON, at(60), 0.4), (at(10), at(60), at(120), 0.1), (at(20), NOON, at(60), 0.0)]
    found = history.prediction_drift(spark.createDataFrame(
        rows, "batch_time timestamp, window_start timestamp, window_end timestamp, churn_probability double"))
    assert {(r["batch_time"], r["previous_batch_time"], r["previous_probability"], r["drift"]) for r in found.collect()} == {
        (at(0), None, None, None), (at(10), None, None, None), (at(20), at(0), 0.5, -0.5)}


def test_trend_alerts_compare_with_the_windows_before(spark):
    counts = [10, 2, 10, 10, 31, 3, 30, 3]
    rows = [("click" if i % 2 else " Click", n, at(60 * i), at(60 * i + 60)) for i, n in enumerate(counts)]
    rows += [("click", 1, at(240), at(300)), (None, 1000, at(600), at(660))]
    found = history.trend_alerts(spark.createDataFrame(
        rows, "event_type string, count long, window_start timestamp, window_end timestamp"), look_back=4)
    assert [(r["window_start"], r["baseline"], r["alert"]) for r in found.orderBy("window_start").collect()] == [
        (at(240), 10.0, "spike"), (at(300), 10.0, "drop"), (at(420), 20.0, "drop")]
