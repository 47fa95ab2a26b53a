"""Laws the queries must keep, checked on the test tables and on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators.events import decode_events
from shoplytics.operators.ranking import with_positions
from shoplytics.plans import events, history, streams
from shoplytics.sources.tables import read_event_messages


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _within_sketch_error(approx, exact):
    return abs(approx - exact) <= max(2, 0.2 * exact) and (exact != 0 or approx == 0)


def test_positions_match_a_single_sorted_numbering(spark):
    rows = [(i % 17, None if i % 11 == 0 else f"k{i % 5}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    order = [F.col("a").desc(), F.col("b").asc_nulls_first(), F.col("c").asc()]
    ours = {r.c: r.position for r in with_positions(df, order).collect()}
    brute = {r.c: r.p for r in df.select("c", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert ours == brute


def test_top_products_positions_are_consecutive_and_ordered(spark, odd):
    rows = events.top_products(spark, odd).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    counts = [r.event_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_event_counts_cover_every_message(spark, odd):
    total = read_event_messages(spark, odd).count()
    assert events.product_event_counts(spark, odd).agg(F.sum("event_count")).first()[0] == total


def test_deduplicated_trends_never_exceed_trends(spark, odd):
    keys = ["window_start", "event_type"]
    full = events.event_trends(spark, odd).withColumnRenamed("count", "all_rows")
    dedup = events.event_trends_deduplicated(spark, odd)
    joined = dedup.join(full, [dedup[k].eqNullSafe(full[k]) for k in keys], "left")
    assert joined.where(F.col("all_rows").isNull() | (F.col("count") > F.col("all_rows"))).count() == 0


@pytest.mark.parametrize("approx_fn,exact_fn,keys,value", [
    (events.funnel_summary, events.funnel_summary_exact, ["window_start", "event_type"], "unique_users"),
    (events.daily_active_users_approx, events.daily_event_summary, ["day", "event_type"], "users"),
    (streams.funnel_stream, events.funnel_summary_exact, ["window_start", "event_type"], "unique_users"),
])
def test_sketches_stay_within_tolerance(spark, odd, approx_fn, exact_fn, keys, value):
    approx = {tuple(r[k] for k in keys): r[value] for r in approx_fn(spark, odd).collect()}
    exact = {tuple(r[k] for k in keys): r[value] for r in exact_fn(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within_sketch_error(approx[k], exact[k]) for k in exact)


def test_streaming_scores_follow_the_stream_sketches(spark, odd):
    scored = streams.streaming_churn_scoring(spark, odd).collect()
    exact = events.window_features_from_events(spark, odd).collect()
    by_window = {r.window_start: r for r in exact}
    assert {r.window_start for r in scored} == set(by_window)
    for r in scored:
        e = by_window[r.window_start]
        assert _within_sketch_error(r.num_views, e.num_views)
        assert _within_sketch_error(r.num_cart_adds, e.num_cart_adds)
        assert 0.0 <= r.churn_probability <= 1.0


def test_latest_snapshot_has_nothing_later(spark, odd):
    latest = history.funnel_latest_snapshot(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "funnel_snapshots.parquet"))
    keys = ["window_start", "window_end", "event_type"]
    later = raw.alias("r").join(latest.alias("l"), [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]) \
        .where(F.col("r.batch_time").cast("timestamp") > F.col("l.batch_time"))
    assert later.count() == 0


def test_regrouped_totals_are_kept(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "funnel_snapshots.parquet"))
    regrouped = history.funnel_regroup_sum(spark, odd)
    assert regrouped.agg(F.sum("unique_users")).first()[0] == \
        raw.where(F.col("event_type").isNotNull()).agg(F.sum("unique_users")).first()[0]


def test_replayed_messages_parse_back_to_the_events(spark, odd):
    published = events.event_replay_publish(spark, odd)
    decoded = events.parse_event_messages(spark, odd).where(F.col("event_time").isNotNull()) \
        .select("user_id", "product_id", "event_type", "event_time")
    back = decode_events(published.select(F.encode("value", "UTF-8").alias("value")))
    assert back.exceptAll(decoded).count() == 0 and decoded.exceptAll(back).count() == 0


def test_batch_summary_tiers_add_up(spark, odd):
    summary = history.prediction_batch_summary(spark, odd)
    assert summary.where(F.col("high") + F.col("medium") + F.col("low") != F.col("windows")).count() == 0


def test_watermarked_stream_emits_each_window_once(spark, odd):
    out = streams.trend_stream_watermarked(spark, odd)
    assert out.count() == out.select("window_start", "event_type").distinct().count()
    full = {(r.window_start, r.event_type): r["count"] for r in events.event_trends(spark, odd).collect()}
    for r in out.collect():
        assert r["count"] <= full[(r.window_start, r.event_type)]


def test_count_regressions_match_a_brute_force_scan(spark):
    import datetime as dt
    import random

    from shoplytics.operators.history import count_regressions

    rng = random.Random(7)
    base = dt.datetime(2026, 10, 5)  # naive, in the process zone, as collected rows come back
    rows = []
    for window in range(3):
        for kind in ("click", " Click", None):
            for _ in range(40):
                at = base + dt.timedelta(seconds=rng.randrange(0, 600))
                rows.append((base + dt.timedelta(minutes=window), base + dt.timedelta(minutes=window + 1),
                             kind, rng.randrange(0, 6), at))
    rows += rows[:10]  # repeated rows
    df = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, event_type string, "
                                     "unique_users bigint, batch_time timestamp")
    expected = set()
    for ws, _, kind, users, at in rows:
        if kind is None:
            continue
        earlier = [u for w2, _, k2, u, a2 in rows if w2 == ws and k2 == kind and a2 < at]
        if earlier and users < max(earlier):
            expected.add((ws, kind, at, users, max(earlier)))
    for width in (30 * 1_000_000, 3600 * 1_000_000):
        got = {(r.window_start, r.event_type, r.batch_time, r.unique_users, r.previous_max)
               for r in count_regressions(df, slice_micros=width).collect()}
        assert got == expected and expected


def test_feature_modes_match_their_queries(spark, odd):
    from shoplytics.operators.features import churn_features
    from shoplytics.sources.tables import read_funnel_snapshots

    funnel = read_funnel_snapshots(spark, odd)
    for mode, query in (("latest", history.window_features_latest), ("sum", history.window_features_summed),
                        ("mean", history.training_windows_no_purchase)):
        assert churn_features(funnel, mode).exceptAll(query(spark, odd)).count() == 0
    with pytest.raises(ValueError):
        churn_features(funnel, "median")


def test_newest_first_orders_by_window_end(spark, odd):
    from shoplytics.operators.ranking import newest_first

    ends = [r.window_end for r in newest_first(history.latest_predictions(spark, odd)).collect()]
    assert ends == sorted(ends, reverse=True)


def test_decoded_table_round_trips_the_parse(spark, odd, tmp_path):
    table = events.write_decoded_events(spark, odd, str(tmp_path / "decoded"))
    parsed = events.parse_event_messages(spark, odd)
    cols = ["partition", "offset", "user_id", "product_id", "event_type", "event_time"]
    assert table.select(cols).exceptAll(parsed.select(cols)).count() == 0
    assert parsed.select(cols).exceptAll(table.select(cols)).count() == 0
    one_day = table.where(F.col("day") == "2026-10-06")
    assert one_day.count() == parsed.where(F.to_date("event_time") == "2026-10-06").count()
