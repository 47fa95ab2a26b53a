"""Users' outcomes at earlier moments of the log against plain Python, and how well the model ranks a day it hasn't seen."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplytics.functions.events import normalize_event_type
from shoplytics.operators.events import decode_events
from shoplytics.operators.user_churn import USER_FEATURES, user_quarters, users_at_moments
from shoplytics.plans.churn import user_churn_prediction

NOW = datetime(2026, 10, 8)
HOUR = timedelta(hours=1)


def micros(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def test_features_and_outcomes_match_brute_force(spark):
    draw = random.Random(3)
    edges = [HOUR * 6 * i + timedelta(microseconds=shift) for i in range(1, 12) for shift in (-1, 0, 1)]
    ages = edges + [HOUR * 72 * draw.random() for _ in range(150)] + [timedelta(0)]
    rows = [(draw.choice([1, 2, 3, 4, 5, None]), draw.choice(["click", " Purchase\t", "add_to_cart", "view", None]), NOW - age) for age in ages]
    quarters = user_quarters(spark.createDataFrame(rows, "user_id int, event_type string, timestamp timestamp"), micros(NOW))
    found = {(r["user_id"], r["moment"]): r for r in users_at_moments(quarters, 0, 9).collect()}

    expected = {}
    for moment in range(10):
        at = NOW - 6 * HOUR * moment
        for user in range(1, 6):
            known = [(kind, time) for who, kind, time in rows if who == user and at - 24 * HOUR < time <= at]
            bought = any(who == user and kind == " Purchase\t" and at < time <= at + 24 * HOUR for who, kind, time in rows)
            if known:
                count = lambda *kinds: sum(kind in kinds for kind, _ in known)
                expected[user, moment] = (count("click"), count("add_to_cart"), count(" Purchase\t"), count("view", None),
                                          len({(at - time) // (6 * HOUR) for _, time in known}),
                                          round((at - max(time for _, time in known)) / HOUR, 6), int(not bought))
    assert {key: (*(round(r[f], 6) for f in USER_FEATURES), r["churned"]) for key, r in found.items()} == expected


def test_users_who_stop_buying_rank_above_buyers_on_an_unseen_day(spark, data_root, tmp_path):
    messages = spark.read.parquet(f"{data_root}/sf0.01/event_messages.parquet")
    cut = messages.agg(F.max("timestamp") - F.expr("INTERVAL 24 HOURS")).first()[0]
    messages.where(F.col("timestamp") <= F.lit(cut)).write.parquet(str(tmp_path / "event_messages.parquet"))
    predictions = str(tmp_path / "predictions")
    scored = user_churn_prediction(spark, str(tmp_path), predictions, str(tmp_path / "model"))
    after = decode_events(messages.where(F.col("timestamp") > F.lit(cut)), fields=("user_id", "event_type"))
    buyers = {r[0] for r in after.where(normalize_event_type(F.col("event_type")) == "purchase").select("user_id").distinct().collect()}
    rows = scored.collect()
    stopped, bought = ([p for user, p in rows if (user in buyers) == side] for side in (False, True))
    assert len({user for user, _ in rows}) == len(rows) and all(0 <= p <= 1 for _, p in rows)
    right = sum((s > b) + (s == b) / 2 for s in stopped for b in bought)
    assert right / (len(stopped) * len(bought)) >= 0.55
    user_churn_prediction(spark, str(tmp_path), predictions, str(tmp_path / "model"))
    assert spark.read.parquet(predictions).count() == 2 * len(rows)  # appended


def test_without_both_outcomes_there_is_no_probability(spark, tmp_path):
    # One click made up for the test, and the same log without any message.
    value = bytearray(b'{"user_id":1,"product_id":2,"event_type":"click","timestamp":"2026-10-05T12:00:00"}')
    log = spark.createDataFrame([(0, 0, NOW, value)], "partition int, offset long, timestamp timestamp, value binary")
    log.write.parquet(str(tmp_path / "one/event_messages.parquet"))
    log.limit(0).write.parquet(str(tmp_path / "none/event_messages.parquet"))
    assert [tuple(r) for r in user_churn_prediction(spark, str(tmp_path / "one")).collect()] == [(1, None)]
    assert user_churn_prediction(spark, str(tmp_path / "none")).collect() == []
