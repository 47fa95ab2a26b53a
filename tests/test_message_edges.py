"""Odd event payloads and scoring requests, worked out by hand. All payloads are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.events import iso_utc_text, parse_event_time, utc_day
from shoplytics.operators.events import decode_events, duplicate_payloads, invalid_messages
from shoplytics.operators.ranking import with_positions
from shoplytics.operators.requests import validate_requests

EVENTS = {
    b'{"user_id":5,"product_id":1,"event_type":"x","timestamp":"2024-01-01"}': (5, 1, "x", None),
    b'{"user_id":5,"user_id":"x"}': (None, None, None, "user_id"),
    b'{"user_id":"x","user_id":5,"product_id":7.0}': (5, None, None, "product_id"),
    b"{'user_id':5,'product_id':3000000000} tail": (5, None, None, "product_id"),
    b'{"event_type":true,"m":{"event_type":"x"}}': (None, None, None, "user_id"),
    b'{"user_id":1,"product_id":2,"event_type":{"a":1}}': (1, 2, None, "event_type"),
    b'{"user_id":1,"product_id":2,"event_type":12}': (1, 2, "12", "event_time"),
    b'{"user_id":1,"event_type":"a\xff"}': (None, None, None, "not_object"),
    b'{"user_id":1,"event_type":"a\nb"}': (None, None, None, "not_object"),
    b"[1]": (None, None, None, "not_object"),
    b"": (None, None, None, "not_object"),
    b'{"user_id":1': (None, None, None, "not_object"),
    b"{}": (None, None, None, "user_id"),
    None: (None, None, None, "null_value"),
}


def test_event_payloads(spark):
    rows = [(0, i, payload) for i, payload in enumerate(EVENTS)]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    decoded = {r["offset"]: tuple(r)[1:4] for r in decode_events(messages, keep=("offset",)).collect()}
    reasons = {r["offset"]: r["reason"] for r in invalid_messages(messages).collect()}
    for i, (payload, expected) in enumerate(EVENTS.items()):
        assert (*decoded[i], reasons.get(i)) == expected, payload


@pytest.mark.parametrize(("text", "valid"), [
    ("2024-01-01T00:00:00+00:00", True), ("2024-01-01T00:00:00+00:00\n", False), ("2024-01-01\n", False)])
def test_event_time_ends_with_the_text(spark, text, valid):
    parsed = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t"))).first()[0]
    assert (parsed is not None) == valid


def test_last_representable_microsecond(spark):
    time = spark.sql("SELECT timestamp_micros(253402300799999999) AS t")
    assert time.select(utc_day(F.col("t"))).first()[0] == date(9999, 12, 31)
    assert time.select(iso_utc_text(F.col("t"))).first()[0] == "9999-12-31T23:59:59.999999"


OTHERS = '"num_cart_adds":1,"session_duration":1'
REQUESTS = {
    f'{{"num_views":3,{OTHERS}}}': (None, 3),
    f' {{"num_views":" +12 ",{OTHERS}}}\n': (None, 12),
    f'{{"num_views":12.0,{OTHERS},"n":{{"num_views":"12"}}}}': (None, 12),
    f'{{"num_views":9007199254740993.0,{OTHERS}}}': (None, 9007199254740993),
    f'{{"num_views":9223372036854775807.0,{OTHERS}}}': (None, 9223372036854775807),
    f'{{"num_views":1e3,{OTHERS}}}': (None, 1000),
    f'{{"num_views":12.00000000000000000001,{OTHERS}}}': ("num_views", None),
    f'{{"num_views":9223372036854775808,{OTHERS}}}': ("num_views", None),
    f'{{"num_views":1e20,{OTHERS}}}': ("num_views", None),
    f'{{"num_views":"1 2",{OTHERS}}}': ("num_views", None),
    f'{{"num_views":true,{OTHERS}}}': ("num_views", None),
    f'{{"num_views":null,{OTHERS}}}': ("num_views", None),
    f'{{"num_views":3,{OTHERS}}} {{"a":1}}': ("not_object", None),
    f'{{"num_views":3,{OTHERS}}}}}': ("not_object", None),
    f'{{"num_views":3,{OTHERS}}},{{}}': ("not_object", None),
    "[{}]": ("not_object", None),
    "": ("not_object", None),
    None: ("not_object", None),
}


def test_request_bodies(spark):
    requests = spark.createDataFrame([(i, body) for i, body in enumerate(REQUESTS)], "request_id int, body string")
    found = {r["request_id"]: (r["reason"], r["num_views"]) for r in validate_requests(requests).collect()}
    for i, (body, expected) in enumerate(REQUESTS.items()):
        assert found[i] == expected, body


def test_positions_are_complete_with_other_columns(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.col("id").cast("string").alias("other"))
    found = with_positions(rows, [F.col("key")]).agg(
        F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position"), F.count_distinct("other")).first()
    assert tuple(found) == (1_000_000, 1_000_000, 1, 1_000_000, 1_000_000)


def test_duplicate_payloads_count_rows_and_positions(spark):
    rows = [(b"a", "t", 0, 1), (b"a", "t", 0, 1), (b"a", "t", 0, 2), (b"b", "t", 0, 3), (None, "t", 0, 4), (None, "t", 0, 5)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
    assert [(bytes(r["value"]), r["copies"], r["positions"]) for r in duplicate_payloads(messages).collect()] == [(b"a", 3, 2)]
