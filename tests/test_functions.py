"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.churn import label_low_engagement, risk_level, round_probability
from shoplytics.functions.events import (
    encode_event_json,
    iso_utc_text,
    normalize_event_type,
    parse_event_time,
    utc_day,
    utc_hour_start,
)
from shoplytics.operators.events import decode_events, invalid_messages
from shoplytics.operators.requests import validate_requests

UTC = dt.timezone.utc


def _messages(spark, payloads):
    rows = [(0, i, p if p is None or isinstance(p, bytes) else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary")


def _decoded(spark, payloads):
    rows = decode_events(_messages(spark, payloads), keep=("offset",)).orderBy("offset").collect()
    return [(r.user_id, r.product_id, r.event_type, r.event_time) for r in rows]


def test_payload_fields_keep_only_well_typed_values(spark):
    got = _decoded(spark, [
        '{"user_id":"7","product_id":2,"event_type":"click"}',
        '{"user_id":3000000000,"product_id":2,"event_type":"click"}',
        '{"user_id":1.5,"product_id":2}',
        '{"user_id":1,"x":9}',
        '{"user_id": 7.0, "product_id": -3, "event_type": " Click\\t"}',
    ])
    assert got == [
        (None, 2, "click", None),
        (None, 2, "click", None),
        (None, 2, None, None),
        (1, None, None, None),
        (None, -3, " Click\t", None),
    ]


def test_undecodable_payloads_give_rows_of_nulls(spark):
    payloads = ["nope", '[{"user_id":1}]', "", None, "null", '"click"', '{"user_id": 5, "product_id": ',
                b'\xff\xfe{"user_id": 1}']
    assert _decoded(spark, payloads) == [(None, None, None, None)] * len(payloads)


def test_object_prefix_single_quotes_and_field_order(spark):
    got = _decoded(spark, [
        '{"user_id": 1, "event_type": "click"}}',
        "{'user_id': 3, 'event_type': 'purchase'}",
        '  {"timestamp": "2026-10-05T00:00:01", "event_type": "view", "product_id": 4, "user_id": 2} tail',
    ])
    assert got[0] == (1, None, "click", None)
    assert got[1] == (3, None, "purchase", None)
    assert got[2][:3] == (2, 4, "view")
    assert got[2][3].replace(tzinfo=None) == dt.datetime(2026, 10, 5, 0, 0, 1)


@pytest.mark.parametrize("text,expected", [
    ("2026-10-05T00:02:24.020338", dt.datetime(2026, 10, 5, 0, 2, 24, 20338)),
    ("2026-10-05 00:02:24.020338", dt.datetime(2026, 10, 5, 0, 2, 24, 20338)),
    ("2026-10-05T00:02:24Z", dt.datetime(2026, 10, 5, 0, 2, 24)),
    ("2026-10-05T00:02:24.5+00:00", dt.datetime(2026, 10, 5, 0, 2, 24, 500000)),
    ("2026-10-05T05:32:24+05:30", dt.datetime(2026, 10, 5, 0, 2, 24)),
    ("2026-10-05", dt.datetime(2026, 10, 5)),
    ("1791158889", None),
    ("yesterday", None),
    ("bad", None),
    ("", None),
    ("2026", None),
    ("2026-10-05T00:00:01.1234567", None),
    (" 2026-10-05", None),
    (None, None),
])
def test_event_time_accepts_iso_text_only(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("us")).first()
    if expected is None:
        assert row.us is None
    else:
        assert row.us == int(expected.replace(tzinfo=UTC).timestamp() * 1_000_000)


def test_event_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-10-05T00:00:00",), ("2026-10-05",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.us for r in df.select(F.unix_micros(parse_event_time(F.col("t"))).alias("us")).collect()]
        days = [r.d for r in df.select(utc_day(parse_event_time(F.col("t"))).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    midnight = int(dt.datetime(2026, 10, 5, tzinfo=UTC).timestamp() * 1_000_000)
    assert got == [midnight, midnight]
    assert days == [dt.date(2026, 10, 5)] * 2


def test_normalized_type_strips_unicode_space_and_is_idempotent(spark):
    raw = ["Click", " click", "click ", "purchase\n", "add_to_cart\t", " purchase", "　VIEW　", "",
           None, "ADD_TO_CART"]
    df = spark.createDataFrame([(r,) for r in raw], "t string")
    once = df.select(normalize_event_type(F.col("t")).alias("n"))
    got = [r.n for r in once.collect()]
    assert got == ["click", "click", "click", "purchase", "add_to_cart", "purchase", "view", "", None,
                   "add_to_cart"]
    twice = [r.n for r in once.select(normalize_event_type(F.col("n")).alias("n")).collect()]
    assert twice == got


@pytest.mark.parametrize("views,carts,expected", [(0, 0, 1), (9, 9, 1), (10, 2, 1), (10, 3, 0), (14, 3, 0),
                                                  (None, 3, None), (12, None, None)])
def test_low_engagement_thresholds(spark, views, carts, expected):
    df = spark.createDataFrame([(views, carts)], "v bigint, c bigint")
    assert df.select(label_low_engagement(F.col("v"), F.col("c")).alias("x")).first().x == expected


@pytest.mark.parametrize("p,rounded,level", [(0.0, 0.0, "Low"), (0.499, 0.5, "Low"), (0.5, 0.5, "Medium"),
                                             (0.796, 0.8, "Medium"), (0.8, 0.8, "High"), (None, None, None)])
def test_risk_tiers_use_the_unrounded_probability(spark, p, rounded, level):
    df = spark.createDataFrame([(p,)], "p double")
    row = df.select(round_probability(F.col("p")).alias("r"), risk_level(F.col("p")).alias("l")).first()
    assert (row.r, row.l) == (rounded, level)


def test_replay_format_round_trips_through_the_decoder(spark):
    times = [dt.datetime(2026, 10, 5, 0, 0, 0, tzinfo=UTC), dt.datetime(2026, 10, 5, 23, 59, 59, 999999, tzinfo=UTC),
             dt.datetime(1999, 12, 31, 12, 0, 0, 10, tzinfo=UTC)]
    rows = [(1, 10, "click", times[0]), (None, 20, " Add_To_Cart", times[1]), (3, None, None, times[2])]
    df = spark.createDataFrame(rows, "user_id int, product_id int, event_type string, event_time timestamp")
    text = df.select(encode_event_json(F.col("user_id"), F.col("product_id"), F.col("event_type"),
                                       F.col("event_time")).alias("v"))
    formatted = [r.v for r in text.collect()]
    assert '"timestamp":"2026-10-05T00:00:00"' in formatted[0]
    assert '"timestamp":"2026-10-05T23:59:59.999999"' in formatted[1]
    assert '"timestamp":"1999-12-31T12:00:00.000010"' in formatted[2]
    back = decode_events(text.select(F.encode(F.col("v"), "UTF-8").alias("value")))
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_hour_and_text_helpers(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 10, 5, 13, 45, 1, 5, tzinfo=UTC),)], "t timestamp")
    row = df.select(utc_hour_start(F.col("t")).alias("h"), iso_utc_text(F.col("t")).alias("s")).first()
    assert row.h.replace(tzinfo=None) == dt.datetime(2026, 10, 5, 13, 0)
    assert row.s == "2026-10-05T13:45:01.000005"


def test_invalid_reasons_follow_the_field_order(spark):
    payloads = [None, "not json", "{}", '{"user_id": 1}', '{"user_id": 1, "product_id": 2}',
                '{"user_id": 1, "product_id": 2, "event_type": "x"}',
                '{"user_id": 1, "product_id": 2, "event_type": "x", "timestamp": "yesterday"}',
                '{"user_id": 1, "product_id": 2, "event_type": "view", "timestamp": "2026-10-05"}']
    got = {r.offset: r.reason for r in invalid_messages(_messages(spark, payloads)).collect()}
    assert got == {0: "null_value", 1: "not_object", 2: "user_id", 3: "product_id", 4: "event_type",
                   5: "event_time", 6: "event_time"}


def test_request_validation(spark):
    # Request bodies made up for the test.
    bodies = [
        '{"num_views": 26, "num_cart_adds": 11, "session_duration": 60}',
        '{"num_views": 29.0, "num_cart_adds": "7", "session_duration": " 427 "}',
        '{"num_views": 20, "num_cart_adds": 10, "session_duration": 60.5}',
        '{"num_views": "24 views", "num_cart_adds": 8, "session_duration": 60}',
        '{"num_views": -23, "num_cart_adds": -0.0, "session_duration": 9223372036854775807}',
        '{"num_views": 1e20, "num_cart_adds": 1, "session_duration": 1}',
        '{"num_views": true, "num_cart_adds": 1, "session_duration": 1}',
        '{"num_views": "12.0", "num_cart_adds": 1, "session_duration": 1}',
        '{"num_cart_adds": 1, "session_duration": 1}',
        '{"num_views": 1, "num_cart_adds": null, "session_duration": 1}',
        '[{"num_views": 1, "num_cart_adds": 1, "session_duration": 1}]',
        'not json',
        '{"num_views": 1, "num_cart_adds": 2, "session_duration": 3, "client": "x"}',
        '{"num_views": 9223372036854775808, "num_cart_adds": 1, "session_duration": 1}',
    ]
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string")
    got = {r.request_id: (r.valid, r.reason, r.num_views, r.num_cart_adds, r.session_duration)
           for r in validate_requests(df).collect()}
    assert got[0] == (True, None, 26, 11, 60)
    assert got[1] == (True, None, 29, 7, 427)
    assert got[2] == (False, "session_duration", None, None, None)
    assert got[3] == (False, "num_views", None, None, None)
    assert got[4] == (True, None, -23, 0, 9223372036854775807)
    assert got[5][1] == "num_views"
    assert got[6][1] == "num_views"
    assert got[7][1] == "num_views"
    assert got[8][1] == "num_views"
    assert got[9][1] == "num_cart_adds"
    assert got[10][1] == "not_object"
    assert got[11][1] == "not_object"
    assert got[12] == (True, None, 1, 2, 3)
    assert got[13][1] == "num_views"


def test_event_type_keeps_strings_and_numbers_only(spark):
    got = _decoded(spark, [
        '{"user_id": 1, "event_type": true}',
        '{"user_id": 1, "event_type": "true"}',
        '{"user_id": 1, "event_type": {"a": 1}}',
        '{"user_id": 1, "event_type": ["click"]}',
        '{"user_id": 1, "event_type": "[click]"}',
        '{"user_id": 1, "event_type": 12}',
    ])
    assert [g[2] for g in got] == [None, "true", None, None, "[click]", "12"]


def test_event_time_matches_python_on_generated_iso_text(spark):
    import random

    rng = random.Random(11)
    cases = []
    for _ in range(400):
        moment = dt.datetime(2000, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=rng.randrange(0, 10**16))
        offset_minutes = rng.choice([0, 0, 330, -300, 60, -720])
        local = moment.astimezone(dt.timezone(dt.timedelta(minutes=offset_minutes)))
        digits = rng.choice([0, 1, 3, 6])
        clock = local.strftime("%H:%M:%S") + (("." + f"{local.microsecond:06d}"[:digits]) if digits else "")
        sep = rng.choice(["T", " "])
        zone = "" if offset_minutes == 0 and rng.random() < 0.5 else local.strftime("%z")
        if zone and rng.random() < 0.5:
            zone = zone[:3] + ":" + zone[3:]
        if zone == "+0000" and rng.random() < 0.5:
            zone = "Z"
        text = local.strftime("%Y-%m-%d") + sep + clock + zone
        expected = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if expected.tzinfo is None:
            expected = expected.replace(tzinfo=UTC)
        epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
        cases.append((text, (expected - epoch) // dt.timedelta(microseconds=1)))
    df = spark.createDataFrame(cases, "t string, expected bigint")
    wrong = df.where(F.unix_micros(parse_event_time(F.col("t"))) != F.col("expected"))
    assert wrong.count() == 0


def test_decoder_matches_a_python_decoder_on_generated_payloads(spark):
    import json
    import random

    rng = random.Random(5)

    def pick_id():
        return rng.choice([rng.randrange(0, 2**31), -rng.randrange(0, 2**31), 2**31, 2**31 - 1, -(2**31),
                           2**40, 1.5, 7.0, "12", None, "missing"])

    def pick_type():
        return rng.choice(["click", "Add_To_Cart", " purchase\t", " view", "", None, 12, "missing"])

    def pick_time():
        return rng.choice(["2026-10-05T01:02:03.456789", "2026-10-05 01:02:03", "2026-10-05T01:02:03Z",
                           "2026-10-05", "yesterday", "", None, 1791158889, "missing"])

    def expected_id(v):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if -(2**31) <= v < 2**31 else None

    rows, expected = [], []
    for i in range(300):
        fields = {"user_id": pick_id(), "product_id": pick_id(), "event_type": pick_type(),
                  "timestamp": pick_time()}
        present = {k: v for k, v in fields.items() if v != "missing"}
        if rng.random() < 0.3:
            present["session_ref"] = "s-" + str(i)
        order = list(present)
        rng.shuffle(order)
        payload = json.dumps({k: present[k] for k in order}, separators=(rng.choice([",", ", "]), ": "))
        rows.append((i, payload.encode()))
        kind = present.get("event_type")
        expected.append((
            i, expected_id(present.get("user_id")), expected_id(present.get("product_id")),
            kind if isinstance(kind, str) else (str(kind) if isinstance(kind, int) else None),
        ))
    df = spark.createDataFrame(rows, "offset bigint, value binary")
    got = [(r.offset, r.user_id, r.product_id, r.event_type)
           for r in decode_events(df, keep=("offset",)).orderBy("offset").collect()]
    assert got == expected
