"""Sessions, next products, the daily churn model and the event archive on small rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shoplytics.__main__ import main
from shoplytics.operators import daily_learning, sessions
from shoplytics.plans.churn import daily_model_scores, online_churn_training
from shoplytics.sources.merged import read_event_archive
from shoplytics.sources.streams import read_file_stream
from shoplytics.streaming import jobs

NOON = datetime(2026, 10, 5, 12)
EVENTS = "user_id int, product_id int, event_type string, event_time timestamp"


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def test_sessions_end_after_more_than_half_an_hour(spark):
    rows = [(1, 1, " Click", at(10)), (1, 1, "click", at(1810)), (1, 1, None, at(3610)), (1, 1, "purchase", at(5410.000001)),
            (2, 1, "other", at(-0.5)), (None, 1, "click", at(0)), (2, 1, "click", None)]
    found = sessions.user_sessions(spark.createDataFrame(rows, EVENTS)).collect()
    assert {(r["user_id"], r["session_start"], r["session_end"], r["num_views"], r["num_purchases"], r["session_duration"])
            for r in found} == {(1, at(10), at(3610), 2, 0, 3600.0), (1, at(5410.000001), at(5410.000001), 0, 1, 0.0),
                                (2, at(-0.5), at(-0.5), 0, 0, 0.0)}


def test_next_products_follow_time_then_product(spark):
    rows = [(1, 7, None, at(0)), (1, 8, "x", at(1)), (1, 8, "x", at(1)), (1, 7, "x", at(1801)), (1, 9, "x", at(3602)),
            (2, 7, "x", at(1)), (2, 9, "x", at(1)), (2, None, "x", at(1)), (3, 7, "x", at(5)), (3, 9, "x", at(6))]
    frame = spark.createDataFrame(rows, EVENTS)
    expected = {(7, 1, 9, 2, 2 / 3), (7, 2, 8, 1, 1 / 3), (8, 1, 7, 1, 1.0)}
    assert {tuple(r) for r in sessions.next_products(frame).collect()} == expected
    assert {tuple(r) for r in sessions.next_products(frame.union(frame)).collect()} == expected
    assert {tuple(r) for r in sessions.next_products(frame, top=1).collect()} == {e for e in expected if e[1] == 1}


def test_each_day_is_predicted_from_earlier_days_only(spark):
    day = timedelta(days=1)
    rows = [(NOON, 2, 0, 60, 1)] * 5 + [(NOON + day, 2, 0, 60, 1), (NOON + day, 30, 15, 600, 0)] * 5
    rows += [(NOON + 2 * day, 2, 0, 60, 1), (NOON + 2 * day, 30, 15, 600, 0), (NOON + 2 * day, 30, 15, 600, 1), (NOON, None, 1, 1, 1)]
    frame = spark.createDataFrame(rows, "started_at timestamp, num_views long, num_cart_adds long, session_duration long, churn int")
    found = daily_learning.test_then_learn(daily_learning.daily_counts(frame)).orderBy("day").collect()
    assert [tuple(r) for r in found] == [(date(2026, 10, 5), 5, 0, None), (date(2026, 10, 6), 10, 5, None),
                                         (date(2026, 10, 7), 3, 15, 2 / 3)]


def test_the_saved_daily_model_scores_the_next_day_as_reported(spark, data_root, tmp_path):
    found = {r["day"]: r for r in online_churn_training(spark, f"{data_root}/sf0.01").collect()}
    known = [r["accuracy"] for r in found.values() if min(r["sessions"], r["learned_from"]) >= 900]
    assert known and min(known) >= 0.9
    sessions = spark.read.parquet(f"{data_root}/sf0.01/training_sessions.parquet")
    last = max(found)
    before, model = str(tmp_path / "before"), str(tmp_path / "model")
    sessions.where(F.to_date("started_at") < F.lit(last)).write.parquet(f"{before}/training_sessions.parquet")
    online_churn_training(spark, before, model)
    online_churn_training(spark, before, model)  # the same model again, not twice the counts
    scored = daily_model_scores(spark, f"{data_root}/sf0.01", model).join(sessions.where(F.to_date("started_at") == F.lit(last)), "session_id")
    share = scored.agg(F.avg((F.col("prediction") == F.col("churn")).cast("int")), F.count("*")).first()
    assert share[1] == found[last]["sessions"] and abs(share[0] - found[last]["accuracy"]) < 1e-9
    assert daily_model_scores(spark, f"{data_root}/sf0.01").where("churn_probability NOT BETWEEN 0 AND 1").count() == 0


def test_archive_keeps_an_event_once_over_batches_and_restarts(spark, tmp_path):
    # Messages made up for the test: one event in three spellings, one later event, one broken message.
    first = '{"user_id":1,"product_id":2,"event_type":"click","timestamp":"2026-10-05T12:00:00"}'
    again = '{"event_type":" CLICK","user_id":1,"product_id":2,"timestamp":"2026-10-05T14:00:00+02:00"}'
    other = first.replace("10-05", "10-06")
    source, stored, aside = (str(tmp_path / name) for name in ("messages", "archive", "aside"))
    for batch in ([first, again, "broken"], [again, other], [first]):
        rows = [(0, i, bytearray(value.encode())) for i, value in enumerate(batch)]
        spark.createDataFrame(rows, "partition int, offset long, value binary").coalesce(1).write.mode("append").parquet(source)
        jobs.archive_events(read_file_stream(spark, source), str(tmp_path / "checkpoint"), stored, aside,
                            trigger="available_now").awaitTermination()
    found = read_event_archive(spark, stored).collect()
    assert {(r["event_day"], r["user_id"], r["event_type"], r["event_time"]) for r in found} == {
        (date(2026, 10, 5), 1, "click", NOON), (date(2026, 10, 6), 1, "click", NOON + timedelta(days=1))}
    assert len(found) == 2 and spark.read.parquet(aside).count() == 1


def test_archive_reads_each_message_once_and_sets_invalid_ones_aside(spark, tmp_path):
    # Messages made up for the test, most of them broken on purpose; two come twice.
    event = '{"user_id":1,"product_id":2,"event_type":"click","timestamp":"2026-10-05T12:00:00"}'
    values = [event, event, None, "broken", "", event.replace("1,", '"1",', 1), event.replace("2,", "null,", 1),
              event.replace('"click"', "null"), event.replace("2026", "soon"), "broken", "[1]", event.replace("}", ""), "\xff"]
    rows = [(0, min(i, 11), None if value is None else bytearray(value.encode("latin-1"))) for i, value in enumerate(values)]
    source, stored, aside = (str(tmp_path / name) for name in ("messages", "archive", "aside"))
    spark.createDataFrame(rows, "partition int, offset long, value binary").write.parquet(source)
    query = jobs.archive_events(read_file_stream(spark, source), str(tmp_path / "checkpoint"), stored, aside, trigger="available_now")
    query.awaitTermination()
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(rows)
    assert read_event_archive(spark, stored).count() == 1
    assert sorted((r["offset"], r["reason"]) for r in spark.read.parquet(aside).collect()) == [
        (2, "null_value"), (3, "not_object"), (4, "not_object"), (5, "user_id"), (6, "product_id"), (7, "event_type"),
        (8, "event_time"), (9, "not_object"), (10, "not_object"), (11, "not_object"), (11, "not_object")]


def test_jobs_write_through_a_given_writer(spark, tmp_path):
    source, batches = str(tmp_path / "messages"), []
    value = bytearray(b'{"user_id":1,"product_id":2,"event_type":"click","timestamp":"2026-10-05T12:00:00"}')
    spark.createDataFrame([(value,)] * 3, "value binary").write.parquet(source)
    jobs.trend_snapshots(read_file_stream(spark, source), str(tmp_path / "checkpoint"),
                         lambda df, batch_id: batches.append((batch_id, df.collect())), trigger="available_now").awaitTermination()
    assert [(batch_id, [r["count"] for r in rows]) for batch_id, rows in batches] == [(0, [3])]


def test_a_job_started_from_the_command_line_resumes(spark, tmp_path):
    source, output = str(tmp_path / "messages"), str(tmp_path / "counts")
    value = bytearray(b'{"user_id":1,"product_id":2,"event_type":"click","timestamp":"2026-10-05T12:00:00"}')
    for _ in range(2):
        spark.createDataFrame([(value,)] * 3, "value binary").write.mode("append").parquet(source)
        assert main(["stream", "product-counts", "--files", source, "--output", output,
                     "--checkpoint", str(tmp_path / "checkpoint"), "--trigger", "available_now"]) == 0
    assert {(r["batch_id"], r["event_count"]) for r in spark.read.parquet(output).collect()} == {(0, 3), (1, 6)}
