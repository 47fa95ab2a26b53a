"""Streaming jobs: final results, restarts from checkpoints, replays, lateness.

Input batches are small Parquet files in the topic's message layout, read one
file per micro-batch. The events are made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplytics.sources.merged import read_merged
from shoplytics.sources.sinks import latest_batch, print_batch, read_batches
from shoplytics.sources.streams import read_file_stream
from shoplytics.streaming import jobs

DAY = "2025-01-01T"
TRENDS = "event_type string, count bigint, window_start timestamp, window_end timestamp"
USERS = "window_start timestamp, window_end timestamp, event_type string, unique_users bigint"

# Eleven events in two batches: boundaries, a repeat user, a late event, a bad
# time, a payload that is not JSON and an event without a user.
BATCH_0 = [
    (1, 10, "click", DAY + "00:00:00"),
    (1, 10, "click", DAY + "00:00:20.500000"),
    (2, 10, "click", DAY + "00:00:30"),
    (2, 20, "add_to_cart", DAY + "00:00:45"),
    (2, 20, "purchase", DAY + "00:00:59.999999"),
]
BATCH_1 = [
    (3, 10, "click", DAY + "00:01:00"),
    (3, 10, "add_to_cart", DAY + "00:01:30"),
    (4, 20, "click", DAY + "00:00:10"),
    (5, 30, "click", "bad"),
    "not json",
    (None, 30, "purchase", DAY + "00:01:40"),
]

SCHEMA = pa.schema([("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us")),
                    ("timestamp_type", pa.int32()), ("topic", pa.string()), ("key", pa.binary()),
                    ("value", pa.binary())])


def _payload(event) -> bytes:
    if isinstance(event, str):
        return event.encode()
    user, product, kind, ts = event
    return json.dumps({"user_id": user, "product_id": product, "event_type": kind, "timestamp": ts}).encode()


def write_batch(folder: str, index: int, events, first_offset: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    rows = {
        "partition": [0] * len(events),
        "offset": list(range(first_offset, first_offset + len(events))),
        "timestamp": [dt.datetime(2025, 1, 1, 0, 5)] * len(events),
        "timestamp_type": [0] * len(events),
        "topic": ["shop_events"] * len(events),
        "key": [None] * len(events),
        "value": [_payload(e) for e in events],
    }
    pq.write_table(pa.table(rows, schema=SCHEMA), os.path.join(folder, f"batch-{index:03d}.parquet"))
    time.sleep(0.05)  # distinct modification times keep the file order


def _stream(spark, folder):
    return read_file_stream(spark, folder, max_files_per_trigger=1)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _trend_map(df):
    return {(r.window_start.strftime("%H:%M"), r.event_type): r["count"] for r in df.collect()}


EXPECTED_TRENDS = {("00:00", "click"): 4, ("00:00", "add_to_cart"): 1, ("00:00", "purchase"): 1,
                   ("00:01", "click"): 1, ("00:01", "add_to_cart"): 1, ("00:01", "purchase"): 1}


def test_trend_snapshots_survive_a_restart_and_a_replay(spark, tmp_path):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_batch(source, 0, BATCH_0)
    _run(jobs.trend_snapshots(_stream(spark, source), ckpt, out, trigger="available_now"))
    first = _trend_map(latest_batch(spark, out))
    assert first == {("00:00", "click"): 3, ("00:00", "add_to_cart"): 1, ("00:00", "purchase"): 1}

    write_batch(source, 1, BATCH_1, first_offset=5)
    _run(jobs.trend_snapshots(_stream(spark, source), ckpt, out, trigger="available_now"))
    assert _trend_map(latest_batch(spark, out)) == EXPECTED_TRENDS

    # Restarting with nothing new adds no snapshot.
    before = read_batches(spark, out).count()
    _run(jobs.trend_snapshots(_stream(spark, source), ckpt, out, trigger="available_now"))
    assert read_batches(spark, out).count() == before


def test_product_counts_and_exact_funnel(spark, tmp_path):
    source = str(tmp_path / "in")
    write_batch(source, 0, BATCH_0)
    write_batch(source, 1, BATCH_1, first_offset=5)
    counts_out = str(tmp_path / "counts")
    _run(jobs.running_product_counts(_stream(spark, source), str(tmp_path / "c1"), counts_out,
                                     trigger="available_now"))
    counts = {(r.product_id, r.event_type): r.event_count for r in latest_batch(spark, counts_out).collect()}
    assert counts[(10, "click")] == 4
    assert sum(counts.values()) == 11
    assert counts[(None, None)] == 1 and counts[(30, "click")] == 1 and counts[(30, "purchase")] == 1

    target = str(tmp_path / "funnel")
    _run(jobs.exact_funnel(_stream(spark, source), str(tmp_path / "c2"), target, trigger="available_now"))
    users = {(r.window_start.strftime("%H:%M"), r.event_type): r.unique_users
             for r in read_merged(spark, target, USERS).collect()}
    assert users == {("00:00", "click"): 3, ("00:00", "add_to_cart"): 1, ("00:00", "purchase"): 1,
                     ("00:01", "click"): 1, ("00:01", "add_to_cart"): 1, ("00:01", "purchase"): 0}


def test_sketch_funnel_stamps_one_batch_time_per_batch(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_batch(source, 0, BATCH_0)
    write_batch(source, 1, BATCH_1, first_offset=5)
    started = dt.datetime.now()
    _run(jobs.funnel_snapshots(_stream(spark, source), str(tmp_path / "ckpt"), out, trigger="available_now"))
    history = read_batches(spark, out)
    per_batch = history.groupBy("batch_id").agg(F.count_distinct("batch_time").alias("n")).collect()
    assert [r.n for r in per_batch] == [1, 1]
    assert history.agg(F.min("batch_time")).first()[0] >= started - dt.timedelta(seconds=1)
    last = {(r.window_start.strftime("%H:%M"), r.event_type): r.unique_users
            for r in latest_batch(spark, out).collect()}
    assert last[("00:00", "click")] == 3 and last[("00:01", "purchase")] == 0


def test_upsert_keeps_one_row_per_key_and_ignores_replays(spark, tmp_path):
    source, target, ckpt = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    write_batch(source, 0, BATCH_0)
    _run(jobs.upsert_trends(_stream(spark, source), ckpt, target, trigger="available_now"))
    write_batch(source, 1, BATCH_1, first_offset=5)
    _run(jobs.upsert_trends(_stream(spark, source), ckpt, target, trigger="available_now"))
    table = read_merged(spark, target, TRENDS)
    assert table.count() == table.select("window_start", "event_type").distinct().count()
    assert _trend_map(table) == EXPECTED_TRENDS
    _run(jobs.upsert_trends(_stream(spark, source), ckpt, target, trigger="available_now"))
    assert _trend_map(read_merged(spark, target, TRENDS)) == EXPECTED_TRENDS


def test_watermark_emits_each_window_once_when_it_closes(spark, tmp_path):
    source = str(tmp_path / "in")
    for i, (user, ts) in enumerate([(1, "00:00:10"), (2, "00:10:00"), (3, "00:11:00"), (4, "00:00:20")]):
        write_batch(source, i, [(user, 1, "click", DAY + ts)], first_offset=i)
    complete_out, append_out = str(tmp_path / "complete"), str(tmp_path / "append")
    _run(jobs.trend_snapshots(_stream(spark, source), str(tmp_path / "c1"), complete_out,
                              trigger="available_now"))
    assert _trend_map(latest_batch(spark, complete_out))[("00:00", "click")] == 2
    _run(jobs.watermarked_trends(_stream(spark, source), str(tmp_path / "c2"), append_out,
                                 trigger="available_now"))
    emitted = spark.read.parquet(append_out).collect()
    assert [(r.window_start.strftime("%H:%M"), r["count"]) for r in emitted] == [("00:00", 1)]


def test_console_stream_emits_each_message_once_across_restarts(spark, tmp_path, capfd):
    source, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    write_batch(source, 0, BATCH_0)
    _run(jobs.console_events(_stream(spark, source), ckpt, out, trigger="available_now"))
    write_batch(source, 1, BATCH_1, first_offset=5)
    _run(jobs.console_events(_stream(spark, source), ckpt, out, trigger="available_now"))
    rows = read_batches(spark, out).collect()
    assert len(rows) == 11
    printed = [json.loads(line) for line in capfd.readouterr().out.splitlines() if line.startswith("{")]
    values = lambda r: str([r[field] for field in ("user_id", "product_id", "event_type", "timestamp")])
    assert sorted(map(values, printed)) == sorted(map(values, rows))
    assert sum(1 for r in rows if r.user_id is None and r.event_type is None) == 1
    assert {r.timestamp for r in rows if r.user_id == 5} == {"bad"}


def test_large_batches_reach_the_console_in_blocks(spark):
    writes = []
    console = io.StringIO()
    console.write = writes.append
    with contextlib.redirect_stdout(console):
        print_batch(spark.range(20_000, numPartitions=4))
    assert "".join(writes).splitlines() == [f'{{"id":{i}}}' for i in range(20_000)]
    assert len(writes) < 100


def test_stream_starts_from_chosen_offsets(spark, tmp_path):
    from shoplytics.sources.streams import from_offsets

    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_batch(source, 0, BATCH_0)
    write_batch(source, 1, BATCH_1, first_offset=5)
    messages = from_offsets(_stream(spark, source), {0: 7, 3: 100})
    _run(jobs.console_events(messages, str(tmp_path / "ckpt"), out, trigger="available_now"))
    assert read_batches(spark, out).count() == 11 - 7
