"""Removal of lines that other documents hold already.

Two Bloom filters, one of the lines seen at all and one of those seen again,
tell which lines may be repeated. Only these are shuffled, to find exactly
which document has each of them first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored

KEY_BYTES = 16
HASHES = 4  # bits that a line sets in a filter
BITS_PER_LINE = 16
MIN_BITS, MAX_BITS = 1 << 16, 1 << 30
CHUNK = 1 << 13  # bytes of a filter in one row
KEPT = pa.struct([("text", pa.string()), ("dropped", pa.int64())])


def line_key(line: bytes, min_length: int) -> bytes | None:
    """What lines must share to count as equal: white space at the ends and A-Z's case don't matter. None for short lines."""
    line = line.strip().lower()
    if len(line) < min_length or len(line) < 4 * min_length and len(line.decode("utf-8", "replace")) < min_length:
        return None
    return hashlib.sha256(line).digest()[:KEY_BYTES]


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``: repeated lines stay only where they come first.

    Lines of at least ``min_length`` characters that two or more documents hold
    lose all their places except in the document with the smallest doc_id. A
    line repeated in one document alone stays. A null or empty text is one
    empty line. Rows with the same doc_id are one document; rows without a
    doc_id keep all their lines, and no other row loses any by them. Columns
    named like the added ones are replaced.

    A filter takes ``max_bits`` bits at most, a power of two. In a corpus that outgrows it
    more lines are suspected and shuffled, and the result stays the same.
    """
    def keys(texts: pa.Array) -> pa.Array:
        found = ({line_key(line, min_length) for line in text.split(b"\n")} - {None} for text in texts.to_pylist())
        return pa.array([b"".join(sorted(lines)) for lines in found], pa.binary())

    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        return pa.array([None if text is None else _without(text, set(lines), min_length)
                         for text, lines in zip(texts.to_pylist(), dropped.to_pylist())], KEPT)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    held = stored(texts.select("doc_id", F.arrow_udf(keys, "binary")(F.col("text").cast("binary")).alias("keys"))
                  .where(F.octet_length("keys") > 0), "line-keys")
    suspects = stored(suspected_lines(held, max_bits), "suspected-lines")
    first = suspects.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    dropped = stored(suspects.join(first, ["key", "doc_id"], "left_anti").groupBy(F.col("doc_id").alias("_doc_id"))
                     .agg(F.collect_set("key").alias("_dropped")), "dropped-lines")

    others = [c for c in docs.columns if c not in ("kept_text", "n_lines", "n_dropped")]
    affected = F.when(F.col("_dropped").isNotNull(), F.col("text").cast("binary"))
    shorter = docs.join(dropped, F.col("doc_id") == F.col("_doc_id"), "left").withColumn(
        "_kept", F.arrow_udf(keep, "struct<text:string,dropped:bigint>")(affected, "_dropped"))
    return shorter.select(
        *others, F.coalesce("_kept.text", "text", F.lit("")).alias("kept_text"),
        (F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1).cast("long").alias("n_lines"),
        F.coalesce("_kept.dropped", F.lit(0).cast("long")).alias("n_dropped"))


def _without(text: bytes, dropped: set[bytes], min_length: int) -> dict[str, str | int]:
    lines = text.split(b"\n")
    kept = [line for line in lines if line_key(line, min_length) not in dropped]
    return {"text": b"\n".join(kept).decode(), "dropped": len(lines) - len(kept)}


def suspected_lines(held: DataFrame, max_bits: int) -> DataFrame:
    """``(doc_id, key)`` for the lines that other documents may hold too, among them all those that do.

    ``held(doc_id, keys)`` has one row per document, its distinct keys joined end to end.
    """
    spark = held.sparkSession
    lines = held.agg(F.sum(F.octet_length("keys"))).first()[0] or 0
    bits = min(max(MIN_BITS, 1 << (lines // KEY_BYTES * BITS_PER_LINE).bit_length()), max_bits)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, bits // 8), np.uint8)
        for batch in batches:
            keys = b"".join(batch["keys"].to_pylist())
            places = _places(keys, bits)
            _, which, times = np.unique(np.frombuffer(keys, "<u8")[::2], return_inverse=True, return_counts=True)
            again = (times[which] > 1) | _all_set(once, places)
            _set(once, places)
            _set(twice, places[again])
        parts = once.reshape(-1, CHUNK)
        used = np.flatnonzero(parts.any(axis=1))
        for i in used:
            yield pa.record_batch([[int(i)], [parts[i].tobytes()], [twice.reshape(-1, CHUNK)[i].tobytes()]], ["part", "once", "twice"])

    def merge(part: pa.Table) -> pa.Table:
        once, twice = np.zeros((2, CHUNK), np.uint8)
        for more_once, more_twice in zip(part["once"].to_pylist(), part["twice"].to_pylist()):
            more = np.frombuffer(more_once, np.uint8)
            twice |= np.frombuffer(more_twice, np.uint8) | once & more  # a line of two tasks has its bits in both
            once |= more
        return pa.table({"part": part["part"][:1], "twice": [twice.tobytes()]})

    # One pair of filters for each core, not for each file, keeps the merge small.
    filled = held.select("keys").coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        fill, "part long, once binary, twice binary")
    repeated = np.zeros((bits // 8 // CHUNK, CHUNK), np.uint8)
    for row in filled.groupBy("part").applyInArrow(merge, "part long, twice binary").toLocalIterator():
        repeated[row["part"]] = np.frombuffer(row["twice"], np.uint8)
    shared = spark.sparkContext.broadcast(repeated.reshape(-1))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = b"".join(batch["keys"].to_pylist())
            found = np.flatnonzero(_all_set(shared.value, _places(keys, bits)))
            ends = np.cumsum([len(k) // KEY_BYTES for k in batch["keys"].to_pylist()])
            ids = batch["doc_id"].take(pa.array(np.searchsorted(ends, found, "right")))
            yield pa.record_batch([ids, pa.array([keys[i * KEY_BYTES:(i + 1) * KEY_BYTES] for i in found], pa.binary())], ["doc_id", "key"])

    return held.mapInArrow(test, "doc_id long, key binary")


def _places(keys: bytes, bits: int) -> np.ndarray:
    """Which bits each key sets: a row per key."""
    start, step = np.frombuffer(keys, "<u8").reshape(-1, 2).T
    return (start[:, None] + (step[:, None] | np.uint64(1)) * np.arange(HASHES, dtype=np.uint64)) & np.uint64(bits - 1)


def _mask(places: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)


def _set(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (places >> np.uint64(3)).ravel(), _mask(places).ravel())


def _all_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> np.uint64(3)] & _mask(places)).all(axis=1)
