"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint's 64 bits are cut into three segments of at most 23 bits, the
length of the perfect binary Golay code. Two fingerprints that differ in at
most two bits agree in one whole segment, and in the next segment (cyclically)
they differ in at most two. Decoding that next segment to the codewords near
it gives one index, or six where the nearest codeword is three bits away, and
any two words within two bits of each other share an index. So each key joins
an exact segment with a fuzzy one: about 34 bits, at most 18 keys for each
fingerprint, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import stored
from shoplytics.llm.components import connected_components

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, bits)
GOLAY_POLYNOMIAL = 0b101011100011
CHUNK = 1 << 16  # shingles whose bits are counted at once
CROWD = 64  # from this many fingerprints in a bucket on, links go through midpoints


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_distance``
    (0 to 2) bits; ``component_id`` is the smallest doc_id reachable. Texts
    without words (null, empty, blank) have fingerprint 0 and link like any
    other. Rows with a null doc_id are fingerprinted and take the component's
    smallest known doc_id, or null if there is none. Repeated rows stay
    repeated; other columns are ignored.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    fingerprint = F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "long")
    marked = stored(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fp")), "fingerprints")
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = _links(firsts.select("fp"), max_distance)
    roots = connected_components(links).withColumnsRenamed({"node": "fp"})
    members = firsts.join(roots, "fp")
    merged = members.join(members.groupBy("root").agg(F.min("first_id").alias("least_id")), "root")
    component = firsts.join(merged.select("fp", "least_id"), "fp", "left").select(
        "fp", F.coalesce("least_id", "first_id").alias("component_id"))
    return marked.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array([simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64())


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint, as a signed integer: bit i is set if over half the shingle hashes set it."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        size = min(CHUNK, total - start)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, size), repeat(SEED)), "<u8", size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<i8")[0])


@lru_cache
def _golay_errors() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the error patterns that lead to a codeword (six, -1 where there is one only),
    and the syndrome of every single bit.
    """
    bit = []
    for i in range(23):
        rest = 1 << i
        for high in range(22, 10, -1):
            if rest >> high & 1:
                rest ^= GOLAY_POLYNOMIAL << (high - 11)
        bit.append(rest)
    patterns: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            syndrome = 0
            for i in places:
                syndrome ^= bit[i]
            patterns[syndrome].append(sum(1 << i for i in places))
    return np.array([(p + [-1] * 5)[:6] for p in patterns], np.int64), np.array(bit, np.int64)


def golay_indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the 12-bit indices of the codewords near it; six columns, -1 for none."""
    errors, bits = _golay_errors()
    syndromes = np.zeros(len(words), np.int64)
    for i, syndrome in enumerate(bits):
        syndromes ^= (words >> i & 1) * syndrome
    near = errors[syndromes]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (key, fp): every Golay key of every fingerprint."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = [prints >> first & ((1 << size) - 1) for first, size in SEGMENTS]
        for i, exact in enumerate(parts):
            near = golay_indices(parts[(i + 1) % 3])
            row, column = np.nonzero(near >= 0)
            key = ((np.int64(i) << 22 | exact[row]) << 12) | near[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], ["key", "fp"])


def _links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_distance`` of each other.

    Buckets of a few fingerprints are joined and each pair verified. A bucket
    of many near copies would give a number of pairs that grows with its
    square; there each fingerprint instead names the 65 words at most one bit
    away, and those that name the same word, at most 65, link to the first of
    them. Two fingerprints within two bits always name a common word.
    """
    keyed = prints.mapInArrow(_keys, "key long, fp long")
    buckets = stored(keyed.withColumn("members", F.count("*").over(Window.partitionBy("key")))
                     .where("members > 1"), "golay-buckets")
    few = buckets.where(F.col("members") < CROWD)
    pairs = few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)))
    near = (buckets.where(F.col("members") >= CROWD).select("fp").distinct()
            .select("fp", F.explode(flips).alias("flip"))
            .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word")))
    hub = F.min("fp") if max_distance == 2 else F.max(F.when(F.col("fp") == F.col("word"), F.col("fp")))
    crowded = (near.withColumn("hub", hub.over(Window.partitionBy("word")))
               .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))).between(1, max_distance)))
    return pairs.select("a", "b").union(crowded.select("fp", "hub")).distinct()
