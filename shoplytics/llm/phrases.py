"""Collocations: phrases whose words occur together more often than their parts do apart.

Phrases are counted with suffix trees cut off at the longest phrase's length.
The corpus' suffixes are divided by their first two words into groups of a
bounded size; every group builds its own part of the tree, in which a phrase's
count is the total of the leaves below it. Suffixes whose first two words are
too rare to begin a phrase are left out beforehand.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import stored

CELL_BITS, BLOCK_BITS = 26, 12  # counters of first two words, and how many of them one row holds
GROUP_SIZE = 300_000  # suffixes that one group may hold
SLICE = 1 << 20  # bytes of text taken apart at a time
ROWS = 256  # texts copied out of an Arrow batch at a time
BYTES_KEPT = 48 << 20  # of different words or suffixes that a task gathers, in all languages, before passing them on
ROWS_SENT = 20_000  # words or suffixes in a batch that a task passes on
BORDER = b"."
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BORDER * 9)


def mine_phrases(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000,
                 group_size: int = GROUP_SIZE) -> DataFrame:
    """The ``top`` phrases of each language in ``docs(lang, text)``, best first.

    ``(lang, rank, phrase, a, l, r, n, score)``: a phrase of 2 to ``max_words``
    words occurs ``a`` times, at least ``min_count``; cut in two where its score
    is lowest (of equal cuts, at the first), its parts occur ``l`` and ``r``
    times; its language has ``n`` words; the score is 2,000,000 a / (l + r),
    rounded down. Phrases of which a longer one makes up 80% or more are left
    out. Ties go to the larger ``a``, then to the phrase that sorts first.

    A-Z count as a-z. Spaces and tabs divide words; ``.,;:!?`` and line ends are
    borders that no phrase crosses. A null lang is ``und``; null and empty texts
    hold no words. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = stored(_count_words_and_starts(texts), "words-and-starts")
    words = stored(counted.where("word IS NOT NULL").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    suffixes = _suffixes(texts, counted.where("word IS NULL"), min_count, max_words, group_size)
    phrases = stored(suffixes.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count), "phrases")
    return _ranked(phrases, words, min_count, top)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of texts in one language at a time, with ``BORDER`` between those that aren't neighbours."""
    texts: dict[str, list[bytes]] = {}
    for batch in batches:
        for rows in (batch.slice(start, ROWS) for start in range(0, len(batch), ROWS)):
            for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
                if text:
                    texts.setdefault(lang, []).append(text)
            for lang in [lang for lang, held in texts.items() if sum(map(len, held)) > SLICE]:
                yield lang, _words(texts.pop(lang))
    for lang, rest in texts.items():
        yield lang, _words(rest)


def _words(texts: list[bytes]) -> list[bytes]:
    return BORDER.join(texts).translate(PLAIN).replace(BORDER, b" " + BORDER + b" ").split()


def _numbered(words: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """For each word its place in the list of different words, and that list."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _summed(tables: Iterable[pa.Table], most: int = BYTES_KEPT) -> Iterator[pa.Table]:
    """The tables' rows, those that differ only in ``n`` put together with its sum.

    Some 1.5 times ``most`` bytes are held; rows that come after that many different ones aren't added to them.
    """
    held, fresh = [], 0
    for table in tables:
        held.append(table)
        fresh += table.nbytes
        if fresh > most // 2:
            held, fresh = [_sum(held)], 0
            if held[0].nbytes > most:
                yield held.pop()
    if held:
        yield _sum(held)
    held.clear()
    pa.default_memory_pool().release_unused()  # the worker process lives on


def _sum(tables: list[pa.Table]) -> pa.Table:
    rows = pa.concat_tables(tables)
    keys = [name for name in rows.column_names if name != "n"]
    # Equal texts are equally long. Grouping some lengths at a time takes less memory.
    part = pc.bit_wise_and(pc.binary_length(rows["text"]), 3)
    sums = [rows.filter(pc.equal(part, i)).group_by(keys, use_threads=False).aggregate([("n", "sum")]) for i in range(4)]
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(sums).select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _starts(lang: str, codes: np.ndarray, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each word and its successor, and whether both are words."""
    hashes = np.fromiter((word != BORDER and xxhash.xxh64_intdigest(word) | 1 for word in distinct), np.uint64, len(distinct))[codes]
    here, after = hashes[:-1], hashes[1:]
    mixed = (here * np.uint64(0x9E3779B97F4A7C15) + after) * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(xxhash.xxh64_intdigest(lang))
    return (mixed >> np.uint64(64 - CELL_BITS)).astype(np.int64), (here != 0) & (after != 0)


def _count_words_and_starts(texts: DataFrame) -> DataFrame:
    """Rows ``(lang, word, n)`` to be summed up, and rows ``(block, n, cells)`` that count first two words by cell.

    A cell's counter stops at 255.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, totals = np.zeros(1 << CELL_BITS, np.uint8), np.zeros(1 << CELL_BITS - BLOCK_BITS, np.int64)

        def counts() -> Iterator[pa.Table]:
            for lang, words in _sliced(batches):
                codes, distinct = _numbered(words)
                start, both = _starts(lang, codes, distinct)
                found, times = np.unique(start[both], return_counts=True)
                cells[found] = np.minimum(cells[found] + times, 255)
                totals[:] += np.bincount(found >> BLOCK_BITS, times, len(totals)).astype(np.int64)
                yield pa.table({"lang": pa.repeat(lang, len(distinct)), "text": pa.array(distinct, pa.binary()), "n": np.bincount(codes)})

        for summed in _summed(counts()):
            for some in summed.filter(pc.field("text") != BORDER).to_batches(ROWS_SENT):
                yield pa.record_batch([some["lang"], some["text"].cast("string"), some["n"], pa.nulls(len(some), pa.int32()),
                                       pa.nulls(len(some), pa.binary())], ["lang", "word", "n", "block", "cells"])
        used = np.flatnonzero(totals)
        for some in np.array_split(used, len(used) // 1000 + 1):
            parts = [cells[block << BLOCK_BITS:block + 1 << BLOCK_BITS].tobytes() for block in some]
            yield pa.record_batch([pa.nulls(len(some), pa.string()), pa.nulls(len(some), pa.string()), pa.array(totals[some]),
                                   pa.array(some.astype(np.int32)), pa.array(parts, pa.binary())], ["lang", "word", "n", "block", "cells"])

    # A task for each core, not for each file, keeps the counters' number small.
    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        count, "lang string, word string, n long, block int, cells binary")


def _suffixes(texts: DataFrame, starts: DataFrame, min_count: int, max_words: int, group_size: int) -> DataFrame:
    """Counts ``(lang, phrase, n)`` of phrases of 2 or more words, to be summed up where a group was divided."""
    least = min(min_count, 255)

    def merge(block: pa.Table) -> pa.Table:
        cells = np.zeros(1 << BLOCK_BITS, np.int64)
        for more in block["cells"]:
            cells += np.frombuffer(more.as_buffer(), np.uint8)
        return pa.table({"block": block["block"][:1], "n": [sum(block["n"].to_pylist())], "frequent": [np.packbits(cells >= least).tobytes()]})

    blocks = 1 << CELL_BITS - BLOCK_BITS
    frequent, totals = np.zeros((blocks, (1 << BLOCK_BITS) // 8), np.uint8), np.zeros(blocks, np.int64)
    for row in starts.groupBy("block").applyInArrow(merge, "block int, n long, frequent binary").toLocalIterator():
        frequent[row["block"]], totals[row["block"]] = np.frombuffer(row["frequent"], np.uint8), row["n"]
    groups, shares = _grouped(totals, group_size)
    shared = texts.sparkSession.sparkContext.broadcast((frequent.reshape(-1), groups, shares))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        frequent = shared.value[0]
        for lang, words in _sliced(batches):
            start, both = _starts(lang, *_numbered(words))
            both &= frequent[start >> 3] >> (7 - (start & 7)).astype(np.uint8) & 1 == 1
            more = np.concatenate([both, np.zeros(max_words, bool)])
            length, on = np.ones(len(both), np.int64), np.ones(len(both), bool)
            for i in range(max_words - 1):
                on &= more[i:i + len(both)]
                length += on
            at = np.flatnonzero(length > 1)
            found = pa.array((b" ".join(words[i:j]) for i, j in zip(at.tolist(), (at + length[at]).tolist())), pa.binary(), size=len(at))
            yield pa.table({"block": (start[at] >> BLOCK_BITS).astype(np.int32), "lang": pa.repeat(lang, len(at)), "text": found,
                            "n": np.ones(len(at), np.int64)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, groups, shares = shared.value
        for summed in _summed(suffixes(batches)):
            for some in summed.to_batches(ROWS_SENT):
                block = some["block"].to_numpy()
                share = shares[block]
                own = np.fromiter(map(xxhash.xxh32_intdigest, some["text"].to_pylist()), np.int64, len(some)) if share.max() > 1 else 0
                yield pa.record_batch([pa.array(groups[block] + own % share), pa.array(share > 1), some["lang"], some["text"], some["n"]],
                                      ["group", "divided", "lang", "suffix", "n"])

    def subtree(group: pa.Table) -> pa.Table:
        """Totals of the nodes, which are phrases: what ends there and all that lies below."""
        levels = [Counter() for _ in range(max_words + 1)]
        for lang, suffix, n in zip(*(group[c].to_pylist() for c in ("lang", "suffix", "n"))):
            levels[suffix.count(b" ") + 1][lang, suffix] += n
        for words in range(max_words, 2, -1):
            for (lang, suffix), n in levels[words].items():
                levels[words - 1][lang, suffix.rpartition(b" ")[0]] += n
        lowest = 1 if group["divided"][0].as_py() else min_count
        nodes = [(lang, phrase.decode(), n) for level in levels for (lang, phrase), n in level.items() if n >= lowest]
        lang, phrase, n = zip(*nodes) if nodes else ((), (), ())
        return pa.table([pa.array(lang, pa.string()), pa.array(phrase, pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    return texts.mapInArrow(cut, "group long, divided boolean, lang string, suffix binary, n long").groupBy("group").applyInArrow(
        subtree, "lang string, phrase string, n long")


def _grouped(totals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each block its group and the number of groups that share it: blocks are put together up to ``size`` suffixes."""
    groups, shares = np.zeros(len(totals), np.int64), np.maximum(1, -(-totals // size))
    group, held = 0, 0
    for block, total in enumerate(totals.tolist()):
        if held and held + total > size:
            group, held = group + 1, 0
        groups[block], held = group, held + total
        if shares[block] > 1:
            group, held = group + int(shares[block]), 0
    return groups, shares


def _ranked(phrases: DataFrame, words: DataFrame, min_count: int, top: int) -> DataFrame:
    """Score the phrases, leave out those that longer ones make up, and rank the rest in each language."""
    part = F.split("phrase", " ")
    size = F.size(part)
    joined = lambda first, length: F.array_join(F.slice(part, first, length), " ")
    known = phrases.union(words.where(F.col("n") >= min_count)).toDF("lang", "part", "times")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, size).alias("right"))
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("part").alias(side), F.col("times").alias(times)), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(size > 2)
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda first: joined(first, length))))
    within = longer.select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    own = scored.join(within, ["lang", "phrase"], "left").where("longest IS NULL OR CAST(longest AS DECIMAL(20, 0)) * 100 < a * 80")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
