"""Packing documents into token sequences of a fixed length by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored
from shoplytics.llm.tokens import word_tokenizer

END = np.array([1], "<u4").tobytes()  # the id that ends every document
GROUP = 50_000  # pieces packed together in one task
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = 4096, keep: str | Column = "ids") -> DataFrame:
    """The token ids of every piece of every document of ``docs(doc_id, text)``, and where it lies in which sequence.

    A document is its tokens and an end token; only documents longer than a
    sequence are cut. Returned are ``doc_id, piece, start, length, ids`` (the
    piece's ids as little-endian 32-bit numbers) and its ``sequence_id`` and
    ``offset``. The ids of a sequence's pieces, joined by offset, are the sequence.
    ``keep`` can put a column made of ``ids``, such as a checksum, in their place;
    the ids are then neither stored nor shuffled.
    Null and empty texts are one end token. Repeated rows are packed each on
    its own, rows with a null doc_id too; other columns are ignored.
    ``tokenizer`` is the path of a word-level tokenizer file, which every
    executor can read. Sequences are filled from ``GROUP`` pieces at a time,
    whatever the size of the input.
    """
    cut = F.arrow_udf(lambda texts: _pieces(texts, tokenizer, sequence_tokens), PIECES)
    pieces = stored(docs.select("doc_id", F.inline(cut(F.col("text").cast("binary")))).select(
        "doc_id", "piece", "start", "length", keep, F.monotonically_increasing_id().alias("row")), "pieces")
    groups = -(-pieces.count() // GROUP)
    places = pieces.select("row", "length").repartition(max(groups, 1)).mapInArrow(
        lambda batches: _pack_group(batches, sequence_tokens), "row long, sequence_id long, offset long")
    return pieces.join(places, "row").drop("row")


def _pieces(texts: pa.Array, tokenizer: str, size: int) -> pa.Array:
    offsets, columns = [0], ([], [], [], [])
    for ids in word_tokenizer(tokenizer).encode(texts.to_pylist()):
        ids += END
        for piece, start in enumerate(range(0, len(ids), 4 * size)):
            part = ids[start:start + 4 * size]
            for column, value in zip(columns, (piece, start // 4, len(part) // 4, part)):
                column.append(value)
        offsets.append(len(columns[0]))
    fields = map(pa.array, columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))
    rows = pa.StructArray.from_arrays([*fields], ["piece", "start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)


def _pack_group(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    sequence, offset = pack(rows["length"].to_numpy(), size)
    first = TaskContext.get().partitionId() << 32
    packed = rows.select(["row"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))
    yield from packed.combine_chunks().to_batches(max_chunksize=10_000)


def pack(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of every piece and its offset there.

    ``open_at[g]`` counts the open sequences with a gap of g tokens. A piece
    goes where the sum of these counts' squares becomes smallest, which keeps
    gaps of all sizes at hand. A new sequence is opened only where the sum gains
    by more than one such step, as fewer sequences are better. Pieces come in a fixed shuffled order, small
    ones last, longest first, to fill what is left.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at, waiting = np.zeros(size + 1), [[] for _ in range(size + 1)]
    shuffled = np.random.default_rng(0).permutation(len(lengths))
    small = lengths[shuffled] < size // 32
    late = shuffled[small]
    used = 0
    for i in (*shuffled[~small], *late[np.argsort(-lengths[late], kind="stable")]):
        length = int(lengths[i])
        here, after = open_at[length:size], open_at[:size - length]
        change = np.where(here > 0, after - here, np.inf)  # half the change of the sum, less 1
        if length < size:
            change[0] -= 0.5  # a filled sequence is no longer counted
        best = int(change.argmin()) if length < size else 0
        if length < size and change[best] < open_at[size - length] + (0.5 if length >= size // 32 else np.inf):
            gap = length + best
            sequence[i] = waiting[gap].pop()
            open_at[gap] -= 1
        else:
            gap, sequence[i], used = size, used, used + 1
        offset[i] = size - gap
        if gap > length:
            open_at[gap - length] += 1
            waiting[gap - length].append(sequence[i])
    return sequence, offset
