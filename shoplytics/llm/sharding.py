"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into ``CELLS`` cells. Rows fall into cells by the hash of
their id, and every shard owns virtual nodes at hashed cells. A row belongs to
the next virtual node clockwise; where that shard is full, it goes on to the
next one with room. How many rows of each cell end up where depends only on
the cells' row counts, a list of fixed length, so it is planned from that
list. All rows are then ranked within their cells and placed in one pass.
"""

from __future__ import annotations

import json
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 8192
VIRTUAL_NODES = 64  # for each shard
PIECE = "array<struct<cell:int,_first:bigint,_after:bigint,shard:int,slot:bigint>>"


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, a gapless number from 0 in the shard.

    Shard sizes differ by one row at most. Adding a shard moves about as many
    rows as it takes in, besides those that overflow elsewhere. Rows with a
    null or repeated key stay apart and fill neighbouring slots. Columns named
    ``shard``, ``slot``, ``cell`` or ``place`` are replaced or dropped.
    """
    rows = rows.drop("shard", "slot", "cell", "place").withColumn(
        "cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}  # CELLS entries at most
    pieces = _as_table(rows.sparkSession, plan_shards(counts, shards))
    rest = [name for name in rows.columns if name not in (key, "cell")]
    order = Window.partitionBy("cell").orderBy(F.xxhash64(F.col(key), F.lit(1)), key, *rest)
    placed = rows.withColumn("place", F.row_number().over(order) - 1).join(F.broadcast(pieces), "cell").where(
        "place >= _first and place < _after")
    return placed.withColumn("slot", F.col("slot") + F.col("place") - F.col("_first")).drop(
        "cell", "place", "_first", "_after")


def plan_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first place, place after the last, shard, slot of the first) for every run of rows.

    Every shard takes the rows of its own cells first, then those that come
    from one virtual node before, from two before, and so on.
    """
    nodes = virtual_nodes(shards)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    waiting, node = [], 0
    for cell in sorted(counts):
        while node < len(nodes) and nodes[node][0] < cell:
            node += 1
        waiting.append((cell, 0, node))
    pieces, step = [], 0
    while waiting:
        left = []
        for cell, first, node in waiting:
            shard = nodes[(node + step) % len(nodes)][1]
            taken = min(counts[cell] - first, room[shard] - filled[shard])
            if taken:
                pieces.append((cell, first, first + taken, shard, filled[shard]))
                filled[shard] += taken
            if first + taken < counts[cell]:
                left.append((cell, first + taken, node))
        waiting, step = left, step + 1
    return pieces


def virtual_nodes(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def place(shard: int, node: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big")

    return sorted((place(s, n) % CELLS, s) for s in range(shards) for n in range(VIRTUAL_NODES))


def _as_table(spark: SparkSession, pieces: list[tuple]) -> DataFrame:
    names = ("cell", "_first", "_after", "shard", "slot")
    text = json.dumps([dict(zip(names, piece)) for piece in pieces])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), PIECE)))
