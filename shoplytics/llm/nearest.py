"""Approximate nearest neighbours by inner product, with a small-world graph for each shard.

A shard's vectors are ordered so that each level of the hierarchy is a prefix
of them; a level's graph is one flat array with a row of neighbours for each
node. Graphs are built and searched for many vectors at a time. Equal vectors
share one node. To make inner products a distance, every vector gets one more
component that brings all of a shard to the same length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.llm.common import stored

SHARD_ROWS = 8192
LINKS = 24  # neighbours of a node on the lowest level; half as many above
BREADTH = 64  # candidates kept while searching
BLOCK = 128  # vectors compared with their candidates at a time; more would no longer fit a processor's cache
INDEX = "shard int, ids array<long>, firsts array<int>, vectors array<double>, sizes array<int>, links array<int>"


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors found with the largest inner product, best first.

    Both frames have ``vec_id`` and ``embedding``. A query never finds its own
    vec_id; ties go to the smaller one. Vectors that are null, zero, or hold a
    null or non-finite component take no part. All others must have the same
    length and their own vec_id. Other columns are ignored.
    """
    index = build_index(vectors)
    found = search_index(index, queries, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", values.alias("embedding")).where(
        F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of about ``shard_rows`` vectors, with its graph."""
    usable = stored(_usable(vectors), "vectors")
    shards = max(1, -(-usable.count() // shard_rows))
    return stored(usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                  .groupBy("shard").applyInArrow(_index_shard, INDEX), "vector-index")


def _index_shard(rows: pa.Table) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    values = np.stack(rows["embedding"].combine_chunks().to_numpy(zero_copy_only=False))
    order = np.argsort(ids, kind="stable")
    nodes, node_of = np.unique(values[order], axis=0, return_inverse=True)
    shuffled = np.random.default_rng(0).permutation(len(nodes))
    place = np.argsort(shuffled)[node_of.ravel()]
    by_node = np.argsort(place, kind="stable")
    graph = Graph.build(nodes[shuffled])
    return pa.Table.from_pylist([{
        "shard": rows["shard"][0].as_py(), "ids": ids[order][by_node], "firsts": np.searchsorted(place[by_node], np.arange(len(nodes) + 1)),
        "vectors": graph.vectors[:, :-1].ravel(), "sizes": [len(level) for level in graph.levels],
        "links": np.concatenate([level.ravel() for level in graph.levels])}],
        pa.schema([("shard", pa.int32()), ("ids", pa.list_(pa.int64())), ("firsts", pa.list_(pa.int32())),
                   ("vectors", pa.list_(pa.float64())), ("sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))]))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of every shard for every query, as ``(query_id, vec_id, score)``.

    Queries go to every shard. In a task, a shard's graph comes first and the
    queries stream past it in batches.
    """
    shards = index.select("shard").collect()  # as many as there are graphs
    asked = _usable(queries).select(
        F.explode(F.array(*(F.lit(s["shard"]) for s in shards)) if shards else F.array().cast("array<int>")).alias("shard"),
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    together = index.unionByName(asked, allowMissingColumns=True)
    return (together.repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", F.col("query_id").isNotNull())
            .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double"))


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    graph = ids = firsts = None
    for batch in batches:
        is_query = batch["query"].is_valid().to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(~is_query[1:] | ~is_query[:-1]) + 1), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if not is_query[start]:
                row = {name: np.asarray(part[name][0].values) for name in ("ids", "firsts", "vectors", "sizes", "links")}
                ids, firsts = row["ids"], row["firsts"]
                graph = Graph.stored(row["vectors"].reshape(len(firsts) - 1, -1), row["sizes"], row["links"])
                continue
            asked = np.stack(part["query"].to_numpy(zero_copy_only=False))
            query_ids = part["query_id"].to_numpy()
            for first in range(0, len(asked), 512):
                yield from _answers(graph, ids, firsts, query_ids[first:first + 512], asked[first:first + 512], k)


def _in_blocks(step: Callable[..., np.ndarray], *rows: np.ndarray) -> np.ndarray:
    """What ``step`` makes of the rows, ``BLOCK`` of them at a time."""
    return np.concatenate([step(*(part[first:first + BLOCK] for part in rows)) for first in range(0, max(1, len(rows[0])), BLOCK)])


def _answers(graph: Graph, ids: np.ndarray, firsts: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int) -> Iterator[pa.RecordBatch]:
    breadth = max(2 * BREADTH, 4 * k)
    nodes = _in_blocks(lambda part: graph.search(part, breadth), np.column_stack([queries, np.zeros(len(queries))]))
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query, near in zip(query_ids, queries, nodes):
        near = near[near >= 0]
        scores = (graph.vectors[near, :-1] * query).sum(axis=1)
        members = [ids[firsts[node]:firsts[node + 1]][:k + 1] for node in near]
        found, score = np.concatenate(members), np.repeat(scores, [len(m) for m in members])
        keep = np.lexsort((found, -score))
        keep = keep[found[keep] != query_id][:k]
        for column, values in zip(out, (np.full(len(keep), query_id), found[keep], score[keep])):
            column.append(values)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in out], ["query_id", "vec_id", "score"])


class Graph:
    """Vectors and, for each level from the lowest, an array with every node's neighbours (-1: none)."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray]):
        lengths = (vectors**2).sum(axis=1)
        self.vectors = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        self.levels = levels

    @classmethod
    def stored(cls, vectors: np.ndarray, sizes: np.ndarray, links: np.ndarray) -> Graph:
        ends = np.cumsum([size * (LINKS if level == 0 else LINKS // 2) for level, size in enumerate(sizes)])
        return cls(vectors, [part.reshape(size, -1) for part, size in zip(np.split(links, ends[:-1]), sizes)])

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] > LINKS:
            sizes.append(-(-sizes[-1] // (LINKS // 2)))
        graph = cls(vectors, [np.full((size, LINKS if level == 0 else LINKS // 2), -1, np.int32)
                              for level, size in enumerate(sizes)])
        for level in reversed(range(len(sizes))):
            done = 0
            while done < sizes[level]:  # each batch also compares its own vectors with each other
                end = min(sizes[level], done + max(64, done // 4))
                graph._insert(level, done, end)
                done = end
        return graph

    def _insert(self, level: int, done: int, end: int) -> None:
        new = np.arange(done, end)
        own = -(self.vectors[new] @ self.vectors[new].T)
        np.fill_diagonal(own, np.inf)
        nearest = np.argsort(own, axis=1)[:, :BREADTH // 2]
        near = np.where(np.take_along_axis(own, nearest, axis=1) < np.inf, nearest + done, -1)
        if done:
            near = np.column_stack([near, _in_blocks(lambda part: self.search(part, BREADTH, level, done), self.vectors[new])])
        links = self.levels[level]
        diverse = lambda nodes, near: self._diverse(nodes, near, links.shape[1])
        links[new] = _in_blocks(diverse, new, near)
        source, column = np.nonzero(links[new] >= 0)
        target = links[new][source, column]
        order = np.lexsort((-(self.vectors[new[source]] * self.vectors[target]).sum(axis=1), target))
        target, source = target[order], new[source[order]]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        kept = place < links.shape[1]  # a node weighs its nearest new neighbours against those it has
        offered = np.full((len(nodes), links.shape[1]), -1)
        offered[np.searchsorted(nodes, target[kept]), place[kept]] = source[kept]
        links[nodes] = _in_blocks(diverse, nodes, np.column_stack([links[nodes], offered]))

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Negative inner products of each query with its own row of nodes; infinite for none."""
        return np.where(nodes < 0, np.inf, -np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0])

    def _diverse(self, nodes: np.ndarray, near: np.ndarray, size: int) -> np.ndarray:
        """Up to ``size`` neighbours for each node, leaving out those nearer to a chosen one than to the node.

        Places still free go to the nearest of those left out.
        """
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        distance = self._distances(self.vectors[nodes], near)
        order = np.argsort(distance, axis=1)
        near, distance = np.take_along_axis(near, order, axis=1), np.take_along_axis(distance, order, axis=1)
        vectors = self.vectors.take(near, axis=0)
        between = -np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            covered = (chosen & (between[:, i] < distance[:, i:i + 1])).any(axis=1)
            chosen[:, i] = (near[:, i] >= 0) & ~covered & (chosen.sum(axis=1) < size)
        order = np.argsort(np.where(chosen, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :size]
        best = np.take_along_axis(near, order, axis=1)
        return np.pad(best, ((0, 0), (0, size - best.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, breadth: int, level: int = 0, done: int | None = None) -> np.ndarray:
        """For each query, up to ``breadth`` near nodes of a level, nearest first, among its first ``done``."""
        done = len(self.levels[level]) if done is None else done
        if done <= breadth:
            return np.tile(np.arange(done), (len(queries), 1))
        start = np.zeros((len(queries), 1), np.int64)
        for above in range(len(self.levels) - 1, level, -1):
            start = self._walk(queries, start, above, len(self.levels[above]), 4)[:, :1]
        return self._walk(queries, np.where(start < done, start, 0), level, done, breadth)

    def _walk(self, queries: np.ndarray, start: np.ndarray, level: int, done: int, breadth: int) -> np.ndarray:
        """Best-first search for all queries at once, four nodes of each at a time."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), done + 1), bool)  # the last column stands for no node
        seen[rows, start], seen[:, -1] = True, True
        near = np.pad(start, ((0, 0), (0, breadth - start.shape[1])), constant_values=-1)
        distance = self._distances(queries, near)
        fresh = near >= 0
        while fresh.any():
            turn = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            opened = np.where(np.take_along_axis(fresh, turn, axis=1), np.take_along_axis(near, turn, axis=1), -1)
            np.put_along_axis(fresh, turn, False, axis=1)
            next_to = np.where(opened[:, :, None] >= 0, self.levels[level][opened], -1).reshape(len(queries), -1)
            next_to = np.sort(np.where(next_to < done, next_to, -1), axis=1)
            next_to[:, 1:][next_to[:, 1:] == next_to[:, :-1]] = -1
            next_to[seen[rows, next_to]] = -1
            seen[rows, next_to] = True
            near = np.column_stack([near, next_to])
            distance = np.column_stack([distance, self._distances(queries, next_to)])
            fresh = np.column_stack([fresh, next_to >= 0])
            best = np.argsort(distance, axis=1, kind="stable")[:, :breadth]
            near, distance, fresh = (np.take_along_axis(x, best, axis=1) for x in (near, distance, fresh))
        return near
