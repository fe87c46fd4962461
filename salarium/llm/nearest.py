"""Exact top-k search by inner product with KD-trees.

Vectors are dealt into shards; each shard is a KD-tree of median splits with a
tight bounding box per node. A query visits the nodes of a tree best first: the
largest inner product that a box allows bounds all vectors in it, and the search
ends when no open box can reach the k-th score found so far. That score starts
from a search in a small sample, so every shard prunes from its first node on.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shards import every_shard, matrix, search_shards, shard_count


class KDTree:
    """Tree over the rows of ``x`` with their ``ids``."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, leaf: int = 256):
        self.ids, self.x = ids, x
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        low, high = [], []
        todo = [np.arange(len(x))] if len(x) else []
        while todo:  # breadth first, so children follow their parents
            nxt = []
            for rows in todo:
                part = x[rows]
                low.append(part.min(axis=0))
                high.append(part.max(axis=0))
                wide = int(np.argmax(high[-1] - low[-1]))
                if len(rows) <= leaf or high[-1][wide] == low[-1][wide]:
                    self.rows.append(rows)
                    self.children.append((0, 0))
                    continue
                order = rows[np.argsort(part[:, wide], kind="stable")]
                first = len(self.rows) + 1
                self.rows.append(None)
                self.children.append((first, first))
                nxt += [order[:len(order) // 2], order[len(order) // 2:]]
            at = len(self.rows)
            for i in range(at - len(todo), at):
                if self.rows[i] is None:
                    self.children[i] = (at, at + 1)
                    at += 2
            todo = nxt
        self.low, self.high = np.array(low), np.array(high)

    def search(self, query: np.ndarray, k: int, own_id=None, floor: float = -np.inf) -> list[tuple[float, int]]:
        """The ``k`` largest inner products as (-score, id), ties to smaller ids;
        the query's own id takes no part, and scores under ``floor`` may be left out."""
        if not self.rows:
            return []
        bound = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        best: list[tuple[float, int]] = []
        heap = [(-bound[0], 0)]
        while heap:
            top, node = heapq.heappop(heap)
            if -top < floor:
                break
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bound[child], child))
                continue
            score = self.x[rows] @ query
            good = score >= floor
            best += [(-s, i) for s, i in zip(score[good].tolist(), self.ids[rows[good]].tolist()) if i != own_id]
            best = heapq.nsmallest(k, best)
            if len(best) == k:
                floor = max(floor, -best[-1][0])
        return best


def _trees(rows: pa.Table) -> dict[int, KDTree]:
    """A tree for each length of vectors."""
    return {size: KDTree(part["vec_id"].to_numpy(), matrix(part["vector"])) for size, part in _by_length(rows)}


def _by_length(rows: pa.Table):
    sizes = pc.list_value_length(rows["vector"])
    for size in pc.unique(sizes).to_pylist():
        if size:
            yield size, rows.filter(pc.equal(sizes, size))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 65_536, sample_rows: int = 2_048) -> DataFrame:
    """The ``k`` best vectors of each query: query_id, rank, vec_id, score.

    Both inputs hold ``vec_id`` (unique) and ``vector``, an array of whole
    numbers without nulls whose inner products stay under 2^53. Only vectors of
    the same length are compared; empty ones take no part. The vectors are moved
    once, into shards of at most about ``shard_rows``; each shard's tree is built
    once, and all queries pass by it.
    """
    shards = shard_count(vectors, vectors.count(), largest=shard_rows)
    columns = [F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")]
    sample = vectors.select(*columns).orderBy(F.xxhash64("vec_id")).limit(sample_rows).toArrow()  # bounded by sample_rows

    def with_floor(batches):
        trees = _trees(sample)
        for b in batches:
            found = [trees[len(v)].search(v, k, i) if len(v) in trees else []
                     for i, v in zip(b.column("vec_id").to_pylist(), map(np.array, b.column("vector").to_pylist()))]
            floors = [-f[-1][0] if len(f) == k else -np.inf for f in found]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(floors, pa.float64())], [*b.schema.names, "floor"])

    def search(trees: dict[int, KDTree], asked: pa.Table):
        rows = []
        for size, part in _by_length(asked):
            if size in trees:
                for q, v, floor in zip(part["vec_id"].to_pylist(), matrix(part["vector"]), part["floor"].to_pylist()):
                    rows += [(q, i, -s) for s, i in trees[size].search(v, k, q, floor)]
        columns = zip(*rows) if rows else [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, columns), (pa.int64(), pa.int64(), pa.float64()))],
                                         ["query_id", "vec_id", "score"])

    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), *columns, F.lit(None).cast("double").alias("floor"))
    asked = queries.select(*columns).mapInArrow(with_floor, "vec_id long, vector array<double>, floor double")
    found = search_shards(dealt, asked.select(every_shard(shards).alias("shard"), "*"), shards, _trees, search,
                          "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))
