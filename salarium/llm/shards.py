"""Searches of a whole table by a stream of queries.

The rows are dealt into shards and moved once. A task holds one shard at a time,
turns it into an index, and lets all queries pass by in batches, so neither the
rows nor the queries ever have to fit into one task together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_count(df: DataFrame, rows: int, largest: int = 65_536, smallest: int = 4_096) -> int:
    """Shards for ``rows`` rows: enough to keep all cores busy, none above ``largest`` rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // largest), min(cores, -(-rows // smallest)))


def search_shards(rows: DataFrame, queries: DataFrame, shards: int, build: Callable[[pa.Table], object],
                  answer: Callable[[object, pa.Table], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Every query against every row, shard by shard.

    Both tables have the same columns, among them ``shard``, from 0 to ``shards``
    - 1; a query stands there once for each shard that it asks. ``build`` makes an
    index of a shard's rows, and ``answer`` gives the result rows of a batch of
    queries. Shards without rows answer nothing.
    """
    def run(batches):
        held, shard, index = [], None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            at = table["shard"].to_numpy() * 2 + table["asks"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(at)) + 1).tolist(), len(at)]
            for lo, hi in zip(edges, edges[1:]):
                part, (number, asks) = table.slice(lo, hi - lo), divmod(int(at[lo]), 2)
                if number != shard:
                    held, shard, index = [], number, None
                if not asks:
                    held.append(part)
                elif held or index is not None:
                    if index is None:
                        index, held = build(pa.concat_tables(held)), []
                    yield from answer(index, part)

    both = rows.withColumn("asks", F.lit(0)).unionByName(queries.withColumn("asks", F.lit(1)))
    dealt = both.repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    return dealt.mapInArrow(run, schema)


def every_shard(shards: int) -> Column:
    """One row for each shard."""
    return F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)
