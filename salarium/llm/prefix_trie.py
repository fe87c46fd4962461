"""Trie of the common beginnings of conversations.

A node is a distinct sequence of first turns, so conversations that start alike
share nodes, and whatever processes them can do a shared beginning once.

Each prefix is reduced to a digest that grows turn by turn; texts stay where they
are. Most prefixes belong to one conversation only. A count-min sketch of all
digests finds nearly all of those: it never counts too few, so an estimate of one
is proof. From its first such prefix on, a conversation is alone, and its nodes are
emitted from that row. Only what may be shared is shuffled and grouped exactly. The
sketch has a bounded size; beyond its capacity it proves less, and more prefixes are
grouped, with the same result.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

ROWS = 4
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class CountMin:
    """Counts of 64-bit digests in ``ROWS`` rows of ``1 << bits`` cells, exact up to one
    and never too low: a cell stops at two."""

    def __init__(self, bits: int, cells: np.ndarray | None = None):
        self.bits = bits
        self.cells = np.zeros((ROWS, 1 << bits), np.uint8) if cells is None else cells

    def _at(self, digests: np.ndarray):
        with np.errstate(over="ignore"):
            return [((digests.view(np.uint64) * odd) >> np.uint64(64 - self.bits)).astype(np.int64) for odd in _ODD]

    def add(self, digests: np.ndarray) -> None:
        for row, at in zip(self.cells, self._at(digests)):
            at, n = np.unique(at, return_counts=True)
            row[at] = np.minimum(row[at] + n, 2)

    def estimate(self, digests: np.ndarray) -> np.ndarray:
        return np.min([row[at] for row, at in zip(self.cells, self._at(digests))], axis=0)

    def merged(self, other: CountMin) -> CountMin:
        return CountMin(self.bits, np.minimum(self.cells + other.cells, 2))


def sketch_of(digests: DataFrame, bits: int) -> CountMin:
    """Count-min sketch of a column of digests, merged step by step on the executors."""
    def count(batches):
        own = CountMin(bits)
        for b in batches:
            own.add(b.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([own.cells.tobytes()])], ["cells"])

    parts = digests.mapInArrow(count, "cells binary").rdd.map(
        lambda r: CountMin(bits, np.frombuffer(r["cells"], np.uint8).reshape(ROWS, -1)))
    return parts.treeReduce(CountMin.merged) if parts.getNumPartitions() else CountMin(bits)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, length (turns of the conversation), d1, d2 (digest) and bytes
    (of the last text) of every prefix; depth 0 is the empty one."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
                        F.octet_length(text).cast("long").alias("bytes"))
    start = conversations.select("conv_id", F.lit(None).cast(dict(turns.dtypes)["turn"]).alias("turn"), F.lit(0).cast("long").alias("h1"),
                                 F.lit(0).cast("long").alias("h2"), F.lit(-1).cast("long").alias("bytes"))
    own = Window.partitionBy("conv_id")
    # The start comes first: it alone has a negative number of bytes.
    order = own.orderBy(F.col("bytes") >= 0, F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = said.unionByName(start).withColumn("depth", F.row_number().over(order) - 1)
    grown = lambda h: F.bit_xor(F.when(F.col("depth") > 0, F.xxhash64("depth", h)).otherwise(0)).over(so_far)
    return placed.select("conv_id", "depth", (F.count("*").over(own) - 1).cast("int").alias("length"), grown("h1").alias("d1"),
                         grown("h2").alias("d2"), F.greatest("bytes", F.lit(0)).alias("bytes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_sketch_bits: int = 22) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie and the conversations that end at them.

    ``turns`` holds conv_id, turn, role and text; null roles and texts are empty.
    Turns follow one another by ``turn``, nulls first, those of an equal number in a
    fixed order that depends on their content only. ``conversations`` lists all
    conv_id, for those without turns; by default it is those of ``turns``. Rows
    without a conv_id take no part, and rows that share one are one conversation.

    The first table has a row per node: conv_id (the smallest one that starts with
    it), depth, parent_conv_id (the same of its parent, null for the root), n_convs,
    n_children, n_leaves (nodes without children in its subtree) and saved_tokens
    (over its subtree, the bytes of each last text times the conversations beyond
    the first). conv_id and depth tell nodes apart. The second table (conv_id, depth,
    end) lists the conversations that are nothing but this prefix. Without
    conversations both are empty. The sketch takes ``4 << max_sketch_bits`` bytes at most.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    known = turns.select("conv_id") if conversations is None else conversations.select("conv_id").where("conv_id is not null")
    prefixes = stored(_prefixes(turns, known.distinct()), "conversation-prefixes")
    deeper = prefixes.where("depth > 0")
    bits = min(max(2 * deeper.count(), 2).bit_length(), max_sketch_bits)
    sketch = prefixes.sparkSession.sparkContext.broadcast(sketch_of(deeper.select("d1"), bits))

    def screen(batches):
        for b in batches:
            alone = (sketch.value.estimate(b.column("d1").to_numpy()) == 1) & (b.column("depth").to_numpy() > 0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(alone)], [*b.schema.names, "alone"])

    screened = prefixes.mapInArrow(screen, f"{_columns(prefixes)}, alone boolean")
    first_alone = F.min(F.when(F.col("alone"), F.col("depth"))).over(Window.partitionBy("conv_id"))
    # Of a conversation, only the prefixes before its first lonely one; the last of them also stands for the rest.
    shared = stored(screened.withColumn("alone_from", first_alone).where("alone_from is null or depth < alone_from"), "shared-prefixes")

    node = ["d1", "d2", "depth"]
    groups = stored(shared.groupBy(*node).agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"),
                                              F.count_if(F.col("depth") == F.col("length")).alias("n_ends")), "prefix-groups")
    path = Window.partitionBy("conv_id").orderBy("depth")
    rest = path.rowsBetween(0, Window.unboundedFollowing)
    owned = F.col("first") == F.col("conv_id")
    # Each node counts once, in the conversation that it is named for, towards all nodes above.
    counted = shared.join(groups, node).select(
        "*", F.lag("first").over(path).alias("parent"),
        F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("bytes")).otherwise(0)).over(rest).alias("saved"),
        F.max(F.col("alone_from").isNotNull() | (owned & (F.col("n_ends") == F.col("n_convs")))).over(rest).cast("long").alias("leaf"),
        F.coalesce(F.lead(owned).over(path), F.col("alone_from").isNotNull()).cast("long").alias("child"))
    counted = stored(counted, "counted-prefixes")
    together = counted.groupBy(*node).agg(
        F.min("first").alias("conv_id"), F.min("parent").alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")).drop("d1", "d2")
    last = counted.where("depth + 1 = alone_from")
    alone = last.select("conv_id", "length", "alone_from", "first", F.explode(F.sequence("alone_from", "length")).alias("depth")).select(
        "depth", "conv_id", F.when(F.col("depth") == F.col("alone_from"), F.col("first")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), (F.col("depth") < F.col("length")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))
    ends = (counted.where("depth = length").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("end"))
            .unionByName(last.select("conv_id", F.col("length").alias("depth"), F.col("conv_id").alias("end"))))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return together.select(*columns).unionByName(alone.select(*columns)), ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256: the SHA-256 digest of a node's ``end`` ids in
    ascending order, joined by commas. Ids are first joined in short runs; the runs
    pass through the digest one after another, so a node may have any number of them."""
    run = F.shiftright(F.col("end").cast("long"), 10)
    runs = (ends.groupBy("conv_id", "depth", run.alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_set("end")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        for b in batches:
            done = []
            for c, d, ids in zip(*(b.column(name).to_pylist() for name in ("conv_id", "depth", "ids"))):
                if (c, d) == node:
                    state.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (c, d), sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, state.hexdigest())])

    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    return ordered.mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string()))],
                                      ["conv_id", "depth", "ends_sha256"])


def _columns(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
