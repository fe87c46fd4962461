"""Token ids in binary files with constant-time access by document key.

A shard is two files. ``<name>.bin`` is nothing but the ids of its documents, one
after another, 2 or 4 bytes each, so a trainer can map it into memory.
``<name>.idx`` leads from a key to its place there: a minimal perfect hash gives
each key a slot of its own, the slot holds a fingerprint of the key, which tells
unknown keys apart, and the number of its first document.

Shards follow one another in the order of keys. Each write attempt uses file
names of its own, and the returned manifest lists the files that count, so a
repeated or lost task does no harm.
"""

from __future__ import annotations

import io
import uuid
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_workspace
from .common import stored
from .tokens import SharedTokenizer

NULL_KEY = -(1 << 63)
READ_IDS = 1_000_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of 64-bit keys (the finalizer of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct keys: levels of bits, where a key's bit is
    set in the first level in which no other key wants the same one. The number
    of set bits before it is the key's slot."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.before = np.concatenate([[0], np.bitwise_count(bits).cumsum(dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], keys
        while len(rest):
            size = 64 * -(-2 * len(rest) // 64)
            at = (_mix(rest, len(levels) + 1) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size)[at] == 1
            level = np.zeros(size, bool)
            level[at[alone]] = True
            levels.append(np.packbits(level, bitorder="little").view("<u8"))
            rest = rest[~alone]
        sizes = np.array([64 * len(x) for x in levels], np.int64)
        return cls(np.concatenate(levels) if levels else np.zeros(0, "<u8"), sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for some unknown keys; others get any slot."""
        slot = np.full(len(keys), -1, np.int64)
        base = 0
        for i, size in enumerate(self.sizes):
            open_ = np.nonzero(slot < 0)[0]
            at = base + (_mix(keys[open_], i + 1) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slot[open_[hit]] = (self.before[at >> 6] + below)[hit]
            base += int(size)
        return slot


class ShardIndex:
    """Where the documents of a shard lie: ``ends`` are the ids before and after
    each document, in the order of ``keys``."""

    def __init__(self, keys: np.ndarray, ends: np.ndarray, width: int, table: dict | None = None):
        self.keys, self.ends, self.width = keys, ends, width
        if table is None:
            distinct, first = np.unique(keys, return_index=True)
            self.hash = PerfectHash.of(distinct)
            self.first = np.zeros(len(distinct), np.int64)
            self.mark = np.zeros(len(distinct), np.uint32)
            slots = self.hash.slots(distinct)
            self.first[slots], self.mark[slots] = first, _mix(distinct, 0).astype(np.uint32)
        else:
            self.hash = PerfectHash(table["bits"], table["sizes"])
            self.first, self.mark = table["first"], table["mark"]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the first document of each key, -1 for keys that the shard doesn't hold."""
        slot = self.hash.slots(keys)
        if not len(self.mark):
            return slot
        known = (slot >= 0) & (self.mark[slot] == _mix(keys, 0).astype(np.uint32))
        return np.where(known, self.first[slot], -1)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, keys=self.keys, ends=self.ends, width=self.width, bits=self.hash.bits, sizes=self.hash.sizes,
                 first=self.first, mark=self.mark)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> ShardIndex:
        table = np.load(io.BytesIO(data))
        return cls(table["keys"], table["ends"], int(table["width"]), table)


class Shard:
    """Reader of one shard, by the path of its files without their endings."""

    def __init__(self, path: str):
        self._fs, at = pafs.FileSystem.from_uri(path)
        with self._fs.open_input_stream(f"{at}.idx") as f:
            self.index = ShardIndex.from_bytes(f.read())
        self._ids = self._fs.open_input_file(f"{at}.bin")

    def documents(self, first: int, last: int) -> np.ndarray:
        """Ids of all documents from number ``first`` to ``last`` in the shard, read at once."""
        start, end = self.index.ends[[first, last + 1]]
        width = self.index.width
        return np.frombuffer(self._ids.read_at(int(end - start) * width, int(start) * width), f"<u{width}")

    def __getitem__(self, key: int) -> np.ndarray:
        """Ids of the (first) document with this key."""
        number = int(self.index.find(np.array([key], np.int64))[0])
        if number < 0:
            raise KeyError(key)
        return self.documents(number, number)

    def close(self) -> None:
        self._ids.close()


def write_shards(docs: DataFrame, tokenizer: SharedTokenizer, end_id: int, width: int = 2) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) in ascending order of doc_id to a
    new folder of the shared checkpoint folder.

    Returns the manifest: shard (in the order of keys), path, first_id (ids in
    all shards before), documents, ids. ``width`` is the bytes of an id. Each
    document ends with ``end_id``; a null text is empty, a null doc_id sorts
    first under ``NULL_KEY``, and rows of equal doc_id lie side by side.
    """
    spark = docs.sparkSession
    folder = fresh_workspace(spark, "token-shards")
    folder = folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "file://", 1)
    end, most = end_id.to_bytes(4, "little"), (1 << 8 * width) - 1

    def write(batches):
        encode, keys, ends, at, out = tokenizer.encoder(), [], [0], 0, None
        shard = TaskContext.get().partitionId()
        name = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex[:8]}"
        fs, path = pafs.FileSystem.from_uri(name)
        for batch in batches:
            if out is None:
                fs.create_dir(path.rpartition("/")[0], recursive=True)
                out = fs.open_output_stream(f"{path}.bin")
            for key, text in zip(batch.doc_id, batch.text):
                ids = np.frombuffer(encode(text) + end, "<u4")
                if ids.max() > most:
                    raise ValueError(f"an id doesn't fit into {width} bytes")
                out.write(ids.astype(f"<u{width}").tobytes())
                keys.append(key)
                ends.append(ends[-1] + len(ids))
        if out is None:
            return
        out.close()
        with fs.open_output_stream(f"{path}.idx") as f:
            f.write(ShardIndex(np.array(keys, np.int64), np.array(ends, np.int64), width).to_bytes())
        yield pd.DataFrame({"shard": [shard], "path": [name], "documents": [len(keys)], "ids": [ends[-1]]})

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)).alias("doc_id"), "text")
    ordered = keyed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = stored(ordered.mapInPandas(write, "shard int, path string, documents long, ids long"), "token-manifest")
    rows = written.orderBy("shard").collect()  # one small row per shard
    starts = accumulate((r["ids"] for r in rows), initial=0)
    return spark.createDataFrame([(r["shard"], r["path"], s, r["documents"], r["ids"]) for r, s in zip(rows, starts)],
                                 "shard int, path string, first_id long, documents long, ids long")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (ids of all documents before
    it) and ids as little-endian unsigned 32-bit integers. Keys are looked up in
    the index; further documents of a repeated key follow its first one. Neighbours
    are read together, about ``READ_IDS`` ids at a time."""
    def read(batches):
        for batch in batches:
            for path, first_id in zip(batch.path, batch.first_id):
                shard = Shard(path)
                keys, ends = shard.index.keys, shard.index.ends
                numbers = shard.index.find(keys)
                again = np.arange(len(keys)) - np.searchsorted(keys, keys)
                numbers += again
                for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(ends[1:] // READ_IDS)) + 1):
                    ids, at = shard.documents(part[0], part[-1]).astype("<u4"), ends[part[0]]
                    yield pd.DataFrame([(int(keys[i]), first_id + int(ends[n]), ids[ends[n] - at:ends[n + 1] - at].tobytes())
                                        for i, n in zip(part, numbers[part])], columns=["doc_id", "start", "ids"])
                shard.close()

    shards = max(1, manifest.count())
    found = manifest.select("path", "first_id").repartition(shards).mapInPandas(read, "doc_id long, start long, ids binary")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NULL_KEY)))
