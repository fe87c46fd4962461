"""Removal of passages that an earlier document already holds.

A window is a run of ``length`` words. A word goes if it lies in a window that
also occurs in a document of a smaller id.

Windows are found without comparing documents with each other. Every window
holds an anchor, the run of ``length // 2`` words with the smallest hash in it,
so equal windows have equal anchors. Anchors that only one document has are set
aside; around each other one, the words that windows with it can reach form a
context. Equal contexts are merged, contexts of the same anchor meet in the same
shard, and each shard streams them through a compressed index of them all.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .fm_index import PassageIndex

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(26)  # a text may have 2^26 words


def _slide(best, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x = best(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return best(x[:-rest], x[rest:]) if rest else x


def anchors(words: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the anchors of all windows of a text."""
    gram = length // 2
    n = len(words) - gram + 1
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(words) >> int(_PLACE_BITS):
        raise ValueError(f"a text has {len(words)} words, and places have {int(_PLACE_BITS)} bits")
    h = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    g, size = h, 1
    while size < gram:  # hashes of runs, doubled in length until they cover the anchor's
        step = min(size, gram - size)
        g = (g[:-step] * _MIX) ^ ((g[step:] * _MIX) >> np.uint64(29)) ^ g[step:]
        size += step
    g = (g ^ (g >> np.uint64(32))) * _MIX
    key = (g >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    place = np.unique(_slide(np.minimum, key, length - gram + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1)))
    place = place.astype(np.int64)
    return g[place].view(np.int64), place


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """All anchors of ``docs``: doc_id, anchor, place."""
    def find(batches):
        for b in filter(len, batches):
            found = [anchors((t or "").encode().split(), length) for t in b.column("text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
            hashes, places = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([b.column("doc_id").take(pa.array(row)), pa.array(hashes), pa.array(places)],
                                             ["doc_id", "anchor", "place"])
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {dict(docs.dtypes)['doc_id']}, anchor long, place long")


def _context_column(text: Column | str, places: Column | str, length: int) -> Column:
    """Per anchor, the words that windows around it reach and the first one's place."""
    reach = length - length // 2

    @F.pandas_udf("array<struct<anchor:long,at:int,words:string>>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, rows in zip(texts, found):
            words = text.encode().split()
            own = []
            for r in rows:
                at = max(r["place"] - reach, 0)
                own.append({"anchor": r["anchor"], "at": at, "words": b" ".join(words[at:r["place"] + length]).decode()})
            out.append(own)
        return pd.Series(out, dtype=object)
    return cut(text, places)


def repeated_windows(docs: DataFrame, length: int = 50, shard_contexts: int = 8_000, hot_contexts: int = 4_000) -> DataFrame:
    """First words of the windows that a document of a smaller id also holds:
    ``doc_id`` and ``starts`` (array), one row per document that has any.

    A shard gets about ``shard_contexts`` contexts. Anchors with more than
    ``hot_contexts`` different contexts are spread: their contexts are cut into
    single windows, equal ones merged, and each is dealt out by its own words.
    """
    found = stored(_anchor_rows(docs, length), "anchors")
    owners = found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    # Written first, so that the join deals out both sides anew and can split a frequent anchor.
    shared = stored(owners.where("low != high").select("anchor"), "shared-anchors")
    places = (found.join(shared, "anchor", "left_semi")
              .groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "place")).alias("places")))
    contexts = stored(docs.select("doc_id", "text").join(places, "doc_id")
                      .select("doc_id", F.explode(_context_column("text", "places", length)).alias("c"))
                      .select("doc_id", "c.*", F.xxhash64("c.words").alias("digest")), "contexts", "zstd")

    merged = stored(contexts.groupBy("anchor", "digest", "words").agg(F.min("doc_id").alias("owner")), "merged-contexts", "zstd")
    # Written first: a table this small is sent to the contexts, which then stay where they are.
    hot = stored(merged.groupBy("anchor").count().where(F.col("count") > hot_contexts).select("anchor"), "frequent-anchors")
    usual = merged.join(hot, "anchor", "left_anti")
    words = F.split("words", " ")
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.array_join(F.slice(words, i, length), " "))
    single = merged.join(hot, "anchor", "left_semi").select("anchor", "digest", "owner", F.posexplode(windows).alias("nth", "words"))
    window_owner = single.groupBy("words").agg(F.min("owner").alias("owner"))

    shards = max(1, -(-merged.count() // shard_contexts))
    none = F.lit(0).cast("long")  # not null: pandas would turn the column's hashes into floats
    dealt = (usual.select("words", "owner", "anchor", "digest", F.lit(False).alias("single"), F.col("anchor").alias("key"))
             .unionByName(window_owner.select("words", "owner", none.alias("anchor"), none.alias("digest"),
                                              F.lit(True).alias("single"), F.xxhash64("words").alias("key"))))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        index = PassageIndex([w.split(" ") for w in rows.words], rows.owner.to_numpy(), length)
        owners = [x.tolist() for x in index.smallest_owners()]
        return pd.DataFrame({"anchor": rows.anchor, "digest": rows.digest, "owners": owners, "single": rows.single,
                             "words": rows.words.where(rows.single, None)})

    searched = stored(dealt.withColumn("shard", F.pmod("key", F.lit(shards))).groupBy("shard").applyInPandas(
        search, "anchor long, digest long, owners array<long>, single boolean, words string"), "context-owners")
    by_window = (single.join(searched.where("single").select("words", F.col("owners")[0].alias("first")), "words")
                 .groupBy("anchor", "digest").agg(F.array_sort(F.collect_list(F.struct("nth", "first"))).alias("w"))
                 .select("anchor", "digest", F.col("w.first").alias("owners")))
    owners = searched.where("not single").select("anchor", "digest", "owners").unionByName(by_window)
    earlier = F.filter(F.transform("owners", lambda o, i: F.when(o < F.col("doc_id"), F.col("at") + i)), lambda s: s.isNotNull())
    return (contexts.select("doc_id", "at", "anchor", "digest").join(owners, ["anchor", "digest"])
            .select("doc_id", earlier.alias("starts")).where(F.size("starts") > 0)
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")))


def remove_repeats(docs: DataFrame, length: int = 50, **sizes) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words left joined by one
    space, for every row of ``docs`` (doc_id, text).

    A null text has no words. ``doc_id`` tells documents apart; a repeated row
    is judged like its first copy.
    """
    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, starts):
            words = (text or "").encode().split()
            n = len(words)
            if found is not None and n:
                edge = np.zeros(n + length + 1, np.int64)
                edge[np.asarray(found)] += 1
                edge[np.asarray(found) + length] -= 1
                words = [w for w, gone in zip(words, (edge.cumsum() > 0).tolist()) if not gone]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = docs.select("doc_id", "text").join(repeated_windows(docs, length, **sizes), "doc_id", "left")
    return found.select("doc_id", cut("text", "starts").alias("r")).select("doc_id", "r.*")
