"""Groups of texts that are near copies of each other.

A text is the set of its distinct runs of five words. Two texts are near copies if
the runs they share are at least a given part of all their runs (Jaccard
similarity). Pairs that can't be near copies are not compared: MinHash signatures,
cut into bands, put similar texts into the same buckets. In each bucket a few texts
lead, chosen by hashes that differ from bucket to bucket, and the others are
compared with them exactly. So the comparisons grow with the texts, not with the
square of a bucket, and a near copy that one bucket leaves out meets other leaders
in the other buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_workspace
from ..sources.sinks import write_table
from .components import connected_components

BANDS, ROWS = 25, 5  # of a signature: texts of similarity 0.8 share a band in 99.99% of cases
LEADERS = 4  # of a bucket
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _fold(parts: list[np.ndarray], seed: int) -> np.ndarray:
    """One 64-bit hash of several columns of hashes, which depends on their order."""
    h = np.full(len(parts[0]), seed, np.uint64)
    for p in parts:
        h = (h ^ p) * _ODD
        h ^= h >> np.uint64(29)
    return h


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    size = min(size, len(words))
    return np.unique(_fold([words[i:len(words) - size + 1 + i] for i in range(size)], size)) if size else words


def _bands(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.concatenate([(runs[:, None] * part).min(axis=0) for part in np.split(factors, 5)])  # less memory than at once
    return _fold(list(least.reshape(ROWS, BANDS)), 0) ^ np.arange(BANDS, dtype=np.uint64)


def _word_hashes(text: Column | str) -> Column:
    """Hashes of a text's words in order; none for a null or empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", F.transform(F.split(text, " "), lambda w: F.xxhash64(w))).otherwise(F.array().cast("array<long>"))


def runs(text: Column | str, size: int = 5) -> Column:
    """Hashes of a text's distinct runs of ``size`` words."""
    @F.pandas_udf("array<long>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(np.asarray(t).view(np.uint64), size).view(np.int64) for t in texts], dtype=object)
    return cut(_word_hashes(text))


def bands(text: Column | str, size: int = 5) -> Column:
    """The buckets of a text; none for a null or empty text."""
    factors = np.random.default_rng(5).integers(0, 2 ** 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    @F.pandas_udf("array<long>")
    def sign(texts: pd.Series) -> pd.Series:
        found = [shingles(np.asarray(t).view(np.uint64), size) for t in texts]
        return pd.Series([_bands(r, factors).view(np.int64) if len(r) else np.zeros(0, np.int64) for r in found], dtype=object)
    return sign(_word_hashes(text))


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs (``mark``, ``other``) of texts to compare: each text of a bucket with the
    bucket's leaders. ``signed`` holds distinct texts: ``mark``, a short number for
    each, and ``bands``."""
    bucket = Window.partitionBy("band")
    leaders = F.array(*[F.min_by("mark", F.xxhash64(F.lit(i), "band", "mark")).over(bucket) for i in range(LEADERS)])
    dealt = signed.select("mark", F.explode("bands").alias("band")).repartition("band")  # before the window adds its hashes to each row
    led = dealt.select("mark", leaders.alias("leaders"), F.count("*").over(bucket).alias("n"))
    met = led.where("n > 1").select("mark", F.explode(F.array_distinct("leaders")).alias("other")).where("mark != other")
    return met.select(F.least("mark", "other").alias("mark"), F.greatest("mark", "other").alias("other")).distinct()


def near_copies(pairs: DataFrame, texts: DataFrame, similarity_percent: int = 80) -> DataFrame:
    """Keys (``key``, ``other_key``) of those ``pairs`` that are near copies. ``texts``
    holds ``mark``, ``key`` and ``runs`` of each text."""
    one = texts.select("mark", "key", F.col("runs").alias("a"))
    two = texts.select(F.col("mark").alias("other"), F.col("key").alias("other_key"), F.col("runs").alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    near = 100 * shared >= similarity_percent * (F.size("a") + F.size("b") - shared)
    return pairs.join(one, "mark").join(two, "other").where(near).select("key", "other_key")


def copy_groups(rows: DataFrame, text: str, similarity_percent: int = 80, size: int = 5) -> DataFrame:
    """``rows`` without ``text``, plus ``group_id`` and ``group_size``: rows are in one
    group if a chain of near copies links their texts.

    ``rows`` holds ``id``, a distinct whole number for each row; a group is named for
    the smallest one. Texts have single spaces between words; null and empty ones stand
    alone. Equal texts are one node of the graph, however many rows have them.

    Texts are written once. What moves between tasks are their buckets, and the runs of
    those texts that share a bucket with another.
    """
    spark = rows.sparkSession
    keep = lambda df, name: write_table(df, fresh_workspace(spark, name))
    columns = [c for c in rows.columns if c != text]
    keyed = keep(rows.select(*columns, F.col(text).alias("__text")).withColumns({
        "__key": F.when(F.col("__text") != "", F.unhex(F.md5("__text"))), "__bands": bands("__text", size),
        "__row": F.monotonically_increasing_id()}), "keyed-texts")
    nodes = keep(keyed.where("__key is not null").groupBy(F.col("__key").alias("key"))
                 .agg(F.min(F.struct("__row", F.col("__bands").alias("bands"))).alias("n"))
                 .select("key", F.xxhash64("key").alias("mark"), "n.*"), "distinct-texts")
    pairs = keep(candidates(nodes), "candidates")
    met = pairs.select(F.explode(F.array("mark", "other")).alias("mark")).distinct()
    met = keep(nodes.select("key", "mark", "__row").join(met, "mark"), "texts-to-compare")
    compared = keyed.select("__row", "__text").join(met, "__row").select("mark", "key", runs("__text", size).alias("runs"))
    parts = connected_components(near_copies(pairs, keep(compared, "runs"), similarity_percent))
    found = keyed.select(*columns, "__key").join(parts.withColumnRenamed("node", "__key"), "__key", "left").withColumn(
        "__group", F.coalesce(F.hex("component"), F.hex("__key"), F.concat(F.lit("id "), F.col("id").cast("string"))))
    found = keep(found.drop("__key", "component"), "text-groups")
    sizes = found.groupBy("__group").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return found.join(sizes, "__group").drop("__group")
