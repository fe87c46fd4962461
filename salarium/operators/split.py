"""Exact, seeded, stratified train / validation / test splits and training batches.

Stage one holds out ``ceil(holdout * n)`` rows and keeps the rest for training;
stage two gives ``ceil(test_share * h)`` of the ``h`` held-out rows to test and
the rest to validation. Each stage shares its kept rows among strata by
largest remainder. Within a stratum rows are ranked by a seeded hash of their
content, so membership is the same on every run and under any partitioning,
and the first ``quota`` ranks are kept. Counts per hash range decide nearly all
rows; only the ranges that a quota cuts through are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import null_safe_join
from .ranking import (bucket_bits, ceil_share, hash_bucket, largest_remainder, positions,
                      range_bucket, row_hash)

HASH_RANGE_BITS = 16  # hash ranges per stratum; a quota cuts through one of them


def split_quotas(counts: dict, holdout: float, test_share: float) -> tuple[dict, dict]:
    """(train quota, validation quota) per stratum; the rest of a stratum is test."""
    n = sum(counts.values())
    hold = ceil_share(holdout, n)
    q_train = largest_remainder(counts, n - hold)
    held = {s: counts[s] - q_train[s] for s in counts}
    q_val = largest_remainder(held, hold - ceil_share(test_share, hold))
    return q_train, q_val


def stratified_split(df: DataFrame, stratum: str, holdout: float = 0.3, test_share: float = 0.5,
                     seed: int = 2002, content: Sequence[str] | None = None,
                     out: str = "split") -> DataFrame:
    """Add ``out`` = 'train' / 'val' / 'test' with exact per-stratum sizes.

    ``content`` lists the columns whose values identify a row (all columns by
    default); rows equal in all of them are interchangeable.
    """
    content = list(content or [c for c in df.columns if c != stratum])
    counts = {r[stratum]: r["count"] for r in df.groupBy(stratum).count().collect()}  # one row per stratum
    q_train, q_val = split_quotas(counts, holdout, test_share)
    quotas = df.sparkSession.createDataFrame(
        [(s, q_train[s], q_train[s] + q_val[s]) for s in counts],
        T.StructType([T.StructField(stratum, df.schema[stratum].dataType), T.StructField("__train", T.LongType()),
                      T.StructField("__held", T.LongType())]))

    hashed = df.withColumns({"__h1": row_hash(content, seed, "rank"), "__h2": row_hash(content, seed, "tie")})
    hashed = hashed.withColumn("__range", hash_bucket(F.col("__h1"), HASH_RANGE_BITS))
    so_far = Window.partitionBy(stratum).orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (hashed.groupBy(stratum, "__range").count()
              .withColumn("__stop", F.sum("count").over(so_far)).withColumn("__start", F.col("__stop") - F.col("count")))
    # The first range that reaches beyond a quota; beyond all ranges when none does.
    reaches = lambda quota: F.coalesce(F.min(F.when(F.col("__stop") > F.col(quota), F.struct("__range", "__start"))),
                                       F.struct(F.lit(1 << HASH_RANGE_BITS).cast("long").alias("__range"),
                                                F.lit(0).cast("long").alias("__start")))
    cuts = (null_safe_join(ranges, F.broadcast(quotas), [stratum], "inner").groupBy(stratum, "__train", "__held")
            .agg(reaches("__train").alias("__cut1"), reaches("__held").alias("__cut2")))
    rows = null_safe_join(hashed, F.broadcast(cuts), [stratum], "inner")  # one row per stratum

    cut = (F.col("__range") == F.col("__cut1.__range")) | (F.col("__range") == F.col("__cut2.__range"))
    whole = rows.where(~cut).withColumn(out, F.when(F.col("__range") < F.col("__cut1.__range"), "train")
                                        .when(F.col("__range") < F.col("__cut2.__range"), "val").otherwise("test"))
    start = F.when(F.col("__range") == F.col("__cut1.__range"), F.col("__cut1.__start")).otherwise(F.col("__cut2.__start"))
    position = start + F.row_number().over(Window.partitionBy(stratum, "__range").orderBy("__h1", "__h2", *content))
    ranked = rows.where(cut).withColumn("__pos", position).withColumn(
        out, F.when(F.col("__pos") <= F.col("__train"), "train").when(F.col("__pos") <= F.col("__held"), "val").otherwise("test"))
    return whole.select(*df.columns, out).unionByName(ranked.select(*df.columns, out))


def assign_batches(df: DataFrame, split_col: str = "split", key: str = "id", size: int = 64,
                   seed: int = 2002, epochs: int = 15,
                   content: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(key, split, epoch, batch) for every row and epoch; with ``keep``, also these
    columns and ``place``, the row's place in its batch.

    Train rows get a new seeded order in each epoch 1..epochs and the short last
    batch is dropped; validation rows keep key order and test rows a seeded
    order, both in epoch 0 with all rows.
    """
    content = list(content or [c for c in df.columns if c != split_col and c not in keep])
    base = df.withColumn("__r1", row_hash(content, seed, "row")) \
        .withColumn("__r2", row_hash(content, seed, "row2"))
    train = (base.where(F.col(split_col) == "train")
             .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))))
    train = train.withColumn("__h", row_hash(["epoch", "__r1", "__r2"], seed, "epoch"))
    test = base.where(F.col(split_col) == "test").withColumn("epoch", F.lit(0)) \
        .withColumn("__h", row_hash(["__r1", "__r2"], seed, "test"))
    shuffled = train.unionByName(test)
    # Two rows at most, however many other splits there are.
    counts = df.where(F.col(split_col).isin("train", "test")).groupBy(split_col).count().collect()
    bits = bucket_bits(max((int(r["count"]) for r in counts), default=0))
    ranked = positions(shuffled, [split_col, "epoch"], hash_bucket(F.col("__h"), bits),
                       ["__h", "__r1", "__r2"], out="__pos", max_groups=epochs + 1,
                       max_buckets=1 << bits)
    val = base.where(F.col(split_col) == "val").withColumn("epoch", F.lit(0))
    val_ranked = positions(val, [split_col, "epoch"], range_bucket(val, key, tie=F.col("__r1")),
                           [key, "__r1", "__r2"], out="__pos")
    columns = [key, split_col, "epoch", "__pos", *keep]
    allr = ranked.select(*columns).unionByName(val_ranked.select(*columns))
    batch = ((F.col("__pos") - 1) / F.lit(size)).cast("long").cast("int")
    n_train = next((int(r["count"]) for r in counts if r[split_col] == "train"), 0)
    full = n_train // size
    full_batch = (F.col(split_col) != "train") | (batch < F.lit(full))
    place = [((F.col("__pos") - 1) % size).cast("int").alias("place")] if keep else []
    return allr.withColumn("batch", batch).where(full_batch).select(key, split_col, "epoch", "batch", *keep, *place)
