"""Exact positions within groups without one task per group.

A row's position in its group is ``rows in earlier sub-buckets + rank within
its own sub-bucket``. Sub-buckets are ranges of the ordering key (the top bits
of a 64-bit hash, or approximate quantile ranges of a column), so a group that
holds a third of all rows is still spread over thousands of tasks. Only the
small table of sub-bucket counts is shared; it is size-checked before being
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lookup import MAX_INLINE_ROWS, bounded_collect

HASH_BUCKET_BITS = 12


def row_hash(cols: Sequence[Column | str], *salt) -> Column:
    """Seeded 64-bit hash of the given columns (deterministic across runs and partitionings)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*[F.lit(s) for s in salt], *cols)


def bucket_bits(max_group_rows: int, rows_per_bucket: int = 1_000_000,
                low: int = HASH_BUCKET_BITS, high: int = 24) -> int:
    """Hash bits that keep about ``rows_per_bucket`` rows per sub-bucket of the
    largest group (at least ``low`` and at most ``high`` bits)."""
    need = max(1, -(-int(max_group_rows) // rows_per_bucket))
    return max(low, min(high, (need - 1).bit_length()))


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash; monotone in the hash order."""
    return F.shiftright(h, 64 - bits)


def range_bucket(df: DataFrame, col: str, buckets: int = 1024, accuracy: int = 10_000,
                 tie: Column | None = None, bits: int = HASH_BUCKET_BITS) -> Column:
    """Approximate quantile range of ``col``; monotone in the order (col, tie).

    A value that is itself a range bound gets a bucket of its own, and when
    ``tie`` (a 64-bit hash that orders equal values) is given, that bucket is
    split further by the top ``bits`` of it, so one value holding a large share
    of the rows is still spread over many buckets.
    """
    probs = [i / buckets for i in range(1, buckets)]
    rows = bounded_collect(df.agg(F.percentile_approx(col, probs, accuracy).alias("b")), 1)
    bounds = [] if not rows or rows[0]["b"] is None else sorted(set(rows[0]["b"]))
    if not bounds:
        return F.lit(0) if tie is None else hash_bucket(tie, bits)
    arr = F.array(*[F.lit(b) for b in bounds])
    below = F.size(F.filter(arr, lambda x: x < F.col(col))).cast("long")
    is_bound = F.array_contains(arr, F.col(col))
    base = below * 2 + F.when(is_bound, 1).otherwise(0)
    if tie is None:
        return base
    sub = F.when(is_bound, hash_bucket(tie, bits) + (1 << (bits - 1))).otherwise(0)
    return base * (1 << bits) + sub


def positions(df: DataFrame, by: Sequence[str], bucket: Column, order: Sequence[Column | str],
              out: str = "pos", max_groups: int | None = None,
              max_buckets: int = 1 << HASH_BUCKET_BITS) -> DataFrame:
    """Add the 1-based position ``out`` of each row within its ``by`` group, in
    ``order``. ``bucket`` must be monotone in ``order`` (a coarser version of it).

    When the caller knows the number of groups (``max_groups``), the offset
    table has at most ``max_groups * max_buckets`` rows and is broadcast;
    otherwise AQE picks the join from its runtime size.
    """
    by = list(by)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    t = df.withColumn("__sb", bucket)
    counts = t.groupBy(*by, "__sb").agg(F.count(F.lit(1)).alias("__cnt"))
    w = Window.partitionBy(*by).orderBy("__sb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).drop("__cnt")
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in by],
                             F.col("__sb").alias("__o_sb"), "__off")
    cond = t["__sb"] == offsets["__o_sb"]
    for c in by:
        cond = cond & t[c].eqNullSafe(offsets[f"__o_{c}"])
    small = max_groups is not None and max_groups * max_buckets <= MAX_INLINE_ROWS
    joined = t.join(F.broadcast(offsets) if small else offsets, cond, "inner") \
        .drop(*[f"__o_{c}" for c in by], "__o_sb")
    wr = Window.partitionBy(*by, "__sb").orderBy(*order)
    return joined.withColumn(out, F.col("__off") + F.row_number().over(wr)).drop("__sb", "__off")


def ceil_share(share: float, n: int) -> int:
    """``ceil(share * n)`` in exact arithmetic (0.3 means 3/10, not a binary float)."""
    f = Fraction(str(share)) if not isinstance(share, Fraction) else share
    return -((-f.numerator * n) // f.denominator)


def largest_remainder(counts: dict, keep: int) -> dict:
    """Share ``keep`` rows among strata in proportion to their counts.

    ``floor(n_s * keep / n)`` each, then one more for the strata with the largest
    remainders until the quotas sum to ``keep``; ties go to the lower stratum.
    """
    n = sum(counts.values())
    if n == 0:
        return {s: 0 for s in counts}
    base = {s: c * keep // n for s, c in counts.items()}
    rem = {s: c * keep % n for s, c in counts.items()}
    extra = keep - sum(base.values())
    for s in sorted(counts, key=lambda s: (-rem[s], s is None, s))[:extra]:
        base[s] += 1
    return base
