"""Exact and approximate quantiles, computed without sorting a whole group in one task.

Exact quantiles select ranks in three steps:

1. Count each distinct value per group once, and write the counts; every later
   step reads that small table.
2. Cut every group's distinct values into ranges at approximate quantiles of
   those values, and add up the rows per range.
3. Running counts over the ranges of a group tell which ranges hold a wanted
   rank; only those are sorted, each in its own task.

A value that holds a third of all rows is one distinct value with a large
count, so hot values and hot groups do not concentrate work.

The interpolation follows the usual linear rule: with the group's ``n``
values sorted as ``x_0 <= ... <= x_(n-1)`` and ``h = k (n - 1) / q``,
``edge_k = x_floor(h) + (h - floor(h)) * (x_(floor(h)+1) - x_floor(h))``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_workspace
from ..sources.sinks import write_table


def _join_on_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner",
                    small: bool = False) -> DataFrame:
    """Join ``right`` (one row per group) to ``left`` on the group columns, null-safe.

    ``small`` marks a right side whose size is bounded by construction (it is
    then broadcast); otherwise AQE chooses the join from runtime sizes.
    """
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in by],
                     *[c for c in right.columns if c not in by])
    cond = None
    for c in by:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    out = left.join(F.broadcast(r) if small else r, cond, how)
    return out.drop(*[f"__r_{c}" for c in by])


def exact_quantiles(df: DataFrame, value: str, q: int = 10, ks: Sequence[int] | None = None,
                    by: Sequence[str] = (), buckets: int = 256) -> DataFrame:
    """Exact linearly interpolated quantiles ``k / q`` of ``value`` per group.

    Returns ``(*by, k int, edge double)`` for every group with at least one
    non-null, non-NaN value. ``ks`` defaults to ``0..q``. ``buckets`` is the
    number of ranges that the distinct values of each group are cut into.
    """
    # Without groups, one constant group: its tables have a row per range at
    # most and are broadcast.
    single = not by
    keys = list(by) or ["__g"]
    src = df.withColumn("__g", F.lit(0)) if single else df
    values = src.select(*keys, F.col(value).cast("double").alias("__v")).where("__v is not null and not isnan(__v)")
    counts = write_table(values.groupBy(*keys, "__v").agg(F.count("*").alias("__c")),
                         fresh_workspace(df.sparkSession, "value-counts"))

    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(F.array_distinct(F.percentile_approx("__v", probs, 10_000)).alias("__bounds"))
    placed = (_join_on_groups(counts, bounds, keys, small=single)
              .withColumn("__range", F.size(F.filter("__bounds", lambda x: x < F.col("__v")))).drop("__bounds"))

    def wanted(start: Column, stop: Column) -> Column:
        """Wanted 0-based ranks from ``start`` to below ``stop`` in a group of ``__n`` rows."""
        last = F.col("__n") - 1
        ranks = []
        for k in range(q + 1) if ks is None else ks:
            low = F.floor(F.lit(k) * last / F.lit(q))
            ranks += [F.struct(F.lit(k).alias("k"), F.lit(upper).alias("upper"), F.least(low + upper, last).alias("rank"))
                      for upper in (0, 1)]
        return F.filter(F.array(*ranks), lambda r: (r["rank"] >= start) & (r["rank"] < stop))

    group = Window.partitionBy(*keys)
    so_far = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = (placed.groupBy(*keys, "__range").agg(F.sum("__c").alias("__rows"))
              .withColumns({"__n": F.sum("__rows").over(group), "__stop": F.sum("__rows").over(so_far)})
              .withColumn("__start", F.col("__stop") - F.col("__rows"))
              .where(F.size(wanted(F.col("__start"), F.col("__stop"))) > 0)
              .select(*keys, "__range", "__start", "__n"))
    in_range = Window.partitionBy(*keys, "__range").orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    found = (_join_on_groups(placed, ranges, [*keys, "__range"], small=single)
             .withColumn("__stop", F.col("__start") + F.sum("__c").over(in_range))
             .select(*keys, "__n", "__v", F.explode(wanted(F.col("__stop") - F.col("__c"), F.col("__stop"))).alias("__r"))
             .select(*keys, "__n", "__v", "__r.k", "__r.upper"))
    edges = found.groupBy(*keys, "__n", "k").agg(F.max(F.when(F.col("upper") == 0, F.col("__v"))).alias("__x0"),
                                                 F.max(F.when(F.col("upper") == 1, F.col("__v"))).alias("__x1"))
    h = F.col("k").cast("double") * (F.col("__n") - 1).cast("double") / F.lit(float(q))
    frac = h - F.floor(h)
    edge = F.when(frac == 0, F.col("__x0")).otherwise(F.col("__x0") + frac * (F.col("__x1") - F.col("__x0")))
    return edges.select(*by, F.col("k").cast("int").alias("k"), edge.alias("edge"))


def edges_array(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group with ``edges``: the edge values ordered by k."""
    by = list(by)
    agg = F.transform(F.array_sort(F.collect_list(F.struct("k", "edge"))), lambda s: s["edge"])
    return edges.groupBy(*by).agg(agg.alias("edges"))


def bin_column(value: Column | str, edges: Column) -> Column:
    """Number of inner edges (all but the first and last) strictly below ``value``.

    Bins are closed on the right: the minimum is in bin 0, the maximum in the
    last bin, equal values share a bin and repeated edges leave bins empty.
    Without edges, as for an empty input, every bin is 0.
    """
    value = F.col(value) if isinstance(value, str) else value
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(inner, lambda e: e < value)).cast("int")


def global_edges(edges: DataFrame) -> list[float]:
    """The edges of an ungrouped ``exact_quantiles`` result, ordered by k: one
    value per requested quantile."""
    return [r["edge"] for r in sorted(edges.select("k", "edge").collect(), key=lambda r: r["k"])]


def literal_bins(df: DataFrame, value: str, edges: Sequence[float], out: str = "bin") -> DataFrame:
    """Right-closed bins of ``value`` for a fixed edge list."""
    arr = F.array(*[F.lit(float(e)) for e in edges]).cast("array<double>")
    return df.withColumn(out, bin_column(value, arr))


def quantile_bins(df: DataFrame, value: str, edges: DataFrame, by: Sequence[str] = (),
                  out: str = "bin") -> DataFrame:
    """Attach the right-closed quantile bin of ``value`` using per-group ``edges``."""
    by = list(by)
    if by:
        joined = _join_on_groups(df, edges_array(edges, by), by)
    else:
        # A global edge list is one row: broadcast it on a constant key.
        arr = edges_array(edges.withColumn("__g", F.lit(0)), ["__g"])
        joined = _join_on_groups(df.withColumn("__g", F.lit(0)), arr, ["__g"], small=True).drop("__g")
    return joined.withColumn(out, bin_column(value, F.col("edges"))).drop("edges")


def approx_quantiles(df: DataFrame, value: str, q: int = 10, accuracy: int = 1_000,
                     by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``k / q`` quantiles with rank error at most ``n / accuracy``;
    edge 0 and edge q are the exact minimum and maximum."""
    by = list(by)
    probs = [k / q for k in range(1, q)]
    v = F.col(value).cast("double")
    base = df.where(v.isNotNull() & ~F.isnan(v))
    agg = base.groupBy(*by).agg(F.min(v).alias("__lo"), F.max(v).alias("__hi"),
                                F.percentile_approx(v, probs, accuracy).alias("__mid"))
    arr = F.concat(F.array("__lo"), F.col("__mid"), F.array("__hi"))
    return (agg.select(*by, F.posexplode(arr).alias("k", "edge"))
            .select(*by, F.col("k").cast("int").alias("k"), "edge"))
