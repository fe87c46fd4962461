"""Mixing of sources to target weights.

A document may belong to several sources. Documents of the same memberships form
a pattern; a min-cost flow routes the words of each pattern to the quotas of its
sources, where every further pass over the same words costs more than the one
before, so text is repeated only when fresh text has run out. Each pattern then
takes its words as whole passes plus a seeded random part of the documents: in
the order of a seeded hash, every document that still fits.

Only totals per pattern reach the driver. The part of a pattern is found from
sums over ranges of the hash, so no source is ever sorted as a whole. The sums
are repeated after each document that does not fit, over later ones that do.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import hash_bucket, row_hash
from .common import stored

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1
#: Documents of a pattern, by their hash and their words (bounds included).
SPANS = "array<struct<first: long, last: long, least: long, most: long>>"


def target_words(sizes: dict, weights: dict, total: float, max_repeats: int = 2) -> dict:
    """Share ``total`` words among sources by weight; no target passes
    ``max_repeats`` times its source's size, and what is cut off goes to the others."""
    left, open_, targets = float(total), dict(weights), {s: 0.0 for s in sizes}
    while open_:
        unit = left / sum(open_.values())
        full = [s for s in open_ if unit * open_[s] > max_repeats * sizes[s]]
        for s in full or list(open_):
            targets[s] = float(max_repeats * sizes[s]) if full else unit * open_[s]
            if full:
                left -= targets[s]
            del open_[s]
    return targets


def route(patterns: dict[tuple, int], targets: dict, max_repeats: int = 2) -> dict[tuple, int]:
    """Words to take of each pattern (a tuple of sources, with its size in words).

    Successive cheapest paths on the graph start -> pattern (one edge per pass,
    pass n costs n) -> source -> end.
    """
    names, sources = list(patterns), list(targets)
    end = 1 + len(names) + len(sources)
    edges: list[list[int]] = []  # to, capacity, cost; edge i ^ 1 is the way back
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def join(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(edges))
            edges.append([y, c, w])

    for i, p in enumerate(names):
        for n in range(max_repeats):
            join(0, 1 + i, patterns[p], n + 1)
        for s in p:
            join(1 + i, 1 + len(names) + sources.index(s), max_repeats * patterns[p], 0)
    for j, s in enumerate(sources):
        join(1 + len(names) + j, end, round(targets[s]), 0)
    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                b, capacity, w = edges[e]
                if capacity and cost[a] + w < cost.get(b, float("inf")):
                    cost[b], via[b] = cost[a] + w, e
                    queue.append(b)
        if end not in via:
            break
        path, at = [], end
        while at:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {p: sum(edges[e][1] for e in out[1 + i] if edges[e][0] == 0) for i, p in enumerate(names)}


def pattern_of(sources: Column | str) -> Column:
    """Memberships as one text, whatever their order; a null source counts as a source."""
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def plan_mix(docs: DataFrame, targets_of, seed: int = 0, max_repeats: int = 2) -> DataFrame:
    """How much of each pattern to take: one small row per pattern.

    ``docs`` holds ``doc_id``, ``sources`` (array of names) and ``size`` (words).
    ``targets_of`` turns the size per source into target words per source.
    """
    spark = docs.sparkSession
    totals = docs.groupBy(pattern_of("sources").alias("pattern")).agg(
        F.first(F.array_sort(F.array_distinct("sources"))).alias("sources"), F.sum("size").alias("size")).collect()
    patterns = {tuple(r["sources"]): int(r["size"]) for r in totals}
    sizes: dict = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    targets = targets_of(sizes)
    taken = route(patterns, targets, max_repeats)
    rows = stored(docs.select(pattern_of("sources").alias("pattern"), row_hash(["doc_id"], seed).alias("place"), "size"), "mix-places")
    left = {r["pattern"]: taken[tuple(r["sources"])] % max(r["size"], 1) for r in totals}
    spans: dict = {p: [] for p in left}
    first = {p: LOWEST for p, n in left.items() if n}
    while first:
        fitting = _fitting(rows, [(p, at, left[p]) for p, at in first.items()]).collect()
        first = {}
        for p, at, stop, got in fitting:
            # Empty documents fit anywhere; they are taken up to the first stop only.
            spans[p].append((at, HIGHEST if stop is None else stop - 1, 1 if spans[p] else 0, left[p]))
            left[p] -= got
            if stop is not None and left[p]:
                first[p] = stop + 1
    for p, place, size in _fillers(rows, [(p, n, spans[p]) for p, n in left.items() if n]).collect():
        spans[p].append((place, place, size, size))
    plan = [(r["pattern"], taken[p] // max(patterns[p], 1), spans[r["pattern"]], [[float(targets[s]), float(sizes[s])] for s in p])
            for r in totals for p in [tuple(r["sources"])]]
    return spark.createDataFrame(plan, f"pattern string, passes long, spans {SPANS}, quotas array<array<double>>")


def _fitting(rows: DataFrame, wanted: list[tuple[str, int, int]]) -> DataFrame:
    """How far the documents from a place on that have at most the words ``left``
    fit together: the place of the first that does not (null if all do) and the
    words before it. ``wanted`` holds pattern, place and words left."""
    start = rows.sparkSession.createDataFrame(wanted, "pattern string, first long, left long")
    short = (rows.join(F.broadcast(start), "pattern").where("place >= first and size <= left")
             .withColumn("range", hash_bucket(F.col("place"))))
    # The hash range in which the running sum passes the words left, then the documents inside it.
    upto = Window.partitionBy("pattern").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (short.groupBy("pattern", "first", "left", "range").agg(F.sum("size").alias("size"))
              .withColumn("before", F.coalesce(F.sum("size").over(upto), F.lit(0))))
    full = ranges.where("before <= left and before + size > left").select("pattern", "range", "before")
    inside = Window.partitionBy("pattern").orderBy("place")
    cut = (short.join(F.broadcast(full), ["pattern", "range"]).withColumn("upto", F.col("before") + F.sum("size").over(inside))
           .groupBy("pattern").agg(F.min(F.when(F.col("upto") > F.col("left"), F.col("place"))).alias("stop"),
                                   F.max(F.greatest("before", F.when(F.col("upto") <= F.col("left"), F.col("upto")))).alias("got")))
    return (ranges.groupBy("pattern", "first").agg(F.sum("size").alias("all")).join(F.broadcast(cut), "pattern", "left")
            .select("pattern", "first", "stop", F.coalesce("got", "all").alias("got")))


def _fillers(rows: DataFrame, wanted: list[tuple[str, int, list]]) -> DataFrame:
    """One more document per pattern, the one that fills the gap best, if any
    brings the words closer. ``wanted`` holds pattern, words left and spans taken."""
    gaps = rows.sparkSession.createDataFrame(wanted, f"pattern string, left long, spans {SPANS}")
    miss = F.abs(F.sum("size") - F.col("left"))  # repeated rows are taken together
    return (rows.join(F.broadcast(gaps), "pattern").where((F.col("size") < 2 * F.col("left")) & ~_within("spans", "place", "size"))
            .groupBy("pattern", "left", "place", "size").agg(miss.alias("miss")).where("miss < left")
            .groupBy("pattern").agg(F.min(F.struct("miss", "place", "size")).alias("best"))
            .select("pattern", "best.place", "best.size"))


def _within(spans: str, place: str, size: str) -> Column:
    return F.exists(spans, lambda s: F.col(place).between(s["first"], s["last"]) & F.col(size).between(s["least"], s["most"]))


def times_taken(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with ``doc_id``, ``sources`` and ``size``) plus ``times``, how often
    the mix takes each, and ``quotas``, target and size of each of its sources.
    Equal doc_ids of equal size share their luck, so reruns and repeated rows agree."""
    joined = docs.withColumn("__pattern", pattern_of("sources")).withColumn("__place", row_hash([docs["doc_id"]], seed)).join(
        F.broadcast(plan.withColumnsRenamed({"pattern": "__pattern", "passes": "__passes", "spans": "__spans"})), "__pattern")
    return joined.withColumn("times", F.col("__passes") + _within("__spans", "__place", "size").cast("long")).drop(
        "__pattern", "__place", "__passes", "__spans")
