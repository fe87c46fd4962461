"""Packing of token pieces into as few fixed-size sequences as possible.

The plan is made on the histogram of piece lengths, which has at most one entry
per length, however many pieces there are. Patterns are sets of one to three
lengths that fill a sequence exactly. Non-negative least squares fits how often
to repeat each pattern so that together they use up the histogram; the repeats
are rounded down, and what is left over is packed best fit, longest first.

The plan numbers sequences and slots in ranges, so each piece finds its place
from its length and its position among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import bucket_bits, hash_bucket, positions, row_hash

Slot = tuple[int, int, int, int, int]  # length, first position, count, first sequence, offset


def fill_patterns(lengths: list[int], counts: Counter, capacity: int, common: int = 64) -> list[tuple[int, ...]]:
    """Sets of at most three lengths that add up to ``capacity``: all of one or two
    lengths, and those of three with two among the ``common`` most frequent."""
    known = set(lengths)
    found = {(capacity,)} & {(n,) for n in known}
    found |= {(n, capacity - n) for n in known if n <= capacity - n and capacity - n in known}
    frequent = sorted(n for n, _ in counts.most_common(common))
    for a, b in combinations_with_replacement(frequent, 2):
        if capacity - a - b in known:
            found.add(tuple(sorted((a, b, capacity - a - b))))
    return sorted(found)


def fit_repeats(patterns: list[tuple[int, ...]], counts: Counter, capacity: int, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats of each
    pattern whose lengths come closest to ``counts``."""
    wanted = np.zeros(capacity + 1)
    wanted[list(counts)] = list(counts.values())
    item = np.concatenate([np.array(p) for p in patterns])
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    repeats = np.bincount(owner, wanted[item]) / np.bincount(owner)
    target = np.bincount(owner, wanted[item])
    for _ in range(steps):
        used = np.bincount(item, repeats[owner], minlength=capacity + 1)
        repeats *= target / np.maximum(np.bincount(owner, used[item]), 1e-12)
    return repeats


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for all pieces of ``histogram`` (pieces per length, from 1 to ``capacity``)."""
    left = Counter({n: c for n, c in histogram.items() if c})
    position: Counter = Counter()
    slots: list[Slot] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        slots.append((length, position[length], count, sequence, offset))
        position[length] += count
        left[length] -= count

    patterns = fill_patterns(list(left), left, capacity) if left else []
    if patterns:
        repeats = fit_repeats(patterns, left, capacity)
        for i in np.argsort(-repeats, kind="stable"):
            pattern = patterns[i]
            n = min(int(repeats[i] + 1e-6), *(left[x] // k for x, k in Counter(pattern).items()))
            if n:
                offset = 0
                for length in pattern:
                    put(length, n, sequences, offset)
                    offset += length
                sequences += n

    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences
    free: list[int] = []

    def leave(space: int, sequence: int, count: int) -> None:
        if space:
            if space not in room:
                insort(free, space)
                room[space] = []
            room[space].append((sequence, count))

    for length in sorted((n for n, c in left.items() if c), reverse=True):
        while left[length]:
            i = bisect_left(free, length)
            if i < len(free):
                space = free[i]
                sequence, count = room[space].pop()
                if not room[space]:
                    del room[space], free[i]
                n = min(count, left[length])
                if n < count:
                    leave(space, sequence + n, count - n)
                put(length, n, sequence, capacity - space)
                leave(space - length, sequence, n)
            else:
                each = min(capacity // length, left[length])
                n = left[length] // each
                for k in range(each):
                    put(length, n, sequences, k * length)
                leave(capacity - each * length, sequences, n)
                sequences += n
    return slots


def pack(pieces: DataFrame, capacity: int, keys: list[str]) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` holds ``length`` (1 to ``capacity``); ``keys`` name the columns
    that tell pieces apart. Other columns stay as they are, but for earlier ones of
    the two names. It is read three times, so pass a written table.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    slots = plan_sequences(histogram, capacity)
    places = spark.createDataFrame(slots, "length long, __first long, __places long, __sequence long, __offset long")
    bits = bucket_bits(max(histogram.values(), default=1), rows_per_bucket=200_000, low=0)
    order = row_hash(keys)
    bucket = hash_bucket(order, bits) if bits else F.lit(0)
    kept = [f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")]
    ranked = positions(pieces.select(*kept), ["length"], bucket, [order, *keys], out="__position", max_groups=capacity, max_buckets=1 << bits)
    at = F.col("__position") - 1 - F.col("__first")
    return (ranked.join(F.broadcast(places), "length").where((at >= 0) & (at < F.col("__places")))
            .select(*kept, (F.col("__sequence") + at).alias("sequence_id"), F.col("__offset").alias("offset")))


def cut_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Cut the ids in ``ids`` (4 bytes each) of longer documents into pieces of
    ``capacity`` ids; the first piece is the short one. Adds ``piece``, ``start``
    and ``length``; documents without ids give no piece."""
    n = F.floor(F.length("ids") / 4)
    pieces = F.ceil(n / capacity)
    # Not a filter: it would move below the column of ids and compute them twice.
    numbers = F.when(n > 0, F.sequence(F.lit(0), (pieces - 1).cast("int")))
    cut = docs.withColumn("piece", F.explode(numbers))
    over = pieces * capacity - n
    start = F.greatest(F.col("piece") * capacity - over, F.lit(0))
    stop = (F.col("piece") + 1) * capacity - over
    return (cut.withColumns({"start": start, "length": stop - start})
            .withColumn("ids", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))")))
