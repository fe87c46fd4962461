"""Hard negatives for contrastive training.

An anchor's positives are the most similar rows of its own label. A hard negative
of such a pair has another label and a score close under the positive's.

Scores are inner products, and most need not be computed. The rows of a shard lie in
cells around reference directions, in the order of their angle to the reference. By
the triangle inequality, the angle between an anchor and a row is at least the
difference of their angles to the reference and at most the sum. With the norms, a
window of scores thus becomes a window of angles in each cell, widened for rounding,
and only rows in that window are scored. Vectors without any clusters gain little;
all of them are scored then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .shards import every_shard, matrix, search_shards, shard_count

ROUNDING = 1e-6  # radians; far above the error of an angle that comes from a cosine


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _spread_out(unit: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the unit vectors, each as far as possible from those before."""
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < count and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


class AngleIndex:
    """Labelled vectors in cells, each sorted by the angle to its reference direction.
    With ``by_label``, the rows of a cell share a label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, by_label: bool, references: int = 16):
        norm = np.sqrt((x * x).sum(axis=1))
        unit = x / np.where(norm > 0, norm, 1)[:, None]
        self.references = _spread_out(unit, references)
        cosine = unit @ self.references.T
        cell = cosine.argmax(axis=1)
        angle = _angles(cosine[np.arange(len(x)), cell])
        group = labels if by_label else np.zeros_like(labels)
        order = np.lexsort((angle, cell, group))
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        cell, angle, group, norm = cell[order], angle[order], group[order], norm[order]
        new = np.concatenate([[True], (np.diff(cell) != 0) | (np.diff(group) != 0)])
        self.first = np.flatnonzero(new)
        self.reference, self.group = cell[self.first], group[self.first]
        self.thin, self.thick = np.minimum.reduceat(norm, self.first), np.maximum.reduceat(norm, self.first)
        last = np.append(self.first[1:], len(x)) - 1
        self.near, self.far = angle[self.first], angle[last]
        self.key = 4.0 * (new.cumsum() - 1) + angle  # rises over all cells, as angles stay below 4

    def cells(self, label) -> np.ndarray:
        return np.arange(*np.searchsorted(self.group, [label, label + 1]))

    def windows(self, anchor: np.ndarray, low: float, high: float, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per cell the range of rows whose score may lie between ``low`` and ``high``."""
        size = np.sqrt(anchor @ anchor)
        to_reference = _angles(self.references @ anchor / (size or 1))[self.reference[cells]]
        with np.errstate(divide="ignore", invalid="ignore"):
            sizes = size * np.stack([self.thin[cells], self.thick[cells]])
            least, most = (low / sizes).min(axis=0), (high / sizes).max(axis=0)
        exact = sizes.min(axis=0) > 0  # a vector of zeros has no direction
        widest, closest = _angles(np.where(exact, least, -1)), _angles(np.where(exact, most, 1))
        start = np.maximum(to_reference - widest, closest - to_reference) - ROUNDING
        stop = np.minimum(to_reference + widest, 2 * np.pi - closest - to_reference) + ROUNDING
        base = 4.0 * cells
        return (np.searchsorted(self.key, base + np.maximum(start, 0)),
                np.searchsorted(self.key, base + np.clip(stop, -ROUNDING, 3.9), side="right"))

    def scored(self, anchor: np.ndarray, low: float, high: float, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of all rows in ``cells`` that score between ``low`` and ``high``."""
        spans = [(a, b) for a, b in zip(*self.windows(anchor, low, high, cells)) if a < b]
        if not spans:
            return np.zeros(0, np.int64), np.zeros(0)
        rows = np.concatenate([np.arange(a, b) for a, b in spans])
        score = np.concatenate([self.x[a:b] @ anchor for a, b in spans])
        good = (score >= low) & (score <= high)
        return rows[good], score[good]

    def best_first(self, rows: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((self.ids[rows], -score))
        return self.ids[rows][order], score[order]

    def positives(self, anchor_id: int, label, anchor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best other rows of a label. Cells that may hold the best come
        first; from then on only rows that can still beat the k-th are scored."""
        cells = self.cells(label)
        to_reference = _angles(self.references @ anchor / (np.sqrt(anchor @ anchor) or 1))[self.reference[cells]]
        gap = np.maximum(np.maximum(to_reference - self.far[cells], self.near[cells] - to_reference), 0)
        ids, best = np.zeros(0, np.int64), np.zeros(0)
        for cell in cells[np.argsort(gap, kind="stable")]:
            floor = best[k - 1] if len(best) >= k else -np.inf
            rows, score = self.scored(anchor, floor, np.inf, np.array([cell]))
            other = self.ids[rows] != anchor_id
            found, score = self.best_first(rows[other], score[other])
            ids, best = np.concatenate([ids, found[:k]]), np.concatenate([best, score[:k]])
            order = np.lexsort((ids, -best))[:k]
            ids, best = ids[order], best[order]
        return ids, best

    def negatives(self, label, anchor: np.ndarray, windows: list[tuple[int, int]], k: int):
        """For each window of scores, the ``k`` best rows of other labels in it."""
        open_ = [w for w in windows if w[0] <= w[1]]
        if not open_:
            return [(np.zeros(0, np.int64), np.zeros(0))] * len(windows)
        rows, score = self.scored(anchor, min(w[0] for w in open_), max(w[1] for w in open_), np.arange(len(self.first)))
        other = self.labels[rows] != label
        ids, score = self.best_first(rows[other], score[other])
        ends = [(np.searchsorted(-score, -high), np.searchsorted(-score, -low, side="right")) for low, high in windows]
        return [(ids[a:min(a + k, b)], score[a:min(a + k, b)]) for a, b in ends]


def _index(rows: pa.Table, by_label: bool) -> AngleIndex:
    ids, labels, x = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
    if len(np.unique(ids)) < len(ids):  # all rows of an id are in one shard
        order = sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], tuple(x[i])))
        first = [i for n, i in enumerate(order) if not n or ids[order[n - 1]] != ids[i]]
        ids, labels, x = ids[first], labels[first], x[first]
    return AngleIndex(ids, labels, x, by_label)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """Hard negatives of each anchor and each of its positives: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` holds vec_id, label and vector, an array of whole numbers whose
    inner products stay under 2^53; ``anchors`` are some of its rows. An anchor has
    up to ``positives`` positives: the best other rows of its label. A pair's
    negatives are the ``negatives`` best rows of other labels whose score is from
    ``low_percent`` to ``high_percent`` percent of the positive's. Ties go to the
    smaller vec_id.

    Rows with a null in any of the three columns, or with a component that is null or
    not finite, take no part. Of
    rows that share a vec_id, the one with the smallest label and vector counts.
    Shorter vectors count as filled up with zeros. Other columns are ignored.
    """
    usable = F.expr("vec_id is not null and label is not null and forall(vector, x -> coalesce(abs(x) < double('inf'), false))")
    plain = lambda df: df.where(usable).select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                                               F.col("vector").cast("array<double>"))
    rows = plain(vectors)
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(max(width, 1)) - F.size("vector")))
    shards = shard_count(rows, n)
    none = F.lit(None).cast("array<struct<id:bigint,score:double>>")
    dealt = stored(rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), "vec_id", "label",
                               filled.alias("vector"), none.alias("pairs")), "labelled-vectors")
    asked = (plain(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
             .select("vec_id", "r.label", F.col("r.vector").alias("vector")).withColumn("vector", filled))

    def find_positives(index: AngleIndex, queries: pa.Table):
        out = []
        for i, label, a in zip(queries["vec_id"].to_pylist(), queries["label"].to_pylist(), matrix(queries["vector"])):
            out += [(i, *found) for found in zip(*(x.tolist() for x in index.positives(i, label, a, positives)))]
        yield _batch(out, ["anchor_id", "id", "score"], [pa.int64(), pa.int64(), pa.float64()])

    def find_negatives(index: AngleIndex, queries: pa.Table):
        out = []
        for i, label, a, pairs in zip(queries["vec_id"].to_pylist(), queries["label"].to_pylist(), matrix(queries["vector"]),
                                      queries["pairs"].to_pylist()):
            windows = [(-(-low_percent * int(p["score"]) // 100), high_percent * int(p["score"]) // 100) for p in pairs]
            for p, found in zip(pairs, index.negatives(label, a, windows, negatives)):
                out += [(i, p["id"], int(p["score"]), n, int(s)) for n, s in zip(*(x.tolist() for x in found))]
        yield _batch(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], [pa.int64()] * 5)

    found = search_shards(dealt, asked.select(every_shard(shards).alias("shard"), "*", none.alias("pairs")), shards,
                          lambda t: _index(t, True), find_positives, "anchor_id long, id long, score double")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    pairs = (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
             .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("pairs")))
    paired = stored(asked.join(pairs, "vec_id"), "anchor-positives")
    found = search_shards(dealt, paired.select(every_shard(shards).alias("shard"), "*"), shards,
                          lambda t: _index(t, False), find_negatives,
                          "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
