"""Linear models from sufficient statistics.

The sums of products of all features and the label (moments) hold everything that a
squared-error model needs: a fit, its loss and its R^2. Executors add them up in one
pass, per group of rows if wanted, and groups can be put together afterwards without
reading a row again. Their size depends on the number of features only.

A model can be solved at once, or trained in epochs by conjugate gradients. An epoch
takes one gradient over all training rows, which the moments give exactly, and goes
on from the state that the epoch before left.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODES = ("experience", "employment", "role")


def hashed_features(df: DataFrame, text_width: int = 512, title_width: int = 128, category_width: int = 512,
                    crosses: bool = False) -> DataFrame:
    """``df`` plus ``features``: which words the description and the title have, and
    the three category codes; with ``crosses`` also each pair of codes. Everything is
    hashed to a fixed width, so no row's features depend on another row."""
    pairs = [("experience", "employment"), ("experience", "role"), ("employment", "role")] if crosses else []
    marks = [F.concat_ws("=", F.lit(" ".join(c)), *c) for c in [(c,) for c in CODES] + pairs]
    words = lambda c: F.split(F.coalesce(c, F.lit("")), " ")
    df = df.withColumns({"__text": words("description"), "__title": words("title"), "__codes": F.array(*marks)})
    for column, width in (("text", text_width), ("title", title_width), ("codes", category_width)):
        df = HashingTF(inputCol=f"__{column}", outputCol=f"__{column}_v", numFeatures=width, binary=True).transform(df)
    df = Normalizer(inputCol="__text_v", outputCol="__text_n", p=2.0).transform(df)
    df = VectorAssembler(inputCols=["__text_n", "__title_v", "__codes_v"], outputCol="features").transform(df)
    return df.drop("__text", "__title", "__codes", "__text_v", "__title_v", "__codes_v", "__text_n")


@dataclass
class Moments:
    """Sums of products of (features, 1, label) over some rows."""
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.sums + other.sums)

    @property
    def rows(self) -> float:
        return self.sums[-2, -2]

    def penalized(self, l2: float) -> np.ndarray:
        """Normal equations' matrix with a ridge penalty on all weights but the constant."""
        a = self.sums[:-1, :-1].copy()
        a[np.diag_indices(len(a) - 1)] += l2
        return a

    def solve(self, l2: float = 1.0) -> np.ndarray:
        """Weights of the features and the constant."""
        return np.linalg.solve(self.penalized(l2), self.sums[:-1, -1])

    def loss(self, weights: np.ndarray) -> tuple[float | None, float | None]:
        """Mean squared error and R^2 of a model on these rows; null without rows or spread."""
        if not self.rows:
            return None, None
        w = np.append(weights, -1.0)
        mse = float(w @ self.sums @ w / self.rows)
        spread = float(self.sums[-1, -1] / self.rows - (self.sums[-2, -1] / self.rows) ** 2)
        return mse, (1 - mse / spread if spread > 1e-12 else None)


def moments(df: DataFrame, by: str | None = None) -> dict[Hashable, Moments]:
    """Moments of ``df`` (features, label) per value of ``by``, or of all rows under
    None. A task holds one matrix for each value that it meets, so ``by`` should have
    few. Rows without a label take no part."""
    rows = df.where("label is not null").select(F.lit(0).alias("group") if by is None else F.col(by).alias("group"),
                                                 vector_to_array("features", "float32").alias("x"), F.col("label").cast("double"))

    def add_up(batches):
        found: dict = {}
        for b in filter(len, batches):
            z = np.column_stack([np.stack(b.x).astype(np.float64), np.ones(len(b)), b.label])
            for group, at in b.groupby("group", dropna=False).indices.items():
                part = z[at].T @ z[at]
                found[group] = found[group] + part if group in found else part
        for group, sums in found.items():
            yield pd.DataFrame({"group": group, "i": range(len(sums)), "v": list(sums)})

    kind = dict(rows.dtypes)["group"]
    parts = rows.mapInPandas(add_up, f"group {kind}, i int, v array<double>")
    total = parts.groupBy("group", "i").agg(Summarizer.sum(array_to_vector("v")).alias("v")).select("group", "i", vector_to_array("v").alias("v"))
    sums = total.toArrow().to_pandas().sort_values("i")
    return {None if by is None else g: Moments(np.stack(part.v)) for g, part in sums.groupby("group")}


@dataclass
class TrainingState:
    """Where a training stands after an epoch; ``weights`` is its model."""
    epoch: int
    weights: np.ndarray
    residual: np.ndarray
    direction: np.ndarray

    @classmethod
    def start(cls, train: Moments, l2: float = 1.0) -> TrainingState:
        """Before the first epoch: the mean label for every row."""
        weights = np.zeros(len(train.sums) - 1)
        weights[-1] = train.sums[-2, -1] / train.rows
        residual = train.sums[:-1, -1] - train.penalized(l2) @ weights
        return cls(0, weights, residual, residual / cls._scale(train, l2))

    @staticmethod
    def _scale(train: Moments, l2: float) -> np.ndarray:
        return np.maximum(np.diag(train.penalized(l2)), 1e-12)

    def next(self, train: Moments, l2: float = 1.0) -> TrainingState:
        """One epoch further. The state itself stays as it is."""
        scale, towards = self._scale(train, l2), train.penalized(l2) @ self.direction
        progress = self.residual @ (self.residual / scale)
        if progress <= 1e-18 * max(train.sums[-1, -1], 1.0):  # solved
            return TrainingState(self.epoch + 1, self.weights, self.residual, self.direction)
        step = progress / (self.direction @ towards)
        residual = self.residual - step * towards
        turn = residual @ (residual / scale) / progress
        return TrainingState(self.epoch + 1, self.weights + step * self.direction, residual, residual / scale + turn * self.direction)


def predict(features: Column | str, weights: np.ndarray | Mapping[Hashable, np.ndarray], group: Column | str | None = None) -> Column:
    """Prediction of one model, or of the one that ``group`` names for each row; null
    where there is none."""
    x = vector_to_array(features, "float32")
    if group is None:
        @F.pandas_udf("double")
        def one(x: pd.Series) -> pd.Series:
            return pd.Series(np.stack(x).astype(np.float64) @ weights[:-1] + weights[-1] if len(x) else [], dtype="float64")
        return one(x)

    @F.pandas_udf("double")
    def many(x: pd.Series, groups: pd.Series) -> pd.Series:
        out = np.full(len(x), np.nan)
        for g, at in groups.groupby(groups).indices.items():
            if g in weights:
                out[at] = np.stack(x.iloc[at]).astype(np.float64) @ weights[g][:-1] + weights[g][-1]
        return pd.Series(out)
    return many(x, group)


def best_epoch(losses: Sequence[tuple[int, float | None]]) -> int:
    """The epoch of the lowest finite loss, the earlier on ties."""
    finite = [(loss, epoch) for epoch, loss in losses if loss is not None and np.isfinite(loss)]
    if not finite:
        raise ValueError("no epoch has a finite validation loss")
    return min(finite)[1]
