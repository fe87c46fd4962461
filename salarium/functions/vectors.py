"""Fixed-width arrays for model inputs: one-hot codes, padding, label scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_hot(code: Column | str, size: int) -> Column:
    """``array<float>`` of length ``size`` with 1.0 at ``code`` (no dropped category)."""
    code = _col(code)
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == code, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))


def category_vector(codes: list[Column | str], sizes: list[int]) -> Column:
    """Concatenated one-hot blocks; the vector of a row with all codes set sums to len(codes)."""
    return F.concat(*[one_hot(c, s) for c, s in zip(codes, sizes)])


def pad_truncate(ids: Column | str, length: int, pad_id: int = 0) -> tuple[Column, Column]:
    """(ids cut or padded to ``length``, attention mask of 1 for real ids and 0 for padding)."""
    ids = F.slice(_col(ids), 1, length)
    n = F.size(ids)
    pad = F.greatest(F.lit(length) - n, F.lit(0))
    padded = F.concat(ids, F.array_repeat(F.lit(pad_id), pad))
    mask = F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad))
    return padded, mask


def log_target(c: Column | str, enabled: bool = True) -> Column:
    """Label on the model scale: ``ln(1 + salary)``."""
    return F.log1p(_col(c)) if enabled else _col(c)


def inverse_target(c: Column | str, enabled: bool = True) -> Column:
    """Back to money: ``exp(x) - 1``."""
    return F.expm1(_col(c)) if enabled else _col(c)
