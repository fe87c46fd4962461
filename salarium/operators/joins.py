"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; key columns appear once."""
    keys = list(keys)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"__rk_{k}")
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__rk_{k}"])
        cond = e if cond is None else cond & e
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"__rk_{k}" for k in keys])
