"""Spreading CPU-heavy row work over all task slots.

Text cleanup and tokenization cost far more per row than reading. When a
scan yields fewer partitions than the session's default parallelism (a few
large row groups), the rows are hash-partitioned on a content hash first, so
the work uses every core; placement depends only on row content, so a
recomputed partition gets the same rows. Large inputs already have more
splits than slots and are left as they are.

Apply it to scans (after filters and projections), not after a shuffle:
counting the partitions of a plan with an exchange makes adaptive execution
run that exchange first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.xxhash64(*[F.col(c) for c in key_cols]))
