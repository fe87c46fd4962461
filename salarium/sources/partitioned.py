"""Parallel reads in key ranges.

A Parquet table is scanned once and dealt out in ranges of an integer key, null
keys first. ``read_db_table`` reads a database table through JDBC, one query per
range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_ranges(spark: SparkSession, path: str, schema: T.StructType, column: str,
                partitions: int) -> DataFrame:
    """The Parquet table at ``path`` in ``partitions`` ranges of ``column``, every
    row once; all rows of a key are in one range."""
    return spark.read.schema(schema).parquet(path).repartitionByRange(partitions, F.col(column))


def read_db_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table through JDBC in ``partitions`` ranges of ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
