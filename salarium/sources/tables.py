"""Readers of the source tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SOURCE_TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its explicit schema."""
    return spark.read.schema(SOURCE_TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the source tables of one folder: ``Tables(spark, d).vacancy``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
