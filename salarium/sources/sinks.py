"""Writers: whole-table replacement, idempotent appends and key merges.

All writes go to Parquet folders. A replacement writes a new folder and is
read back from there, so the written table, not the lineage behind it, feeds
later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import null_safe_join
from ..session import fresh_workspace


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path).select(*df.columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_rows(df: DataFrame, path: str, key_cols: list[str],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Running the same append twice leaves one copy of each row: the second run
    finds every key present and writes nothing. Keys are compared null-safely.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        existing = spark.read.schema(df.schema).parquet(path).select(*key_cols).distinct()
        cond = [df[c].eqNullSafe(existing[c]) for c in key_cols]
        new_rows = df.join(existing, cond, "left_anti")
    else:
        new_rows = df
    writer = new_rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def log_values(df: DataFrame, path: str, keys: list[str], value: str = "value", partition_by: list[str] | None = None,
               tolerance: float = 1e-9) -> DataFrame:
    """Log one value per key to the table at ``path``, and return the newest value of
    each key of ``df``.

    A value is appended if its key is new or if it moved by more than ``tolerance``,
    relatively. Sums of the same rows in another order differ by less, so a rerun on
    the same input adds nothing. Keys and values are compared null-safely.
    """
    spark = df.sparkSession
    rows = write_table(df.select(*keys, value).withColumn("logged_at", F.current_timestamp()), fresh_workspace(spark, "values_to_log"))
    def newest():
        log = spark.read.schema(rows.schema).parquet(path)
        last = F.max_by(F.struct(value), F.coalesce("logged_at", F.lit(0).cast("timestamp"))).alias("__last")
        return log.groupBy(*keys).agg(last)
    new = rows
    if table_exists(spark, path):
        moved = F.abs(F.col(value) - F.col(f"__last.{value}")) > tolerance * F.abs(F.col(f"__last.{value}"))
        same = F.col("__last").isNotNull() & (F.col(value).eqNullSafe(F.col(f"__last.{value}")) | F.coalesce(~moved, F.lit(False)))
        new = null_safe_join(rows, newest(), keys, "left").where(~same).select(*rows.columns)
    writer = new.write.mode("append")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return null_safe_join(newest(), rows.select(*keys), keys, "left_semi").select(*keys, f"__last.{value}")


def latest_complete(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The last (by name) sub-folder of ``root`` that contains ``marker``; None
    when there is none. Writers name folders so that name order is time order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/{marker}"))]
    return f"{root}/{done[-1]}" if done else None
