"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_workspace
from ..sources.tables import table_path

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, base_dir: str, name: str, *cols: str) -> DataFrame:
    """One source table, with only the named columns if any are given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*cols) if cols else df


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    read it back, so later steps neither recompute it nor need the executors
    that made it."""
    spark = df.sparkSession
    path = fresh_workspace(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def limit_text_batches() -> None:
    """Let Spark hand rows to Python in batches of about 4 MB, unless the session sets a
    size of its own. By default a batch holds up to 64 MB of texts; executors and Python
    workers hold several copies of it, and workers keep much of that memory between tasks."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


def word_count(text: Column | str) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
