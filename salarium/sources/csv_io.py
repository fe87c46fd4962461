"""CSV interchange that round-trips text exactly.

Values may hold quotes, ``\\n``, ``\\r``, leading or trailing spaces and the
empty string, which must stay distinct from null. Writing quotes the
empty string and leaves nulls unquoted and empty; reading parses quoted
multi-line records with an explicit schema and keeps surrounding whitespace.
Multi-line files cannot be split, so CSV is for interchange; stages use Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The reader's null marker: an unquoted empty field is reported with it and read
# as null, while a quoted empty field stays the empty string.
_NULL_MARK = "\u0000null\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite").options(**_COMMON)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).options(**_COMMON)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("nullValue", _NULL_MARK).option("emptyValue", "")
            .csv(path))
