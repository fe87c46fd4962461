"""Row contract checks, validation reports and data-quality profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six-field model row: three integer codes, two texts and a float target.
ROW_CONTRACT = (
    ("experience", "int"),
    ("employment", "int"),
    ("role", "int"),
    ("description", "str"),
    ("title", "str"),
    ("salary", "float"),
)


def _fails(name: str, kind: str) -> Column:
    c = F.col(name)
    if kind == "int":
        d = c.try_cast("double") if hasattr(c, "try_cast") else F.expr(f"try_cast(`{name}` as double)")
        whole = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))) & (F.floor(d) == d)
        return c.isNull() | ~whole
    return c.isNull()


def contract_errors(contract: Sequence[tuple[str, str]] = ROW_CONTRACT) -> Column:
    """``array<string>`` of the contract fields a row fails, in contract order.

    Integers fail when null or not a finite whole number (3.0 passes, 3.5
    fails); strings and floats fail only when null (NaN is a valid float).
    """
    return F.array_compact(F.array(*[F.when(_fails(n, k), F.lit(n)) for n, k in contract]))


def row_type_check(df: DataFrame, key: str = "id") -> DataFrame:
    return df.select(key, contract_errors().alias("errors"))


def validation_report(df: DataFrame, by: str = "split") -> DataFrame:
    """Rows, failing rows and pass flag per value of ``by``."""
    bad = F.size(contract_errors()) > 0
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("failed"))
            .withColumn("passed", F.col("failed") == 0))


def checks_table(pairs: list[tuple[str, Column]], name_col: str, value_col: str,
                 source: DataFrame) -> DataFrame:
    """Evaluate named aggregate expressions over ``source`` in one pass and return
    them as (name, value) rows."""
    agg = source.agg(*[e.cast("long").alias(f"c{i}") for i, (_, e) in enumerate(pairs)])
    structs = [F.struct(F.lit(n).alias(name_col), F.col(f"c{i}").alias(value_col))
               for i, (n, _) in enumerate(pairs)]
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
