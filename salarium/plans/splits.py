"""Quantile, split, validation and batching jobs over the preprocessed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.quality import row_type_check as _row_type_check, validation_report
from ..operators.quantiles import approx_quantiles, exact_quantiles, global_edges, literal_bins
from ..operators.split import assign_batches, stratified_split
from ..session import fresh_workspace
from ..sources.csv_io import read_csv, write_csv
from ..sources.schemas import PREPROCESSED, SPLIT_NAMES
from ..sources.sinks import write_table
from .context import Context, Params

SPLIT_COLUMNS = ["id", "description", "title", "experience", "employment", "role", "salary"]


def materialized_preprocessed(ctx: Context) -> DataFrame:
    """The preprocessed rows written once to a fresh folder and read back, so the
    several passes of the split read a table instead of recomputing text cleanup."""
    return write_table(ctx.preprocessed(), fresh_workspace(ctx.spark, "preprocessed"))


def salary_quantile_edges(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Exact salary decile edges (k = 0..10) of the preprocessed rows."""
    ctx = Context(spark, base_dir, params)
    # Only the salary is needed, so the text cleanup is pruned from the plan.
    return exact_quantiles(ctx.preprocessed().select("salary"), "salary", q=ctx.params.strata)


def approx_salary_quantiles(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Approximate salary deciles (rank error at most 0.001 n); exact minimum and maximum."""
    ctx = Context(spark, base_dir, params)
    return approx_quantiles(ctx.preprocessed(), "salary", q=ctx.params.strata, accuracy=1000)


def _binned(ctx: Context, rows: DataFrame) -> DataFrame:
    edges = global_edges(exact_quantiles(rows, "salary", q=ctx.params.strata))
    return literal_bins(rows, "salary", edges)


def salary_decile_bins(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Each preprocessed row with its right-closed salary decile (0..9)."""
    ctx = Context(spark, base_dir, params)
    return _binned(ctx, ctx.preprocessed().select("id", "salary")).select("id", "salary", "bin")


def split_rows(ctx: Context, rows: DataFrame) -> DataFrame:
    p = ctx.params
    binned = _binned(ctx, rows)
    out = stratified_split(binned, "bin", p.holdout, p.test_share, p.seed, content=SPLIT_COLUMNS)
    return out.select(*SPLIT_COLUMNS, "split")


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Write train, val and test as separate folders ``split=<name>`` (no bin column)."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*SPLIT_COLUMNS, "split")


def split_train_val_test(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """70/15/15 split with exact sizes, stratified on salary deciles and seeded.

    The preprocessed input is written first and never deleted; the three
    splits are written as separate outputs.
    """
    ctx = Context(spark, base_dir, params)
    rows = materialized_preprocessed(ctx)
    return write_splits(split_rows(ctx, rows), fresh_workspace(spark, "splits"))


def grouped_split_rows(ctx: Context, rows: DataFrame) -> DataFrame:
    """Split whole vacancy ids: an id's stratum is the decile bin (edges over all
    rows) of its smallest salary, and all its rows follow its split."""
    p = ctx.params
    edges = global_edges(exact_quantiles(rows, "salary", q=p.strata))
    units = rows.groupBy("id").agg(F.min("salary").alias("salary"))
    units = literal_bins(units, "salary", edges)
    assigned = stratified_split(units, "bin", p.holdout, p.test_share, p.seed, content=["id"])
    return rows.join(assigned.select("id", "split"), "id").select(*SPLIT_COLUMNS, "split")


def grouped_split_by_vacancy(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Train, validation and test rows that share no vacancy id."""
    ctx = Context(spark, base_dir, params)
    return write_splits(grouped_split_rows(ctx, materialized_preprocessed(ctx)), fresh_workspace(spark, "grouped_splits"))


def split_leakage_check(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Distinct vacancy ids shared by each pair of splits of the row-level split."""
    splits = split_train_val_test(spark, base_dir, params)
    ids = splits.select("id", "split").distinct()
    per_id = ids.groupBy("id").agg(*[F.max(F.col("split") == s).alias(s) for s in SPLIT_NAMES])
    return per_id.agg(
        F.count_if(F.col("train") & F.col("val")).alias("train_val"),
        F.count_if(F.col("train") & F.col("test")).alias("train_test"),
        F.count_if(F.col("val") & F.col("test")).alias("val_test"),
    ).select(F.explode(F.array(*[F.struct(F.lit(n).alias("pair"), F.col(n).alias("shared_ids"))
                                 for n in ("train_val", "train_test", "val_test")])).alias("s")) \
        .select("s.*")


def assign_training_batches(spark: SparkSession, base_dir: str, params: Params | None = None,
                            size: int = 64, epochs: int = 15) -> DataFrame:
    """Batch numbers per epoch: train reshuffled each epoch without the short
    batch, validation in id order, test shuffled once."""
    ctx = Context(spark, base_dir, params)
    splits = split_train_val_test(spark, base_dir, params)
    return assign_batches(splits, "split", "id", size, ctx.params.seed, epochs,
                          content=SPLIT_COLUMNS)


def row_type_check(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Each preprocessed row with the list of row-contract fields it fails."""
    ctx = Context(spark, base_dir, params)
    return _row_type_check(ctx.preprocessed())


def read_split(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the splits that ``write_splits`` wrote to ``path``; empty if it has no rows."""
    schema = T.StructType([*PREPROCESSED.fields, T.StructField("split", T.StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("split") == name).drop("split")


def validate_splits(spark: SparkSession, base_dir: str, params: Params | None = None,
                    splits_path: str | None = None) -> DataFrame:
    """Pass or fail per written split, reading each back with its schema and
    checking all three even when one fails. The report is written as a table.

    ``splits_path`` names splits already written; without it they are made first.
    """
    if splits_path is None:
        ctx = Context(spark, base_dir, params)
        splits_path = fresh_workspace(spark, "splits")
        write_splits(split_rows(ctx, materialized_preprocessed(ctx)), splits_path)
    parts = [read_split(spark, splits_path, s).withColumn("split", F.lit(s)) for s in SPLIT_NAMES]
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    report = validation_report(allp, "split")
    names = spark.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")
    full = names.join(report, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("passed", F.lit(True)).alias("passed"))
    return write_table(full, fresh_workspace(spark, "splits_report"))


def export_splits_csv(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Write each split as a CSV folder with header (``split=<name>``), read the
    folders back with the schema and check the round trip is exact as a multiset."""
    splits = split_train_val_test(spark, base_dir, params)
    root = fresh_workspace(spark, "splits_csv")
    write_csv(splits, root, partition_by=["split"])
    schema = T.StructType([*PREPROCESSED.fields, T.StructField("split", T.StringType())])
    back = read_csv(spark, root, schema)
    cols = [*SPLIT_COLUMNS, "split"]
    diff = splits.select(*cols).exceptAll(back.select(*cols)) \
        .unionByName(back.select(*cols).exceptAll(splits.select(*cols)))
    bad = diff.groupBy("split").agg(F.count(F.lit(1)).alias("bad"))
    rows = splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(s,) for s in SPLIT_NAMES], "split string")
    return (names.join(rows, "split", "left").join(bad, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("bad", F.lit(0)).alias("bad"))
            .select("split", "rows", (F.col("bad") == 0).alias("round_trip_equal")))
