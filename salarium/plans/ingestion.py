"""Ingestion and preprocessing jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.money import salary_columns
from ..operators.lookup import vocabulary_table
from ..operators.prepare import quarantine, with_salary
from ..session import fresh_workspace
from ..sources.sinks import write_table
from .context import Context, Params

_log = logging.getLogger(__name__)


def ingest_vacancies(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Vacancies published before the cutoff that carry a salary, one row per
    vacancy row and linked role, written as a new raw table; earlier ones stay readable."""
    ctx = Context(spark, base_dir, params)
    return write_table(ctx.raw(), fresh_workspace(spark, "raw"))


def preprocess_vacancies(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Model rows: salary in BYR strictly within bounds, cleaned texts, category codes.

    The ingested rows are written first and the model rows are made from them, so the
    sources are read once. The row counts of both are observed while they are written,
    logged, and kept beside the tables as ``preprocess_report``.
    """
    ctx = Context(spark, base_dir, params)
    before, after = Observation("ingested"), Observation("preprocessed")
    count = F.count(F.lit(1)).alias("rows")
    raw = write_table(ctx.raw().observe(before, count), fresh_workspace(spark, "raw"))
    out = write_table(ctx.preprocess(raw).observe(after, count), fresh_workspace(spark, "preprocessed"))
    found = [("raw", before.get["rows"], len(raw.columns)), ("preprocessed", after.get["rows"], len(out.columns))]
    _log.info("preprocessed %d of %d ingested rows", found[1][1], found[0][1])
    write_table(spark.createDataFrame(found, "stage string, rows bigint, columns int"), fresh_workspace(spark, "preprocess_report"))
    return out


def normalize_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-null salary string parsed into lo, hi, currency and its BYR midpoint."""
    ctx = Context(spark, base_dir)
    v = ctx.t.vacancy.where(F.col("salary").isNotNull())
    cols = salary_columns("salary", ctx.rates)
    return v.select("id", "salary", cols["lo"].alias("lo"), cols["hi"].alias("hi"),
                    cols["currency_code"].alias("currency_code"),
                    cols["salary_byr"].alias("salary_byr"), cols["ok"].alias("ok"))


def clean_vacancy_text(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Titles and descriptions of every vacancy row after the text cleanup."""
    from ..functions.text import normalize_text
    from ..operators.parallel import spread
    ctx = Context(spark, base_dir, params)
    sw = ctx.stop_words
    v = spread(ctx.t.vacancy.select("id", "title", "description", "scraped_at"), ["id", "scraped_at"])
    return v.select("id", normalize_text("title", sw).alias("title"),
                                normalize_text("description", sw).alias("description"))


def encode_categories(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Ingested rows with vocabulary codes of experience, employment and role."""
    ctx = Context(spark, base_dir, params)
    v = ctx.vocab
    return ctx.raw().select("id", "experience", "employment", "role",
                            v.code("experience", "experience").alias("experience_code"),
                            v.code("employment", "employment").alias("employment_code"),
                            v.code("role", "role").alias("role_code"))


def load_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup table (feature, value, code, width) from the vocabulary lists."""
    return vocabulary_table(Context(spark, base_dir).t.vocab_lists)


def rejected_salary_quarantine(spark: SparkSession, base_dir: str,
                               params: Params | None = None) -> DataFrame:
    """Ingested rows whose salary does not parse or is out of bounds, written to
    their own table with the reason."""
    ctx = Context(spark, base_dir, params)
    return write_table(quarantine(ctx.raw(), ctx.rates, ctx.params.bounds), fresh_workspace(spark, "quarantine"))


def stage_counts(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Row and column counts at each preparation stage: source, raw, raw rows with
    an unparsable salary, preprocessed."""
    ctx = Context(spark, base_dir, params)
    b = ctx.params.bounds
    source = ctx.t.vacancy.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("source").alias("stage"), "rows", F.lit(8).alias("columns"))
    raw = with_salary(ctx.raw(), ctx.rates)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~F.col("salary_ok")).alias("salary_invalid"),
        F.count_if(F.col("salary_ok") & b.contains(F.col("salary_byr"))).alias("preprocessed"))
    staged = counts.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("rows"), F.lit(8).alias("columns")),
        F.struct(F.lit("salary_invalid").alias("stage"), F.col("salary_invalid").alias("rows"),
                 F.lit(8).alias("columns")),
        F.struct(F.lit("preprocessed").alias("stage"), F.col("preprocessed").alias("rows"),
                 F.lit(7).alias("columns")),
    )).alias("s")).select("s.*")
    return source.unionByName(staged)


def read_vacancy_partitioned(spark: SparkSession, base_dir: str, partitions: int = 8) -> DataFrame:
    """The whole vacancy table read as ``partitions`` id-range scans with its
    explicit schema; every row exactly once, independent of ``partitions``."""
    from ..sources.partitioned import read_ranges
    from ..sources.schemas import VACANCY
    from ..sources.tables import table_path
    return read_ranges(spark, table_path(base_dir, "vacancy"), VACANCY, "id", partitions)
