"""Jobs over repeated scrapes of the vacancy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.money import salary_columns
from ..operators import versions
from ..sources.sinks import latest_complete, write_table
from .context import Context


def dedupe_exact_vacancy_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vacancy rows with exact copies removed."""
    return versions.drop_exact_copies(Context(spark, base_dir).t.vacancy)


def _latest_snapshot(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Newest complete snapshot folder of a merged table."""
    return latest_complete(spark, root, marker)


def merge_into_current(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current table kept as numbered snapshots under
    ``root``; readers always see the newest complete snapshot."""
    last = _latest_snapshot(spark, root)
    current = spark.read.schema(batch.schema).parquet(last) if last else None
    merged = versions.merge_latest(current, batch)
    n = 0 if last is None else int(last.rsplit("/", 1)[1].split("=")[1]) + 1
    return write_table(merged, f"{root}/snapshot={n:06d}")


def upsert_latest_vacancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current table holding the latest scrape of each vacancy id, merged by id."""
    ctx = Context(spark, base_dir)
    return merge_into_current(spark, ctx.out("vacancy_current"), ctx.t.vacancy)


def merge_history(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge scraped rows into the version history kept as snapshots under ``root``.

    Each snapshot holds the history and the log of distinct scrapes it was
    built from. Only ids present in ``batch`` are rebuilt: their new scrapes
    may close the current version, open a new one or split an old one; the
    versions of all other ids are carried over unchanged.
    """
    last = _latest_snapshot(spark, root, "history/_SUCCESS")
    cols = versions.VACANCY_COLUMNS
    batch = batch.select(*cols)
    if last is None:
        scrapes = batch.distinct()
        hist = versions.version_history(scrapes)
        n = 0
    else:
        old_scrapes = spark.read.schema(batch.schema).parquet(f"{last}/scrapes")
        old_hist = spark.read.parquet(f"{last}/history")
        scrapes = old_scrapes.unionByName(batch).distinct()
        touched = batch.select("id").distinct()
        rebuilt = versions.version_history(scrapes.join(touched, "id", "left_semi"))
        hist = old_hist.join(touched, "id", "left_anti").unionByName(rebuilt)
        n = int(last.rsplit("/", 1)[1].split("=")[1]) + 1
    out = f"{root}/snapshot={n:06d}"
    write_table(scrapes, f"{out}/scrapes")
    return write_table(hist, f"{out}/history")


def vacancy_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct version of each vacancy with the span it was current,
    merged into the history table."""
    ctx = Context(spark, base_dir)
    return merge_history(spark, ctx.out("vacancy_history"), ctx.t.vacancy)


def salary_change_between_scrapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vacancies whose offered pay changed between scrapes, first and last pay in BYR."""
    ctx = Context(spark, base_dir)
    cols = salary_columns("salary", ctx.rates)
    parsed = ctx.t.vacancy.select("id", "scraped_at", cols["salary_byr"].alias("salary_byr"))
    return versions.salary_changes(parsed)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late vacancies reach the store, per publication month."""
    return versions.arrival_lag(Context(spark, base_dir).t.vacancy)


