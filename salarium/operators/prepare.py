"""Preprocessing: salary in one currency within bounds, cleaned texts, category codes.

Rows whose salary does not parse or falls outside the open interval
``(lo, hi)`` leave the model table; ``quarantine`` keeps them with the reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import salary_columns
from ..functions.text import normalize_text
from .ingest import before_cutoff, join_roles
from .lookup import Vocabulary
from .parallel import spread

PREPROCESSED_COLUMNS = ["id", "description", "title", "experience", "employment", "role", "salary"]
CATEGORY_FEATURES = ("experience", "employment", "role")


@dataclass(frozen=True)
class Bounds:
    """Open salary interval kept for modelling, in the base currency."""
    lo: float = 400.0
    hi: float = 10000.0

    def contains(self, c: Column) -> Column:
        return (c > F.lit(float(self.lo))) & (c < F.lit(float(self.hi)))


def with_salary(df: DataFrame, rates: Column, col: str = "salary") -> DataFrame:
    """Add ``salary_byr`` and ``salary_ok`` parsed from the salary string."""
    cols = salary_columns(col, rates)
    return df.withColumns({"salary_byr": cols["salary_byr"], "salary_ok": cols["ok"]})


def encode_categories(df: DataFrame, vocab: Vocabulary,
                      columns: dict[str, str] | None = None, suffix: str = "_code") -> DataFrame:
    """Add ``<col><suffix>`` codes for the category columns; unknown or null gives null."""
    columns = columns or {f: f for f in CATEGORY_FEATURES}
    return df.withColumns({f"{col}{suffix}": vocab.code(feature, col)
                           for feature, col in columns.items()})


def preprocess(raw: DataFrame, vocab: Vocabulary, rates: Column,
               stop_words: Iterable[str], bounds: Bounds = Bounds()) -> DataFrame:
    """Model rows from ingested rows (see module doc). Repeated rows stay repeated."""
    stop_words = tuple(stop_words)
    df = with_salary(raw, rates).where(bounds.contains(F.col("salary_byr")))
    df = spread(df, ["id", "salary", "title", "role"])
    return df.select(
        "id",
        normalize_text("description", stop_words).alias("description"),
        normalize_text("title", stop_words).alias("title"),
        vocab.code("experience", "experience").alias("experience"),
        vocab.code("employment", "employment").alias("employment"),
        vocab.code("role", "role").alias("role"),
        F.col("salary_byr").alias("salary"),
    )


def clean_vacancy_rows(vacancy: DataFrame, vocab: Vocabulary, rates: Column,
                       cutoff: dt.date | str, stop_words: Iterable[str],
                       bounds: Bounds = Bounds(), require_text: bool = False) -> DataFrame:
    """Vacancy rows before ``cutoff`` with a salary within bounds: id, cleaned
    texts, experience and employment codes and the BYR salary, one row per
    vacancy row (before the role join multiplies rows).

    ``require_text`` keeps only rows with both texts; it filters the raw texts
    (cleaned text is null exactly when the raw text is), so the cleanup runs
    once per row instead of once for the filter and once for the output.
    """
    stop_words = tuple(stop_words)
    keep = before_cutoff("published_at", cutoff) & F.col("salary").isNotNull()
    if require_text:
        keep = keep & F.col("title").isNotNull() & F.col("description").isNotNull()
    vac = (vacancy.where(keep)
           .select("id", "description", "title", "employment", "experience", "salary"))
    vac = with_salary(vac, rates).where(bounds.contains(F.col("salary_byr")))
    vac = spread(vac, ["id", "salary", "title"])
    return vac.select(
        "id",
        normalize_text("description", stop_words).alias("description"),
        normalize_text("title", stop_words).alias("title"),
        vocab.code("experience", "experience").alias("experience"),
        vocab.code("employment", "employment").alias("employment"),
        F.col("salary_byr").alias("salary"),
    )


def attach_roles(vac: DataFrame, bridge: DataFrame, role: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each cleaned vacancy row once per linked role, with the role code in
    ``role``; all other columns of ``vac`` are kept."""
    joined = join_roles(vac, bridge, role)
    return joined.withColumn("role", vocab.code("role", "role"))


def preprocess_sources(vacancy: DataFrame, bridge: DataFrame, role: DataFrame,
                       vocab: Vocabulary, rates: Column, cutoff: dt.date | str,
                       stop_words: Iterable[str], bounds: Bounds = Bounds()) -> DataFrame:
    """Same rows as ``preprocess(ingest(...))`` in one plan, doing the costly work
    (salary parsing, the outlier cut and text cleanup) once per vacancy row
    before the role join multiplies rows."""
    vac = clean_vacancy_rows(vacancy, vocab, rates, cutoff, stop_words, bounds)
    return attach_roles(vac, bridge, role, vocab).select(*PREPROCESSED_COLUMNS)


def quarantine(raw: DataFrame, rates: Column, bounds: Bounds = Bounds()) -> DataFrame:
    """Ingested rows that preprocessing drops: reason ``unparsed`` or ``out_of_range``."""
    df = with_salary(raw, rates)
    reason = (F.when(~F.col("salary_ok"), F.lit("unparsed"))
              .when(~bounds.contains(F.col("salary_byr")), F.lit("out_of_range")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("id", "role", "salary", "salary_byr", "reason"))
