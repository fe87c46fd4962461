"""Ingestion: vacancies published before a cutoff, one row per linked role.

``vacancy LEFT JOIN vacancy_roles LEFT JOIN job_role``, keeping rows whose
written date is strictly before the cutoff and whose salary is present.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import before_cutoff, date_prefix
from .lookup import sized_broadcast

RAW_COLUMNS = ["id", "date", "description", "title", "employment", "experience", "salary", "role"]


def filter_before(df: DataFrame, col: str, cutoff: dt.date | str) -> DataFrame:
    """Rows whose written date in ``col`` is strictly before ``cutoff``."""
    return df.where(before_cutoff(col, cutoff))


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is not null (an empty string passes)."""
    return df.where(F.col(col).isNotNull())


def role_bridge(bridge: DataFrame, role: DataFrame) -> DataFrame:
    """(vacancy_id, role): the bridge with role names; a null or dangling id gives null.

    The role table is a dimension, broadcast after a size check so that the hot
    role never concentrates in one shuffle partition.
    """
    names = role.select(F.col("id").alias("_role_id"), F.col("name").alias("role"))
    return (bridge.select("vacancy_id", "role_id")
            .join(sized_broadcast(names), F.col("role_id") == F.col("_role_id"), "left")
            .select("vacancy_id", "role"))


def join_roles(vac: DataFrame, bridge: DataFrame, role: DataFrame) -> DataFrame:
    """Left-join each vacancy row to all its bridge rows (repeats kept) and role names.

    A vacancy without bridge rows keeps one row with a null role.
    """
    roles = role_bridge(bridge, role)
    return vac.join(roles, vac["id"] == roles["vacancy_id"], "left").drop("vacancy_id")


def dated_vacancies(vacancy: DataFrame) -> DataFrame:
    """Vacancy rows with a valid written date in column ``date``."""
    return (vacancy.withColumn("date", date_prefix("published_at"))
            .where(F.col("date").isNotNull()))


def ingest(vacancy: DataFrame, bridge: DataFrame, role: DataFrame,
           cutoff: dt.date | str) -> DataFrame:
    """Raw rows: vacancies before ``cutoff`` with a salary, one row per linked role."""
    vac = (vacancy
           .where(before_cutoff("published_at", cutoff) & F.col("salary").isNotNull())
           .select("id", date_prefix("published_at").alias("date"), "description", "title",
                   "employment", "experience", "salary"))
    return join_roles(vac, bridge, role).select(*RAW_COLUMNS)
