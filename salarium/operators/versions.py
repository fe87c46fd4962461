"""Repeated scrapes: exact-copy removal, latest version per id, version history,
pay changes and arrival lag.

A vacancy is scraped again and again; identical copies repeat, and changed
versions arrive later with a new ``scraped_at``. Reductions per id are
grouped aggregates over structs (``max(struct(scraped_at, ...))``), which are
combined map-side and stay whole rows, so a heavily re-scraped id never
gathers in one task before being reduced; version history ranks scrapes
with sub-bucketed positions instead of one window per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_prefix, month_start, utc_date
from ..session import fresh_workspace
from ..sources.sinks import write_table
from .ranking import positions, range_bucket

VACANCY_COLUMNS = ["id", "published_at", "description", "title", "employment", "experience",
                   "salary", "scraped_at"]
CONTENT_COLUMNS = ["published_at", "description", "title", "employment", "experience", "salary"]


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns (null equals null)."""
    return df.distinct()


def latest_per_id(df: DataFrame, key: str = "id", order: str = "scraped_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``; among rows that
    share it, the greatest remaining content, so the pick is whole and repeatable."""
    rest = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("__m")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__m.{c}").alias(c) for c in rest + [order]]) \
        .select(*df.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "id",
                 order: str = "scraped_at") -> DataFrame:
    """Current table after merging ``batch``: older rows updated, new keys inserted.

    Merging the same rows again, or in several batches in any order, gives the
    same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_id(rows, key, order)


def version_history(df: DataFrame) -> DataFrame:
    """Versions of each vacancy: consecutive scrapes with equal content merge into
    one version valid from its first scrape until the next version's first scrape.

    Exact copies are removed first. Each scrape's position within its id (by
    scrape time, then a content hash) comes from sub-bucketed ranking over
    time ranges, and the previous scrape and the next version are found by
    joins on the unique (id, position) keys, so an id scraped very often is
    spread over many tasks instead of one window. All this moves only ids, times
    and hashes; the written scrapes give the contents to the finished versions.
    """
    content = [F.col(c) for c in CONTENT_COLUMNS]
    d = df.select(*VACANCY_COLUMNS).distinct()
    d = d.withColumn("__tie", F.xxhash64(*content)) \
        .withColumn("__c", F.xxhash64(*[c.isNull() for c in content], *content)) \
        .withColumn("__row", F.monotonically_increasing_id())
    d = write_table(d, fresh_workspace(df.sparkSession, "distinct_scrapes"))
    slim = d.select("id", "scraped_at", F.unix_micros("scraped_at").alias("__t"), "__tie", "__c", "__row")
    ranked = positions(slim, ["id"], range_bucket(slim, "__t", tie=F.col("__tie")), ["__t", "__tie", "__c"], out="__pos")
    prev = ranked.select("id", (F.col("__pos") + 1).alias("__pos"), F.col("__c").alias("__prev"))
    linked = ranked.join(prev, ["id", "__pos"], "left")
    starts = linked.where(F.col("__prev").isNull() | (F.col("__prev") != F.col("__c")))
    numbered = positions(starts, ["id"], F.shiftright(F.col("__pos"), 12), ["__pos"], out="__v")
    nxt = numbered.select("id", (F.col("__v") - 1).alias("__v"), F.col("scraped_at").alias("valid_to"))
    out = numbered.join(nxt, ["id", "__v"], "left").select("__row", "__v", "valid_to")
    return out.join(d, "__row").select("id", F.col("__v").cast("int").alias("version"), F.col("scraped_at").alias("valid_from"),
                                       "valid_to", *CONTENT_COLUMNS)


def salary_changes(parsed: DataFrame) -> DataFrame:
    """Ids whose parsed BYR pay differs between scrapes: first and last pay by
    scrape time (among equal times the lower pay counts as earlier). The change
    from a first pay of 0 is null."""
    ok = parsed.where(F.col("salary_byr").isNotNull())
    key = F.struct("scraped_at", "salary_byr")
    agg = ok.groupBy("id").agg(F.min(key).alias("f"), F.max(key).alias("l"),
                               F.min("salary_byr").alias("lo"), F.max("salary_byr").alias("hi"))
    return (agg.where(F.col("lo") != F.col("hi"))
            .select("id", F.col("f.salary_byr").alias("first_salary"),
                    F.col("l.salary_byr").alias("last_salary"))
            .withColumn("change", F.try_divide("last_salary", "first_salary") - 1))


def arrival_lag(vacancy: DataFrame, late_days: int = 30) -> DataFrame:
    """Per publication month: rows, rows that arrived more than ``late_days``
    after publication (UTC scrape day minus written date) and the largest lag."""
    d = vacancy.select(date_prefix("published_at").alias("date"), "scraped_at") \
        .where(F.col("date").isNotNull())
    lag = F.datediff(utc_date("scraped_at"), F.col("date"))
    return (d.select(month_start("date").alias("month"), lag.alias("lag"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("rows"),
                                  F.count_if(F.col("lag") > late_days).alias("late_rows"),
                                  F.max("lag").cast("int").alias("max_lag_days")))
