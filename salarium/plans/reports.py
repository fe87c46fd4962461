"""Reporting jobs over ingested and preprocessed vacancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_prefix, month_start
from ..functions.money import salary_columns
from ..functions.text import word_count
from ..operators.ingest import dated_vacancies, join_roles
from ..operators.joins import null_safe_join
from ..operators.lookup import vocabulary_table
from ..operators.prepare import CATEGORY_FEATURES, with_salary
from ..operators.quality import checks_table
from ..operators.quantiles import exact_quantiles
from ..session import fresh_workspace
from ..sources.sinks import write_table
from .context import Context, Params


def role_salary_summary(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Row count and mean BYR pay per role name among ingested rows within the
    salary bounds; a null role is its own group."""
    ctx = Context(spark, base_dir, params)
    rows = with_salary(ctx.raw(), ctx.rates).where(ctx.params.bounds.contains(F.col("salary_byr")))
    return rows.groupBy("role").agg(F.count(F.lit(1)).alias("rows"),
                                    F.avg("salary_byr").alias("mean_salary"))


def salary_by_experience_employment(spark: SparkSession, base_dir: str,
                                    params: Params | None = None) -> DataFrame:
    """Pay distribution (rows, mean, exact median, min, max) per experience and
    employment code over the preprocessed rows; null codes are their own groups."""
    ctx = Context(spark, base_dir, params)
    pre = ctx.preprocessed().select("experience", "employment", "salary")
    keys = ["experience", "employment"]
    stats = pre.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").alias("mean_salary"),
                                   F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    med = exact_quantiles(pre, "salary", q=2, ks=[1], by=keys).select(*keys, F.col("edge").alias("median_salary"))
    out = null_safe_join(stats, med, keys, "left")
    return out.select(*keys, "rows", "mean_salary", "median_salary", "min_salary", "max_salary")


def monthly_salary_trend(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Rows, mean and exact median BYR pay per publication month (all vacancy rows
    with a valid date and a salary within the bounds)."""
    ctx = Context(spark, base_dir, params)
    v = with_salary(dated_vacancies(ctx.t.vacancy), ctx.rates)
    v = v.where(ctx.params.bounds.contains(F.col("salary_byr"))) \
        .select(month_start("date").alias("month"), "salary_byr")
    stats = v.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.avg("salary_byr").alias("mean_salary"))
    med = exact_quantiles(v, "salary_byr", q=2, ks=[1], by=["month"]) \
        .select("month", F.col("edge").alias("median_salary"))
    return null_safe_join(stats, med, ["month"], "left").select("month", "rows", "mean_salary", "median_salary")


def currency_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each salary currency among rows stating a salary; unparsable
    salaries form the null group."""
    ctx = Context(spark, base_dir)
    cols = salary_columns("salary", ctx.rates)
    v = ctx.t.vacancy.where(F.col("salary").isNotNull()).select(cols["currency_code"].alias("currency_code"))
    counts = v.groupBy("currency_code").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def unknown_category_values(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Category values of ingested rows that the vocabulary does not know (null
    included), with their counts."""
    ctx = Context(spark, base_dir, params)
    v = ctx.vocab
    raw = ctx.raw()
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                               v.code(f, f).alias("code")) for f in CATEGORY_FEATURES])
    return (raw.select(F.explode(items).alias("x")).where(F.col("x.code").isNull())
            .groupBy(F.col("x.feature").alias("feature"), F.col("x.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def text_length_profile(spark: SparkSession, base_dir: str, params: Params | None = None,
                        window: int = 254) -> DataFrame:
    """Word counts of cleaned title, description and both joined, and the share of
    rows longer than the model window less its two special tokens."""
    ctx = Context(spark, base_dir, params)
    pre = ctx.preprocessed()
    t, d = word_count("title"), word_count("description")
    counts = pre.select(t.alias("title"), d.alias("description"), (t + d).alias("joined"))
    items = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("long").alias("w"))
                      for n in ("title", "description", "joined")])
    return (counts.select(F.explode(items).alias("x"))
            .groupBy(F.col("x.field").alias("field"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("x.w").alias("mean_words"),
                 F.max("x.w").alias("max_words"),
                 F.avg((F.col("x.w") > window).cast("double")).alias("over_254")))


def approx_distinct_vacancies_per_role(spark: SparkSession, base_dir: str,
                                       params: Params | None = None, rsd: float = 0.01,
                                       exact_below: int = 1000) -> DataFrame:
    """Distinct vacancy ids per role from a HyperLogLog sketch (relative standard
    error ``rsd``); roles whose estimate is below ``exact_below`` are counted
    exactly, so small roles are never off."""
    ctx = Context(spark, base_dir, params)
    rows = ctx.raw().select("role", "id")
    approx = rows.groupBy("role").agg(F.approx_count_distinct("id", rsd).alias("approx"))
    small = approx.where(F.col("approx") < exact_below).select("role")
    exact = (null_safe_join(rows, small, ["role"], "left_semi")
             .groupBy("role").agg(F.count_distinct("id").alias("exact")))
    out = null_safe_join(approx, exact, ["role"], "left")
    return out.select("role", F.coalesce("exact", "approx").cast("long").alias("vacancies"))


def approx_median_salary_by_role(spark: SparkSession, base_dir: str, params: Params | None = None,
                                 accuracy: int = 1000) -> DataFrame:
    """Exact row count and approximate median BYR pay (rank error at most
    rows / accuracy) per role among ingested rows within the bounds."""
    ctx = Context(spark, base_dir, params)
    rows = with_salary(ctx.raw(), ctx.rates).where(ctx.params.bounds.contains(F.col("salary_byr")))
    return rows.groupBy("role").agg(F.count(F.lit(1)).alias("rows"),
                                    F.percentile_approx("salary_byr", 0.5, accuracy).alias("median_salary"))


def top_roles_by_postings(spark: SparkSession, base_dir: str, params: Params | None = None,
                          k: int = 10) -> DataFrame:
    """The ``k`` roles with the most distinct vacancies before the cutoff."""
    ctx = Context(spark, base_dir, params)
    counts = (ctx.raw().where(F.col("role").isNotNull())
              .groupBy("role").agg(F.count_distinct("id").alias("vacancies")))
    top = counts.orderBy(F.col("vacancies").desc(), F.col("role").asc()).limit(k)
    w = Window.orderBy(F.col("vacancies").desc(), F.col("role").asc())
    return top.select(F.row_number().over(w).cast("int").alias("top_rank"), "role", "vacancies")


def role_monthly_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joined rows and distinct vacancies per role and publication month."""
    ctx = Context(spark, base_dir)
    v = dated_vacancies(ctx.t.vacancy).select("id", month_start("date").alias("month"))
    joined = join_roles(v, ctx.t.vacancy_roles, ctx.t.job_role)
    return joined.groupBy("role", "month").agg(F.count(F.lit(1)).alias("rows"),
                                               F.count_distinct("id").alias("vacancies"))


def raw_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and malformed values per column and repeated rows of the vacancy table."""
    ctx = Context(spark, base_dir)
    v = ctx.t.vacancy
    sal = salary_columns("salary", ctx.rates)
    voc = ctx.vocab
    checks = [
        ("rows", F.count(F.lit(1))),
        ("distinct_ids", F.count_distinct("id")),
    ]
    checks += [(f"null_{c}", F.count_if(F.col(c).isNull()))
               for c in ("published_at", "description", "title", "employment", "experience", "salary")]
    checks += [
        ("bad_date", F.count_if(F.col("published_at").isNotNull() & date_prefix("published_at").isNull())),
        ("bad_salary", F.count_if(F.col("salary").isNotNull() & ~sal["ok"])),
        ("unknown_experience", F.count_if(F.col("experience").isNotNull()
                                          & voc.code("experience", "experience").isNull())),
        ("unknown_employment", F.count_if(F.col("employment").isNotNull()
                                          & voc.code("employment", "employment").isNull())),
    ]
    profile = checks_table(checks, "check_name", "value", v)
    repeated = v.groupBy(*v.columns).agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.sum(F.col("n") - 1).cast("long").alias("value")) \
        .select(F.lit("repeated_rows").alias("check_name"), F.coalesce("value", F.lit(0)).alias("value"))
    return profile.unionByName(repeated)


def role_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How vacancies, the vacancy-role bridge and the role table link up."""
    ctx = Context(spark, base_dir)
    vac_ids = ctx.t.vacancy.select("id").distinct()
    bridge = ctx.t.vacancy_roles
    roles = ctx.t.job_role.select("id")
    bridge_ids = bridge.select(F.col("vacancy_id").alias("id")).distinct()

    def one(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")

    pairs = bridge.groupBy("vacancy_id", "role_id").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        one("vacancies_without_role", vac_ids.join(bridge_ids, "id", "left_anti"), F.count(F.lit(1))),
        one("bridge_rows", bridge, F.count(F.lit(1))),
        one("bridge_repeated_rows", pairs, F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        one("bridge_null_role", bridge, F.count_if(F.col("role_id").isNull())),
        one("bridge_dangling_role",
            bridge.where(F.col("role_id").isNotNull())
            .join(roles, bridge["role_id"] == roles["id"], "left_anti"), F.count(F.lit(1))),
        one("bridge_dangling_vacancy",
            bridge.join(vac_ids, bridge["vacancy_id"] == vac_ids["id"], "left_anti"), F.count(F.lit(1))),
        one("roles_unused",
            roles.join(bridge.select(F.col("role_id").alias("id")).distinct(), "id", "left_anti"),
            F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vocabulary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role names of the role table against the role vocabulary: names without a
    code and codes without a role."""
    ctx = Context(spark, base_dir)
    names = ctx.t.job_role.groupBy(F.col("name")).agg(F.count(F.lit(1)).alias("role_ids"))
    vocab = (vocabulary_table(ctx.t.vocab_lists).where(F.col("feature") == "role")
             .select(F.col("value").alias("name"), "code"))
    out = names.join(vocab, "name", "full")
    return out.select("name", F.col("role_ids").isNotNull().alias("in_role"), "code",
                      F.coalesce("role_ids", F.lit(0)).cast("long").alias("role_ids"))


def salary_bound_cuts(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Per stated currency of the ingested rows: rows, unparsable rows, rows at or
    below the lower bound, at or above the upper bound, and rows kept; for tuning
    the outlier bounds and spotting a wrong rate."""
    ctx = Context(spark, base_dir, params)
    b = ctx.params.bounds
    cols = salary_columns("salary", ctx.rates)
    rows = ctx.raw().withColumns({"salary_byr": cols["salary_byr"], "salary_ok": cols["ok"],
                                  "currency": cols["currency_code"]})
    s = F.col("salary_byr")
    return (rows.groupBy("currency").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(~F.col("salary_ok")).alias("unparsed"),
                F.count_if(F.col("salary_ok") & (s <= F.lit(float(b.lo)))).alias("below_lo"),
                F.count_if(F.col("salary_ok") & (s >= F.lit(float(b.hi)))).alias("above_hi"),
                F.count_if(F.col("salary_ok") & b.contains(s)).alias("kept")))


def salary_cuts_by_month(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Salaries at or beyond the bounds per publication month and stated currency,
    over all vacancy rows that state one; a share that moves shows a drifting rate.
    Unparsable salaries form the null currency."""
    ctx = Context(spark, base_dir, params)
    b = ctx.params.bounds
    cols = salary_columns("salary", ctx.rates)
    rows = ctx.t.vacancy.where("salary is not null").select(
        month_start(date_prefix("published_at")).alias("month"), cols["currency_code"].alias("currency_code"),
        cols["salary_byr"].alias("byr"))
    return (rows.groupBy("month", "currency_code").agg(
                F.count("*").alias("rows"), F.count_if(F.col("byr") <= float(b.lo)).alias("too_low"),
                F.count_if(F.col("byr") >= float(b.hi)).alias("too_high"))
            .withColumn("cut_share", (F.col("too_low") + F.col("too_high")) / F.col("rows")))


# Seniority words of cleaned job titles, from junior to lead.
SENIORITY_WORDS = ("младший", "старший", "ведущий", "главный")


def pay_by_title_seniority(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Rows and mean and exact median BYR pay of the model rows per seniority word
    found in the cleaned title (the first one listed that occurs; null when none)."""
    ctx = Context(spark, base_dir, params)
    pre = ctx.preprocessed().select("title", "salary")
    words = F.split(F.coalesce(F.col("title"), F.lit("")), " ")
    level = None
    for w in reversed(SENIORITY_WORDS):
        e = F.when(F.array_contains(words, w), F.lit(w))
        level = e if level is None else e.otherwise(level)
    rows = pre.withColumn("seniority", level)
    stats = rows.groupBy("seniority").agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").alias("mean_salary"))
    med = exact_quantiles(rows, "salary", q=2, ks=[1], by=["seniority"]) \
        .select("seniority", F.col("edge").alias("median_salary"))
    return null_safe_join(stats, med, ["seniority"], "left").select("seniority", "rows", "mean_salary",
                                                                    "median_salary")


def monthly_pay_sketches(ctx: Context, accuracy: int = 1600) -> DataFrame:
    """Rows and a KLL quantile sketch of the pay per role and publication month. A
    sketch has a bounded size however many rows it stands for; ranks are off by less
    than 0.5% at this accuracy, and not at all in small groups."""
    pay = salary_columns("salary", ctx.rates)["salary_byr"]
    v = dated_vacancies(ctx.t.vacancy).select("id", month_start("date").alias("month"), pay.alias("pay"))
    joined = join_roles(v.where(ctx.params.bounds.contains(F.col("pay"))), ctx.t.vacancy_roles, ctx.t.job_role)
    return joined.groupBy("role", "month").agg(F.count("*").alias("rows"), F.kll_sketch_agg_double("pay", F.lit(accuracy)).alias("sketch"))


def rolling_pay_quantiles_by_role(spark: SparkSession, base_dir: str, params: Params | None = None, span: int = 12) -> DataFrame:
    """Low, middle and high pay per role over the ``span`` months up to each month.

    Writes one small summary per role and month and answers every window from those;
    another span needs no further look at the vacancies.
    """
    ctx = Context(spark, base_dir, params)
    months = write_table(monthly_pay_sketches(ctx), fresh_workspace(spark, "monthly_pay_sketches"))
    later = F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("later")
    reach = months.select("role", "month", "rows", "sketch", later).withColumn("month", F.add_months("month", F.col("later")))
    windows = null_safe_join(reach, months.select("role", "month"), ["role", "month"], "left_semi").groupBy("role", "month").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return windows.select("role", "month", "rows", quantile(0.1).alias("q10"), quantile(0.5).alias("q50"), quantile(0.9).alias("q90"))
