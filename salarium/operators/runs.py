"""Training-run analytics over the long-format metric log.

The log holds one record per (run, metric, step) and logging call; records
may repeat, a step may be logged again later, and a diverged run logs NaN.
Every reduction here is a grouped aggregate (partial aggregation before the
shuffle) or a window over a bounded range of one run, so a run with very many
records does not load one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAINING_METRICS = ("train_loss", "val_loss", "r2_score")
MAIN_PARAMS = ("optimizer", "lr", "batch_size", "epochs", "grad_accum", "max_length")


def best_step(metrics: DataFrame, metric: str = "val_loss") -> DataFrame:
    """Per run: the lowest non-NaN ``metric`` value and the smallest step holding it.

    Runs whose values are all NaN (or whose steps are all null) get nulls.
    """
    v = metrics.where(F.col("metric") == metric)
    valid = F.col("step").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value")
    best = F.min(F.when(valid, F.struct(F.col("value").alias("loss"), F.col("step").alias("step"))))
    return (v.groupBy("run_id")
            .agg(F.min("experiment").alias("experiment"), best.alias("b"))
            .select("experiment", "run_id", F.col("b.step").alias("best_step"),
                    F.col("b.loss").alias("best_loss")))


def mark_improvements(metrics: DataFrame, metric: str = "val_loss", range_bits: int = 10) -> DataFrame:
    """(run_id, step, loss, improved): ``loss`` is the lowest value logged for the
    step (NaN when all are NaN); a step improves when its loss is not NaN and
    strictly below every earlier step's non-NaN loss.

    The running minimum is taken in two levels: per run over ranges of
    ``2**range_bits`` steps, then within a range, so no window holds more than
    one range of one run.
    """
    per_step = (metrics.where((F.col("metric") == metric) & F.col("step").isNotNull())
                .groupBy("run_id", "step").agg(F.min("value").alias("loss")))
    finite = F.when(~F.isnan("loss"), F.col("loss"))
    per_step = per_step.withColumn("__r", F.shiftright("step", range_bits))
    ranges = per_step.groupBy("run_id", "__r").agg(F.min(finite).alias("__rmin"))
    wr = Window.partitionBy("run_id").orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("__before", F.min("__rmin").over(wr)).drop("__rmin")
    joined = per_step.join(ranges, ["run_id", "__r"])
    ws = Window.partitionBy("run_id", "__r").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.least(F.col("__before"), F.min(finite).over(ws))
    improved = ~F.isnan("loss") & (earlier.isNull() | (F.col("loss") < earlier))
    return joined.select("run_id", "step", "loss", F.coalesce(improved, F.lit(False)).alias("improved"))


def history_wide(metrics: DataFrame, names: Sequence[str] = TRAINING_METRICS) -> DataFrame:
    """One row per (run_id, step) with a column per metric.

    When a metric was logged more than once at a step, the record with the
    latest ``logged_at`` wins, ties to the lower value; NaN is kept.
    """
    m = metrics.where(F.col("metric").isin(list(names)) & F.col("step").isNotNull())
    # Latest time first, then the lower value (NaN sorts above every number).
    key = F.struct((-F.unix_micros("logged_at")).alias("t"), F.col("value").alias("v"))
    aggs = [F.min(F.when(F.col("metric") == n, key))["v"].alias(n) for n in names]
    return (m.groupBy("run_id", "step")
            .agg(F.min("experiment").alias("experiment"), *aggs)
            .select("experiment", "run_id", "step", *names))


def params_wide(params: DataFrame, keys: Sequence[str] = MAIN_PARAMS) -> DataFrame:
    """One row per run with the stored text value of each parameter in ``keys``."""
    return params.groupBy("run_id").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(k) for k in keys])


def diverged(metrics: DataFrame, names: Sequence[str] = TRAINING_METRICS) -> DataFrame:
    """Runs with a NaN value among ``names``: first NaN step and number of steps logged."""
    m = metrics.where(F.col("metric").isin(list(names)))
    is_nan = F.col("value").isNotNull() & F.isnan("value")
    return (m.groupBy("run_id")
            .agg(F.min("experiment").alias("experiment"),
                 F.max(is_nan).alias("any_nan"),
                 F.min(F.when(is_nan, F.col("step"))).alias("first_nan_step"),
                 F.count_distinct("step").alias("steps"))
            .where(F.col("any_nan"))
            .select("experiment", "run_id", F.col("first_nan_step").cast("int"), "steps"))


def best_run(best: DataFrame) -> DataFrame:
    """Per experiment: the run with the lowest best loss, ties to the smaller run_id."""
    pick = F.min(F.when(F.col("best_loss").isNotNull(),
                        F.struct("best_loss", "run_id", "best_step")))
    return (best.groupBy("experiment")
            .agg(pick.alias("p"), F.count(F.lit(1)).alias("runs"))
            .where(F.col("p").isNotNull())
            .select("experiment", F.col("p.run_id").alias("run_id"),
                    F.col("p.best_step").alias("best_step"),
                    F.col("p.best_loss").alias("best_loss"), "runs"))


def compare_settings(best: DataFrame, params: DataFrame, keys: Sequence[str] = ("optimizer", "lr")) -> DataFrame:
    """Runs, scored runs and best-loss statistics per combination of parameter values."""
    wide = params_wide(params, keys)
    joined = best.join(wide, "run_id", "left")
    return joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("best_loss").alias("scored"),
        F.avg("best_loss").alias("mean_best_loss"),
        F.min("best_loss").alias("min_best_loss"))
