"""Jobs over the training-run log (run_metrics, run_params)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import runs
from ..session import fresh_workspace
from ..sources.sinks import write_table
from .context import Context


def select_best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: the step with the lowest validation loss (the surviving checkpoint)."""
    return runs.best_step(Context(spark, base_dir).t.run_metrics)


def mark_val_improvements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps whose validation loss beats every earlier step of their run."""
    return runs.mark_improvements(Context(spark, base_dir).t.run_metrics)


def run_history_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train loss, validation loss and R^2 per run and step, one row each."""
    return runs.history_wide(Context(spark, base_dir).t.run_metrics)


def dedupe_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metric log without records written twice, written as a table."""
    ctx = Context(spark, base_dir)
    return write_table(ctx.t.run_metrics.distinct(), fresh_workspace(spark, "run_metrics_dedup"))


def best_run_per_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per experiment: the run with the lowest best validation loss."""
    return runs.best_run(runs.best_step(Context(spark, base_dir).t.run_metrics))


def compare_optimizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-validation-loss statistics per (optimizer, lr) setting."""
    ctx = Context(spark, base_dir)
    return runs.compare_settings(runs.best_step(ctx.t.run_metrics), ctx.t.run_params)


def diverged_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs whose metrics turned NaN, with the first such step."""
    return runs.diverged(Context(spark, base_dir).t.run_metrics)


def run_params_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run with its main training parameters as text columns."""
    return runs.params_wide(Context(spark, base_dir).t.run_params)
