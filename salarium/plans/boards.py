"""Jobs over both job boards: reposts, one merged table, and pay models that keep
reposts and later postings out of their training rows."""

from __future__ import annotations

import time
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_prefix
from ..functions.text import ALPHABET, STEPS, normalize_text
from ..operators import linear
from ..operators.ingest import role_bridge
from ..operators.metrics import metric_aggs
from ..operators.model import eligible, with_label
from ..operators.near_copies import copy_groups
from ..operators.prepare import encode_categories, with_salary
from ..operators.quality import validation_report
from ..operators.quantiles import exact_quantiles, global_edges, literal_bins
from ..operators.split import stratified_split
from ..operators.versions import latest_per_id
from ..operators.word_ids import words_of
from ..session import fresh_workspace
from ..sources.schemas import SPLIT_NAMES
from ..sources.sinks import latest_complete, write_table
from .context import Context, Params
from .modeling import log_run
from .splits import SPLIT_COLUMNS, read_split, write_splits

EPOCHS = 15
# Letters of Russian, Belarusian and Ukrainian that the general cleanup drops.
BOTH_BOARDS_ALPHABET = ALPHABET + "ёіїєўґ"


def _postings(ctx: Context) -> DataFrame:
    """Postings of both boards in the same columns: those of the second board, and the
    latest version of each vacancy. Roles of the latter are in a table of their own."""
    columns = ["id", "published_at", "description", "title", "employment", "experience", "salary"]
    board = ctx.t.board_postings.select(F.lit("board_postings").alias("source"), *columns, "role")
    vacancy = latest_per_id(ctx.t.vacancy).select(F.lit("vacancy").alias("source"), *columns, F.lit(None).cast("string").alias("role"))
    return board.unionByName(vacancy)


def repost_groups(postings: DataFrame, alphabet: str = BOTH_BOARDS_ALPHABET) -> DataFrame:
    """source, id, group_id and group_size of every posting; postings whose
    descriptions are near copies share a group."""
    text = normalize_text("description", steps=[s for s in STEPS if s != "stop_words"], alphabet=alphabet)
    number = 2 * F.col("id") + (F.col("source") == "vacancy").cast("long")  # tells the boards' ids apart
    rows = postings.select("source", F.col("id").alias("posting"), number.alias("id"), text.alias("text"))
    grouped = copy_groups(rows.select("source", "posting", "id", "text"), "text")
    return grouped.select("source", F.col("posting").alias("id"), "group_id", "group_size")


def vacancy_text_dedupe(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Groups of postings of both boards whose descriptions are near copies: reposts
    under new ids."""
    return write_table(repost_groups(_postings(Context(spark, base_dir, params))), fresh_workspace(spark, "repost_groups"))


def merge_boards(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """One model-ready table of both boards in which each vacancy stands once: of a
    group of reposts, the latest posting with a date and a salary within bounds.

    Writes the merged table, the groups, and how many rows each board had, could have
    given and gave.
    """
    ctx = Context(spark, base_dir, params)
    run = fresh_workspace(spark, "merged_boards")
    postings = write_table(_postings(ctx), f"{run}/postings")  # read four times below
    groups = write_table(repost_groups(postings), f"{run}/groups")
    dated = (with_salary(postings, ctx.rates).withColumn("date", date_prefix("published_at"))
             .where(F.col("date").isNotNull() & ctx.params.bounds.contains(F.col("salary_byr"))))
    candidates = dated.select("source", "id", "date").join(groups, ["source", "id"])
    newest = F.max(F.struct("date", (F.col("source") == "board_postings").alias("board"), (-F.col("id")).alias("minus_id"), "source"))
    kept = write_table(candidates.groupBy("group_id").agg(newest.alias("n")).select(
        F.col("n.source").alias("source"), (-F.col("n.minus_id")).alias("id")), f"{run}/kept")

    coded = encode_categories(dated.join(kept, ["source", "id"], "left_semi"), ctx.vocab)
    linked = role_bridge(ctx.t.vacancy_roles, ctx.t.job_role).select(
        F.lit("vacancy").alias("source"), F.col("vacancy_id").alias("id"), ctx.vocab.code("role", "role").alias("code"))
    linked = linked.where("code is not null").groupBy("source", "id").agg(F.array_sort(F.collect_set("code")).alias("linked"))
    roles = F.coalesce("linked", F.array_compact(F.array("role_code")))
    merged = coded.join(linked, ["source", "id"], "left").select(
        "source", "id", "date", normalize_text("description", ctx.stop_words).alias("description"),
        normalize_text("title", ctx.stop_words).alias("title"), F.col("experience_code").alias("experience"),
        F.col("employment_code").alias("employment"), roles.alias("roles"), F.col("salary_byr").alias("salary"))
    merged = write_table(merged, f"{run}/merged")
    stages = {"postings": postings, "candidates": dated, "merged": merged}
    counts = [df.groupBy("source").agg(F.count("*").alias("rows")).select(F.lit(stage).alias("stage"), "*") for stage, df in stages.items()]
    write_table(counts[0].unionByName(counts[1]).unionByName(counts[2]), f"{run}/counts")
    return merged


# ---------------------------------------------------------------- models of the second board


def _model_rows(ctx: Context, stated: bool = True) -> DataFrame:
    """Postings of the second board that a pay model can use: both texts, all three
    categories and a salary within bounds, or none that can be read if not ``stated``;
    cleaned and coded, with ``date``."""
    pay = F.col("salary_byr")
    rows = with_salary(ctx.t.board_postings, ctx.rates).where(ctx.params.bounds.contains(pay) if stated else pay.isNull())
    coded = encode_categories(rows, ctx.vocab).select(
        "id", date_prefix("published_at").alias("date"), "description", "title", F.col("experience_code").alias("experience"),
        F.col("employment_code").alias("employment"), F.col("role_code").alias("role"), F.col("salary_byr").alias("salary"))
    cleaned = {c: normalize_text(c, ctx.stop_words) for c in ("description", "title")}
    return eligible(coded).withColumns(cleaned)


def salary_backtest_by_quarter(spark: SparkSession, base_dir: str, params: Params | None = None,
                               start: str = "2024-01-01", l2: float = 1.0) -> DataFrame:
    """Pay of each quarter's postings as predicted by a model of all earlier ones.

    One pass adds up the moments of every quarter; running sums of them give the
    model for each quarter. Loss and R^2 per quarter are logged.
    """
    ctx = Context(spark, base_dir, params)
    rows = with_label(_model_rows(ctx)).where("date is not null").withColumn("quarter", F.trunc("date", "quarter"))
    rows = write_table(linear.hashed_features(rows).select("id", "quarter", "label", "features"), fresh_workspace(spark, "backtest_rows"))
    by_quarter = linear.moments(rows, by="quarter")
    models, earlier = {}, None
    for quarter in sorted(by_quarter):
        if earlier is not None and str(quarter) >= start:
            models[quarter] = earlier.solve(l2)
        earlier = by_quarter[quarter] if earlier is None else earlier + by_quarter[quarter]
    scored = rows.where(F.col("quarter").isin(list(models))).select(
        "id", "quarter", "label", linear.predict("features", models, F.col("quarter")).alias("prediction"))
    scored = write_table(scored, fresh_workspace(spark, "backtest"))
    found = scored.groupBy("quarter").agg(*metric_aggs()).collect()  # one row per quarter
    steps = {r["quarter"].year * 100 + r["quarter"].month: {"test_loss": r["mse"], "r2": r["r2"]} for r in found}
    log_run(ctx, uuid.uuid4().hex, steps, {"start": start, "l2": str(l2)}, experiment="salary-backtest")
    return scored


def _write_leak_free_splits(ctx: Context, path: str) -> DataFrame:
    """Split the second board's model rows by whole groups of reposts, stratified on
    the smallest salary of each group; write and validate train, val and test."""
    p, spark = ctx.params, ctx.spark
    groups = repost_groups(_postings(ctx)).where("source = 'board_postings'").select("id", "group_id")
    rows = write_table(_model_rows(ctx).join(groups, "id"), fresh_workspace(spark, "board_rows"))
    units = rows.groupBy("group_id").agg(F.min("salary").alias("salary"))
    units = literal_bins(units, "salary", global_edges(exact_quantiles(units, "salary", q=p.strata)))
    assigned = stratified_split(units, "bin", p.holdout, p.test_share, p.seed, content=["group_id"])
    splits = write_splits(rows.join(assigned.select("group_id", "split"), "group_id").select(*SPLIT_COLUMNS, "split"), path)
    write_table(validation_report(splits, "split"), fresh_workspace(spark, "board_splits_report"))
    return splits


def leak_free_splits(ctx: Context) -> str:
    """Folder of the latest written splits for these parameters; made first when
    storage has none."""
    runs = ctx.out("board_splits")
    path = latest_complete(ctx.spark, runs)
    if path is None:
        path = f"{runs}/{time.time_ns():020d}"
        _write_leak_free_splits(ctx, path)
    return path


def split_features(ctx: Context, path: str, crosses: bool = False) -> dict[str, DataFrame]:
    """Written splits with label and features."""
    return {s: linear.hashed_features(with_label(read_split(ctx.spark, path, s)), crosses=crosses) for s in SPLIT_NAMES}


def _save_state(ctx: Context, state: linear.TrainingState, folder: str) -> None:
    arrays = [x.tolist() for x in (state.weights, state.residual, state.direction)]
    write_table(ctx.spark.createDataFrame([(state.epoch, *arrays)], "epoch int, weights array<double>, residual array<double>, "
                                                                    "direction array<double>"), f"{folder}/epoch={state.epoch:04d}")


def _load_state(ctx: Context, path: str) -> linear.TrainingState:
    row = ctx.spark.read.parquet(path).select("weights", "residual", "direction").first()
    return linear.TrainingState(int(path.rsplit("=", 1)[1]), *(np.array(x) for x in row))


def train_epochs(ctx: Context, train: linear.Moments, val: linear.Moments, folder: str, until: int = EPOCHS, l2: float = 1.0) -> list[tuple]:
    """Train up to epoch ``until``, on from the last state saved in ``folder``, and save
    each epoch. Returns (epoch, train_loss, val_loss, r2) of the epochs that it ran."""
    last = latest_complete(ctx.spark, folder)
    state = _load_state(ctx, last) if last else linear.TrainingState.start(train, l2)
    found = []
    while state.epoch < until:
        state = state.next(train, l2)
        _save_state(ctx, state, folder)
        found.append((state.epoch, train.loss(state.weights)[0], *val.loss(state.weights)))
    return found


def leak_free_salary_model(spark: SparkSession, base_dir: str, params: Params | None = None, l2: float = 1.0) -> DataFrame:
    """Pay model of the second board, trained and tested so that reposts of a vacancy
    are never on both sides. Trains from the written splits, keeps the epoch of the
    lowest validation loss, and predicts every row with that saved model."""
    ctx = Context(spark, base_dir, params)
    path = f"{ctx.out('board_splits')}/{time.time_ns():020d}"
    _write_leak_free_splits(ctx, path)
    splits = split_features(ctx, path)
    train, val = (linear.moments(splits[s]).get(None) for s in ("train", "val"))
    run_id = uuid.uuid4().hex
    folder = ctx.out("board_models", run_id)
    history = train_epochs(ctx, train, val, folder, l2=l2)
    kept = linear.best_epoch([(epoch, loss) for epoch, _, loss, _ in history])
    log_run(ctx, run_id, {e: {"train_loss": a, "val_loss": b, "r2_score": c} for e, a, b, c in history},
            {"l2": str(l2), "model": f"{folder}/epoch={kept:04d}", "splits": path, "seed": str(ctx.params.seed)}, "salary-second-board")
    model = f"{folder}/epoch={kept:04d}"
    write_table(spark.createDataFrame([(path, model)], "splits string, model string"), f"{ctx.out('board_runs')}/{time.time_ns():020d}")
    weights = _load_state(ctx, model).weights
    every = [rows.select("id", F.lit(s).alias("split"), "label", linear.predict("features", weights).alias("prediction"))
             for s, rows in splits.items()]
    return write_table(every[0].unionByName(every[1]).unionByName(every[2]), fresh_workspace(spark, "board_predictions"))


def resume_training(spark: SparkSession, base_dir: str, params: Params | None = None, stop: int = 7) -> DataFrame:
    """Two trainings of the second board's pay model: one runs all epochs at once, the
    other ends after ``stop`` epochs and goes on from what it saved."""
    ctx = Context(spark, base_dir, params)
    splits = split_features(ctx, leak_free_splits(ctx))
    train, val = (linear.moments(splits[s]).get(None) for s in ("train", "val"))
    rows = []
    for training, parts in (("whole", [EPOCHS]), ("resumed", [stop, EPOCHS])):
        run_id = uuid.uuid4().hex
        history = [r for until in parts for r in train_epochs(ctx, train, val, ctx.out("board_models", run_id), until)]
        kept = linear.best_epoch([(epoch, loss) for epoch, _, loss, _ in history])
        log_run(ctx, run_id, {e: {"train_loss": a, "val_loss": b, "r2_score": c} for e, a, b, c in history},
                {"training": training, "stop": str(stop), "kept_epoch": str(kept)}, "salary-resumed")
        rows += [(training, *r, r[0] == kept) for r in history]
    return spark.createDataFrame(rows, "training string, epoch int, train_loss double, val_loss double, r2 double, kept boolean")


def category_cross_gain(spark: SparkSession, base_dir: str, params: Params | None = None, l2: float = 1.0) -> DataFrame:
    """What pairs of categories add to the pay model: test predictions of a model with
    and one without them, for the stated pay and for a planted target that depends on
    a pair only. The test R^2 of each model is logged."""
    ctx = Context(spark, base_dir, params)
    path = leak_free_splits(ctx)
    planted = F.when((F.col("experience") >= 2) != (F.col("employment") == 0), 7.0).otherwise(8.0)
    found = None
    for name, crosses in (("additive", False), ("crossed", True)):
        splits = split_features(ctx, path, crosses)
        for target, label in (("stated", F.col("label")), ("planted", planted)):
            train = linear.moments(splits["train"].withColumn("label", label)).get(None)
            weights = train.solve(l2)
            scored = splits["test"].select("id", F.lit(target).alias("target"), label.alias("label"),
                                           linear.predict("features", weights).alias("prediction"), F.lit(name).alias("model"))
            found = scored if found is None else found.unionByName(scored)
    found = write_table(found, fresh_workspace(spark, "cross_gain"))
    for r in found.groupBy("target", "model").agg(*metric_aggs()).collect():  # four rows
        log_run(ctx, uuid.uuid4().hex, {"r2": r["r2"]}, {"target": r["target"], "model": r["model"]}, "salary-crosses")
    return found.groupBy("id", "target", "label").pivot("model", ["additive", "crossed"]).agg(F.first("prediction"))


def estimate_unstated_salaries(spark: SparkSession, base_dir: str, params: Params | None = None, coverage: float = 0.8) -> DataFrame:
    """Pay estimates of the saved leak-free model, in BYR, for second-board postings
    that state no pay and for its test rows, each with a range that should hold the pay
    of a ``coverage`` share of postings. The ranges come from the errors on the
    validation rows. The model is trained first when none is saved."""
    ctx = Context(spark, base_dir, params)
    if latest_complete(spark, ctx.out("board_runs")) is None:
        leak_free_salary_model(spark, base_dir, params)
    path, model = spark.read.parquet(latest_complete(spark, ctx.out("board_runs"))).select("splits", "model").first()
    weights = _load_state(ctx, model).weights
    splits = split_features(ctx, path)
    error = F.col("label") - linear.predict("features", weights)
    tails = [(1 - coverage) / 2, (1 + coverage) / 2]
    errors = splits["val"].select(error.alias("e")).agg(F.percentile_approx("e", tails, 10_000)).first()[0] or [0.0, 0.0]
    rows = splits["test"].select("id", F.col("salary").alias("stated"), "features").unionByName(
        linear.hashed_features(_model_rows(ctx, stated=False)).select("id", F.lit(None).cast("double").alias("stated"), "features"))
    scored = rows.select("id", "stated", linear.predict("features", weights).alias("p"))
    low, high = min(errors[0], 0.0), max(errors[1], 0.0)
    return write_table(scored.select("id", "stated", F.expm1("p").alias("estimate"), F.expm1(F.col("p") + low).alias("low"),
                                     F.expm1(F.col("p") + high).alias("high")), fresh_workspace(spark, "estimates"))


def word_pay_ratio(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """How pay differs for postings whose description has a word, against the mean of
    postings with the same role, experience and employment."""
    rows = with_label(_model_rows(Context(spark, base_dir, params))).select(*linear.CODES, "label", "description")
    rows = write_table(rows, fresh_workspace(spark, "described_pay"))
    usual = rows.groupBy(*linear.CODES).agg(F.avg("label").alias("usual"))
    words = F.explode(F.array_distinct(words_of("description"))).alias("word")
    return (rows.join(usual, list(linear.CODES)).select(words, (F.col("label") - F.col("usual")).alias("surplus"))
            .groupBy("word").agg(F.count("*").alias("postings"), F.exp(F.avg("surplus")).alias("pay_ratio")))
