"""Featurisation, training, selection, persistence and scoring jobs."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_prefix
from ..functions.text import join_text, normalize_text
from ..functions.vectors import inverse_target, log_target
from ..operators import linear
from ..operators import model as M
from ..operators.features import examples_from_tokens, hashed_text_vectors, tokenize, with_category_vector
from ..operators.ingest import join_roles
from ..operators.parallel import spread
from ..operators.quality import contract_errors
from ..operators.split import assign_batches
from ..operators.prepare import attach_roles, clean_vacancy_rows
from ..operators.versions import latest_per_id
from ..operators.word_ids import build_vocabulary, encode_words
from ..session import fresh_workspace
from ..sources.schemas import SPLIT_NAMES
from ..sources.sinks import append_new_rows, latest_complete, write_table
from .context import Context, Params
from .splits import SPLIT_COLUMNS, grouped_split_rows, materialized_preprocessed, read_split, split_rows, write_splits

EXPERIMENT = "salary-regression"
REGRESSOR_MODELS = "models-regressor"
# Settings tried on the validation split when training: light ridge on raw
# features, and stronger ridge on standardised features.
DEFAULT_CANDIDATES = (
    M.ModelSettings(name="raw_l2_0.001", reg_param=0.001),
    M.ModelSettings(name="std_l2_0.1", reg_param=0.1, standardization=True),
    M.ModelSettings(name="std_l2_1", reg_param=1.0, standardization=True),
    M.ModelSettings(name="std_l2_10", reg_param=10.0, standardization=True),
)


def category_vector(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """One-hot category vector (widths from the vocabulary lists) and log label
    of each preprocessed row whose three codes are set."""
    ctx = Context(spark, base_dir, params)
    rows = with_category_vector(ctx.preprocessed(), ctx.vocab)
    return rows.select("id", "features", log_target("salary").alias("label"))


def build_training_examples(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Padded token ids and attention mask of title + description, one-hot
    categories and log label per usable preprocessed row."""
    ctx = Context(spark, base_dir, params)
    p = ctx.params
    # Tokenize once per vacancy row, before the role join multiplies rows.
    vac = clean_vacancy_rows(ctx.t.vacancy, ctx.vocab, ctx.rates, p.cutoff, ctx.stop_words, p.bounds,
                             require_text=True)
    vac = vac.where(F.col("experience").isNotNull() & F.col("employment").isNotNull())
    rows = attach_roles(tokenize(vac), ctx.t.vacancy_roles, ctx.t.job_role, ctx.vocab)
    return examples_from_tokens(rows.where(F.col("role").isNotNull()), ctx.vocab)


def tokenize_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subword ids (with start and end tokens, at most 256) of every vacancy's
    title + ' ' + description."""
    ctx = Context(spark, base_dir)
    v = spread(ctx.t.vacancy.select("id", "title", "description", "scraped_at"), ["id", "scraped_at"])
    return tokenize(v).select("id", "input_ids", "n_tokens")


def encode_text_by_vocabulary(spark: SparkSession, base_dir: str, params: Params | None = None, length: int = 256) -> DataFrame:
    """Word ids of every vacancy text, cleaned title and description, cut or padded to
    ``length``. The vocabulary comes from the texts published before the cutoff and is
    written as a table with the count of each word."""
    ctx = Context(spark, base_dir, params)
    v = ctx.t.vacancy.where("title is not null and description is not null").select("id", "published_at", "title", "description", "scraped_at")
    title, description = (normalize_text(c, ctx.stop_words) for c in ("title", "description"))
    texts = write_table(spread(v, ["id", "scraped_at"]).select("id", date_prefix("published_at").alias("date"), join_text(title, description).alias("text")),
                        fresh_workspace(spark, "vacancy_texts"))
    before = texts.where(F.col("date") < F.lit(str(ctx.params.cutoff)).cast("date"))
    vocabulary = write_table(build_vocabulary(before), fresh_workspace(spark, "word_vocabulary"))
    return encode_words(texts.select("id", "text"), vocabulary, length=length)


def hashed_text_features(spark: SparkSession, base_dir: str, width: int = 256) -> DataFrame:
    """A fixed-width normalised TF-IDF vector per vacancy text (cleaned title +
    ' ' + description), standing in for an encoder's output."""
    ctx = Context(spark, base_dir)
    sw = ctx.stop_words
    v = spread(ctx.t.vacancy.select("id", "title", "description", "scraped_at"), ["id", "scraped_at"])
    v = v.select("id", join_text(normalize_text("title", sw),
                                             normalize_text("description", sw)).alias("text"))
    return hashed_text_vectors(v, F.col("text"), width).select("id", "text_vector")


def fuse_features(spark: SparkSession, base_dir: str, params: Params | None = None,
                  width: int = 256) -> DataFrame:
    """Text vector of the cleaned title + ' ' + description followed by the
    category vector, with the log label."""
    ctx = Context(spark, base_dir, params)
    rows = with_category_vector(ctx.preprocessed(), ctx.vocab)
    rows = hashed_text_vectors(rows, join_text("title", "description"), width, keep=["id", "features", "salary"])
    return rows.select("id", F.concat("text_vector", "features").alias("features"),
                       log_target("salary").alias("label"))


def write_training_shards(spark: SparkSession, base_dir: str, params: Params | None = None, size: int = 64,
                          epochs: int = 15, file_batches: int = 64) -> DataFrame:
    """Write the model examples of every epoch's batches in order, up to
    ``file_batches`` to a file, and return the manifest: which file holds each batch.

    Rows that break the row contract are left out. Each example is made once and then
    dealt to the epochs. ``read_batches`` goes on from any batch.
    """
    ctx = Context(spark, base_dir, params)
    run = fresh_workspace(spark, "training_shards")
    rows = materialized_preprocessed(ctx).where(F.size(contract_errors()) == 0)
    rows = write_table(split_rows(ctx, rows).withColumn("row", F.monotonically_increasing_id()), f"{run}/rows")
    placed = assign_batches(rows, "split", "id", size, ctx.params.seed, epochs, content=SPLIT_COLUMNS, keep=["row"])
    examples = write_table(examples_from_tokens(tokenize(rows.drop("id").withColumnRenamed("row", "id")), ctx.vocab)
                           .withColumnRenamed("id", "row"), f"{run}/examples")
    shard = F.floor(F.col("batch") / file_batches).cast("int")
    dealt = placed.withColumn("shard", shard).join(examples, "row").drop("row")
    order = ["split", "epoch", "shard"]
    (dealt.repartition(*order).sortWithinPartitions(*order, "batch", "place")
     .write.partitionBy(*order).parquet(f"{run}/batches"))
    written = spark.read.schema(dealt.schema).parquet(f"{run}/batches")
    manifest = written.groupBy("split", "epoch", "batch").agg(F.count("*").alias("rows"), F.min("_metadata.file_path").alias("file"))
    return write_table(manifest, f"{run}/manifest")


def read_batches(manifest: DataFrame, split: str, epoch: int, start: int = 0) -> DataFrame:
    """The examples of an epoch from batch ``start`` on, in the order of training; only
    the files that hold them are read."""
    wanted = manifest.where((F.col("split") == split) & (F.col("epoch") == epoch) & (F.col("batch") >= start))
    files = sorted(r["file"] for r in wanted.select("file").distinct().collect())  # of one epoch
    if not files:
        raise ValueError(f"no batch of {split}, epoch {epoch}, from {start} on")
    return manifest.sparkSession.read.parquet(*files).where(F.col("batch") >= start).orderBy("batch", "place")


# ---------------------------------------------------------------- training

# Ways to split the preprocessed rows: each row by itself, or whole vacancies.
SPLITTERS = {"row": split_rows, "vacancy": grouped_split_rows}


def make_splits(ctx: Context, split_by: str = "row") -> str:
    """Split the preprocessed rows and write them; returns the folder."""
    path = fresh_workspace(ctx.spark, "splits")
    write_splits(SPLITTERS[split_by](ctx, materialized_preprocessed(ctx)), path)
    return path


def load_splits(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Written train / val / test splits, with labels."""
    return {s: M.with_label(read_split(spark, path, s)) for s in SPLIT_NAMES}


def prepared_splits(ctx: Context) -> dict[str, DataFrame]:
    return load_splits(ctx.spark, make_splits(ctx))


def log_run(ctx: Context, run_id: str, metrics: dict[str, float | None] | dict[int, dict[str, float | None]],
            params: dict[str, str], experiment: str = EXPERIMENT) -> None:
    """Append a run's metrics (long format) and parameters to the run log tables.
    ``metrics`` holds values by name, or such values by step."""
    spark = ctx.spark
    steps = metrics if all(isinstance(m, dict) for m in metrics.values()) else {0: metrics}
    mrows = [(experiment, run_id, k, step, None if v is None else float(v)) for step, m in steps.items() for k, v in m.items()]
    mdf = spark.createDataFrame(mrows, "experiment string, run_id string, metric string, step int, value double")
    append_new_rows(mdf, ctx.out("run_log"), ["experiment", "run_id", "metric", "step"],
                    partition_by=["experiment"])
    pdf = spark.createDataFrame([(run_id, k, v) for k, v in params.items()],
                                "run_id string, key string, value string")
    append_new_rows(pdf, ctx.out("run_params_log"), ["run_id", "key"])


def train_selected(ctx: Context, splits: dict[str, DataFrame],
                   candidates: Sequence[M.ModelSettings] = DEFAULT_CANDIDATES, *, folder: str):
    """Fit candidates on train, keep the best on val, save it under ``folder``, which
    each job has to itself, and log the run."""
    train, val = M.eligible(splits["train"]).cache(), M.eligible(splits["val"]).cache()
    rows, best, models = M.select_model(train, val, candidates)
    train.unpersist()
    val.unpersist()
    if best is None:
        raise RuntimeError("no candidate produced a finite validation loss")
    model = models[best]
    run_id = uuid.uuid4().hex
    # One folder per run, named so that name order is time order.
    path = ctx.out(folder, f"{time.time_ns():020d}-{run_id}")
    model.write().save(path)
    name, tl, vl, r2, _ = rows[best]
    log_run(ctx, run_id, {"train_loss": tl, "val_loss": vl, "r2_score": r2},
            {**candidates[best].params(), "cutoff": str(ctx.params.cutoff), "seed": str(ctx.params.seed)})
    return model, rows, path


def train_salary_regressor(spark: SparkSession, base_dir: str, params: Params | None = None,
                           splits_path: str | None = None) -> DataFrame:
    """Fit the salary model on train (regularisation chosen on val), persist it,
    log its losses, and predict the eligible test rows.

    ``splits_path`` names splits already written; without it they are made first.
    """
    ctx = Context(spark, base_dir, params)
    splits = load_splits(spark, splits_path or make_splits(ctx))
    model, _, _ = train_selected(ctx, splits, folder=REGRESSOR_MODELS)
    return M.score(model, M.eligible(splits["test"]))


def model_selection_over_candidates(spark: SparkSession, base_dir: str, params: Params | None = None,
                                    candidates: Sequence[M.ModelSettings] = DEFAULT_CANDIDATES) -> DataFrame:
    """Train, validation loss and R^2 of each candidate setting; the chosen one is
    persisted and every candidate's metrics are logged."""
    ctx = Context(spark, base_dir, params)
    splits = prepared_splits(ctx)
    _, rows, _ = train_selected(ctx, splits, candidates, folder="models-selection")
    for name, tl, vl, r2, chosen in rows:
        log_run(ctx, uuid.uuid4().hex, {"train_loss": tl, "val_loss": vl, "r2_score": r2},
                {"candidate": name, "chosen": str(chosen)}, experiment=f"{EXPERIMENT}-selection")
    return spark.createDataFrame(rows, "candidate string, train_loss double, val_loss double, "
                                       "r2 double, chosen boolean")


def save_and_reload_model(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Predictions of the chosen salary model in memory and of the same model saved
    and loaded back, side by side for every eligible test row."""
    ctx = Context(spark, base_dir, params)
    splits = prepared_splits(ctx)
    model, _, path = train_selected(ctx, splits, folder="models-reload")
    loaded = PipelineModel.load(path)
    test = M.eligible(splits["test"]).withColumn("__row", F.monotonically_increasing_id())
    test = write_table(test, fresh_workspace(spark, "test_rows"))
    before = model.transform(test).select("__row", "id", F.col("prediction").alias("prediction_before"))
    after = loaded.transform(test).select("__row", F.col("prediction").alias("prediction_after"))
    return before.join(after, "__row").select("id", "prediction_before", "prediction_after")


def trained_run(ctx: Context, split_by: str) -> tuple[str, str]:
    """Folders of the written splits and of the model trained on them, for these
    parameters; made first when storage has none."""
    runs = ctx.out("trained", split_by)
    run = latest_complete(ctx.spark, runs)
    if run is None:
        splits = make_splits(ctx, split_by)
        _, _, model = train_selected(ctx, load_splits(ctx.spark, splits), folder=f"models-{split_by}")
        run = f"{runs}/{time.time_ns():020d}"
        write_table(ctx.spark.createDataFrame([(splits, model)], "splits string, model string"), run)
    return tuple(ctx.spark.read.parquet(run).select("splits", "model").first())


def evaluate_saved_model(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Test metrics of saved models on written test splits: one split by rows, where
    a vacancy can be in train and test, and one by whole vacancies."""
    ctx = Context(spark, base_dir, params)
    rows = []
    for split_by in SPLITTERS:
        splits, model = trained_run(ctx, split_by)
        m = M.losses(M.score(PipelineModel.load(model), M.eligible(load_splits(spark, splits)["test"])))
        log_run(ctx, uuid.uuid4().hex, {"test_loss": m["mse"], "r2": m["r2"], "rmse": m["rmse"], "mae": m["mae"]},
                {"stage": "evaluation", "split_by": split_by, "model": model})
        rows.append((split_by, m["rows"], m["mse"], m["r2"], m["rmse"], m["mae"]))
    return spark.createDataFrame(rows, "split_by string, rows bigint, test_loss double, r2 double, rmse double, mae double")


def _new_rows(ctx: Context) -> DataFrame:
    """Latest version of each vacancy id published on or after the cutoff, joined
    to its roles, with cleaned texts and codes; only rows the model can use."""
    t = ctx.t
    latest = latest_per_id(t.vacancy)
    cutoff = F.lit(str(ctx.params.cutoff)).cast("date")
    latest = (latest.withColumn("date", date_prefix("published_at"))
              .where((F.col("date") >= cutoff) & F.col("title").isNotNull() & F.col("description").isNotNull()))
    sw, v = ctx.stop_words, ctx.vocab
    cleaned = latest.select(
        "id", normalize_text("description", sw).alias("description"),
        normalize_text("title", sw).alias("title"),
        v.code("experience", "experience").alias("experience"),
        v.code("employment", "employment").alias("employment"))
    joined = join_roles(cleaned, t.vacancy_roles, t.job_role)
    rows = joined.withColumn("role_name", F.col("role")).withColumn("role", v.code("role", "role"))
    return M.eligible(rows)


def score_new_vacancies(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Score vacancies published on or after the training cutoff with the saved
    model (trained first when none is saved); predictions in log scale and BYR,
    written as a table."""
    ctx = Context(spark, base_dir, params)
    path = latest_complete(spark, ctx.out(REGRESSOR_MODELS), "metadata/_SUCCESS")
    if path is None:
        _, _, path = train_selected(ctx, prepared_splits(ctx), folder=REGRESSOR_MODELS)
    model = PipelineModel.load(path)
    scored = model.transform(_new_rows(ctx)).select(
        "id", F.col("role_name").alias("role"), "prediction",
        inverse_target("prediction").alias("predicted_salary"))
    return write_table(scored, fresh_workspace(spark, "scored"))


def salary_model_end_to_end(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Ingest, preprocess, split, validate, train and evaluate in one run; writes
    every stage table, the validation report, the model and the run log."""
    from ..operators.quality import validation_report
    ctx = Context(spark, base_dir, params)
    run = fresh_workspace(spark, "end_to_end")
    raw = write_table(ctx.raw(), f"{run}/raw")
    pre = write_table(ctx.preprocess(raw), f"{run}/preprocessed")
    splits_df = write_splits(split_rows(ctx, pre), f"{run}/splits")
    write_table(validation_report(splits_df, "split"), f"{run}/validation_report")
    splits = {s: M.with_label(splits_df.where(F.col("split") == s)) for s in ("train", "val", "test")}
    model, _, _ = train_selected(ctx, splits, folder="models-end-to-end")
    scored = M.score(model, M.eligible(splits["test"]))
    m = M.losses(scored)
    log_run(ctx, uuid.uuid4().hex, {"test_loss": m["mse"], "r2": m["r2"], "rmse": m["rmse"],
                                    "mae": m["mae"]}, {"stage": "evaluation"})
    return spark.createDataFrame([(m["rows"], m["mse"], m["r2"], m["rmse"], m["mae"])],
                                 "rows bigint, test_loss double, r2 double, rmse double, mae double")


def category_only_baseline(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Linear model of the log label on the one-hot categories alone, fitted on train,
    with its predictions of train and test. Its test R^2 is logged beside that of
    predicting the mean label."""
    ctx = Context(spark, base_dir, params)
    splits = prepared_splits(ctx)
    rows = {s: with_category_vector(splits[s], ctx.vocab).select("id", F.lit(s).alias("split"), "label", array_to_vector("features").alias("features"))
            for s in ("train", "test")}
    sums = {s: linear.moments(df).get(None) for s, df in rows.items()}
    train, test = sums["train"], sums["test"]
    if train is None:
        raise RuntimeError("no train row has all three categories")
    weights, mean = train.solve(l2=0.01), linear.TrainingState.start(train).weights
    if test is not None:
        log_run(ctx, uuid.uuid4().hex, {"r2": test.loss(weights)[1], "mean_r2": test.loss(mean)[1]}, {"features": "categories"},
                experiment=f"{EXPERIMENT}-baseline")
    return rows["train"].unionByName(rows["test"]).select("id", "split", "label", linear.predict("features", weights).alias("prediction"))


def epoch_training_history(spark: SparkSession, base_dir: str, params: Params | None = None,
                           epochs: int = 15, settings: M.ModelSettings = DEFAULT_CANDIDATES[2]) -> DataFrame:
    """Per training epoch (pass of the solver) of the salary regressor the train
    loss, validation loss and validation R^2. ``kept`` marks the epoch with the
    lowest validation loss, whose model is saved; every epoch is logged."""
    ctx = Context(spark, base_dir, params)
    splits = prepared_splits(ctx)
    rows, model = M.fit_epochs(M.eligible(splits["train"]), M.eligible(splits["val"]), settings, epochs)
    save_epochs(ctx, rows, model, settings, "epochs")
    return spark.createDataFrame(rows, "epoch int, train_loss double, val_loss double, "
                                       "val_r2 double, kept boolean")


def save_epochs(ctx: Context, rows: list[tuple], model: PipelineModel, settings: M.ModelSettings, name: str) -> str:
    """Save the kept epoch's model and log every epoch's metrics; returns the model's folder."""
    run_id = uuid.uuid4().hex
    path = ctx.out(f"models-{name}", f"{time.time_ns():020d}-{run_id}")
    model.write().save(path)
    log_run(ctx, run_id, {epoch: {"train_loss": tl, "val_loss": vl, "r2_score": r2} for epoch, tl, vl, r2, _ in rows},
            {**settings.params(), "cutoff": str(ctx.params.cutoff), "seed": str(ctx.params.seed), "model": path},
            experiment=f"{EXPERIMENT}-{name}")
    return path
