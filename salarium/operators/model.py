"""Distributed salary regression with Spark ML.

The model is additive in text and categories: a normalised
hashed TF-IDF vector of the joined text (first ``max_tokens`` words), a binary
hashed vector of the title words, and one-hot experience, employment and role
codes, all feeding a linear head (no text-by-category terms), or factorization
machines, which also learn what pairs of features do together. Executors compute
gradients; only coefficients cross to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (HashingTF, IDF, Normalizer, OneHotEncoder, SQLTransformer,
                                VectorAssembler)
from pyspark.ml.regression import FMRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import log_target
from .metrics import metric_aggs

CODES = ("experience", "employment", "role")


@dataclass(frozen=True)
class ModelSettings:
    """One candidate setting of the salary model."""
    name: str = "linear"
    reg_param: float = 0.01
    elastic_net: float = 0.0
    text_features: int = 4096
    title_features: int = 1024
    max_tokens: int = 256
    max_iter: int = 25
    use_text: bool = True
    standardization: bool = False
    estimator: str = "linear"
    factors: int = 8
    step_size: float = 0.1

    def params(self) -> dict:
        return {k: str(v) for k, v in asdict(self).items()}


def eligible(df: DataFrame, text: bool = True) -> DataFrame:
    """Rows the model can use: all codes present and, with text, both texts present."""
    cond = F.lit(True)
    for c in CODES:
        cond = cond & F.col(c).isNotNull()
    if text:
        cond = cond & F.col("title").isNotNull() & F.col("description").isNotNull()
    return df.where(cond)


def with_label(df: DataFrame, salary: str = "salary") -> DataFrame:
    return df.withColumn("label", log_target(salary))


def _feature_stages(s: ModelSettings) -> tuple[list, list[str]]:
    stages: list = []
    inputs: list[str] = []
    if s.use_text:
        stages.append(SQLTransformer(statement=(
            "SELECT *, slice(split(concat(coalesce(title, ''), ' ', coalesce(description, '')), ' '), "
            f"1, {int(s.max_tokens)}) AS __tokens, split(coalesce(title, ''), ' ') AS __title_tokens "
            "FROM __THIS__")))
        stages += [
            HashingTF(inputCol="__tokens", outputCol="__tf", numFeatures=s.text_features),
            IDF(inputCol="__tf", outputCol="__tfidf"),
            Normalizer(inputCol="__tfidf", outputCol="__text_vec", p=2.0),
            HashingTF(inputCol="__title_tokens", outputCol="__title_vec", numFeatures=s.title_features,
                      binary=True),
        ]
        inputs += ["__text_vec", "__title_vec"]
    stages.append(OneHotEncoder(inputCols=list(CODES), outputCols=[f"__{c}_vec" for c in CODES],
                                dropLast=False, handleInvalid="keep"))
    inputs += [f"__{c}_vec" for c in CODES]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="__features"))
    return stages, inputs


def _linear(s: ModelSettings) -> LinearRegression:
    return LinearRegression(featuresCol="__features", labelCol="label", predictionCol="prediction",
                            regParam=s.reg_param, elasticNetParam=s.elastic_net, maxIter=s.max_iter,
                            standardization=s.standardization, solver="l-bfgs")


def _factorization_machines(s: ModelSettings) -> FMRegressor:
    return FMRegressor(featuresCol="__features", labelCol="__centered", predictionCol="__deviation", factorSize=s.factors,
                       regParam=s.reg_param, maxIter=s.max_iter, stepSize=s.step_size, seed=7)


def fit_head(s: ModelSettings, rows: DataFrame):
    """Fit the squared-error estimator that the settings name on ``__features`` and
    ``label``. Factorization machines start at zero, so they learn the deviation from
    the mean label."""
    if s.estimator == "linear":
        return _linear(s).fit(rows)
    if s.estimator != "fm":
        raise ValueError(f"unknown estimator: {s.estimator}")
    mean = rows.agg(F.avg("label")).first()[0] or 0.0
    model = _factorization_machines(s).fit(rows.withColumn("__centered", F.col("label") - mean))
    shift = SQLTransformer(statement=f"SELECT *, __deviation + double('{mean!r}') AS prediction FROM __THIS__")
    return PipelineModel(stages=[model, shift])


def feature_pipeline(s: ModelSettings = ModelSettings()) -> Pipeline:
    """The featurisation stages alone (fitted once, shared by candidates)."""
    return Pipeline(stages=_feature_stages(s)[0])


def fit(train: DataFrame, s: ModelSettings = ModelSettings()) -> PipelineModel:
    """Featurisation plus a squared-error regressor of ``label``."""
    features = feature_pipeline(s).fit(train)
    return PipelineModel(stages=[*features.stages, fit_head(s, features.transform(train))])


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("id", "label")) -> DataFrame:
    """Batch inference: ``keep`` columns plus ``prediction``."""
    return model.transform(df).select(*keep, "prediction")


def losses(scored: DataFrame) -> dict:
    """mse (the loss), r2 on the log scale, rmse and mae in money, rows."""
    return scored.agg(*metric_aggs("label", "prediction")).collect()[0].asDict()


def r2_of_constant(test: DataFrame, constant: float) -> float | None:
    """R^2 on ``test`` of predicting ``constant`` for every row (the mean baseline)."""
    row = test.agg(F.avg((F.col("label") - F.lit(constant)) ** 2).alias("mse"),
                   F.var_pop("label").alias("v")).collect()[0]
    return None if not row["v"] else 1.0 - row["mse"] / row["v"]


def fit_epochs(train: DataFrame, val: DataFrame, s: ModelSettings = ModelSettings(), epochs: int = 15):
    """Fit the regressor for 1 to ``epochs`` passes of the solver over ``train``.

    Returns (rows, model): rows hold (epoch, train_loss, val_loss, val_r2, kept),
    and the model is that of the kept epoch, the one with the lowest validation
    loss (ties: the earlier). Features are computed once.
    """
    features = feature_pipeline(s).fit(train)
    ftr = features.transform(train).select("__features", "label").cache()
    fva = features.transform(val).select("__features", "label").cache()
    found, kept = [], None
    for epoch in range(1, epochs + 1):
        fitted = fit_head(replace(s, max_iter=epoch), ftr)
        tr, va = losses(fitted.transform(ftr)), losses(fitted.transform(fva))
        found.append((epoch, tr["mse"], va["mse"], va["r2"]))
        if va["mse"] is not None and va["mse"] == va["mse"] and (kept is None or va["mse"] < kept[1]):
            kept = epoch, va["mse"], fitted
    ftr.unpersist()
    fva.unpersist()
    if kept is None:
        raise RuntimeError("no epoch has a finite validation loss")
    return [(*r, r[0] == kept[0]) for r in found], PipelineModel(stages=[*features.stages, kept[2]])


def _feature_key(s: ModelSettings) -> tuple:
    return (s.use_text, s.text_features, s.title_features, s.max_tokens)


def select_model(train: DataFrame, val: DataFrame, candidates: Sequence[ModelSettings], parallel: int = 4):
    """Fit every candidate on ``train``; return (rows, best index, models).

    Candidates with the same featurisation share one fitted feature pipeline,
    and the feature vectors of train and val are computed once and cached. Up to
    ``parallel`` of them are fitted at the same time, which fills the cluster while
    others wait for the driver.
    rows hold (candidate, train_loss, val_loss, r2, chosen). The lowest
    validation loss wins, ties to the earlier candidate; NaN never wins.
    """
    results: list = [None] * len(candidates)
    models: list = [None] * len(candidates)
    by_features: dict = {}
    for i, s in enumerate(candidates):
        by_features.setdefault(_feature_key(s), []).append(i)
    for idx in by_features.values():
        fm = feature_pipeline(candidates[idx[0]]).fit(train)
        ftr = fm.transform(train).select("__features", "label").cache()
        fva = fm.transform(val).select("__features", "label").cache()
        ftr.count(), fva.count()  # cached before the fits start side by side

        def fit_one(i: int):
            fitted = fit_head(candidates[i], ftr)
            return i, fitted, losses(fitted.transform(ftr)), losses(fitted.transform(fva))

        with ThreadPool(max(1, min(parallel, len(idx)))) as pool:
            for i, fitted, tr, va in pool.map(inheritable_thread_target(train.sparkSession)(fit_one), idx):
                results[i] = (candidates[i].name, tr["mse"], va["mse"], va["r2"])
                models[i] = PipelineModel(stages=[*fm.stages, fitted])
        ftr.unpersist()
        fva.unpersist()
    best = None
    for i, (_, _, vl, _) in enumerate(results):
        if vl is None or vl != vl:
            continue
        if best is None or vl < results[best][2]:
            best = i
    rows = [(n, tl, vl, r2, i == best) for i, (n, tl, vl, r2) in enumerate(results)]
    return rows, best, models
