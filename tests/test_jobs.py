"""Jobs whose results are open or stateful: checked by properties, round trips,
restarts and acceptance criteria on the source tables."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from salarium.operators import model as M
from salarium.plans import history, ingestion, modeling, reports, splits
from salarium.plans.context import Context, Params
from salarium.sources.sinks import log_values
from salarium.streaming import jobs as streaming


def base(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="module")
def split_df(spark):
    return splits.split_train_val_test(spark, base()).cache()


def test_split_is_complete_disjoint_and_exact(spark, split_df):
    pre = splits.materialized_preprocessed(Context(spark, base()))
    n = pre.count()
    assert split_df.count() == n
    cols = splits.SPLIT_COLUMNS
    assert split_df.select(*cols).exceptAll(pre.select(*cols)).count() == 0
    assert pre.select(*cols).exceptAll(split_df.select(*cols)).count() == 0
    sizes = {r["split"]: r["count"] for r in split_df.groupBy("split").count().collect()}
    hold = -(-3 * n // 10)
    assert sizes["train"] == n - hold and sizes["test"] == -(-hold // 2)


def test_split_is_repeatable(spark, split_df):
    again = splits.split_train_val_test(spark, base())
    a = sorted(map(tuple, split_df.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b


def test_grouped_split_has_no_leak(spark):
    g = splits.grouped_split_by_vacancy(spark, base())
    per_id = g.groupBy("id").agg(F.countDistinct("split").alias("n"))
    assert per_id.where("n > 1").count() == 0
    pre = splits.materialized_preprocessed(Context(spark, base()))
    assert g.count() == pre.count()


def test_leakage_counts_bounded(spark, split_df):
    got = {r["pair"]: r["shared_ids"] for r in splits.split_leakage_check(spark, base()).collect()}
    ids = {s: split_df.where(F.col("split") == s).select("id").distinct().count() for s in ("train", "val", "test")}
    assert got["train_val"] <= min(ids["train"], ids["val"])
    assert got["val_test"] <= min(ids["val"], ids["test"])


def test_validation_report_covers_all_splits(spark):
    rep = {r["split"]: r for r in splits.validate_splits(spark, base()).collect()}
    assert set(rep) == {"train", "val", "test"}
    bad = splits.row_type_check(spark, base()).where(F.size("errors") > 0).count()
    assert sum(r["failed"] for r in rep.values()) == bad


def test_csv_round_trip(spark):
    rows = splits.export_splits_csv(spark, base()).collect()
    assert len(rows) == 3 and all(r["round_trip_equal"] for r in rows)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_partitioned_read_loses_nothing(spark, parts):
    got = ingestion.read_vacancy_partitioned(spark, base(), parts)
    src = Context(spark, base()).t.vacancy
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_upsert_rerun_changes_nothing(spark):
    a = history.upsert_latest_vacancy(spark, base("sf0.001"))
    b = history.upsert_latest_vacancy(spark, base("sf0.001"))
    assert a.count() == a.select("id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_resumes_without_loss_or_repeat(spark):
    src = Context(spark, base()).t.vacancy
    folder = tempfile.mkdtemp(prefix="vacancy-drop-")
    os.makedirs(os.path.join(folder, "vacancy.parquet"))
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(os.path.join(folder, "stage1"))
    second.coalesce(1).write.parquet(os.path.join(folder, "stage2"))
    for t in ("vacancy_roles", "job_role", "vocab_lists", "currency_rates"):
        shutil.copy(os.path.join(base(), f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))

    def deliver(stage, name):
        part = [f for f in os.listdir(os.path.join(folder, stage)) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, stage, part), os.path.join(folder, "vacancy.parquet", name))

    deliver("stage1", "part-00001.parquet")
    streaming.stream_ingest_vacancies(spark, folder)
    deliver("stage2", "part-00002.parquet")
    out = streaming.stream_ingest_vacancies(spark, folder)
    out = streaming.stream_ingest_vacancies(spark, folder)
    expected = ingestion.ingest_vacancies(spark, base())
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_state_and_tables_follow_the_cutoff(spark):
    early, late = Params(cutoff="2024-01-01"), Params(cutoff="2025-01-01")
    first = ingestion.ingest_vacancies(spark, base("sf0.001"), early)
    second = ingestion.ingest_vacancies(spark, base("sf0.001"), late)
    assert 0 < first.count() < second.count()
    for params, want in ((early, first), (late, second)):
        got = streaming.stream_ingest_vacancies(spark, base("sf0.001"), params)
        assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_split_of_no_rows_is_empty(spark):
    assert splits.split_train_val_test(spark, base("sf0.001"), Params(cutoff="1990-01-01")).count() == 0


def test_stream_preprocess_matches_batch(spark):
    got = streaming.stream_preprocess_vacancies(spark, base("sf0.001"))
    want = ingestion.preprocess_vacancies(spark, base("sf0.001"))
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_approx_distinct_within_error(spark):
    got = {r["role"]: r["vacancies"] for r in reports.approx_distinct_vacancies_per_role(spark, base()).collect()}
    raw = Context(spark, base()).raw()
    exact = {r["role"]: r["n"] for r in raw.groupBy("role").agg(F.countDistinct("id").alias("n")).collect()}
    assert set(got) == set(exact)
    for role, n in exact.items():
        assert abs(got[role] - n) <= 0.05 * n
        if n < 100:
            assert got[role] == n


@pytest.fixture(scope="module")
def trained(spark):
    return modeling.train_salary_regressor(spark, base()).cache()


def test_regressor_beats_mean(spark, trained):
    ctx = Context(spark, base())
    splits_ = modeling.prepared_splits(ctx)
    mean_label = M.eligible(splits_["train"]).agg(F.avg("label")).first()[0]
    rows = trained.collect()
    assert rows and all(r["prediction"] == r["prediction"] for r in rows)
    r2 = M.losses(trained)["r2"]
    assert r2 > M.r2_of_constant(trained, mean_label)


def test_category_baseline_fits_the_categories(spark):
    ctx = Context(spark, base())
    out = modeling.category_only_baseline(spark, base())
    assert out.columns == ["id", "split", "label", "prediction"]
    rows = out.collect()
    assert {r["split"] for r in rows} == {"train", "test"} and all(r["prediction"] == r["prediction"] for r in rows)
    train = [r for r in rows if r["split"] == "train"]
    mean = sum(r["label"] for r in train) / len(train)
    assert sum((r["prediction"] - r["label"]) ** 2 for r in train) < sum((mean - r["label"]) ** 2 for r in train)
    log = spark.read.parquet(ctx.out("run_log")).where("experiment = 'salary-regression-baseline'")
    assert {r["metric"] for r in log.collect()} == {"r2", "mean_r2"}


def test_log_values_adds_what_moved(spark, tmp_path):
    log = lambda rows: {tuple(r) for r in log_values(spark.createDataFrame(rows, "k string, value double"), f"{tmp_path}/log", ["k"]).collect()}
    assert log([("a", 1.0), ("b", None), (None, 3.0)]) == {("a", 1.0), ("b", None), (None, 3.0)}
    assert log([("a", 1.0 + 1e-13), ("b", None)]) == {("a", 1.0), ("b", None)}
    assert log([("a", 1.5), ("b", 2.0), (None, 3.0)]) == {("a", 1.5), ("b", 2.0), (None, 3.0)}
    assert spark.read.parquet(f"{tmp_path}/log").count() == 5


def test_scoring_uses_the_trained_regressor_after_a_model_selection(spark):
    small = base("sf0.001")
    ctx = Context(spark, small)
    before = {r["id"]: r["prediction"] for r in modeling.score_new_vacancies(spark, small).collect()}
    modeling.model_selection_over_candidates(spark, small, candidates=[M.ModelSettings(name="odd", reg_param=100.0)])
    assert before == {r["id"]: r["prediction"] for r in modeling.score_new_vacancies(spark, small).collect()}
    assert ctx.out(modeling.REGRESSOR_MODELS) != ctx.out("models-selection")


def test_reloaded_model_scores_the_same(spark):
    rows = modeling.save_and_reload_model(spark, base("sf0.001")).collect()
    assert rows
    for r in rows:
        assert r["prediction_before"] == pytest.approx(r["prediction_after"], rel=1e-12)


def test_score_new_vacancies_rows(spark):
    out = modeling.score_new_vacancies(spark, base("sf0.001"))
    ctx = Context(spark, base("sf0.001"))
    expected = modeling._new_rows(ctx).count()
    rows = out.collect()
    assert len(rows) == expected
    assert all(r["predicted_salary"] == r["predicted_salary"] for r in rows)


def test_saved_models_are_evaluated_without_training(spark, monkeypatch):
    params = Params(cutoff="2024-10-01")
    first = modeling.evaluate_saved_model(spark, base("sf0.001"), params).collect()
    monkeypatch.setattr(modeling, "train_selected", None)  # nothing is fitted from here on
    again = modeling.evaluate_saved_model(spark, base("sf0.001"), params).collect()
    assert [r["split_by"] for r in again] == ["row", "vacancy"]
    for a, b in zip(first, again):
        assert a["rows"] == b["rows"] > 0 and a["mae"] <= a["rmse"]
        assert a["test_loss"] == pytest.approx(b["test_loss"], rel=1e-9)


def test_training_starts_from_written_splits(spark, monkeypatch):
    ctx = Context(spark, base("sf0.001"))
    path = modeling.make_splits(ctx, "vacancy")
    monkeypatch.setattr(modeling, "make_splits", None)
    out = modeling.train_salary_regressor(spark, base("sf0.001"), splits_path=path)
    test = M.eligible(splits.read_split(spark, path, "test"))
    assert sorted(r["id"] for r in out.collect()) == sorted(r["id"] for r in test.select("id").collect())
    ids = [{r["id"] for r in splits.read_split(spark, path, s).collect()} for s in ("train", "val", "test")]
    assert not (ids[0] & ids[1] or ids[0] & ids[2] or ids[1] & ids[2])


def test_epoch_history_keeps_the_best_model(spark):
    from pyspark.ml import PipelineModel
    ctx = Context(spark, base("sf0.001"))
    rows = modeling.epoch_training_history(spark, base("sf0.001"), epochs=4).collect()
    assert [r["epoch"] for r in rows] == [1, 2, 3, 4]
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == 1 and kept[0]["val_loss"] == min(r["val_loss"] for r in rows)
    saved = modeling.latest_complete(spark, ctx.out("models-epochs"), "metadata/_SUCCESS")
    val = M.eligible(modeling.prepared_splits(ctx)["val"])
    assert M.losses(PipelineModel.load(saved).transform(val))["mse"] == pytest.approx(kept[0]["val_loss"], rel=1e-6)
    log = spark.read.parquet(ctx.out("run_log")).where("experiment = 'salary-regression-epochs'")
    assert {r["step"] for r in log.collect()} == {1, 2, 3, 4}


def test_validation_of_empty_splits_has_three_rows(spark):
    got = splits.validate_splits(spark, base("sf0.001"), Params(cutoff="1990-01-01")).collect()
    assert sorted((r["split"], r["rows"], r["passed"]) for r in got) == [("test", 0, True), ("train", 0, True), ("val", 0, True)]


def test_model_selection_chooses_lowest_val_loss(spark):
    rows = modeling.model_selection_over_candidates(spark, base("sf0.001")).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    assert chosen[0]["val_loss"] == min(r["val_loss"] for r in rows)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_relational_jobs_stay_in_the_jvm(spark):
    ctx = Context(spark, base("sf0.001"))
    for df in (ctx.raw(), ctx.preprocessed(), splits.split_rows(ctx, ctx.preprocessed())):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cutoff_reaches_parquet_scan(spark):
    plan = _plan(Context(spark, base("sf0.001")).raw())
    assert "LessThan(published_at,2025-01-01)" in plan and "IsNotNull(salary)" in plan
    assert "scraped_at" not in plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_version_history_matches_brute_force(spark, name):
    from salarium.operators.versions import CONTENT_COLUMNS, version_history
    v = Context(spark, base(name)).t.vacancy
    rows = [r.asDict() for r in v.collect()]
    by_id = {}
    for r in rows:
        by_id.setdefault(r["id"], set()).add(tuple(r[c] for c in ["scraped_at", *CONTENT_COLUMNS]))
    expected = []
    for i, scrapes in by_id.items():
        times = [s[0] for s in scrapes]
        if len(times) != len(set(times)):
            continue  # equal scrape times with different content: order is open
        versions = []
        for s in sorted(scrapes):
            if not versions or versions[-1][1:] != s[1:]:
                versions.append(s)
        for n, s in enumerate(versions):
            nxt = versions[n + 1][0] if n + 1 < len(versions) else None
            expected.append((i, n + 1, s[0], nxt, *s[1:]))
    keep = {e[0] for e in expected}
    got = [tuple(r) for r in version_history(v).collect() if r["id"] in keep]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_training_examples_job_matches_generic_path(spark):
    from salarium.operators.features import training_examples
    ctx = Context(spark, base("sf0.001"))
    fused = modeling.build_training_examples(spark, base("sf0.001"))
    generic = training_examples(ctx.preprocessed(), ctx.vocab)
    assert fused.count() == generic.count()
    assert fused.exceptAll(generic).count() == 0
    r = fused.first()
    assert len(r["input_ids"]) == 256 and len(r["attention_mask"]) == 256 and sum(r["features"]) == 3.0
    assert all(m in (0, 1) for m in r["attention_mask"])


def test_fused_features_end_with_category_vector(spark):
    import math
    fused = modeling.fuse_features(spark, base("sf0.001")).collect()
    cats = modeling.category_vector(spark, base("sf0.001")).collect()
    assert len(fused) == len(cats)
    by_id = {}
    for r in cats:
        by_id.setdefault(r["id"], []).append(list(r["features"]))
    for r in fused:
        f = list(r["features"])
        assert len(f) == 256 + 181
        assert f[256:] in by_id[r["id"]]
        norm = math.sqrt(sum(x * x for x in f[:256]))
        assert norm == pytest.approx(1.0, rel=1e-5) or norm == 0.0


def test_hashed_text_vectors_are_normalised(spark):
    import math
    rows = modeling.hashed_text_features(spark, base("sf0.001")).collect()
    assert rows and all(len(r["text_vector"]) == 256 for r in rows)
    for r in rows:
        norm = math.sqrt(sum(x * x for x in r["text_vector"]))
        assert norm == pytest.approx(1.0, rel=1e-5) or norm == 0.0


def test_training_shards_hold_the_assigned_batches_in_order(spark):
    small = base("sf0.001")
    manifest = modeling.write_training_shards(spark, small, epochs=2, size=4, file_batches=2)
    assert manifest.columns == ["split", "epoch", "batch", "rows", "file"]
    found = {(r["split"], r["epoch"], r["batch"]): r for r in manifest.collect()}
    splits_of = {s: [r for r in found.values() if r["split"] == s] for s in ("train", "val", "test")}
    assert {r["epoch"] for r in splits_of["train"]} == {1, 2} and {r["epoch"] for r in splits_of["val"] + splits_of["test"]} == {0}
    assert all(r["rows"] == 4 for r in splits_of["train"])
    last = max(b for s, e, b in found if (s, e) == ("train", 1))
    whole = modeling.read_batches(manifest, "train", 1).collect()
    rest = modeling.read_batches(manifest, "train", 1, start=3).collect()
    assert len(whole) == 4 * (last + 1) and rest == whole[12:] != []
    assert [(r["batch"], r["place"]) for r in whole] == [(b, i) for b in range(last + 1) for i in range(4)]
    assert len(whole[0]["input_ids"]) == len(whole[0]["attention_mask"]) == 256
    again = modeling.read_batches(modeling.write_training_shards(spark, small, epochs=2, size=4), "train", 1).collect()
    assert [r["input_ids"] for r in again] == [r["input_ids"] for r in whole]  # the same seed, another number of files
    other = modeling.read_batches(manifest, "train", 2).collect()
    assert [r["input_ids"] for r in other] != [r["input_ids"] for r in whole]
