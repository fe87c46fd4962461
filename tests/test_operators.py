"""Operators on small hand-made tables: quantiles, splits, batches, metrics, runs, versions."""

import datetime as dt
import math
import random
import re
import resource
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from salarium.operators import model as M
from salarium.operators.features import token_ids
from salarium.operators.quality import contract_errors
from salarium.operators.quantiles import approx_quantiles, exact_quantiles, quantile_bins
from salarium.operators.ranking import ceil_share, largest_remainder
from salarium.operators.runs import best_step, mark_improvements
from salarium.operators.split import assign_batches, split_quotas, stratified_split
from salarium.operators.versions import latest_per_id, merge_latest, version_history


def interp(xs, k, q):
    xs = sorted(xs)
    h = k * (len(xs) - 1) / q
    f = math.floor(h)
    return xs[f] if h == f else xs[f] + (h - f) * (xs[f + 1] - xs[f])


@pytest.mark.parametrize("seed,buckets", [(1, 1024), (2, 8), (3, 2)])
def test_exact_quantiles_match_brute_force(spark, seed, buckets):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None]:
        n = rnd.randint(1, 400)
        for _ in range(n):
            rows.append((g, float(rnd.choice([100, 200, 250, 1000, rnd.random() * 5000]))))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {(r["g"], r["k"]): r["edge"] for r in exact_quantiles(df, "v", q=10, by=["g"], buckets=buckets).collect()}
    for g in ["a", "b", None]:
        xs = [v for gg, v in rows if gg == g and v is not None]
        for k in range(11):
            assert got[(g, k)] == pytest.approx(interp(xs, k, 10), rel=1e-12), (g, k)


@pytest.mark.parametrize("buckets", [1024, 4])
def test_exact_quantiles_global_and_bins(spark, buckets):
    df = spark.createDataFrame([(float(x),) for x in range(1, 12)], "v double")
    edges = exact_quantiles(df, "v", q=10, buckets=buckets)
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert [r["edge"] for r in edges.orderBy("k").collect()] == [float(x) for x in range(1, 12)]
    bins = quantile_bins(df, "v", edges).orderBy("v").collect()
    assert [r["bin"] for r in bins] == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_repeated_edges_leave_empty_bins(spark):
    df = spark.createDataFrame([(1.0,)] * 50 + [(2.0,)] * 5, "v double")
    bins = quantile_bins(df, "v", exact_quantiles(df, "v", q=10))
    counts = {r["bin"]: r["count"] for r in bins.groupBy("bin").count().collect()}
    assert counts[0] == 50 and sum(counts.values()) == 55


def test_approx_quantiles_rank_error(spark):
    xs = [float(i % 997) for i in range(20000)]
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    got = sorted((r["k"], r["edge"]) for r in approx_quantiles(df, "v", q=10, accuracy=1000).collect())
    s = sorted(xs)
    assert got[0][1] == s[0] and got[-1][1] == s[-1]
    for k, e in got:
        rank = sum(1 for x in s if x < e)
        assert abs(rank - k * len(s) / 10) <= 0.01 * len(s) + s.count(e)
    assert [e for _, e in got] == sorted(e for _, e in got)


def test_quota_rules():
    assert ceil_share(0.3, 100) == 30 and ceil_share(0.3, 101) == 31
    assert largest_remainder({0: 5, 1: 5}, 5) == {0: 3, 1: 2}
    for n, sizes in [(100, (70, 15, 15)), (101, (70, 15, 16)), (1176, (823, 176, 177))]:
        counts = {b: n // 10 + (1 if b < n % 10 else 0) for b in range(10)}
        q_train, q_val = split_quotas(counts, 0.3, 0.5)
        train, val = sum(q_train.values()), sum(q_val.values())
        assert (train, val, n - train - val) == sizes


@pytest.mark.parametrize("n", [100, 101, 1176])
def test_split_sizes_exact_and_partition_independent(spark, n):
    rnd = random.Random(n)
    rows = [(i // 2, f"t{i}", float(rnd.randint(1, 50)), i % 10) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, t string, salary double, bin int")
    a = stratified_split(df, "bin", content=["id", "t", "salary"])
    b = stratified_split(df.repartition(7), "bin", content=["id", "t", "salary"])
    ga = {(r["t"]): r["split"] for r in a.collect()}
    gb = {(r["t"]): r["split"] for r in b.collect()}
    assert ga == gb and len(ga) == n
    sizes = [sum(1 for v in ga.values() if v == s) for s in ("train", "val", "test")]
    expected = {100: [70, 15, 15], 101: [70, 15, 16], 1176: [823, 176, 177]}[n]
    assert sizes == expected


def test_split_with_duplicate_rows_is_exact(spark):
    rows = [(1, "same", 10.0, 0)] * 30 + [(2, "other", 20.0, 1)] * 11 + [(3, None, None, None)] * 2
    df = spark.createDataFrame(rows, "id long, t string, salary double, bin int")
    out = stratified_split(df, "bin", content=["id", "t", "salary"])
    q_train, q_val = split_quotas({0: 30, 1: 11, None: 2}, 0.3, 0.5)
    got = {(r["bin"], r["split"]): r["count"] for r in out.groupBy("bin", "split").count().collect()}
    for b, n in ((0, 30), (1, 11), (None, 2)):
        sizes = [q_train[b], q_val[b], n - q_train[b] - q_val[b]]
        assert [got.get((b, s), 0) for s in ("train", "val", "test")] == sizes


def test_batches(spark):
    rows = [(i, f"r{i}", "train") for i in range(130)] + [(1000 + i, f"v{i}", "val") for i in range(130)]
    df = spark.createDataFrame(rows, "id long, t string, split string")
    b = assign_batches(df, size=64, epochs=2, content=["id", "t"])
    tr = b.where("split = 'train'").groupBy("epoch", "batch").count().orderBy("epoch", "batch").collect()
    assert [(r["epoch"], r["batch"], r["count"]) for r in tr] == [(1, 0, 64), (1, 1, 64), (2, 0, 64), (2, 1, 64)]
    va = b.where("split = 'val'").groupBy("batch").count().orderBy("batch").collect()
    assert [r["count"] for r in va] == [64, 64, 2]
    val_rows = sorted((r["id"], r["batch"]) for r in b.where("split = 'val'").collect())
    assert [bt for _, bt in val_rows] == sorted(bt for _, bt in val_rows)
    e1 = {r["id"]: r["batch"] for r in b.where("split = 'train' and epoch = 1").collect()}
    e2 = {r["id"]: r["batch"] for r in b.where("split = 'train' and epoch = 2").collect()}
    assert e1 != e2
    again = assign_batches(df.repartition(3), size=64, epochs=2, content=["id", "t"])
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, again.collect()))


def test_val_order_with_a_hot_id(spark):
    rows = [(7, f"hot{i}", "val") for i in range(300)] + [(i, f"r{i}", "val") for i in range(100)]
    df = spark.createDataFrame(rows, "id long, t string, split string")
    b = assign_batches(df, size=64, epochs=1, content=["id", "t"]).collect()
    assert sorted(r["batch"] for r in b) == sorted([i // 64 for i in range(400)])
    by_id = sorted((r["id"], r["batch"]) for r in b)
    assert [bt for _, bt in by_id] == sorted(bt for _, bt in by_id)


def test_best_step_and_improvements(spark):
    losses = [0.9, 0.7, 0.7, 0.8, 0.6]
    rows = [("e", "r", "val_loss", i + 1, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(losses)]
    rows += [("e", "n", "val_loss", 1, float("nan"), dt.datetime(2024, 1, 1)),
             ("e", "r", "val_loss", None, 0.1, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "experiment string, run_id string, metric string, step int, "
                                     "value double, logged_at timestamp")
    best = {r["run_id"]: r for r in best_step(df).collect()}
    assert (best["r"]["best_step"], best["r"]["best_loss"]) == (5, 0.6)
    assert best["n"]["best_step"] is None and best["n"]["best_loss"] is None
    for bits in (10, 1):
        imp = {(r["run_id"], r["step"]): r["improved"] for r in mark_improvements(df, range_bits=bits).collect()}
        assert [imp[("r", s)] for s in range(1, 6)] == [True, True, False, False, True]
        assert imp[("n", 1)] is False


def test_contract_errors(spark):
    df = spark.createDataFrame([(3.0, 1.0, 1.0, "d", "t", 1.0), (3.5, 1.0, None, "d", None, float("nan")),
                                (1.0, 1.0, 1.0, "", "", None)],
                               "experience double, employment double, role double, description string, "
                               "title string, salary double")
    got = [r[0] for r in df.select(contract_errors()).collect()]
    assert got == [[], ["experience", "role", "title"], ["salary"]]


def test_latest_version_merge_is_order_free(spark):
    t = dt.datetime
    rows = [(1, "a", t(2024, 1, 1)), (1, "b", t(2024, 2, 1)), (1, "b", t(2024, 2, 1)), (2, "x", t(2024, 1, 5)),
            (2, "y", t(2024, 1, 5))]
    df = spark.createDataFrame(rows, "id long, salary string, scraped_at timestamp")
    whole = sorted(map(tuple, latest_per_id(df).collect()))
    first, second = df.limit(2), df.subtract(df.limit(2))
    step = merge_latest(merge_latest(None, second), first)
    assert sorted(map(tuple, step.collect())) == whole
    assert sorted(map(tuple, merge_latest(step, df).collect())) == whole
    assert [r[1] for r in whole] == ["b", "y"]


def test_version_history(spark):
    t = dt.datetime
    rows = [(1, "p", "d", "t", "e", "x", "100 BYR", t(2024, 1, 1)),
            (1, "p", "d", "t", "e", "x", "100 BYR", t(2024, 1, 2)),
            (1, "p", "d", "t", "e", "x", "200 BYR", t(2024, 1, 3)),
            (1, "p", "d", "t", "e", "x", "100 BYR", t(2024, 1, 4)),
            (1, "p", "d", "t", "e", "x", "100 BYR", t(2024, 1, 4)),
            (2, None, None, None, None, None, None, t(2024, 1, 1)),
            (2, None, None, None, None, None, None, t(2024, 1, 5))]
    df = spark.createDataFrame(rows, "id long, published_at string, description string, title string, "
                                     "employment string, experience string, salary string, scraped_at timestamp")
    h = sorted((r["id"], r["version"], r["valid_from"], r["valid_to"], r["salary"])
               for r in version_history(df).collect())
    assert h == [(1, 1, t(2024, 1, 1), t(2024, 1, 3), "100 BYR"), (1, 2, t(2024, 1, 3), t(2024, 1, 4), "200 BYR"),
                 (1, 3, t(2024, 1, 4), None, "100 BYR"), (2, 1, t(2024, 1, 1), None, None)]


def test_history_merge_in_batches_equals_rebuild(spark, tmp_path):
    from salarium.plans.history import merge_history
    t = dt.datetime
    cols = ("id long, published_at string, description string, title string, employment string, "
            "experience string, salary string, scraped_at timestamp")
    rows = [(1, "p", "d", "t", "e", "x", s, t(2024, 1, d)) for d, s in
            [(1, "100 BYR"), (3, "200 BYR"), (5, "100 BYR"), (7, "100 BYR")]]
    rows += [(2, "p", "d", "t", "e", "x", "5 USD", t(2024, 1, 2))]
    all_rows = spark.createDataFrame(rows, cols)
    first = spark.createDataFrame([rows[0], rows[2], rows[4]], cols)
    second = spark.createDataFrame([rows[1], rows[3]], cols)
    root = str(tmp_path / "hist")
    merge_history(spark, root, first)
    merged = merge_history(spark, root, second)
    whole = version_history(all_rows)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
    again = merge_history(spark, root, second)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_improvements_across_step_ranges_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for run in ("a", "b"):
        for step in range(1, 40):
            for _ in range(rnd.randint(1, 2)):
                v = float("nan") if rnd.random() < 0.1 else round(rnd.random(), 1)
                rows.append(("e", run, "val_loss", step, v, dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, "experiment string, run_id string, metric string, step int, "
                                     "value double, logged_at timestamp")
    got = {(r["run_id"], r["step"]): r["improved"] for r in mark_improvements(df, range_bits=2).collect()}
    for run in ("a", "b"):
        best = None
        for step in range(1, 40):
            vals = [r[4] for r in rows if r[1] == run and r[3] == step]
            finite = [v for v in vals if not math.isnan(v)]
            loss = min(finite) if finite else float("nan")
            want = not math.isnan(loss) and (best is None or loss < best)
            assert got[(run, step)] == want, (run, step)
            if not math.isnan(loss):
                best = loss if best is None else min(best, loss)


def test_batches_keep_train_rows_among_many_splits(spark):
    rows = [(i, "train") for i in range(128)] + [(1000 + i, f"other{i}") for i in range(20)]
    out = assign_batches(spark.createDataFrame(rows, "id long, split string"), size=64, epochs=2)
    assert out.where("split = 'train'").groupBy("epoch", "batch").count().where("count = 64").count() == 4


def test_change_from_a_pay_of_zero_is_null(spark):
    import datetime as dt

    from salarium.operators.versions import salary_changes
    rows = [(1, dt.datetime(2024, 1, 1), 0.0), (1, dt.datetime(2024, 2, 1), 500.0)]
    out = salary_changes(spark.createDataFrame(rows, "id long, scraped_at timestamp, salary_byr double"))
    assert [tuple(r) for r in out.collect()] == [(1, 0.0, 500.0, None)]


def test_factorization_machines_learn_pairs_of_categories(spark):
    """A made-up label that depends on two categories together, and on neither alone."""
    rows = [(i, i % 4, i // 4 % 3, i % 5, 8.0 if (i % 4 >= 2) != (i // 4 % 3 == 0) else 7.0) for i in range(600)]
    df = spark.createDataFrame(rows, "id int, experience int, employment int, role int, label double")
    settings = [M.ModelSettings(name="linear", use_text=False, reg_param=0.0),
                M.ModelSettings(name="fm", use_text=False, estimator="fm", reg_param=0.0, max_iter=100)]
    found, best, models = M.select_model(df.where("id % 7 > 1"), df.where("id % 7 <= 1"), settings)
    r2 = {r[0]: r[3] for r in found}
    assert best == 1 and r2["fm"] > 0.9 and r2["linear"] < 0.5
    assert M.losses(M.score(models[1], df))["r2"] > 0.9


def test_encoding_long_texts_takes_little_memory(spark):
    peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024

    @F.pandas_udf("string")
    def before(texts: pd.Series) -> pd.Series:
        sys.peak_before = peak()
        return texts

    @F.pandas_udf("double")
    def grown(ids: pd.Series) -> pd.Series:
        return pd.Series(peak() - sys.peak_before, index=ids.index)

    texts = spark.range(1500, numPartitions=1).select(F.repeat(F.concat(F.lit("word "), F.col("id").cast("string"), F.lit(" ")), 500).alias("text"))
    assert texts.select(grown(token_ids(spark, before("text"))).alias("mb")).agg(F.max("mb")).first()[0] < 100


def test_version_history_moves_texts_once(spark):
    rows = [(i % 5, "2024-01-01", f"text {i}", "t", "e", "x", None, dt.datetime(2024, 1, 1 + i)) for i in range(20)]
    history = version_history(spark.createDataFrame(rows, "id long, published_at string, description string, title string, employment string, "
                                                          "experience string, salary string, scraped_at timestamp"))
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(history._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and sum("description" in columns for columns in moved) <= 1
    assert history.count() == 20
