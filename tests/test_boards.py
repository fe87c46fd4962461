"""Reposts across both boards, the merged table, and the pay models of the second board."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salarium.functions.dates import date_prefix, month_start
from salarium.functions.money import salary_columns
from salarium.functions.text import normalize_text
from salarium.operators import linear
from salarium.operators.components import connected_components
from salarium.operators.ingest import dated_vacancies, join_roles
from salarium.operators.model import losses
from salarium.operators.near_copies import copy_groups
from salarium.operators.versions import latest_per_id
from salarium.operators.word_ids import build_vocabulary, encode_words
from salarium.plans import boards, reports
from salarium.plans.context import Context
from salarium.session import checkpoint_root


class Sets:
    """Groups by plain union of their members."""

    def __init__(self):
        self.parent = {}

    def find(self, a):
        while self.parent.setdefault(a, a) != a:
            a = self.parent[a]
        return a

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(7, 7)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)]
    want = Sets()
    for a, b in links:
        want.join(a, b)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: want.find(n) for a, b in links if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def runs(text, size=5):
    words = text.split(" ")
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def test_near_copies_write_texts_once(spark):
    rng = random.Random(6)
    texts = [" ".join(f"{rng.getrandbits(24):x}" for _ in range(1000)) for _ in range(400)]
    root = checkpoint_root(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names)
    before = size()
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert copy_groups(rows, "text").where("group_size = 1").count() == 400
    assert size() - before < 1.5 * sum(map(len, texts))


def test_merged_boards_find_the_latest_postings_once(spark, sf_small, monkeypatch):
    postings, seen = boards._postings, spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        seen.add(1)
        return i

    monkeypatch.setattr(boards, "_postings", lambda ctx: postings(ctx).withColumn("id", counted("id")))
    boards.merge_boards(spark, sf_small)
    assert seen.value == postings(Context(spark, sf_small)).count()


def test_near_copies_against_all_pairs(spark):
    """Made-up advertisements: edited copies, a hot text with many variants, shared paragraphs."""
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(3000)}"
    texts = [" ".join(word() for _ in range(rng.randint(1, 200))) for _ in range(150)]
    paragraph = " ".join(word() for _ in range(60))
    texts += [f"{paragraph} {' '.join(word() for _ in range(40))}" for _ in range(60)]
    for source in [texts[3]] * 80 + texts[:100]:
        words = source.split(" ")
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += ["same"] * 30 + ["", None, "", "one two three four"]
    got = {r["id"]: r for r in copy_groups(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "text").collect()}
    assert len(got) == len(texts)
    sets, linked, pairs = [runs(t) if t else set() for t in texts], Sets(), []
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 5 * len(a & b) >= 4 * len(a | b):
                linked.join(i, j)
                pairs.append((i, j))
    assert sum(got[i]["group_id"] == got[j]["group_id"] for i, j in pairs) >= 0.95 * len(pairs) > 0
    assert all(linked.find(r["group_id"]) == linked.find(i) for i, r in got.items())  # never joins what no chain links
    sizes = Counter(r["group_id"] for r in got.values())
    assert all(r["group_size"] == sizes[r["group_id"]] for r in got.values())
    assert len({got[i]["group_id"] for i, t in enumerate(texts) if t == "same"}) == 1
    assert all(got[i]["group_size"] == 1 for i, t in enumerate(texts) if not t)


@pytest.fixture(scope="module")
def groups(spark, sf_mid):
    return {(r["source"], r["id"]): r["group_id"] for r in boards.vacancy_text_dedupe(spark, sf_mid).collect()}


def test_merged_boards_keep_the_newest_of_each_group(spark, sf_mid, groups):
    ctx = Context(spark, sf_mid)
    rates = {r["currency"]: r["rate"] for r in ctx.t.currency_rates.collect()}
    columns = ["id", "salary", date_prefix("published_at").alias("date"), "experience", "employment"]
    rows = [("board_postings", *r) for r in ctx.t.board_postings.select(*columns, "role").collect()]
    rows += [("vacancy", *r, None) for r in latest_per_id(ctx.t.vacancy).select(*columns).collect()]
    best, names = {}, {r["id"]: r["name"] for r in ctx.t.job_role.collect()}
    codes = {r["feature"]: {v: i for i, v in enumerate(r["entries"]) if v is not None} for r in ctx.t.vocab_lists.collect()}
    linked = defaultdict(set)
    for r in ctx.t.vacancy_roles.collect():
        linked[r["vacancy_id"]].add(codes["role"].get(names.get(r["role_id"])))
    paid = spark.createDataFrame([(i, r[2]) for i, r in enumerate(rows)], "i int, salary string")
    paid = {r["i"]: r["p"] for r in paid.select("i", salary_columns("salary", rates)["salary_byr"].alias("p")).collect()}
    for i, (source, id_, _, date, experience, employment, role) in enumerate(rows):
        if date is not None and paid[i] is not None and 400 < paid[i] < 10000:
            found = linked[id_] if source == "vacancy" else {codes["role"].get(role)}
            row = (source, id_, date, codes["experience"].get(experience), codes["employment"].get(employment),
                   tuple(sorted(c for c in found if c is not None)), round(paid[i], 6))
            order = (date, source == "board_postings", -id_)
            group = groups[source, id_]
            if group not in best or order > best[group][0]:
                best[group] = order, row
    got = boards.merge_boards(spark, sf_mid)
    assert got.columns == ["source", "id", "date", "description", "title", "experience", "employment", "roles", "salary"]
    found = {(r["source"], r["id"], r["date"], r["experience"], r["employment"], tuple(r["roles"]), round(r["salary"], 6)) for r in got.collect()}
    assert found == {row for _, row in best.values()} and got.count() == len(found)
    texts = {r["id"]: r["t"] for r in ctx.t.board_postings.select("id", normalize_text("description", ctx.stop_words).alias("t")).collect()}
    assert all(r["description"] == texts[r["id"]] for r in got.where("source = 'board_postings'").collect())


def test_moments_give_the_direct_fit(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i % 3), f"a{rng.integers(9)} b{rng.integers(9)}", f"t{rng.integers(4)}", int(rng.integers(3)), int(rng.integers(2)), int(rng.integers(5)),
             float(rng.normal())) for i in range(400)]
    df = linear.hashed_features(spark.createDataFrame(
        rows, "g int, description string, title string, experience int, employment int, role int, label double"), 16, 8, 16)
    local = df.select("g", "features", "label").collect()
    x = np.array([[*r["features"].toArray(), 1.0] for r in local])
    y, g = np.array([r["label"] for r in local]), np.array([r["g"] for r in local])
    parts = linear.moments(df, by="g")
    both = parts[0] + parts[2]
    a = x[g != 1].T @ x[g != 1] + np.diag([2.0] * (x.shape[1] - 1) + [0.0])
    direct = np.linalg.solve(a, x[g != 1].T @ y[g != 1])
    assert both.rows == (g != 1).sum() and both.solve(2.0) == pytest.approx(direct, abs=1e-6)
    error = ((x[g == 1] @ direct - y[g == 1]) ** 2).mean()
    assert parts[1].loss(direct) == pytest.approx((error, 1 - error / y[g == 1].var()), abs=1e-6)
    state = linear.TrainingState.start(both, 2.0)
    for _ in range(60):
        state = state.next(both, 2.0)
    assert state.weights == pytest.approx(direct, abs=1e-4)
    scored = df.select("g", "features", linear.predict("features", {0: direct, 1: 2 * direct}, F.col("g")).alias("p")).collect()
    for r in scored:
        want = np.append(r["features"].toArray(), 1) @ direct * (1 + r["g"])
        assert r["p"] is None if r["g"] == 2 else r["p"] == pytest.approx(want, abs=1e-5)


def test_backtest_uses_earlier_quarters_only(spark, sf_mid, tmp_path):
    got = boards.salary_backtest_by_quarter(spark, sf_mid)
    assert got.where("prediction is null or isnan(prediction) or quarter < '2024-01-01'").count() == 0
    for t in ("vocab_lists", "currency_rates"):
        os.symlink(f"{sf_mid}/{t}.parquet", tmp_path / f"{t}.parquet")
    board = Context(spark, sf_mid).t.board_postings
    board.where("published_at < '2024-10-01'").write.parquet(f"{tmp_path}/board_postings.parquet")
    early = {r["id"]: r["prediction"] for r in boards.salary_backtest_by_quarter(spark, str(tmp_path)).collect()}
    same = {r["id"]: r["prediction"] for r in got.where("quarter < '2024-10-01'").collect()}
    assert early == pytest.approx(same, abs=1e-9) and len(same) > 50


def test_leak_free_model_keeps_groups_in_one_split(spark, sf_mid, groups):
    got = boards.leak_free_salary_model(spark, sf_mid).collect()
    split_of = defaultdict(set)
    for r in got:
        split_of[groups["board_postings", r["id"]]].add(r["split"])
    assert all(len(s) == 1 for s in split_of.values())
    n = Counter(next(iter(s)) for s in split_of.values())
    held = -(-3 * len(split_of) // 10)
    assert n == {"train": len(split_of) - held, "test": -(-held // 2), "val": held // 2}
    assert all(np.isfinite(r["prediction"]) for r in got)


@pytest.mark.parametrize("stop", [1, 14])
def test_resumed_training_equals_a_whole_one(spark, sf_mid, stop):
    rows = boards.resume_training(spark, sf_mid, stop=stop).collect()
    by = {(r["training"], r["epoch"]): r[2:] for r in rows}
    assert len(rows) == len(by) == 30 and all(by["whole", e] == pytest.approx(by["resumed", e], abs=1e-6) for e in range(1, 16))


def test_category_pairs_show_in_a_planted_target(spark, sf_mid):
    got = boards.category_cross_gain(spark, sf_mid).where("target = 'planted'")
    additive, crossed = (losses(got.withColumnRenamed(m, "prediction"))["r2"] for m in ("additive", "crossed"))
    assert crossed > 0.9 and crossed - additive > 0.3


def test_estimates_lie_in_their_ranges(spark, sf_mid):
    rows = boards.estimate_unstated_salaries(spark, sf_mid).collect()
    stated = [r for r in rows if r["stated"] is not None]
    assert 0 < len(stated) < len(rows) and len({r["id"] for r in rows}) == len(rows)
    assert all(np.isfinite([r["low"], r["high"]]).all() and r["low"] <= r["estimate"] <= r["high"] for r in rows)


def test_rolling_quantiles_against_all_rows(spark, sf_mid):
    ctx = Context(spark, sf_mid)
    pay = salary_columns("salary", ctx.rates)["salary_byr"]
    v = dated_vacancies(ctx.t.vacancy).select("id", month_start("date").alias("month"), pay.alias("pay")).where("pay > 400 and pay < 10000")
    held = defaultdict(list)
    for r in join_roles(v, ctx.t.vacancy_roles, ctx.t.job_role).collect():
        held[r["role"], r["month"].year * 12 + r["month"].month].append(r["pay"])
    got = reports.rolling_pay_quantiles_by_role(spark, sf_mid).collect()
    assert len(got) == len(held)
    for r in got:
        month = r["month"].year * 12 + r["month"].month
        pays = np.array([p for m in range(month - 11, month + 1) for p in held.get((r["role"], m), [])])
        assert r["rows"] == len(pays) and r["q10"] <= r["q50"] <= r["q90"]
        for q, x in ((0.1, r["q10"]), (0.5, r["q50"]), (0.9, r["q90"])):
            assert x in pays and (pays < x).sum() - 1 <= q * len(pays) <= (pays <= x).sum() + 1


def test_vocabulary_of_many_words_is_numbered_without_gaps(spark):
    texts = spark.range(200_000).select(F.concat_ws(" ", F.lit("often"), F.concat(F.lit("w"), F.col("id").cast("string"))).alias("text"))
    vocabulary = build_vocabulary(texts).collect()
    assert sorted(r["id"] for r in vocabulary) == list(range(4, 200_005))
    order = sorted(vocabulary, key=lambda r: (-r["count"], r["word"].encode()))
    assert [r["id"] for r in order] == list(range(4, 200_005)) and order[0]["word"] == "often"
    rows = spark.createDataFrame([(1, "often  never w7"), (2, ""), (3, " ".join(["w1"] * 20))], "id int, text string")
    ids = {r["id"]: (r["input_ids"], r["attention_mask"]) for r in encode_words(rows, build_vocabulary(texts), length=6).collect()}
    code = {r["word"]: r["id"] for r in vocabulary}
    assert ids == {1: ([2, 4, 1, code["w7"], 3, 0], [1] * 5 + [0]), 2: ([2, 3, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]), 3: ([2] + [code["w1"]] * 4 + [3], [1] * 6)}
