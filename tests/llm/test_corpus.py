"""The corpus operators against brute force, round trips and held-out labels, on
small tables with nulls, empty and long texts, ties and repeated rows. All texts,
credentials and labels here are made up for the tests."""

import gc
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salarium.llm import (fm_index, jobs, mixing, nearest, packing, passages, quality, secret_scan, simhash, token_files,
                          tokens, toxicity, urls)
from salarium.llm.components import connected_components
from salarium.llm.secret_samples import labelled_samples
from salarium.llm.url_samples import labelled_urls

DOCS = "doc_id long, text string, source string"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def docs_of(spark, texts, schema=DOCS):
    return spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], schema)


def test_secrets_by_pattern_and_by_model(spark):
    rng = random.Random(1)
    key = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(40))
    samples = [("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)), True) for _ in range(200)]
    samples += [("_".join(rng.choices(["user", "value", "count", "index", "total", "name", "order"], k=4)), False) for _ in range(200)]
    model = secret_scan.train(spark.createDataFrame([*samples, (None, True)], "value string, random boolean"))
    text = f"é Password = 'abcd1234' AKIA{'A' * 12} {'0f' * 16} {key} user_total_count_name token: x"
    spans = secret_scan.find_spans(text, model)
    assert [(k, text[s:e]) for k, s, e in spans] == [
        ("assign", "Password = 'abcd1234"), ("access", "AKIA" + "A" * 12), ("hex", "0f" * 16), ("random", key)]
    assert secret_scan.find_spans(None, model) == secret_scan.find_spans("", model) == []
    out = [r["text"] for r in secret_scan.redact(docs_of(spark, [text, None, "", "plain"]), model).orderBy("doc_id").collect()]
    assert out == [f"é <secret>' <secret> <secret> <secret> user_total_count_name token: x", None, "", "plain"]


@pytest.mark.parametrize("n_terms", [30, 150, 2000])  # all terms frequent, some, none
def test_block_max_search_is_exact(n_terms):
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(300):
        t = np.unique((rng.random(rng.integers(1, 12)) ** 2 * n_terms).astype(int))
        w = rng.random(len(t)) + 0.1
        vectors.append((t, w / np.sqrt((w * w).sum())))
    dense = np.zeros((300, n_terms))
    for row, (t, w) in zip(dense, vectors):
        row[t] = w
    index = toxicity.BlockMaxIndex(vectors, n_terms)
    for i in range(0, 300, 7):
        score = np.round(dense @ dense[i], 9)
        want = [j for j in np.lexsort((np.arange(300), -score)) if j != i and score[j] > 0][:10]
        assert index.nearest(*vectors[i], 10, skip=i)[0] == want


def test_toxicity_gives_evidence_for_ordinary_texts(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, 12, 2000) + (" grumble" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(500)]
    table = spark.createDataFrame([*rows, (500, rows[0][1], 0), (501, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    assert len(model.example_ids) == 500  # a copy counts once, and keeps label 1
    scored = [(label, *model.score(text)) for _, text, label in rows]
    assert all(evidence for _, _, evidence in scored)
    assert all((score >= 0.5) == bool(label) for label, score, _ in scored)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 60) + (f" grumble{rng.choice(['', 's', 'r'])}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = table.where("doc_id >= 400").select("toxic", toxicity.toxicity("text", model)["score"].alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["toxic"]) and 0 <= r["s"] <= 1 for r in scored)
    assert model.score(None) == model.score("")
    nothing = toxicity.fit(table, table.where("false").select("doc_id", "toxic"))
    assert nothing.score("grumble")[0] == 0


def test_toxicity_knows_every_telling_word(spark):
    rng = random.Random(13)
    rude = ["".join(x) for x in itertools.islice(itertools.product("bdgk", "aeiou", "lmnr", "aeiou"), 300)]
    rows = [(i, " ".join(rude[(2 * i + j) % 300] for j in range(20)), 1) for i in range(150)]
    rows += [(150 + i, words(rng, 30), 0) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.select("doc_id", "toxic"))
    assert all(model.score(word)[0] >= 0.5 for word in rude)


class Counting:
    """Stands in for a model and scores a text by how many it has seen."""
    seen = 0

    def score(self, text):
        self.seen += 1
        return float(self.seen), []


def test_toxicity_model_is_loaded_once_per_worker(spark):
    one_each = spark.createDataFrame(spark.sparkContext.parallelize([("a",)] * 64, 64), "text string")
    found = one_each.select(toxicity.toxicity("text", Counting())["score"].alias("s"))
    assert found.agg(F.max("s")).first()[0] > 1  # 64 tasks of one text on far fewer workers


def test_workers_drop_a_tokenizer_that_is_not_in_use(spark):
    def held(batches):
        gc.collect()
        encoders = sum(type(x).__name__ == "TextEncoder" for x in gc.get_objects())
        yield from (b.assign(id=encoders) for b in batches)

    encoded = docs_of(spark, ["one two"] * 16).repartition(8).select(tokens.token_ids("text", tokens.SharedTokenizer(spark)).alias("ids"))
    assert encoded.where("length(ids) > 0").count() == 16
    assert spark.range(0, 64, 1, 16).mapInPandas(held, "id long").agg(F.max("id")).first()[0] == 0


@pytest.mark.parametrize("use", [
    lambda spark: tokens.SharedTokenizer(spark), lambda spark: toxicity.toxicity("text", Counting()),
    lambda spark: simhash.fingerprints("text", 4), lambda spark: secret_scan.secret_spans("text", None)])
def test_workers_get_texts_in_small_batches(spark, use):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    use(spark)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))  # 16 MB
    sizes = texts.mapInPandas(lambda batches: (b.text.str.len().agg(["sum"]).to_frame("n") for b in batches), "n long").collect()
    assert sum(n for n, in sizes) == 16_000_000 and max(n for n, in sizes) < 5_000_000


def test_simhash_cells_are_not_gathered_in_the_driver(spark):
    prints = spark.range(10).select("id", F.xxhash64("id").alias("print"))
    plan = simhash.links(prints, 4)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_simhash_links_and_groups(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints):
        for bits in (1, 3, 4, 5):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.links(spark.createDataFrame(list(enumerate(signed)), "id long, print long"), 4).collect()
    want = {(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(prints), 2) if (a ^ b).bit_count() <= 4}
    assert {tuple(sorted(r)) for r in found} == want and len(found) == len(want)

    text = words(rng, 50)
    out = simhash.near_duplicates(docs_of(spark, [text, text.upper(), None, "", "one two", text])).orderBy("doc_id").collect()
    assert [r["component_id"] for r in out] == [0, 0, 2, 2, 4, 0] and out[2]["fingerprint"] == "0" * 16
    assert out[4]["fingerprint"] == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    out = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {out[i] for i in range(1, 41)} == {0} and out[101] == 100


def test_packing_plan_fills_every_slot_once():
    rng = random.Random(5)
    for histogram in (Counter(rng.randint(1, 64) for _ in range(5000)), Counter({3: 1000, 64: 2}), Counter({40: 9}), {}):
        slots = packing.plan_sequences(dict(histogram), 64)
        used, placed = Counter(), Counter()
        for length, first, count, sequence, offset in slots:
            placed[length] += count
            for i in range(count):
                for at in range(offset, offset + length):
                    used[sequence + i, at] += 1
        assert placed == Counter(histogram) and set(used.values()) <= {1} and all(at < 64 for _, at in used)
        total = sum(n * c for n, c in histogram.items())
        sequences = {s for s, _ in used}
        assert len(used) == total and (len(histogram) < 10 or len(sequences) <= math.ceil(total / 64) * 1.01 + 1)


def test_packed_pieces_and_token_files(spark):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(tokens.tokenizer_path())
    rng = random.Random(6)
    texts = [words(rng, 1500), None, "", "a  b \n c　d\n\ne.\nF's (g)", "x<|endoftext|> don't, é.", "twice", "twice", *(words(rng, n) for n in range(1, 40))]
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = docs_of(spark, texts)
    tokenizer = tokens.SharedTokenizer(spark)

    pieces = packing.cut_pieces(docs.select("doc_id", tokens.token_ids("text", tokenizer, 2).alias("ids")), 256)
    packed = packing.pack(pieces, 256, ["doc_id", "piece"]).orderBy("doc_id", "piece").collect()
    back: dict = {}
    for r in packed:
        assert r["length"] == len(r["ids"]) // 4 <= 256 and r["start"] == len(back.get(r["doc_id"], []))
        back.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert back == {i: [*x, 2] for i, x in enumerate(ids)}

    manifest = token_files.write_shards(docs.unionByName(docs.where("doc_id = 5")), tokenizer, end_id=0)
    read = token_files.read_documents(manifest).orderBy("start").collect()
    want = [*ids[:6], ids[5], *ids[6:]]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in read] == [[*x, 0] for x in want]
    shard = token_files.Shard(manifest.orderBy("shard").first()["path"])
    assert shard[0].tolist() == [*ids[0], 0]
    with pytest.raises(KeyError):
        shard[10 ** 12]
    assert token_files.read_documents(token_files.write_shards(docs.where("false"), tokenizer, 0)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(7).integers(-2 ** 62, 2 ** 62, 20_000))
    assert sorted(token_files.PerfectHash.of(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_url_rules(spark):
    rows = ["HTTPS://Sub.Example.org/es/1?q=1", "http://example.org/en/12", "http://notexample.org/es/", "x.org/a", None,
            "http://a.com/de/1", "http://a.com/fr/", "http://b.org", "http://b.net/x?y#z"]
    t = spark.createDataFrame([(i, u) for i, u in enumerate(rows)], "page_id int, url string")
    t = t.withColumns({"host": urls.host_of(F.col("url")), "path": urls.path_of(F.col("url"))})
    out = t.withColumn("rule", urls.rule_of(F.col("host"), F.col("path"), jobs.URL_RULES)).orderBy("page_id").collect()
    assert [r["rule"] for r in out] == ["example.org/es/", "example.org/en/1", "org/", None, None, "com/de/", "com/fr/", None, None]
    assert (out[0]["host"], out[0]["path"], out[3]["host"], out[8]["path"]) == ("sub.example.org", "/es/1", "", "/x")


def test_url_trees_on_held_out_urls(spark):
    known = spark.createDataFrame([*labelled_urls(4000, seed=1), (None, 1), ("http://x.org/", None)], "url string, blocked int")
    rows = [(u, y, "kept", 1.5, None) for u, y in labelled_urls(1000, seed=2)] + [(None, 0, None, None, None), ("no url", 0, "", 0.0, None)]
    asked = spark.createDataFrame(rows, "url string, blocked int, host string, length double, row string")
    judged = urls.classify(asked, known)
    assert judged.columns == [*asked.columns, "p_block"]
    got = judged.collect()
    assert len(got) == len(rows) and {r["host"] for r in got} == {"kept", None, ""}
    wrong = sum((r["p_block"] >= 0.5) != r["blocked"] for r in got)
    assert wrong <= 0.02 * len(rows)
    assert {r["p_block"] for r in urls.classify(asked, known.where("blocked = 0")).collect()} == {0.0}


def test_secret_models_tell_keys_from_identifiers(spark):
    docs = docs_of(spark, ["plain words of a text without anything", None, ""])
    model = secret_scan.train_on_corpus(docs)
    held_out = labelled_samples(3000, seed=3)
    found = Counter((random, model.is_random(v)) for v, random in held_out)
    assert found[False, True] < 0.01 * 3000 and found[True, True] > 0.99 * 3000
    ordinary = ["state-of-the-art", "getUserAccountById", "/usr/local/lib/python3", "2024-01-01T00", "+375-29-123-45-67", "-" * 20]
    assert not any(secret_scan.find_spans(f"see {v} there", model) for v in ordinary)


def test_mixing_meets_overlapping_targets(spark):
    assert mixing.target_words({"a": 10, "b": 100}, {"a": 1, "b": 1}, 100) == {"a": 20.0, "b": 80.0}
    taken = mixing.route({("a",): 100, ("a", "b"): 100, ("b",): 50}, {"a": 150.0, "b": 100.0})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 50}  # nothing is repeated while fresh text is left
    rng = random.Random(8)
    rows = [(i, [rng.choice("abc"), rng.choice([None, "a"])] if i % 2 else ["c"], rng.randint(0, 50)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    targets = lambda sizes: {s: 0.8 * n for s, n in sizes.items()}
    one = mixing.times_taken(docs, mixing.plan_mix(docs, targets)).collect()
    two = mixing.times_taken(docs.repartition(7), mixing.plan_mix(docs, targets)).collect()
    assert sorted((r["doc_id"], r["times"]) for r in one) == sorted((r["doc_id"], r["times"]) for r in two)
    assert len(one) == 2000 and max(r["times"] for r in one) <= 2


def test_mixing_goes_on_after_a_document_that_does_not_fit(spark):
    rng = random.Random(12)
    rows = [(i, ["a"], rng.randint(5, 600)) for i in range(500)] + [(500 + i, ["b"], 100) for i in range(9)] + [(600, ["a"], 0)]
    for long in range(1000, 1003):  # its place among the others is random
        docs = spark.createDataFrame([*rows, (long, ["a"], 100_000)], "doc_id long, sources array<string>, size long")
        goal = {"a": 90_000, "b": 450}
        got = mixing.times_taken(docs, mixing.plan_mix(docs, lambda sizes: goal)).groupBy(F.col("sources")[0].alias("s")).agg(
            F.sum(F.col("size") * F.col("times")).alias("n"))
        taken = {r["s"]: r["n"] for r in got.collect()}
        assert abs(taken["a"] - 90_000) <= 10 and taken["b"] in (400, 500)


def test_passages_against_brute_force(spark):
    rng = random.Random(9)
    shared = [words(rng, n) for n in (30, 50, 51, 120)]
    texts = [" ".join(rng.choice([words(rng, 40), rng.choice(shared)]) for _ in range(4)) for _ in range(60)]
    texts += [texts[3], None, "", "same " * 200, "same " * 120, texts[3] + " end"]
    owner: dict = {}
    split = [(t or "").split() for t in texts]
    for i, w in enumerate(split):
        for s in range(len(w) - 49):
            owner.setdefault(tuple(w[s:s + 50]), i)
    want = []
    for i, w in enumerate(split):
        gone = {s + k for s in range(len(w) - 49) if owner[tuple(w[s:s + 50])] < i for k in range(50)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    docs = docs_of(spark, texts)
    for sizes in ({}, {"shard_contexts": 20, "hot_contexts": 3}):
        got = passages.remove_repeats(docs, 50, **sizes).orderBy("doc_id").collect()
        assert [tuple(r) for r in got] == want
    assert passages.remove_repeats(docs.where("false")).count() == 0


def test_index_counts_symbols():
    x = np.random.default_rng(10).integers(0, 37, 1000)
    low, high = np.array([0, 10, 999]), np.array([1000, 500, 1000])
    below, upto = fm_index.WaveletMatrix(x).count(np.array([3, 36, 0]), low, high)
    assert [(b, u) for b, u in zip(below, upto)] == [((x[:a] == s).sum(), (x[:b] == s).sum()) for s, a, b in zip((3, 36, 0), low, high)]


def test_top_k_is_exact_with_ties(spark):
    rng = np.random.default_rng(11)
    x = rng.integers(-5, 6, (700, 4)).astype(float)
    x[100:300] = x[100]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(9999, [1.0])], "vec_id long, vector array<double>")
    got = nearest.top_k(rows, rows.where("vec_id % 50 = 0"), k=5, shard_rows=150, sample_rows=20)
    by = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got.collect()}
    for q in range(0, 700, 50):
        s = x @ x[q]
        want = [j for j in np.lexsort((np.arange(700), -s)) if j != q][:5]
        assert [by[q, k + 1] for k in range(5)] == [(j, int(s[j])) for j in want]
    assert nearest.top_k(rows.where("false"), rows.where("false")).count() == 0


def test_quality_measures_and_certified_cutoffs(spark):
    assert quality.measure(None)[:5] == quality.measure(" \n")[:5] == (0, 0, 0, 0, 0)
    assert quality.repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert quality.measure("a #b\na #b\n\n c")[:5] == (5, 7, 2, 1, 0)
    assert quality.at_most(0, 100, 0.01) == pytest.approx(0.99 ** 100)
    good, bad = quality.measure("plain words " * 3), quality.measure("## $$ %% " * 3)
    names = [c.split()[0] for c in quality._STATS.split(", ")]
    rows = [("en", 1, *good)] * 3000 + [("en", 0, *bad)] * 50 + [(None, 1, *good)] * 5 + [(None, 0, *bad)]
    stats = spark.createDataFrame(rows, ["lang", "quality", *names]).coalesce(1)
    cutoffs = quality.fit_cutoffs(stats, "lang")
    kept = {tuple(r)[:2]: r["k"] for r in stats.select("lang", "quality", quality.passes(stats, "lang", cutoffs).alias("k")).distinct().collect()}
    assert kept == {("en", 1): True, ("en", 0): False, (None, 1): True, (None, 0): True}


def test_quality_cutoffs_of_small_strata(spark):
    good, symbols, shouts = (quality.measure(x * 2) for x in ("plain words here ", "plain #words here ", "plain WORDS! here "))
    names = [c.split()[0] for c in quality._STATS.split(", ")]
    rows = [(s, 1, *good) for s in ("de", "fr", "es", None) for _ in range(86)]
    rows += [(s, 0, *bad) for s in ("de", "fr", "es", None) for bad in (symbols, shouts)]
    stats = spark.createDataFrame(rows, ["lang", "quality", *names])
    cutoffs = quality.fit_cutoffs(stats, "lang")
    kept = stats.groupBy("quality").agg(F.sum(quality.passes(stats, "lang", cutoffs).cast("int")).alias("k")).collect()
    assert {r["quality"]: r["k"] for r in kept} == {1: 4 * 86, 0: 0}


def test_quality_limit_holds_for_all_measures_together(spark):
    good, symbols, shouts = (quality.measure(x * 2) for x in ("plain words here ", "plain #words here ", "plain words! here "))
    names = [c.split()[0] for c in quality._STATS.split(", ")]
    rows = [("de", 1, *good)] * 920 + [("de", 1, *symbols)] * 30 + [("de", 1, *shouts)] * 30
    stats = spark.createDataFrame(rows, ["lang", "quality", *names])
    cutoffs = quality.fit_cutoffs(stats, "lang")
    rejected = stats.where(~quality.passes(stats, "lang", cutoffs)).count()
    assert rejected == 30  # either kind alone is under 5%, both are not
    assert quality.fit_cutoffs(stats.where("false"), "lang") == {}


def test_jobs_cover_their_tables(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{base}/documents.parquet").count()
    assert jobs.mix_document_sources(spark, base).count() == jobs.judge_document_quality(spark, base).count() == n


def test_source_mix_keeps_columns_of_clashing_names(spark):
    import corpus_pipeline
    rows = [(i, "one two three", f"s{i % 2}", ["mine"], i, f"q{i}") for i in range(40)] + [(99, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sources array<string>, times long, quotas string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.schema == docs.schema
    got = Counter((r["doc_id"], tuple(r["sources"] or ()), r["times"], r["quotas"]) for r in mixed.collect())
    assert set(got) <= {(r[0], tuple(r[3] or ()), r[4], r[5]) for r in rows} and max(got.values()) == 2


def test_packing_keeps_columns_of_clashing_names(spark):
    rows = [(i, 1 + i % 7, "f", "s", i, "p") for i in range(50)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, first string, sequence string, position long, `a.b` string")
    packed = packing.pack(pieces, 8, ["doc_id"])
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"] and {tuple(r)[:6] for r in packed.collect()} == set(rows)
