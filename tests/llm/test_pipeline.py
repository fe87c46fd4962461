"""Each stage of the corpus pipeline on small tables. All texts, labels and keys here
are made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, `odd.name` string"


def words(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)], DOCS)


def test_stages_from_toxic_texts_to_sequences(spark, tmp_path):
    rng = random.Random(1)
    plain = [words(rng, 60) for _ in range(200)]
    texts = plain + [f"{words(rng, 40)} grumble snarl {words(rng, 9)}" for _ in range(40)] + [plain[0], None, "", plain[1] + " end"]
    key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=40))
    texts.append(f"{words(rng, 30)} password = hunter2hunter2 and {key} there")
    docs = docs_of(spark, texts)
    labels = [(i, int(200 <= i < 240)) for i in range(240) if i % 4]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i in range(len(texts)) if not 200 <= i < 240}

    single = corpus_pipeline.drop_near_duplicates(spark, clean, "")
    kept = {r["doc_id"] for r in single.collect()}
    assert single.columns == docs.columns and {*range(200), 244} <= kept and 240 not in kept and 242 not in kept

    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_secrets(spark, single, "").collect()}
    assert set(masked) == kept and all(masked[i]["text"] == texts[i] for i in range(200))
    assert key not in masked[244]["text"] and "hunter2" not in masked[244]["text"] and masked[244]["n_chars"] == len(masked[244]["text"])

    packed = corpus_pipeline.pack_sequences(spark, single, "").collect()
    assert {r["doc_id"] for r in packed} == kept
    used = sorted((r["sequence_id"], r["offset"], r["length"]) for r in packed)
    for (s, at, n), (t, start, _) in zip(used, used[1:]):
        assert start == (at + n if s == t else 0) and at + n <= 1024
