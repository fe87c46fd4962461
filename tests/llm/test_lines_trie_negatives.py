"""Shared lines, the trie of conversation beginnings and hard negatives against brute
force. All texts, turns and vectors here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salarium.llm import lines, negatives, prefix_trie

TURNS = "conv_id long, turn int, role string, text string"


def test_common_lines_against_brute_force(spark):
    rng = random.Random(1)
    common = ["Home | About", " HOME | about\t", "", "  ", "É", "é", "x"]
    texts = ["\n".join(rng.choice([rng.choice(common), f"own {rng.randrange(40)}"]) for _ in range(rng.randint(1, 12))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(70, None), (71, ""), (None, "x\nlonely"), (None, None), (3, texts[3]), (3, "other\nx"),
                                                    (72, "x\n" * 3000 + "end")]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    for least, chars in ((5, 1), (5, 2), (3, 0), (10 ** 6, 1)):
        want = Counter()
        for i, text in rows:
            every = (text or "").split("\n")
            kept = [x for x in every if len(key(x)) < chars or len(held[key(x)]) < least]
            want[i, len(every), len(every) - len(kept), "\n".join(kept)] += 1
        docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "doc_id long, text string, lines int, gone string")
        got = lines.remove_common_lines(docs, least, chars)
        assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept"]
        assert Counter(tuple(r) for r in got.collect()) == want
    assert lines.remove_common_lines(docs.where("false")).count() == 0


def trie_by_brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    inner = {k[:-1] for k in members if k}
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += k not in inner
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1].encode()) if k else 0
    nodes = {(min(m), len(k), min(members[k[:-1]]) if k else None, len(m), children[k], leaves[k], saved[k]) for k, m in members.items()}
    ends = {(min(m), len(k)): sorted(c for c in m if len(conversations[c]) == len(k)) for k, m in members.items()}
    return nodes, {k: v for k, v in ends.items() if v}


@pytest.mark.parametrize("sketch_bits", [1, 22])
def test_trie_against_brute_force(spark, sketch_bits):
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice("aébc")) for _ in range(rng.randint(0, 5))] for c in range(-20, 150)}
    conversations |= {1000 + c: [("user", "same"), ("bot", "")] for c in range(1100)} | {5000: [("user", f"{i}") for i in range(300)], 5001: []}
    rows = [(c, i, role or None, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows = [(c, None if i == 0 else i, role, text) for c, i, role, text in rows] + [(None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5001, None]], "conv_id long")
    nodes, ends = prefix_trie.prefix_trie(turns, ids, max_sketch_bits=sketch_bits)
    want, want_ends = trie_by_brute_force(conversations)
    got = [tuple(r) for r in nodes.collect()]
    assert set(got) == want and len(got) == len(want)
    digests = {(r["conv_id"], r["depth"]): r["ends_sha256"] for r in prefix_trie.digest_ends(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in want_ends.items()}


def test_trie_without_conversations(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == prefix_trie.digest_ends(ends).count() == 0


def test_sketch_never_counts_too_few():
    digests = np.random.default_rng(3).integers(-2 ** 63, 2 ** 63 - 1, 3000)
    one, two = prefix_trie.CountMin(12), prefix_trie.CountMin(12)
    one.add(digests[:2000])
    two.add(digests[1000:])
    found = one.merged(two).estimate(digests)
    assert (found[1000:2000] == 2).all() and found.min() == 1 and (found[:1000] == 1).sum() > 300


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives_against_brute_force(spark, clustered):
    rng = np.random.default_rng(4)
    x = rng.integers(-6, 7, (500, 5))
    if clustered:
        x = rng.integers(-200, 200, (6, 5))[rng.integers(0, 6, 500)] + rng.integers(-2, 3, (500, 5))
    x[40:60], x[70] = x[40], 0
    labels = rng.integers(0, 4, 500)
    rows = [(i, int(y), [float(v) for v in a], "k") for i, (y, a) in enumerate(zip(labels, x))]
    odd = [(900, None, [1.0] * 5, None), (901, 1, None, None), (902, 1, [1.0, None], None), (903, 1, [float("nan")] * 5, None),
           (None, 1, [1.0] * 5, None), (7, int(labels[7]), [float(v) for v in x[7]], "copy"), (904, 9, [3.0, 1.0], None)]
    x = np.vstack([x, [3, 1, 0, 0, 0]])
    labels, ids = np.append(labels, 9), np.append(np.arange(500), 904)
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>, score string")
    for low, high in ((80, 100), (-50, 120)):
        want = set()
        for a in np.flatnonzero(ids % 10 == 0):
            score = x @ x[a]
            order = [j for j in np.lexsort((ids, -score)) if j != a]
            for p in [j for j in order if labels[j] == labels[a]][:3]:
                hard = [j for j in order if labels[j] != labels[a] and low * score[p] <= 100 * score[j] <= high * score[p]][:4]
                want |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[j]), int(score[p]), int(score[j])) for k, j in enumerate(hard)}
        got = [tuple(r) for r in negatives.hard_negatives(table, table.where("vec_id % 10 = 0"), 3, 4, low, high).collect()]
        assert set(got) == want and len(got) == len(want)
    assert negatives.hard_negatives(table.where("false"), table.where("false")).count() == 0


def test_angle_windows_leave_rows_out():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(8, 16)) * 100
    x = np.round(centers[rng.integers(0, 8, 4000)] + rng.normal(size=(4000, 16)))
    index = negatives.AngleIndex(np.arange(4000), np.zeros(4000, np.int64), x, by_label=False)
    best = x[5] @ x[5]
    low, high = index.windows(x[5], 0.95 * best, best, np.arange(len(index.first)))
    assert 0 < (np.maximum(high - low, 0)).sum() < 1500
