"""Toxicity scores from the nearest labelled examples.

A model holds a bounded sample of labelled texts as TF-IDF vectors over all terms
that at least two of them share, stop words apart. A term is a word or its first four or five
letters, so inflected forms of a stem count as one. Terms that set the two labels
apart weigh five times as much as others, so that an insult counts for more than
the topic of a text. Search is exact: an inverted index gives the part of the
cosine that comes from rarer terms, blocks of examples with the largest weight of
each frequent term bound the rest, and only examples whose bound reaches the k-th
best are scored in full. The neighbours vote by their cosine, and isotonic
regression over leave-one-out votes turns votes into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import limit_text_batches, stored

_WORD = re.compile(r"\w+")
BLOCK = 64
FREQUENT = 0.03  # share of the examples above which a term is frequent, and a stop word unless it sets the labels apart
ORDINARY = 0.2  # weight of terms that do not set the labels apart


def _terms(word: str) -> set[str]:
    return {word, word[:4], word[:5]}


class BlockMaxIndex:
    """Exact cosine search over a bounded set of sparse unit vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int):
        """``vectors``: term numbers and weights of each example."""
        self.size = len(vectors)
        doc = np.repeat(np.arange(self.size, dtype=np.int32), [len(t) for t, _ in vectors])
        term = np.concatenate([t for t, _ in vectors] or [np.zeros(0)]).astype(np.int32)
        weight = np.concatenate([w for _, w in vectors] or [np.zeros(0)])
        often = np.flatnonzero(np.bincount(term, minlength=n_terms) > max(FREQUENT * self.size, 2))
        self.column = np.full(n_terms, -1, np.int32)  # of a frequent term in ``table``
        self.column[often] = np.arange(len(often))
        column = self.column[term]
        blocks = -(-self.size // BLOCK)
        self.table = np.zeros((blocks * BLOCK, len(often)))
        self.table[doc[column >= 0], column[column >= 0]] = weight[column >= 0]
        self.top = self.table.reshape(blocks, BLOCK, len(often)).max(axis=1)
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(term[rare], kind="stable")]
        self.doc, self.weight = doc[rare].astype(np.min_scalar_type(self.size)), weight[rare]
        self.start = np.searchsorted(term[rare], np.arange(n_terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[list, np.ndarray]:
        """The ``k`` examples of the largest positive cosine (ties: first ones) and their cosines."""
        column = self.column[terms]
        often, rare = column >= 0, terms[column < 0]
        column, often_weights = column[often], weights[often]
        first, n = self.start[rare], self.start[rare + 1] - self.start[rare]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        part = np.bincount(self.doc[at], self.weight[at] * np.repeat(weights[~often], n), minlength=len(self.table))
        bound = part + np.repeat(self.top[:, column] @ often_weights, BLOCK)
        bound[self.size:] = 0
        if skip >= 0:
            bound[skip] = 0

        def cosines(ids):
            return np.round(part[ids] + self.table[ids[:, None], column] @ often_weights, 9)

        guess = np.argpartition(-bound, min(k, self.size) - 1)[:k]
        least = cosines(guess).min() if bound[guess].min() > 0 else 0.0
        ids = np.flatnonzero((bound > 0) & (bound >= least - 1e-8))
        score = cosines(ids)
        order = np.lexsort((ids, -score))[:k]
        order = order[score[order] > 0]
        return ids[order].tolist(), score[order]


@dataclass
class ToxicityModel:
    """``score(text)`` gives the probability of label 1 and the examples behind it."""
    terms: dict[str, int]
    weights: np.ndarray
    index: BlockMaxIndex
    example_ids: list
    labels: np.ndarray
    k: int
    base_rate: float
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    known: dict = field(default_factory=dict, repr=False)  # term numbers of words met lately

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known terms of a text, rising, and how often each occurs."""
        words = Counter(_WORD.findall((text or "").lower()))
        found: dict[int, int] = {}
        for word, n in words.items():
            ids = self.known.get(word)
            if ids is None:
                if len(self.known) >= 200_000:
                    self.known.clear()
                ids = self.known[word] = tuple(self.terms[t] for t in _terms(word) if t in self.terms)
            for i in ids:
                found[i] = found.get(i, 0) + n
        t = np.fromiter(found.keys(), np.int32, len(found))
        order = np.argsort(t)
        return t[order], np.fromiter(found.values(), np.int32, len(found))[order]

    def vector(self, t: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w = (1 + np.log(n)) * self.weights[t]
        return t, w / max(np.sqrt((w * w).sum()), 1e-12)

    def vote(self, vector: tuple[np.ndarray, np.ndarray], skip: int = -1) -> tuple[float | None, list]:
        """Share of label 1 among the nearest examples, None without any."""
        if not len(vector[0]) or not self.index.size:
            return None, []
        ids, cosine = self.index.nearest(*vector, self.k, skip)
        return (float(cosine @ self.labels[ids] / cosine.sum()) if len(ids) else None), ids

    def score(self, text: str | None) -> tuple[float, list]:
        vote, ids = self.vote(self.vector(*self.counts(text)))
        return self.base_rate if vote is None else float(np.interp(vote, *self.steps)), [self.example_ids[i] for i in ids]


def _isotonic(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step means of the labels by vote (pool adjacent violators), as points to interpolate."""
    pools: list[list[float]] = []  # sum of labels, count, sum of votes
    values, at = np.unique(votes, return_inverse=True)
    sums, counts = np.bincount(at, labels), np.bincount(at)
    for v, s, n in zip(values, sums, counts):
        pools.append([s, n, v * n])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    p = np.array(pools)
    return p[:, 2] / p[:, 1], (p[:, 0] + 0.5 * labels.mean()) / (p[:, 1] + 0.5)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 12_000, k: int = 15) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``max_examples`` labelled rows are used, those of the lowest hash of
    doc_id, which bounds what the model holds. Copies of a text count once, with
    label 1 if any of them has it; rows with a null doc_id or label are skipped and
    a null text is empty. With no labelled rows every score is 0.
    """
    limit_text_batches()
    ids = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
           .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id")
                      .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")), "toxicity-examples")

    def document_counts(batches):
        seen, toxic = Counter(), Counter()
        for b in batches:
            for text, label in zip(b.text, b.toxic):
                own = set().union(*map(_terms, set(_WORD.findall(text.lower()))))
                seen.update(own)
                if label:
                    toxic.update(own)
        if seen:
            yield pd.DataFrame({"term": list(seen), "n": list(seen.values()), "hit": [toxic[t] for t in seen]})

    n, positive = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = _weighed_terms(examples.mapInPandas(document_counts, "term string, n long, hit long"), n, positive).toArrow()
    terms = {t: i for i, t in enumerate(chosen["term"].to_pylist())}
    model = ToxicityModel(terms, chosen["weight"].to_numpy(), BlockMaxIndex([], len(terms)), [], np.zeros(0), k,
                          positive / n if n else 0.0)

    def vectors(batches):
        for b in batches:
            counts = [model.counts(t) for t in b.text]
            yield pd.DataFrame({"doc_id": b.doc_id, "toxic": b.toxic, "term": [t for t, _ in counts], "n": [n for _, n in counts]})

    kind = dict(examples.dtypes)["doc_id"]
    rows = examples.mapInPandas(vectors, f"doc_id {kind}, toxic int, term array<int>, n array<int>").orderBy("doc_id").toArrow()
    found = [model.vector(t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(rows["term"], rows["n"])]
    model.index = BlockMaxIndex(found, len(terms))
    model.example_ids, model.labels = rows["doc_id"].to_pylist(), rows["toxic"].to_numpy()
    votes = [(v, y) for i, (x, y) in enumerate(zip(found, model.labels)) if (v := model.vote(x, skip=i)[0]) is not None]
    if votes:
        model.steps = _isotonic(*map(np.array, zip(*votes)))
    unknown = model.labels[[not len(t) for t, _ in found]] if found else model.labels
    model.base_rate = float((unknown.sum() + model.base_rate) / (len(unknown) + 1))
    return model


def _weighed_terms(counts: DataFrame, n: int, positive: int) -> DataFrame:
    """Terms of at least two texts, without stop words, and their weight: the inverse document frequency,
    in full for terms at least twice as frequent in texts of label 1 by the likelihood
    ratio test against chance, corrected for the number of terms tested."""
    def part(observed, expected):
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    hit, seen, rate = F.col("hit"), F.col("n"), positive / max(n, 1)
    shared = stored(counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("hit").alias("hit")).where("n >= 2"), "toxicity-terms")
    least = 2 * np.log(20 * max(shared.where("n >= 3").count(), 1))
    telling = F.lit(False)
    if 0 < positive < n:
        g2 = 2 * (part(hit, seen * rate) + part(seen - hit, seen * (1 - rate)))
        telling = (seen >= 3) & (g2 >= float(least)) & (hit >= 2 * rate * seen)
    idf = F.log((1 + n) / (1 + seen)) + 1
    return (shared.where(telling | (seen <= max(FREQUENT * n, 2))).orderBy("term")
            .select("term", (idf * F.when(telling, 1.0).otherwise(ORDINARY)).alias("weight")))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Struct of ``score`` (probability of label 1) and ``evidence`` (doc_ids of
    the nearest examples, nearest first) of each text. A Python worker loads the model
    once for all its tasks; as part of the function it would hold it twice."""
    limit_text_batches()
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<score: double, evidence: array<string>>")
    def scored(texts: pa.Array) -> pa.Array:
        score = shared.value.score
        rows = [score(t.as_py()) for t in texts]  # one text at a time, without a copy of all
        return pa.StructArray.from_arrays([pa.array([s for s, _ in rows], pa.float64()),
                                           pa.array([[str(i) for i in e] for _, e in rows], pa.list_(pa.string()))], ["score", "evidence"])
    return scored(text)
