"""Secret scan: fixed patterns plus two character Markov models.

The patterns find assigned passwords and keys, access-key ids and long
hexadecimal strings. The models score every other long run of key characters:
one learns how random strings continue from character to character, the other
how ordinary identifiers do, and a run whose log-likelihood ratio passes a
threshold is reported as ``random``.

The models are trained on labelled strings, by default made-up ones. Together
with the running text of the corpus, the ordinary ones give a second model of what is
ordinary, and a run has to be unlikely for both. Training only adds up a transition table per class, over all
rows. The threshold lies between the scores of both classes of held-out samples.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import limit_text_batches
from .secret_samples import labelled_samples

KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(_SYMBOLS) + 1  # 0 stands for the start and the end of a run
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(_SYMBOLS.encode(), np.uint8)] = np.arange(1, _N)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by start and then by kind as listed in ``KINDS``."""
    found = []
    lower = text.lower()
    if any(h in lower for h in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _runs(text: str, spans) -> tuple[list[re.Match], list[re.Match]]:
    """Long runs of key characters: those that a pattern covers in part, and the others."""
    inside, outside = [], []
    for m in _RUN.finditer(text):
        hit = any(s < m.end() and m.start() < e for _, s, e in spans)
        (inside if hit else outside).append(m)
    return inside, outside


def _transitions(runs: list[str]) -> np.ndarray:
    """How often each symbol follows each other one, run starts and ends included."""
    codes = _CODE[np.frombuffer(f" {' '.join(runs)} ".encode(), np.uint8)]
    return np.bincount(codes[:-1] * _N + codes[1:], minlength=_N * _N) if runs else np.zeros(_N * _N, np.int64)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio (random over ordinary) of each transition, a row for each
    model of ordinary runs, and the least sum over a run that counts as a secret."""
    ratio: np.ndarray
    threshold: float = 12.0

    @classmethod
    def of_counts(cls, random: np.ndarray, *ordinary: np.ndarray, smoothing: float = 1.0,
                  threshold: float = 12.0) -> SecretModel:
        """Rare steps fall back on how often a symbol occurs at all in ordinary runs;
        a random string may go on with any symbol."""
        def log_p(counts, any_symbol):
            c = counts.reshape(_N, _N) + smoothing * _N * any_symbol
            return np.log(c / c.sum(axis=1, keepdims=True)).ravel()
        seen = [o.reshape(_N, _N).sum(axis=0) + 0.5 for o in ordinary]
        return cls(np.array([log_p(random, 1 / _N) - log_p(o, s / s.sum()) for o, s in zip(ordinary, seen)]), threshold)

    def score(self, run: str) -> float:
        codes = _CODE[np.frombuffer(f" {run} ".encode("ascii", "replace"), np.uint8)]
        return float(self.ratio[:, codes[:-1] * _N + codes[1:]].sum(axis=1).min())

    def is_random(self, run: str) -> bool:
        return self.score(run) >= self.threshold

    def calibrated(self, held_out: list[tuple[str, bool]]) -> SecretModel:
        """The same model with its threshold halfway between the highest scores of
        ordinary samples and the lowest of random ones, leaving out one in a thousand."""
        scores = {kind: [self.score(v) for v, random in held_out if random == kind] for kind in (False, True)}
        return SecretModel(self.ratio, float(np.quantile(scores[False], 0.999) + np.quantile(scores[True], 0.001)) / 2)


def train(samples: DataFrame, threshold: float = 12.0) -> SecretModel:
    """Fit both models on labelled runs: ``value`` string, ``random`` boolean.

    Characters outside the key alphabet count as a run's end; null values are
    skipped. Without samples of a class its model is uniform.
    """
    def counts(batches):
        total = np.zeros((2, _N * _N), np.int64)
        for b in batches:
            for kind in (False, True):
                values = b.value[(b.random == kind) & b.value.notna()]
                total[int(kind)] += _transitions([v.encode("ascii", "replace").decode() for v in values])
        yield _table_rows(total)
    ordinary, random = _collect_table(samples.select("value", "random").mapInPandas(counts, _TABLE))
    return SecretModel.of_counts(random, ordinary, threshold=threshold)


def train_on_corpus(docs: DataFrame, samples: list[tuple[str, bool]] | None = None,
                    held_out: list[tuple[str, bool]] | None = None) -> SecretModel:
    """Fit the models on labelled ``samples`` (string, random or not), together with
    every long run of ``docs.text``: those that a fixed pattern covers are random,
    the others are ordinary text. ``held_out`` samples set the threshold."""
    limit_text_batches()
    samples, held_out = samples or labelled_samples(20_000, seed=1), held_out or labelled_samples(5_000, seed=2)

    def counts(batches):
        total = np.zeros((2, _N * _N), np.int64)
        for b in batches:
            random, ordinary = [], []
            for text in b.text.dropna():
                spans = pattern_spans(text)
                inside, outside = _runs(text, spans)
                random += [m[0] for m in inside]
                ordinary += [m[0] for m in outside]
            total += [_transitions(ordinary), _transitions(random)]
        yield _table_rows(total)
    text = _collect_table(docs.select("text").mapInPandas(counts, _TABLE))
    known = [_transitions([v for v, random in samples if random == kind]) for kind in (False, True)]
    # The corpus may hold few kinds of keys, so they count for no more than the samples.
    found = text[1] * min(1.0, known[1].sum() / max(text[1].sum(), 1))
    return SecretModel.of_counts(known[1] + found, known[0], known[0] + text[0]).calibrated(held_out)


_TABLE = "random int, step int, n long"


def _table_rows(total: np.ndarray) -> pd.DataFrame:
    kind, step = np.nonzero(total)
    return pd.DataFrame({"random": kind, "step": step, "n": total[kind, step]})


def _collect_table(tables: DataFrame) -> np.ndarray:
    total = np.zeros((2, _N * _N), np.int64)
    for r in tables.groupBy("random", "step").agg(F.sum("n").alias("n")).collect():  # 2 x 68 x 68 rows at most
        total[r["random"], r["step"]] = r["n"]
    return total


def find_spans(text: str | None, model: SecretModel) -> list[tuple[str, int, int]]:
    """All secret spans of one text (code points, end exclusive), by start and kind.

    The model only adds runs that no fixed pattern touches. Null is an empty text.
    """
    if not text:
        return []
    spans = pattern_spans(text)
    added = [("random", *m.span()) for m in _runs(text, spans)[1] if model.is_random(m[0])]
    return sorted(spans + added, key=lambda s: (s[1], KINDS.index(s[0]))) if added else spans


def secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Column of the secret spans of each text; never null."""
    limit_text_batches()

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, model)] for t in texts],
                         dtype=object)
    return spans(text)


def redact(docs: DataFrame, model: SecretModel, mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other rows
    and columns stay as they are, null texts stay null. Overlapping spans are
    replaced by one mark."""
    limit_text_batches()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([_without(t, find_spans(t, model), mark) for t in texts], dtype=object)
    return docs.withColumn("text", clean("text"))


def _without(text: str | None, spans, mark: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]
