"""Quality rules whose cutoffs keep a promise about good documents.

Each rule rejects a document when a measure of its text reaches a cutoff. The
cutoffs come from labelled documents: per stratum they are lowered one at a time,
in an order fixed beforehand, for as long as an exact binomial test shows that the
share of good documents rejected by all rules together stays under a limit. As the
first failure ends the search, a stratum needs no correction for the number of
cutoffs tested; the error level is shared by the strata (Bonferroni), so with that
confidence all promises hold at once. Too few labelled documents give no cutoff,
and nothing is rejected.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
STEPS = 50  # cutoffs are multiples of 1 / STEPS
_UPPER = re.compile(r"[^\W\d_a-z]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)

MEASURES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / n_words",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
}

_STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_exclamations long")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an 8-word window found at least twice among ``words``."""
    n = len(words) - REPEAT_WINDOW + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    w = h[:n].copy()
    for j in range(1, REPEAT_WINDOW):
        w = w * _MIX + h[j:j + n]
    s = np.sort(w)
    twice = s[1:][s[1:] == s[:-1]]
    if not len(twice):
        return 0
    starts = np.nonzero(np.isin(w, twice))[0]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + REPEAT_WINDOW, -1)
    return int((edge.cumsum() > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The counts in ``_STATS`` of one text; null and empty texts give zeros."""
    text = text or ""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(c.isupper() for run in _UPPER.findall(text) for c in run), text.count("!"))


def text_stats(text: Column | str) -> Column:
    """Struct of the counts that the rules use."""
    @F.pandas_udf(_STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in _STATS.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names)
    return stats(text)


def _shares() -> Column:
    """Array of the measures as steps of 1 / STEPS, each from 0 to STEPS."""
    one = [f"cast(floor(least(1.0, coalesce(try_divide(1.0 * {x.split(' / ')[0]}, {x.split(' / ')[1]}), 0.0)) * {STEPS}) as int)"
           for x in MEASURES.values()]
    return F.expr(f"array({', '.join(one)})")


def at_most(x: int, n: int, p: float) -> float:
    """P(X <= x) for X binomial of n trials with probability p."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(x + 1)]
    top = max(logs)
    return min(1.0, exp(top) * sum(exp(v - top) for v in logs))


def fit_cutoffs(stats: DataFrame, stratum: str, max_false_rejection: float = 0.05, error: float = 0.05) -> dict:
    """Cutoffs per stratum: a list with one step per measure, or None for no cutoff.

    ``stats`` holds labelled documents with the columns of ``text_stats``, the
    column ``stratum`` and ``quality`` (1: good). A null stratum is one of its
    own. At most ``max_false_rejection`` of the good documents of a stratum are
    rejected, but for a chance of ``error`` that any such promise fails.
    """
    vectors = stored(stats.where("quality = 1").groupBy(F.col(stratum).alias("s"), _shares().alias("steps")).count(), "quality-steps")
    rows = (vectors.select("s", "count", F.posexplode("steps").alias("m", "step"))
            .groupBy("s", "m", "step").agg(F.sum("count").alias("n")).collect())  # strata x measures x STEPS rows at most
    seen: dict = {}
    for r in rows:
        seen.setdefault(r["s"], np.zeros((len(MEASURES), STEPS + 1), np.int64))[r["m"], r["step"]] = r["n"]
    if not seen:
        return {}
    everywhere = sum(seen.values())
    orders = {s: _order(everywhere - table) for s, table in seen.items()}

    # The place in the order at which a document is first rejected, if any.
    places = [(s, np.argsort([m * STEPS + step - 1 for m, step in order]).tolist()) for s, order in orders.items()]
    kind = vectors.schema["s"].dataType.simpleString()
    ordered = F.broadcast(vectors.sparkSession.createDataFrame(places, f"stratum {kind}, places array<int>"))
    first = F.expr(f"array_min(transform(steps, (step, m) -> if(step > 0, places[m * {STEPS} + step - 1], null)))")
    hits = (vectors.join(ordered, F.col("s").eqNullSafe(F.col("stratum"))).groupBy("s", first.alias("place"))
            .agg(F.sum("count").alias("n")).where("place is not null").collect())
    rejected = {s: np.zeros(len(order), np.int64) for s, order in orders.items()}
    for r in hits:
        rejected[r["s"]][r["place"]] = r["n"]
    cutoffs = {}
    for s, order in orders.items():
        passed = order[:_certified(rejected[s].cumsum(), int(seen[s][0].sum()), max_false_rejection, error / len(seen))]
        cutoffs[s] = [min((step for i, step in passed if i == m), default=None) for m in range(len(MEASURES))]
    return cutoffs


def _order(elsewhere: np.ndarray) -> list[tuple[int, int]]:
    """All cutoffs as (measure, step), those first that reject the fewest good
    documents of the other strata. The stratum's own documents have no say, so
    the tests on them stay valid."""
    rejected = elsewhere[:, ::-1].cumsum(axis=1)[:, ::-1]
    return sorted(((m, step) for m in range(len(MEASURES)) for step in range(1, STEPS + 1)),
                  key=lambda c: (rejected[c], -c[1], c[0]))


def _certified(rejected: np.ndarray, n: int, risk: float, level: float) -> int:
    """How many cutoffs pass before the first failure; ``rejected`` never falls,
    and more rejections never pass where fewer fail."""
    return bisect_left(rejected, True, key=lambda x: x > n * risk or at_most(int(x), n, risk) > level)


def passes(stats: DataFrame, stratum: str, cutoffs: dict) -> Column:
    """True where no measure reaches the cutoff of the row's stratum. Strata
    without labelled documents have no cutoffs and pass."""
    ok = F.lit(True)
    shares = _shares()
    for s, steps in cutoffs.items():
        fails = [shares[i] >= c for i, c in enumerate(steps) if c is not None]
        if fails:
            any_fails = fails[0]
            for f in fails[1:]:
                any_fails = any_fails | f
            ok = ok & ~(stats[stratum].eqNullSafe(F.lit(s)) & any_fails)
    return ok
