"""Shared inputs of the jobs: source tables, parameters and derived stages."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from .. import __version__
from ..functions.stopwords import default_stop_words
from ..operators.ingest import ingest
from ..operators.lookup import Vocabulary, rates_lookup
from ..operators.prepare import Bounds, preprocess, preprocess_sources
from ..session import workspace
from ..sources.tables import Tables

# Publication-date cutoff used when a job is run without one.
DEFAULT_CUTOFF = "2025-01-01"


@dataclass
class Params:
    """Job parameters with the pipeline's defaults."""
    cutoff: str | dt.date = DEFAULT_CUTOFF
    bounds: Bounds = field(default_factory=Bounds)
    stop_words: tuple[str, ...] | None = None
    holdout: float = 0.3
    test_share: float = 0.5
    seed: int = 2002
    strata: int = 10


class Context:
    """Lazy access to the tables of one folder and the stages derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, params: Params | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.params = params or Params()
        self.t = Tables(spark, base_dir)

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        sw = self.params.stop_words
        return tuple(sw) if sw is not None else default_stop_words()

    @cached_property
    def vocab(self) -> Vocabulary:
        return Vocabulary(self.t.vocab_lists)

    @cached_property
    def rates(self) -> Column:
        return rates_lookup(self.t.currency_rates)

    def raw(self) -> DataFrame:
        """Rows of ingestion for the cutoff."""
        return ingest(self.t.vacancy, self.t.vacancy_roles, self.t.job_role, self.params.cutoff)

    def preprocessed(self) -> DataFrame:
        """Model rows straight from the sources (one fused plan)."""
        return preprocess_sources(self.t.vacancy, self.t.vacancy_roles, self.t.job_role,
                                  self.vocab, self.rates, self.params.cutoff,
                                  self.stop_words, self.params.bounds)

    def preprocess(self, raw: DataFrame) -> DataFrame:
        return preprocess(raw, self.vocab, self.rates, self.stop_words, self.params.bounds)

    def out(self, *parts: str) -> str:
        """Stable output folder of this source folder and these parameters under the
        shared workspace, so state kept for one cutoff never answers for another.

        The folder is versioned with the package, so stream checkpoints, merged
        tables and logs written by another version are never resumed.
        """
        tag = hashlib.sha1(f"{self.base_dir.rstrip('/')} {self.params!r}".encode()).hexdigest()[:10]
        return workspace(self.spark, f"v{__version__}", tag, *parts)
