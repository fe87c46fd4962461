"""Small lookup tables: currency rates, category vocabularies, dimensions.

A lookup is inlined into the plan (as a literal map or a broadcast) only after
its size has been checked; beyond the bound it stays a normal join that AQE
plans from runtime sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is inlined into plans as a literal or broadcast.
MAX_INLINE_ROWS = 100_000


def bounded_collect(df: DataFrame, max_rows: int = MAX_INLINE_ROWS):
    """Rows of ``df`` if it has at most ``max_rows`` rows, else None.

    Reads at most ``max_rows + 1`` rows, so the check itself is bounded.
    """
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def sized_broadcast(df: DataFrame, max_rows: int = MAX_INLINE_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``max_rows``, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def literal_map(pairs, key_type: str = "string", value_type: str = "double") -> Column:
    """A literal map column from (key, value) pairs."""
    if not pairs:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    items = []
    for k, v in pairs:
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items).cast(f"map<{key_type},{value_type}>")


def rates_lookup(rates: DataFrame | dict) -> Column:
    """Currency -> rate map column from the ``currency_rates`` table (size-checked)."""
    if isinstance(rates, dict):
        return literal_map(sorted(rates.items()))
    rows = bounded_collect(rates.select("currency", "rate").where(F.col("currency").isNotNull()))
    if rows is None:
        raise ValueError("currency table too large to inline")
    return literal_map(sorted((r["currency"], float(r["rate"])) for r in rows))


def vocabulary_table(vocab_lists: DataFrame) -> DataFrame:
    """(feature, value, code, width): a value's code is its zero-based position
    in the list of its feature, the last one when listed twice; width is the
    list length with repeats counted. Null elements are left out."""
    exploded = vocab_lists.select(
        "feature", F.size("entries").alias("width"),
        F.posexplode("entries").alias("pos", "value"))
    return (exploded.where(F.col("value").isNotNull())
            .groupBy("feature", "value")
            .agg(F.max("pos").cast("int").alias("code"), F.max("width").cast("int").alias("width"))
            .select("feature", "value", "code", "width"))


class Vocabulary:
    """Category vocabularies held as literal maps after a size check.

    The lists are read in one bounded collect; codes follow the same rule as
    ``vocabulary_table``: the last position of a value, nulls left out.
    """

    def __init__(self, vocab_lists: DataFrame, max_rows: int = MAX_INLINE_ROWS):
        rows = bounded_collect(vocab_lists.select("feature", "entries"), 1000)
        if rows is None or sum(len(r["entries"] or []) for r in rows) > max_rows:
            raise ValueError("vocabulary too large to inline")
        self.widths: dict[str, int] = {}
        self.codes: dict[str, dict[str, int]] = {}
        for r in rows:
            entries = list(r["entries"] or [])
            self.widths[r["feature"]] = len(entries)
            codes = self.codes.setdefault(r["feature"], {})
            for pos, value in enumerate(entries):
                if value is not None:
                    codes[value] = pos

    def width(self, feature: str) -> int:
        return self.widths[feature]

    def lookup(self, feature: str) -> Column:
        return literal_map(sorted(self.codes.get(feature, {}).items()), "string", "int")

    def code(self, feature: str, c: Column | str) -> Column:
        """Exact code of a value (case, spaces and Unicode form matter); null when unknown."""
        c = F.col(c) if isinstance(c, str) else c
        return F.try_element_at(self.lookup(feature), c)
