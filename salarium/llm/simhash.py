"""Near-duplicates by SimHash.

Bit i of a fingerprint is set if it is set in over half of the hashes of the
text's word shingles. Two fingerprints are linked when few bits differ, and
linked documents form groups.

The search for links maps a fingerprint to the number of set bits in each of
its 2-bit segments. The Manhattan distance of two such vectors is never above
the number of differing bits. The segments are cut into three parts, so
fingerprints that differ in 4 bits or fewer have a part in which their vectors
are at most 1 apart. Each vector is therefore looked up in its own grid cell and
the cells one step away, part by part, and what meets there is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .common import limit_text_batches, stored

PART_BITS = (22, 22, 20)
MAX_BITS = 5  # with three parts, a distance of 6 may have no part within 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint. Letters A-Z count as a-z. A text shorter than a
    shingle is one shingle; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(text: Column | str, shingle_words: int) -> Column:
    """Column of the fingerprints of texts; never null."""
    limit_text_batches()

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return prints(text)


def _cells(print_: Column) -> Column:
    """Grid cells of a fingerprint: per part its segments' bit counts, two bits
    each, above them the number of the part."""
    cells, at = [], 0
    for i, bits in enumerate(PART_BITS):
        low = sum(1 << b for b in range(0, bits, 2))
        part = F.shiftrightunsigned(print_, at).bitwiseAND((1 << bits) - 1)
        cells.append(part.bitwiseAND(low) + F.shiftright(part, 1).bitwiseAND(low) + (i << 22))
        at += bits
    return F.array(*cells)


def _near_cells(cell: Column) -> Column:
    """A cell and those at Manhattan distance 1: one segment has a set bit more or less."""
    steps = F.array(*[F.lit(1 << b) for b in range(0, 22, 2)]).cast("array<bigint>")
    count = lambda step: F.pmod(F.floor(cell / step), F.lit(4))
    up = F.transform(F.filter(steps, lambda s: count(s) < 2), lambda s: cell + s)
    down = F.transform(F.filter(steps, lambda s: count(s) > 0), lambda s: cell - s)
    return F.concat(F.array(cell), up, down)


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints ``print`` with an ``id`` each; a pair
    is returned once, whatever the order of its ids. Each fingerprint has dozens of
    cells, far more than Spark expects from the size of ``prints``, so the join is told
    to shuffle: a broadcast would gather all cells in the driver.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    own = prints.select(F.col("id").alias("a"), F.col("print").alias("p"), F.explode(_cells(F.col("print"))).alias("cell"))
    near = own.select(F.col("a").alias("b"), F.col("p").alias("q"), F.explode(_near_cells(F.col("cell"))).alias("cell"))
    close = (F.col("p") < F.col("q")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_bits)
    return own.join(near.hint("merge"), "cell").where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id that links reach.

    Equal fingerprints are one node of the graph, so copies add no links.
    """
    rows = stored(docs.select("doc_id", fingerprints("text", shingle_words).alias("print")), "simhash-prints")
    nodes = stored(rows.groupBy("print").agg(F.min("doc_id").alias("id")), "simhash-nodes")
    groups = connected_components(links(nodes, max_bits))
    named = nodes.join(groups, nodes["id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
