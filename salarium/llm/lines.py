"""Removal of lines that many documents share, such as menus, headers and notices.

Every line is reduced to the hash of its key: the line without white space at its
ends and with A-Z in lower case. The documents that hold a key are counted over the
whole table, and the lines of keys that too many hold go from all of them. Only
hashes and positions are shuffled for that, not texts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import null_safe_join
from .common import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def remove_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """doc_id, n_lines, n_dropped and ``kept``, the lines left joined by line feeds,
    for every row of ``docs`` (doc_id, text).

    Lines go if at least ``min_documents`` documents hold their key and the key has
    ``min_chars`` characters or more. A null text is empty, and an empty text is one
    empty line. ``doc_id`` tells documents apart: rows that share one, null
    included, count as one document. Other columns are ignored.
    """
    whole = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    each = whole.select("doc_id", "digest", F.posexplode("lines").alias("at", "line")).withColumn("key", line_key(F.col("line")))
    # Two hashes: among very many lines, a single one of 64 bits would meet another's by chance.
    hashes = stored(each.where(F.length("key") >= min_chars)
                    .select("doc_id", "digest", "at", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")), "line-hashes")
    # Written first, so that the joins below know the size of what they could broadcast.
    common = stored(hashes.select("doc_id", "h1", "h2").distinct().groupBy("h1", "h2").count()
                    .where(F.col("count") >= min_documents).select("h1", "h2"), "common-lines")
    gone = stored(hashes.join(common, ["h1", "h2"], "left_semi")
                  .groupBy("doc_id", "digest").agg(F.collect_set("at").alias("gone")), "dropped-lines")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    found = null_safe_join(whole, gone, ["doc_id", "digest"], "left")
    return found.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_dropped"),
                        F.array_join(F.when(F.col("gone").isNull(), F.col("lines"))
                                     .otherwise(F.transform(left, lambda i: F.get("lines", i))), "\n").alias("kept"))
