"""Word ids from a vocabulary table, without a tokenizer library.

The vocabulary holds every word with its count. Texts are encoded by a join with it,
so neither a plan nor a task has to hold the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import pad_truncate
from ..session import fresh_workspace
from ..sources.sinks import write_table

PADDING, UNKNOWN, START, END = range(4)


def words_of(text: Column | str) -> Column:
    """The longest runs of characters other than the space, in order."""
    return F.filter(F.split(text, " "), lambda w: w != "")


def build_vocabulary(texts: DataFrame, text: str = "text", first_id: int = END + 1) -> DataFrame:
    """word, id and count of every word in ``texts``. Ids rise from ``first_id`` by
    falling count, ties in binary order of the word."""
    spark = texts.sparkSession
    counts = texts.select(F.explode(words_of(text)).alias("word")).groupBy("word").agg(F.count("*").alias("count"))
    # The number holds the partition of a row in its upper and the place there in its lower 33 bits.
    placed = write_table(counts.orderBy(F.desc("count"), "word").withColumn("at", F.monotonically_increasing_id()),
                         fresh_workspace(spark, "ordered_words"))
    sizes = sorted(placed.groupBy(F.shiftright("at", 33).alias("part")).count().collect())  # one row per partition
    before, rows = first_id, []
    for part, n in sizes:
        rows.append((part, before))
        before += n
    starts = F.broadcast(spark.createDataFrame(rows, "part long, start long"))
    return placed.join(starts, F.shiftright("at", 33) == F.col("part")).select(
        "word", (F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).cast("int").alias("id"), "count")


def encode_words(rows: DataFrame, vocabulary: DataFrame, text: str = "text", length: int = 256) -> DataFrame:
    """``rows`` without ``text``, plus ``input_ids`` and ``attention_mask``: the start
    id, the ids of as many first words as fit, the end id, and padding to ``length``.
    Words that the vocabulary lacks are unknown."""
    spark = rows.sparkSession
    keep = [c for c in rows.columns if c != text]
    numbered = write_table(rows.select(*keep, F.slice(words_of(text), 1, length - 2).alias("__words"),
                                       F.monotonically_increasing_id().alias("__row")), fresh_workspace(spark, "rows_of_words"))
    places = numbered.select("__row", F.posexplode("__words").alias("at", "word"))
    found = places.join(vocabulary.select("word", "id"), "word", "left").select(
        "__row", F.struct("at", F.coalesce("id", F.lit(UNKNOWN)).alias("id")).alias("w"))
    encoded = found.groupBy("__row").agg(F.array_sort(F.collect_list("w")).alias("w"))
    ids = F.concat(F.array(F.lit(START)), F.coalesce("w.id", F.array().cast("array<int>")), F.array(F.lit(END)))
    padded, mask = pad_truncate("__ids", length, PADDING)
    return (numbered.join(encoded, "__row", "left").select(*keep, ids.alias("__ids"))
            .select(*keep, padded.alias("input_ids"), mask.alias("attention_mask")))
