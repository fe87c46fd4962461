"""A training corpus from raw documents, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays, secrets
are masked, sources are mixed to target weights, and what is left is packed into
training sequences. Each stage works on all that the one before it kept; every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm import jobs, mixing, secret_scan, simhash, toxicity
from salarium.llm.common import stored, table, word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples give less than an even chance of being toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity("text", model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document of the smallest doc_id.
    Rows of equal doc_id are one document; those without a doc_id stay."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle_words=4, max_bits=4)
    copies = groups.where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = secret_scan.redact(docs, secret_scan.train_on_corpus(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: a document that it
    repeats stands in as many rows."""
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size")), "mix-sizes")
    whole = docs.select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size"),
                        F.struct("*").alias("row"))  # keeps columns of any name apart
    taken = mixing.times_taken(whole, mixing.plan_mix(sized, jobs.source_targets))
    return taken.where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 1024 ids."""
    return jobs.packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to
    shared storage and read again by the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
