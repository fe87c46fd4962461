"""One job per operator: each applies it to its whole source table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (lines, mixing, nearest, negatives, packing, passages, prefix_trie, quality, secret_scan, simhash, token_files,
               tokens, toxicity, urls)
from .common import stored, table, word_count
from .url_samples import labelled_urls

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def find_document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind of fixed pattern, a digest of
    their spans, and all spans as ``kind:start:end`` (code points, end exclusive)."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans("text", secret_scan.train_on_corpus(docs)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, with the nearest labelled examples as evidence.
    A fifth of the documents, by a hash of the id, is held out from training."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    labels = table(spark, base_dir, "labels", "doc_id", "toxic").where(f"not ({HELD_OUT})")
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity("text", model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence")


def judge_page_urls(spark: SparkSession, base_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its URL: by the longest fitting rule, or else by
    trees that learned from ``labelled`` URLs (url, blocked), by default made-up ones."""
    if labelled is None:
        labelled = spark.createDataFrame(labelled_urls(20_000, seed=1), "url string, blocked int")
    pages = urls.classify(table(spark, base_dir, "pages", "page_id", "url"), labelled)
    pages = pages.withColumns({"host": urls.host_of(F.col("url")), "path": urls.path_of(F.col("url"))})
    pages = pages.withColumn("rule", urls.rule_of(F.col("host"), F.col("path"), URL_RULES))
    block = F.coalesce(F.col("rule").isin([r for r, v in URL_RULES.items() if v == "block"]), F.col("p_block") >= 0.5)
    return pages.select("page_id", "host", "path", "rule", F.when(block, "block").otherwise("allow").alias("verdict"))


def source_targets(sizes: dict) -> dict:
    """Target words: sources in the order of their names, null last, weigh 3, 1
    and 2 in turn and share 150% of all words, at most twice their own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    return mixing.target_words(sizes, weights, 1.5 * sum(sizes.values()))


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    docs = table(spark, base_dir, "documents", "doc_id", "source", "text")
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), word_count("text").alias("size")), "mix-sizes")
    taken = mixing.times_taken(sized, mixing.plan_mix(sized, source_targets))
    return taken.select("doc_id", "size", F.col("quotas")[0][1].cast("long").alias("source_size"),
                        F.col("quotas")[0][0].alias("target"), (F.col("size") * F.col("times")).alias("taken"))


def _whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors (largest inner product of components in 1/256
    steps) of every vector whose id is divisible by 50."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table(spark, base_dir, "embeddings", "vec_id", "embedding").where(finite)
    rows = rows.select("vec_id", _whole_numbers(F.col("embedding")).alias("vector"))
    return nearest.top_k(rows, rows.where("vec_id % 50 = 0"), k=5).select("query_id", "rank", "vec_id", "score")


def judge_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept: documents that
    are short or repeat themselves fail, the others are judged by cutoffs that
    labelled documents of the same language certify."""
    docs = table(spark, base_dir, "documents", "doc_id", "lang", "text")
    stats = stored(docs.select("doc_id", "lang", quality.text_stats("text").alias("s")).select("doc_id", "lang", "s.*"), "quality-stats")
    stats = stats.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
    labelled = stats.join(table(spark, base_dir, "labels", "doc_id", "quality"), "doc_id")
    cutoffs = quality.fit_cutoffs(labelled, "lang")
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & quality.passes(stats, "lang", cutoffs)).alias("kept"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, base_dir, "documents", "doc_id", "text"), shingle_words=4, max_bits=4)


def packed_tokens(docs: DataFrame, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place the ids in sequences of ``capacity``;
    one row per piece of a document, with a checksum of its ids."""
    tokenizer = tokens.SharedTokenizer(docs.sparkSession)
    ids = docs.select("doc_id", tokens.token_ids("text", tokenizer, end_id).alias("ids"))
    pieces = packing.cut_pieces(ids, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(stored(pieces, "token-pieces"), capacity, ["doc_id", "piece"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 ids."""
    return packed_tokens(table(spark, base_dir, "documents", "doc_id", "text"))


def export_document_tokens(spark: SparkSession, base_dir: str, end_id: int = 0) -> DataFrame:
    """Write every document's tokens to indexed binary files and read them back."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    manifest = token_files.write_shards(docs, tokens.SharedTokenizer(spark), end_id)
    return token_files.read_documents(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of 50 words or more which an
    earlier document holds, and a digest of the words that stay."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    return passages.remove_repeats(docs, length=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``vectors`` (vec_id, label,
    embedding), by inner products of components in 1/256 steps: for each of its five
    nearest rows of the same label, the five best rows of other labels that score at
    least 80% of that row and not more than it."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where(finite).select("vec_id", "label", _whole_numbers(F.col("embedding")).alias("vector"))
    return negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def remove_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document that stand in ten documents or more, and a digest of
    the lines that stay."""
    docs = table(spark, base_dir, "documents", "doc_id", "text")
    return lines.remove_common_lines(docs, min_documents=10, min_chars=1).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def summarize_conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of common beginnings, each with the text bytes that sharing
    saves below it and a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = prefix_trie.digest_ends(ends)
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
