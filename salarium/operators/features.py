"""Model inputs: subword token ids, hashed text vectors, category vectors.

Tokenization is the one step that needs a Python library: it runs as an
Arrow-batched pandas UDF, with the tokenizer definition shipped once per
executor through a broadcast variable and loaded once per Python worker.
Whole texts are tokenized; only the produced ids are cut to the model window.
Texts are encoded one after another, as the library's result for a text takes many
times the memory of its ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import HashingTF, IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import join_text
from ..functions.vectors import category_vector, log_target, pad_truncate
from ..session import checkpoint_root
from .lookup import Vocabulary

DEFAULT_TOKENIZER = "word_bpe_49k.json"
START_TOKEN = "<|startoftext|>"
END_TOKEN = "<|endoftext|>"

_LOADED: dict[str, object] = {}  # tokenizers of this Python worker by their definition


def _tokenizer_json(name_or_path: str) -> str:
    """A tokenizer file by its path, or by its name in the folder that the environment
    variable TOKENIZER_DIR names."""
    path = name_or_path if os.path.isabs(name_or_path) else os.path.join(os.environ["TOKENIZER_DIR"], name_or_path)
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def token_ids(spark: SparkSession, text: Column, tokenizer: str = DEFAULT_TOKENIZER,
              max_length: int = 256) -> Column:
    """``array<int>`` of subword ids: start token, ids of the whole text cut to
    ``max_length - 2``, end token. Null text is tokenized as empty."""
    bc = spark.sparkContext.broadcast(_tokenizer_json(tokenizer))
    budget = max_length - 2

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts):
        import pandas as pd
        from tokenizers import Tokenizer
        tok = _LOADED.get(bc.value)
        if tok is None:
            tok = _LOADED[bc.value] = Tokenizer.from_str(bc.value)
        start, end = tok.token_to_id(START_TOKEN), tok.token_to_id(END_TOKEN)

        def ids(text):
            encoding, = tok.encode_batch_fast([text], add_special_tokens=False)
            return np.array([start, *encoding.ids[:budget], end], np.int32)
        return pd.Series([ids(t) for t in texts.fillna("")], dtype=object)

    return encode(text)


def tokenize(df: DataFrame, title: str = "title", description: str = "description",
             tokenizer: str = DEFAULT_TOKENIZER, max_length: int = 256) -> DataFrame:
    """Add ``input_ids`` and ``n_tokens`` for the text title + ' ' + description."""
    ids = token_ids(df.sparkSession, join_text(title, description), tokenizer, max_length)
    return df.withColumn("input_ids", ids).withColumn("n_tokens", F.size("input_ids"))


def hashed_text_vectors(df: DataFrame, text: Column, width: int = 256, out: str = "text_vector",
                        idf: bool = True, keep: Sequence[str] = ("id",)) -> DataFrame:
    """The columns ``keep`` and a fixed-width L2-normalised TF-IDF vector of the words
    of ``text``, as ``array<float>`` (hashing keeps the width fixed without a
    vocabulary pass). Only these columns and the word counts are written in between."""
    words = F.when(text.isNull() | (text == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(text, " "))
    d = df.withColumn("__words", words)
    d = HashingTF(inputCol="__words", outputCol="__tf", numFeatures=width).transform(d).select(*keep, "__tf")
    vec_col = "__tf"
    if idf:
        # Fitting IDF and applying it are two passes: cut the lineage first so
        # the (costly) text preparation upstream runs once.
        checkpoint_root(d.sparkSession)
        d = d.checkpoint()
        d = IDF(inputCol="__tf", outputCol="__tfidf").fit(d).transform(d)
        vec_col = "__tfidf"
    d = Normalizer(inputCol=vec_col, outputCol="__norm", p=2.0).transform(d)
    return d.withColumn(out, vector_to_array("__norm", "float32")) \
        .drop("__tf", "__tfidf", "__norm")


def with_category_vector(df: DataFrame, vocab: Vocabulary,
                         codes: tuple[str, ...] = ("experience", "employment", "role"),
                         out: str = "features") -> DataFrame:
    """Rows with all codes set, plus the one-hot ``array<float>`` of widths taken
    from the vocabulary lists (repeats counted)."""
    sizes = [vocab.width(c) for c in codes]
    ok = None
    for c in codes:
        e = F.col(c).isNotNull()
        ok = e if ok is None else ok & e
    return df.where(ok).withColumn(out, category_vector(list(codes), sizes))


def examples_from_tokens(df: DataFrame, vocab: Vocabulary, max_length: int = 256,
                         pad_id: int = 0) -> DataFrame:
    """(id, input_ids, attention_mask, features, label) from rows that already
    carry ``input_ids``; rows without all codes are left out."""
    rows = with_category_vector(df, vocab)
    ids, mask = pad_truncate("input_ids", max_length, pad_id)
    return rows.select("id", ids.alias("input_ids"), mask.alias("attention_mask"), "features",
                       log_target("salary").alias("label"))


def training_examples(df: DataFrame, vocab: Vocabulary, tokenizer: str = DEFAULT_TOKENIZER,
                      max_length: int = 256, pad_id: int = 0) -> DataFrame:
    """(id, input_ids, attention_mask, features, label) for rows with all codes
    and both texts present: padded ids and mask of title + ' ' + description,
    one-hot categories and ``ln(1 + salary)``."""
    rows = with_category_vector(df.where(F.col("title").isNotNull() & F.col("description").isNotNull()),
                                vocab)
    toks = tokenize(rows, tokenizer=tokenizer, max_length=max_length)
    return examples_from_tokens(toks, vocab, max_length, pad_id)
