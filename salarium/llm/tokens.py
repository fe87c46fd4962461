"""Token ids of texts, by a byte-level BPE tokenizer of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from functools import cached_property
from string import punctuation

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .common import limit_text_batches

CACHED_WORDS = 300_000
_MARKS = "".join(c for c in punctuation if c != "'")  # an apostrophe can start a piece of its own
_WORD_STARTS = re.compile(r"(?= \S)")

# Byte-level BPE writes each byte as one character: printable ones as themselves,
# the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_LETTERS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Irregular(Exception):
    """A space is followed by white space, so the text can't be cut at every space."""


class TextEncoder:
    """Turns texts into little-endian unsigned 32-bit ids, the same as the tokenizer's own.

    Byte-level BPE never merges across a space that starts a word, so words are
    encoded once and looked up from then on. Texts that hold the string of a special
    token go through the tokenizer as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        if self._tokenizer.normalizer is not None or "ByteLevel" not in repr(self._tokenizer.pre_tokenizer):
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = _Words(self._tokenizer, lines=_Words(self._tokenizer))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(token in text for token in self._special):
            return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self._words.make_room(CACHED_WORDS)
        self._words.lines.make_room(CACHED_WORDS // 4)
        first, *words = text.split(" ")
        try:
            return self._words.encode(first) + b"".join(map(self._words.__getitem__, words))
        except _Irregular:
            return b"".join(map(self._words.encode, _WORD_STARTS.split(text)))


class _Words(dict):
    """Ids of words with the space before them; those that start a line, with the
    line feed before them, are in ``lines``.

    When half of the cache is full, the words not used since the last time are
    forgotten, so frequent words stay.
    """

    def __init__(self, tokenizer, lines: _Words | None = None):
        super().__init__()
        self._split, self._model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self._model._resize_cache(0)  # words are kept here instead
        self._older: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self.lines = self if lines is None else lines
        self._space, self._feed = (b"", self.encode("\n")) if lines is None else (b" ", b"")
        self._letter = self._space.decode().translate(_LETTERS)

    def make_room(self, most: int) -> None:
        if len(self) > most // 2:
            self._older = dict(self)
            self.clear()

    def encode(self, text: str) -> bytes:
        return self._ids([piece for piece, _ in self._split(text)])

    def _ids(self, pieces: list[str]) -> bytes:
        return array("I", [t.id for piece in pieces for t in self._model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            if word.isalpha():  # one piece
                piece = self._letter + word if word.isascii() else (self._space + word.encode()).decode("latin-1").translate(_LETTERS)
                ids = self._feed + array("I", [t.id for t in self._model.tokenize(piece)]).tobytes()
            elif not word or word[0].isspace():
                raise _Irregular
            else:
                line, _, rest = word.partition("\n")
                if rest and not line[-1].isspace() and not rest[0].isspace():
                    return self[line] + self.lines[rest]  # the two hardly ever meet again
                ids = self._marked(word)
        self[word] = ids
        return ids

    def _marked(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return self._feed + self.encode(self._space.decode() + word)
        marks = word[len(letters):]
        if marks not in self._marks:
            if len(self._marks) > 10_000:
                self._marks.clear()
            self._marks[marks] = self.encode(marks)
        return self[letters] + self._marks[marks]


class _Definition:
    """A tokenizer's definition and, from its first use on, the encoder. Spark drops both
    from a Python worker whose next task does without this tokenizer, and the words that the
    encoder keeps go with them."""

    def __init__(self, text: str):
        self._text = text

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self._text)


class SharedTokenizer:
    """A tokenizer file, sent to the executors once and parsed once per Python worker."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        limit_text_batches()
        with open(path or tokenizer_path(), encoding="utf-8") as f:
            self._definition = spark.sparkContext.broadcast(_Definition(f.read()))

    def encoder(self) -> TextEncoder:
        return self._definition.value.encoder


def token_ids(text: Column | str, tokenizer: SharedTokenizer, end_id: int | None = None) -> Column:
    """Column of the ids of each text as little-endian unsigned 32-bit integers,
    with ``end_id`` behind them if given. A null text is empty."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = tokenizer.encoder()
        return pa.array([encode(t.as_py()) + end for t in texts], pa.binary())  # one text at a time, without a copy of all
    return encoded(text)
