"""Text cleanup of vacancy titles and descriptions, as native Column expressions.

The steps run in a fixed order; each has an exact, documented effect, and
the quirks below are kept on purpose so that cleaned text stays comparable
with text cleaned earlier by the same rules:

1. Unicode lower case.
2. Delete each ``<`` plus the shortest run of characters other than ``>`` and
   ``\\n`` plus ``>``; tags leave no gap, so ``<li>a</li><li>b</li>`` is ``ab``.
3. Delete ``http://`` / ``https://`` and the following non-whitespace run, where
   no-break and other Unicode spaces count as whitespace.
4. Replace every character outside the alphabet, by default ``a-z A-Z 0-9 а-я А-Я``,
   by a space (``ё`` and accented Latin letters split words).
5. Delete every ``quot`` left to right in one pass (the residue of ``&quot;``).
6. Trim and collapse runs of spaces.
7. Drop stop words, keeping order and repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PATTERN = r"<[^>\n]*>"
URL_PATTERN = (r"https?://[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")
# Characters kept by default, as ranges of a regular-expression class.
ALPHABET = "a-zA-Z0-9а-яА-Я"
NON_ALNUM_PATTERN = f"[^{ALPHABET}]"

STEPS = ("lower", "tags", "urls", "alnum", "quot", "spaces", "stop_words")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def strip_tags(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def strip_urls(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def keep_alphanumeric(c: Column | str, alphabet: str = ALPHABET) -> Column:
    """Replace each character outside ``alphabet`` by a space. Other languages
    add their letters: ``ALPHABET + "іў"``."""
    return F.regexp_replace(_col(c), f"[^{alphabet}]", " ")


def drop_substring(c: Column | str, s: str = "quot") -> Column:
    return F.replace(_col(c), F.lit(s), F.lit(""))


def squeeze_spaces(c: Column | str) -> Column:
    return F.regexp_replace(F.trim(_col(c)), " +", " ")


def drop_stop_words(c: Column | str, words: Iterable[str]) -> Column:
    """Remove whole words found in ``words``; the text is single-space separated."""
    words = sorted(set(words))
    if not words:
        return _col(c)
    kept = F.filter(F.split(_col(c), " "), lambda w: ~w.isin(words))
    return F.array_join(kept, " ")


def normalize_text(c: Column | str, stop_words: Iterable[str] = (),
                   steps: Iterable[str] = STEPS, alphabet: str = ALPHABET) -> Column:
    """Apply the cleanup ``steps`` in their fixed order; null stays null."""
    out = _col(c)
    steps = set(steps)
    unknown = steps - set(STEPS)
    if unknown:
        raise ValueError(f"unknown text steps: {sorted(unknown)}")
    if "lower" in steps:
        out = lowercase(out)
    if "tags" in steps:
        out = strip_tags(out)
    if "urls" in steps:
        out = strip_urls(out)
    if "alnum" in steps:
        out = keep_alphanumeric(out, alphabet)
    if "quot" in steps:
        out = drop_substring(out, "quot")
    if "spaces" in steps:
        out = squeeze_spaces(out)
    if "stop_words" in steps:
        out = drop_stop_words(out, stop_words)
    return out


def join_text(title: Column | str, description: Column | str) -> Column:
    """Title, one space, description; a null part counts as empty."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(description), F.lit("")))


def word_count(c: Column | str) -> Column:
    """Number of space-separated words; empty or null text has 0."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(F.size(F.split(c, " ")))
