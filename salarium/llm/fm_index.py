"""Compressed full-text index of word sequences.

The index keeps the Burrows-Wheeler transform of its sequences as a wavelet
matrix of packed bits. A backward search prepends one word at a time to a match
and narrows the range of suffixes that start with it; many sequences are
searched at once.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np


class BitRank:
    """Packed bits with the number of set bits before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.concatenate([[0], np.bitwise_count(self.words).cumsum(dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & mask)


class WaveletMatrix:
    """Counts of a symbol before a position in a sequence of symbols."""

    def __init__(self, symbols: np.ndarray):
        every = np.arange(int(symbols.max(initial=0)) + 1)
        self.levels: list[tuple[int, BitRank]] = []
        for shift in range(max(int(symbols.max(initial=0)).bit_length(), 1) - 1, -1, -1):
            bits = (symbols >> shift) & 1 == 1
            self.levels.append((shift, BitRank(bits)))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.start = self._descend(every, np.zeros_like(every))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, rank in self.levels:
            ones = rank.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, rank.zeros + ones, at - ones)
        return at

    def count(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before ``low`` and before ``high``."""
        start = self.start[symbol]
        return self._descend(symbol, low) - start, self._descend(symbol, high) - start


def sort_suffixes(text: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` (numbers below its length) in order, by prefix doubling,
    and the rank of each by its first ``keep`` symbols (a power of two); equal beginnings share a rank."""
    rank = kept = text
    size = 1
    while True:
        after = np.zeros_like(rank)
        after[:-size or None] = rank[size:] + 1 if size < len(rank) else 0
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key)
        new = np.concatenate([[0], (np.diff(key[order]) != 0).cumsum()])
        rank = np.empty_like(rank)
        rank[order] = new
        size *= 2
        if size <= keep:
            kept = rank
        if new[-1] == len(rank) - 1 and size >= keep:
            return order, kept


class PassageIndex:
    """FM-index of sequences, each with an owner, for matches of ``length`` words."""

    def __init__(self, sequences: list[list[str]], owners: np.ndarray, length: int):
        self.length = length
        sizes = np.array([len(s) for s in sequences])
        number: defaultdict[str, int] = defaultdict(lambda: len(number))
        ids = np.fromiter(map(number.__getitem__, chain.from_iterable(sequences)), np.int64, sizes.sum())
        # Every sequence ends with a mark of its own, so no match runs over an end.
        marks = len(sequences)
        ends = (sizes + 1).cumsum() - 1
        text = np.empty(len(ids) + marks, np.int64)
        text[ends] = np.arange(marks)
        inner = np.ones(len(text), bool)
        inner[ends] = False
        text[inner] = ids + marks
        self.symbols, self.starts, self.sizes = np.where(inner, text - marks + 1, 0), ends - sizes, sizes

        half = 1 << ((length - 1).bit_length() - 1)
        order, rank = sort_suffixes(text, half)
        self.tree = WaveletMatrix(self.symbols[order - 1])
        self.first_row = np.concatenate([[0], np.bincount(self.symbols).cumsum()])
        self.wide = self._classes(order, rank, half, length - 1)
        full = self._classes(order, rank, half, length) if length > half else self.wide
        owner = np.repeat(owners, sizes + 1)[order]
        heads = np.unique(full[0])
        self.owner_at = np.zeros(len(order), owner.dtype)
        self.owner_at[heads] = np.minimum.reduceat(owner, heads)

    @staticmethod
    def _classes(order: np.ndarray, rank: np.ndarray, half: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For each row the range of rows that share its first ``depth`` words."""
        later = np.minimum(np.arange(len(rank)) + depth - half, len(rank) - 1)
        a, b = rank[order], rank[later][order]
        new = np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0)])
        heads = np.nonzero(new)[0]
        which = new.cumsum() - 1
        return heads[which], np.append(heads[1:], len(order))[which]

    def smallest_owners(self) -> list[np.ndarray]:
        """Stream every sequence through the index from its last word to its first.

        Gives, for each start of ``length`` words in a sequence, the smallest
        owner of any sequence that holds the same words. A match that has reached
        ``length`` words drops its last one before it takes the next.
        """
        ends = np.maximum(self.sizes - self.length + 1, 0).cumsum()
        found = np.zeros(ends[-1] if len(ends) else 0, self.owner_at.dtype)
        first = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        live = np.nonzero(self.sizes >= self.length)[0]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.symbols), np.int64)
        for step in range(1, int(self.sizes.max(initial=0)) + 1):
            on = self.sizes[live] >= step
            live, low, high = live[on], low[on], high[on]
            at = self.sizes[live] - step
            word = self.symbols[self.starts[live] + at]
            below, upto = self.tree.count(word, low, high)
            low, high = self.first_row[word] + below, self.first_row[word] + upto
            if step >= self.length:
                found[first[live] + at] = self.owner_at[low]
                low, high = self.wide[0][low], self.wide[1][low]
        return np.split(found, ends[:-1])
