"""A compressed index of a long sequence that finds where short ones occur."""

from __future__ import annotations

import numpy as np


class Bits:
    """Bits in words of 64, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first `end` bits are set."""
        at = end >> 6
        mask = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & mask)


class FMIndex:
    """Backward search over a sequence of small non-negative integers.

    Suffixes are sorted by their first 16 symbols, which is all that patterns of up
    to 16 symbols ask for. The symbols before them are kept in a wavelet tree, level
    by level: a bit vector for each bit of a symbol, zeros sorted before ones.
    `repeats` tells the places whose next 8 symbols occur elsewhere too.
    """

    DEPTH = 16

    def __init__(self, text: np.ndarray):
        ranks = text.astype(np.int64)
        width = 1
        while width < self.DEPTH:
            later = np.append(ranks[width:], np.zeros(min(width, len(ranks)), np.int64))
            ranks = np.unique(ranks * (later.max(initial=0) + 1) + later, return_inverse=True)[1]
            width *= 2
            if width == self.DEPTH // 2:  # a place whose next symbols are unique needs no search
                self.repeats = np.bincount(ranks)[ranks] > 1
        self.suffixes = np.argsort(ranks, kind="stable")
        last = text[self.suffixes - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=int(text.max(initial=0)) + 1))])
        self.levels: list[tuple[Bits, int]] = []
        for shift in reversed(range(max(int(text.max(initial=0)).bit_length(), 1))):
            bits = (last >> shift) & 1
            self.levels.append((Bits(bits), len(bits) - int(bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])

    def rank(self, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol comes before the suffixes up to `begin` and `end`."""
        first = np.zeros_like(begin)
        for depth, (bits, zeros) in enumerate(self.levels):
            one = (symbols >> (len(self.levels) - 1 - depth)) & 1 == 1
            first, begin, end = (np.where(one, zeros + ones, x - ones) for x in (first, begin, end) for ones in (bits.ones(x),))
        return begin - first, end - first

    def find(self, text: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For text[a : a + length] of each a, which must occur: the range of suffixes
        that start with it. A range stops narrowing once it has one suffix left."""
        begin, end = np.zeros(len(at), np.int64), np.full(len(at), len(text), np.int64)
        open_ = np.arange(len(at))
        for back in reversed(range(length)):
            symbols = text[at[open_] + back]
            low, high = self.rank(symbols, begin[open_], end[open_])
            begin[open_], end[open_] = self.starts[symbols] + low, self.starts[symbols] + high
            open_ = open_[high - low > 1]
        return begin, end
