"""Words and 64-bit hashes shared by the operators that compare texts.

Words are the runs of bytes between ASCII white space, which are UTF-8 strings
again. Texts come as binary columns, so that nothing decodes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

#: Distinct words that a task remembers, and bytes or characters that it takes apart at once.
KEPT_WORDS, TAKEN_APART = 1 << 18, 1 << 19


def runs[T: (str, bytes)](texts: list[T | None], size: int = TAKEN_APART) -> Iterator[list[T | None]]:
    """Texts in a row of about `size` together; a longer text is alone. Words take
    much more memory than their text, so that batches are taken apart bit by bit."""
    run, total = [], 0
    for text in texts:
        if run and total + len(text or "") > size:
            yield run
            run, total = [], 0
        run.append(text)
        total += len(text or "")
    if run:
        yield run


class WordHashes(dict):
    """Word to its XXH64."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, in order; for fewer words, one of
    them all; for none, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mix(total)
