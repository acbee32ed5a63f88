"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct hashes of a text's five-word shingles,
ascending, each as 16 hexadecimal digits. Sketches of parts merge into the
sketch of the whole, and two sketches estimate resemblance (shared shingles over
all), containment (share of the first text's shingles found in the second) and
the number of distinct shingles. Below k shingles all of these are exact.

Fewer than five words make one shingle of them all. NULL, empty and blank texts
have the empty sketch; two empty sketches resemble each other fully, an empty
and another not at all. Equal texts have equal sketches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.llm.words import WordHashes, shingle_hashes

SHINGLE_WORDS, SKETCH_SIZE, DIGITS = 5, 128, 16


def smallest(hashes: np.ndarray, k: int) -> np.ndarray:
    """The k smallest distinct hashes, ascending."""
    if len(hashes) > 4 * k:
        few = np.unique(np.partition(hashes, 2 * k)[: 2 * k])
        if len(few) >= k:  # else repeats fill the smallest: look at all
            return few[:k]
    return np.unique(hashes)[:k]


def to_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u8").tobytes().hex()


def from_text(sketch: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(sketch), ">u8").astype(np.uint64)


def sketch_of(text: bytes | None, hashes: WordHashes, k: int = SKETCH_SIZE) -> str:
    return to_text(smallest(shingle_hashes(hashes.of((text or b"").split()), SHINGLE_WORDS), k))


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """string: the sketch of a whole text."""

    @F.arrow_udf("string")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            yield pa.array([sketch_of(x, hashes, k) for x in batch.to_pylist()], pa.string())

    return sketched(text.cast("binary"))


def hashes_of(sketch: Column) -> Column:
    """array<string>: the hashes of a sketch; their order as text is that as numbers."""
    return F.when(F.length(sketch) > 0, F.regexp_extract_all(sketch, F.lit(f"(.{{{DIGITS}}})"), 1)).otherwise(F.array().cast("array<string>"))


def merge(sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of several parts together, from an array of their sketches.
    Shingles across the seams between parts are in none of them."""
    together = F.array_sort(F.array_distinct(F.flatten(F.transform(sketches, lambda x: hashes_of(F.coalesce(x, F.lit("")))))))
    return F.array_join(F.slice(together, 1, k), "")


def likeness(first: Column, second: Column) -> Column:
    """struct<resemblance double, containment double>: estimates for two sketches of
    the usual size; the containment is of the first text in the second. NULL
    sketches count as empty."""

    def compared(first: pa.Array, second: pa.Array) -> pa.Array:
        found = [compare(a or "", b or "") for a, b in zip(first.to_pylist(), second.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], pa.float64()) for i in (0, 1)], names=["resemblance", "containment"])

    return F.arrow_udf(compared, "resemblance double, containment double")(first, second)


def compare(first: str, second: str, k: int = SKETCH_SIZE) -> tuple[float, float]:
    if first == second or not first or not second:
        return (1.0, 1.0) if first == second else (0.0, 0.0)
    a, b = from_text(first), from_text(second)
    union = np.union1d(a, b)
    if len(a) >= k or len(b) >= k:  # beyond the shorter sketch's reach the union isn't known
        union = union[: max(k, 1)]
    shared = np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)
    within = np.intersect1d(a, union, assume_unique=True)
    return len(shared) / len(union), len(shared) / len(within) if len(within) else 0.0


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """double: about how many distinct shingles the text has."""
    count = F.length(sketch) / DIGITS
    largest = F.conv(F.right(sketch, F.lit(DIGITS)), 16, 10).cast("decimal(20,0)").cast("double")
    return F.when(count < k, count).otherwise((k - 1) / (largest / 2.0**64))
