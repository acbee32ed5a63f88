"""Token counts of whole texts, as a tokenizer library gives them.

A document of ordinary size is counted between its white space: a word's
tokens don't depend on other words, so each distinct word is encoded once per
task. (This holds for tokenizers that drop white space before they split.)

A huge document, whose words may be as long as itself, is encoded in chunks
that overlap. Where two neighbouring chunks overlap, both start a token after
the same white space character; from there on they agree, so the count takes
the left chunk's tokens before that boundary and the right chunk's after it.
If an overlap has no such boundary, it is doubled until it has one or the
chunks have met the ends of the text.

A NULL or empty text has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.words import runs

#: Characters from which on a document is encoded in chunks, and of a chunk.
HUGE, CHUNK, OVERLAP = 30_000, 10_000, 100
#: White space to Python, but ordinary characters to the tokenizers.
CONTROLS = "\x1c\x1d\x1e\x1f"
#: Distinct words that a task remembers.
KEPT_WORDS = 1 << 19


def after_space(text: str, at: int) -> bool:
    return text[at - 1].isspace() and text[at - 1] not in CONTROLS and not text[at].isspace()


def token_starts(tokenizer: Tokenizer, text: str, begin: int, end: int) -> list[int]:
    """Where the tokens of text[begin:end] start in the text, in order."""
    return [begin + a for a, _ in tokenizer.encode(text[begin:end], add_special_tokens=False).offsets]


def common_boundary(text: str, left: list[int], right: list[int], begin: int) -> int | None:
    """The first place in the right chunk, which begins at `begin`, where both
    chunks start a token right after white space."""
    shared = set(left)
    return next((at for at in right if at > begin and at in shared and after_space(text, at)), None)


def count_by_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a text of any length."""
    total, begin, counted_from = 0, 0, 0
    end = min(chunk, len(text))
    left = token_starts(tokenizer, text, begin, end)
    while end < len(text):
        width, boundary = overlap, None
        while boundary is None:
            next_begin, next_end = max(end - width, begin), min(end + max(chunk, width), len(text))
            right = token_starts(tokenizer, text, next_begin, next_end)
            boundary = common_boundary(text, left, right, next_begin)
            if boundary is None and next_begin == begin:  # no white space so far: the chunk grows instead
                end, left = next_end, right
                break
            width *= 2
        if boundary is None:
            if end == len(text):
                break
            continue
        total += sum(counted_from <= at < boundary for at in left)
        begin, end, left, counted_from = next_begin, next_end, right, boundary
    return total + sum(at >= counted_from for at in left)


class WordCounts(dict):
    """Word to its number of tokens; learns the words of a batch together."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > KEPT_WORDS:
            self.clear()
        unknown = list(set().union(*texts).difference(self))
        self.update(zip(unknown, map(len, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False))))


def counts_of(texts: list[str | None], words: WordCounts) -> list[int]:
    chunked = [len(x or "") >= HUGE or any(c in (x or "") for c in CONTROLS) for x in texts]
    split = [[] if y else (x or "").split() for x, y in zip(texts, chunked)]
    words.learn(split)
    return [count_by_chunks(words.tokenizer, x) if y else sum(map(words.__getitem__, z)) for x, y, z in zip(texts, chunked, split)]


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """bigint: the number of tokens of each whole text, without added special
    tokens. `tokenizer_file` must be readable on the executors."""

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        words = WordCounts(tokenizer)
        for batch in batches:
            yield pa.array([n for texts in runs(batch.to_pylist()) for n in counts_of(texts, words)], pa.int64())

    return counted(text)
