"""Token ids and counts against the libraries that define them. Texts are made up."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm import bpe, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ll", "ve", " ", "  ", "\n", "\t", "é", "é", "1", "२", "!", "\xa0", "中", "Σ", "d", "m", "😀", "\x1c", "​", "<|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(1500)]
    return [None, "", " ", "\n", "don't 'tis it's''s", "a" * 3000, "ab " * 20_000, "x" * 31_000 + " y", " " * 35_000, *made, *made[:50]]


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, text string")


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    found = bpe.encode(rows(spark, texts), RANKS).withColumn("bytes", bpe.decode(F.col("ids"), RANKS)).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["bytes"]).decode() == text
        assert row["offsets"] == sorted(row["offsets"]) and all(0 <= x < len(text) for x in row["offsets"])


def test_a_token_range_maps_back_to_its_piece(spark):
    row = bpe.encode(rows(spark, ["one two  three"]), RANKS).first()
    assert sorted(set(row["offsets"])) == [0, 3, 7, 8]


def test_long_pieces_merge_like_short_ones():
    merger = bpe.Merger(bpe.read_ranks(RANKS))
    rng = random.Random(2)
    pieces = ["".join(rng.choices("abeinrst", k=rng.randrange(2, 90))).encode() for _ in range(300)]
    together = [list(memoryview(x).cast("i")) for x in merger.merge(pieces)]
    assert together == [merger.merge_long(x) for x in pieces]


def test_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(WORDS)
    found = rows(spark, texts).select("id", token_counts.count_tokens(F.col("text"), WORDS).alias("n")).collect()
    assert {r["id"]: r["n"] for r in found} == {i: len(library.encode(x or "", add_special_tokens=False)) for i, x in enumerate(texts)}


def test_chunks_splice_to_the_whole_count():
    library, rng = Tokenizer.from_file(WORDS), random.Random(3)
    for _ in range(800):
        text = "".join(rng.choices(PARTS, k=rng.randrange(200)))
        assert token_counts.count_by_chunks(library, text, chunk=30, overlap=3) == len(library.encode(text, add_special_tokens=False))


def test_empty_table(spark):
    none = rows(spark, ["x"]).limit(0)
    assert none.select(token_counts.count_tokens(F.col("text"), WORDS)).collect() == bpe.encode(none, RANKS).collect() == []
