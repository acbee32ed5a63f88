"""Turns raw documents into token ids for training, in stages.

Each stage takes all documents that the one before it kept and returns them with
the same columns; the last returns their tokens. Stages are written as Parquet
and read again, so a lost executor repeats one stage at most.

NULL texts count as empty ones everywhere, and of equal rows each is a document of
its own until the second stage, which keeps one. Extra columns pass through up to the
last stage. No documents give no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import bpe, mixing, simhash, substrings, toxicity
from comptoir.llm.jobs import TOXIC_FROM, read, tokenizer_file
from comptoir.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a classifier learnt from `labels` calls toxic. Labels
    of one kind only speak for all documents; without any, all stay."""
    model = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(docs, model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates, by doc_id; empty texts
    are one class."""
    return simhash.keep_first(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has. Texts without any stay as they are."""
    cut = F.col("dedup.n_removed") > 0
    text = F.when(cut, F.col("dedup.kept")).otherwise(F.col("text"))
    done = substrings.dedupe(docs).withColumn("text", text)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return done.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources and writes all in training order. Documents
    without a source are one source."""
    tokens = bpe.count(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return mixing.mix(docs, tokens=tokens).orderBy("mix.position").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, with the character where each token's piece starts.

    `position` rises in the order in which `docs` was written: its files are numbered,
    and rows in them too. Readers take files in another order."""
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("bigint")
    part, piece = number(r"part-(\d+)"), F.coalesce(F.try_to_number(F.regexp_extract("_metadata.file_name", r"-c(\d+)", 1), F.lit("999")), F.lit(0))
    position = F.shiftleft(part, 43) + F.shiftleft(piece.cast("bigint"), 33) + F.col("_metadata.row_index")
    ordered = docs.select("doc_id", "source", "text", position.alias("position"))
    return bpe.encode(ordered, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name)
    return docs
