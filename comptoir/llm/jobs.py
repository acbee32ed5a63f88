"""Jobs over whole tables: each applies one operator and reports on every row."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import bpe, clusters, html_text, katz, lattice, mixing, nearest, simhash, substrings, token_counts, toxicity
from comptoir.sources.tables import table_path

TOXIC_FROM, TOKEN_LIMIT, NEIGHBOURS = 0.7, 2048, 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Deals rows into folds by the CRC-32 of their key's decimal digits."""
    return F.crc32(F.col(key).cast("string")) % folds


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: every document for each time it is read, with its place."""
    tokens = bpe.count(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return mixing.mix(read(spark, data_dir, "documents"), tokens=tokens).select("doc_id", "source", "mix.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all texts encoded to ids and decoded again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digest = lambda raw: hashlib.sha256(raw).hexdigest()
        for batch in batches:
            rows = []
            for _, ids, _, sizes in bpe.encode_batch(batch.to_pylist(), ranks):
                for own in np.split(ids, np.cumsum(sizes)[:-1]):
                    rows.append({"n_tokens": len(own), "ids_sha256": digest(",".join(map(str, own.tolist())).encode()),
                                 "decoded_sha256": digest(bpe.decode_ids(own, bpe.tokens_of(ranks)))})
            yield pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    found = F.arrow_udf(digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(F.col("text"))
    return read(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all texts, learnt from two thirds of the labelled ones."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.learn(documents, labels.where(fold("doc_id", 3) != 1))
    scored = documents.select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), toxicity.score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all texts, and which exceed a model's context."""
    count = token_counts.count_tokens(F.coalesce("text", F.lit("")), tokenizer_file("word_bpe_49k.json"))
    counted = read(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all texts by a model of nine tenths of them."""
    scored = katz.score(read(spark, data_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the class of near-duplicates of every document."""
    found = simhash.with_classes(read(spark, data_dir, "documents"))
    return found.select(F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document earlier ones have, and a digest of the others."""
    kept = substrings.dedupe(read(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "dedup.n_words", "dedup.n_removed", F.sha2("dedup.kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth one."""
    return nearest.search(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, NEIGHBOURS)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, and how tight clusters are. Starting vectors are drawn by a hash of their id."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = clusters.cluster(read(spark, data_dir, "embeddings"), drawn)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of nearly equal vectors under the same label; the first of each is kept."""
    return lattice.near_duplicates(read(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
