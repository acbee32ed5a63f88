"""Near-duplicate documents by SimHash.

A text's fingerprint has a bit set if that bit is set in over half the hashes of
its word shingles. Two documents are linked if their fingerprints differ in few
bits; a document's class is everything it reaches through links.

Links are found by covering hashing. Each of the 64 bits gets a non-zero code of
radius+1 bits. For each non-zero mask code, a table compares only those fingerprint
bits whose code has an odd number of bits in common with it. Any `radius` codes
leave at least one mask code that has nothing in common with them, so every pair
within the radius meets in some table: none is missed. A bucket that many distinct
fingerprints share is spread once more by the same rule over its free bits.
The buckets of that second turn have at most 14 to 16 free bits, so their size is
bounded however many documents there are.

Within a bucket only links that join separate groups are returned. Equal
fingerprints count once. NULL, empty and blank texts have the fingerprint zero,
which links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.operators.components import smallest_reachable
from comptoir.sources.storage import materialize

SHINGLE_WORDS, MAX_BITS, HASH_SEED = 3, 3, 42
#: Distinct fingerprints from which on a bucket is spread again.
LARGE_BUCKET = 500


def bits_of(words: list[bytes], size: int, seed: int) -> int:
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(x, seed) for x in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """bigint: the 64 bits of a whole text, A to Z in lower case. Fewer words than a
    shingle has make one shingle of them all; repeated shingles count each time."""

    @F.arrow_udf("bigint")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([bits_of((x or b"").lower().split(), shingle_words, seed) for x in batch.to_pylist()], pa.int64())

    return found(text.cast("binary"))


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """The fingerprint bits that each table compares, as signed 64-bit numbers."""
    codes = range(1, 2 ** (radius + 1))
    masks = [sum(1 << b for i, b in enumerate(bits) if (codes[i % len(codes)] & mask).bit_count() % 2) for mask in codes]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_within(rows: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all rows (fingerprint, node) within the radius of each other,
    without those that close a circle."""
    prints, nodes = rows[:, 0].view(np.uint64), rows[:, 1]
    group, links = np.arange(len(rows)), []
    for i in range(1, len(rows)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= radius)
        for g in np.unique(group[near]).tolist():
            links.append((int(nodes[i]), int(nodes[near[group[near] == g][0]])))
            group[:i][group[:i] == g] = i
    return links


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(a, b): links between distinct fingerprints, given as (print, node), enough to
    connect all within `radius` bits of each other."""
    masks = covering_masks(list(range(64)), radius)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]))
    keyed = prints.select("print", "node", tables.alias("t")).select("print", "node", "t.table", F.col("print").bitwiseAND(F.col("t.mask")).alias("key"))
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    met = materialize(keyed.join(sizes, ["table", "key"]), prints.sparkSession, "simhash-buckets")

    again = []
    for mask in masks:
        free = [b for b in range(64) if not (mask >> b) & 1]
        again.append(F.array(*[F.lit(m) for m in covering_masks(free[::2] + free[1::2], radius)]))
    spread = met.where(F.col("size") > LARGE_BUCKET).select(
        "print", "node", "table", "key", F.posexplode(F.element_at(F.array(*again), F.col("table") + 1)).alias("second", "mask")
    ).select("print", "node", "table", "key", "second", F.col("print").bitwiseAND(F.col("mask")).alias("second_key"))
    small = met.where(F.col("size") <= LARGE_BUCKET).select("print", "node", "table", "key", F.lit(-1).alias("second"), F.lit(0).cast("bigint").alias("second_key"))
    bucket = ["table", "key", "second", "second_key"]
    ordered = small.unionByName(spread).repartition(*bucket).sortWithinPartitions(*bucket, "node")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 6), np.int64)
        for batch in chain_end(batches):
            rows = kept if batch is None else np.concatenate([kept, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)])
            cuts = np.flatnonzero((rows[1:, 2:] != rows[:-1, 2:]).any(1)) + 1
            done = len(rows) if batch is None else (cuts[-1] if len(cuts) else 0)
            kept, edges = rows[done:], [0, *cuts.tolist(), len(rows)]
            links = [x for a, b in zip(edges, edges[1:]) if b <= done and b - a > 1 for x in link_within(rows[a:b, :2], radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return ordered.select("print", "node", *bucket).mapInArrow(linked, "a bigint, b bigint").distinct()


def chain_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def classes(found: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component) for every distinct fingerprint in rows of
    (fingerprint, key bigint): the smallest key among all rows that it reaches."""
    distinct = found.groupBy(F.col("fingerprint").alias("print")).agg(F.min("key").alias("least"))
    prints = materialize(distinct, found.sparkSession, "fingerprints")
    # fingerprints are the nodes: keys may be NULL or stand for several texts
    roots = smallest_reachable(near_links(prints.select("print", F.col("print").alias("node")), max_bits))
    grouped = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component"))
    return grouped.join(smallest, "root").select(F.col("print").alias("fingerprint"), "root", "component")


def with_classes(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(key, row, fingerprint, root, component) for every document. `component` is the
    smallest key of its class, `row` a hash of key and text, `root` names the class."""
    found = documents.select(F.col(key).cast("bigint").alias("key"), F.xxhash64(key, text).alias("row"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    found = materialize(found, documents.sparkSession, "simhash")
    return found.join(classes(found, max_bits), "fingerprint")


def keep_first(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The document with the smallest key of each class; NULL keys come last. Of rows
    that repeat its key, the one with the least hash stays, once."""
    order = F.struct(F.col("key").isNull().alias("unknown"), "key", "row")
    first = with_classes(documents, key, text, **options).groupBy("root").agg(F.min(order).alias("first")).select("first.key", "first.row")
    given = documents.select(F.struct("*").alias("given"), F.col(key).cast("bigint").alias("own_key"), F.xxhash64(key, text).alias("own_row"))
    kept = given.join(first, F.col("own_key").eqNullSafe(F.col("key")) & (F.col("own_row") == F.col("row")), "left_semi")
    return kept.dropDuplicates(["own_key", "own_row"]).select("given.*")
