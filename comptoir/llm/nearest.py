"""Approximate nearest neighbours by cosine: inverted lists, scanned adaptively.

Vectors are scaled to length one and turned by a random rotation, so that any
block of columns is a fair sample of the whole distance. Centroids are fitted on
a bounded sample and every vector joins the list of its nearest one. A query
probes the nearest lists until they hold as many vectors as queries of the sample
needed to meet FOUND of their neighbours: few where vectors lie in groups, many where
they are spread evenly. Distances grow block of columns by block; after each, a test
asks whether the distance so far can still belong to one of the k nearest, and drops
the others. What is left is ranked by the exact cosine of the original vectors.

Lists lie side by side in parts of equal size, lists of near centroids together, so
a query visits few parts and a popular list spreads over many. The queries of a part
are cut into groups. NULL or zero vectors, those with NULL or non-finite components and
those of another length than most take no part. Of an id's repeated rows the smallest
vector counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.sources.storage import materialize

#: Vectors that centroids are fitted on (about), lists at most, and vectors of a list at least (on average).
SAMPLE, LISTS, LIST_ROWS = 20_000, 1024, 16
#: Share of neighbours in the sample that probed lists must hold, and how many queries tell.
FOUND, TRIALS = 0.96, 1_000
#: Columns per block, and how sure the test is (in standard deviations, about).
BLOCK, CONFIDENCE = 16, 2.1
PART_ROWS, GROUP_QUERIES = 4_000, 2_000


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pa.Array, dimensions: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)  # lengths can't overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_likeness(rows: np.ndarray, others: np.ndarray, choose) -> np.ndarray:
    """What `choose` makes of the cosines of all rows and others, some rows at a time."""
    return np.concatenate([choose(rows[i : i + 256] @ others.T) for i in range(0, max(len(rows), 1), 256)])


def centroids(distinct: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Spherical k-means. A centroid that loses all its vectors stays where it was."""
    found = distinct[np.random.default_rng(seed).permutation(len(distinct))[:lists]]
    for _ in range(10):
        nearest = by_likeness(distinct, found, lambda x: x.argmax(1))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, distinct)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), found)
    return found


def vectors_before(likeness: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row and list: how many vectors the lists hold that the row probes earlier."""
    order = (-likeness).argsort(1, kind="stable")
    before = np.empty(order.shape, np.int64)
    np.put_along_axis(before, order, np.cumsum(sizes[order], 1) - sizes[order], 1)
    return before


def needed(distinct: np.ndarray, found: np.ndarray, sizes: np.ndarray, k: int) -> int:
    """How many vectors to probe so that FOUND of the k nearest in the sample are met.
    Neighbours in the whole table are nearer still."""
    if len(distinct) < 2:
        return 1
    asked = distinct[np.random.default_rng(3).permutation(len(distinct))[:TRIALS]]
    # the nearest is the query itself
    near = by_likeness(asked, distinct, lambda x: (-x).argpartition(min(k, x.shape[1] - 1), 1)[:, : k + 1])
    lists = by_likeness(distinct, found, lambda x: x.argmax(1))
    before = by_likeness(asked, found, lambda x: vectors_before(x, sizes))
    others = np.take_along_axis(before, lists[near], 1)[(distinct[near] != asked[:, None]).any(2)]
    return int(np.quantile(others, FOUND, method="higher")) + 1


def scan(query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the rows that can be among the k nearest; both rotated."""
    dimensions = rows.shape[1]
    first = ((rows[: 8 * k] - query) ** 2).sum(1)
    limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
    alive, distance = np.arange(len(rows)), np.zeros(len(rows))
    for start in range(0, dimensions, BLOCK):
        end = min(start + BLOCK, dimensions)
        distance = distance + ((rows[alive, start:end] - query[start:end]) ** 2).sum(1)
        slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < dimensions else 1.0
        near = distance * dimensions / end <= limit * slack + 1e-12
        alive, distance = alive[near], distance[near]
    return alive


def search(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the k nearest other rows found for each row of
    `vectors` that `is_query` holds for, by falling cosine, ties by smaller key."""
    spark = vectors.sparkSession
    clean = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    clean = clean.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    clean = materialize(clean, spark, "vectors")
    lengths = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id bigint, rank int, {key} bigint, score double")
    dimensions, total = lengths["n"], lengths["count"]
    clean = clean.where(F.size("vector") == dimensions)
    chosen = F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE
    sample = clean.where(chosen | (F.lit(total) <= SAMPLE)).select("vector").toArrow()["vector"].combine_chunks()
    distinct = np.unique(unit(sample, dimensions), axis=0)
    found = centroids(distinct, min(LISTS, max(1, total // LIST_ROWS)))
    kin = by_likeness(found, centroids(found, max(1, int(len(found) ** 0.5))), lambda x: x.argmax(1))
    found = found[np.argsort(kin, kind="stable")]  # near centroids side by side
    rotation = np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))[0]

    @F.arrow_udf("int")
    def nearest_list(batch: pa.Array) -> pa.Array:
        return pa.array(by_likeness(unit(batch, dimensions), found, lambda x: x.argmax(1)), pa.int32())

    listed = materialize(clean.withColumn("list", nearest_list("vector")), spark, "vector-lists")
    sizes = np.zeros(len(found), np.int64)
    for row in listed.groupBy("list").count().collect():  # a row for each list, LISTS at most
        sizes[row["list"]] = row["count"]
    begins, enough = np.cumsum(sizes) - sizes, needed(distinct, found, sizes, k)

    @F.arrow_udf("int")
    def part(lists: pa.Array, hashes: pa.Array) -> pa.Array:
        at = lists.to_numpy()
        return pa.array((begins[at] + hashes.to_numpy() % sizes[at]) // PART_ROWS, pa.int32())

    @F.arrow_udf("array<struct<part int, lists array<int>>>")
    def visits(batch: pa.Array) -> pa.Array:
        """The parts that hold a query's lists, with these lists."""
        out = []
        for before in by_likeness(unit(batch, dimensions), found, lambda x: vectors_before(x, sizes)):
            probed = np.flatnonzero((before < max(enough, 50 * k)) & (sizes > 0))
            parts: dict[int, list[int]] = {}
            for at, low, high in zip(probed.tolist(), (begins[probed] // PART_ROWS).tolist(), ((begins + sizes - 1)[probed] // PART_ROWS).tolist()):
                for i in range(low, high + 1):
                    parts.setdefault(i, []).append(at)
            out.append([{"part": i, "lists": x} for i, x in parts.items()])
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("lists", pa.list_(pa.int32()))])))

    asked = listed.where("asks").select(F.col("id").alias("query"), "vector", F.inline(visits("vector")))
    asked = materialize(asked, spark, "vector-visits")
    groups = asked.groupBy("part").agg(F.ceil(F.count("*") / GROUP_QUERIES).cast("int").alias("groups"))
    candidates = listed.withColumn("part", part("list", F.xxhash64("id"))).join(groups, "part").select(
        "part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group"), "id", "list", "vector")
    queries = asked.join(groups, "part").select("part", F.pmod(F.xxhash64("query"), "groups").cast("int").alias("group"), "query", "lists", "vector")

    def best(asked: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if asked.num_rows and rows.num_rows:
            given = rows["vector"].combine_chunks()
            ids, lists, units = rows["id"].to_numpy(), rows["list"].to_numpy(), unit(given, dimensions)
            turned = units @ rotation
            own = unit(asked["vector"].combine_chunks(), dimensions)
            for query, probed, vector, rotated in zip(asked["query"].to_pylist(), asked["lists"].to_pylist(), own, own @ rotation):
                wanted = np.zeros(len(sizes), bool)
                wanted[probed] = True
                inside = np.flatnonzero(wanted[lists])
                near = inside[scan(rotated, turned[inside], k + 1)]
                near = near[ids[near] != query]
                scores = np.clip((units[near] * vector).sum(1), -1, 1)
                order = np.lexsort((ids[near], -scores))[:k]
                out += zip([query] * len(order), ids[near][order].tolist(), scores[order].tolist())
        return pa.table({n: pa.array([x[i] for x in out], t) for i, (n, t) in enumerate((("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())))})

    by = ["part", "group"]
    met = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(best, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
