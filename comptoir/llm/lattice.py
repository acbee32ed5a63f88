"""Near-duplicate vectors by lattice hashing.

Vectors are projected at random to eight dimensions, in several tables, and each
projection is decoded to the nearest point of the E8 lattice. Two vectors meet if
one's own cell is among the other's own and nearest neighbouring cells. Of those
that meet, pairs whose random sign bits differ too often are dropped, and the
cosine decides.

Copies would meet each other in all pairs, so vectors are first gathered into
balls so narrow that all in one are linked. Balls meet instead of vectors. Where
two balls' centres and radii leave it open which of their vectors are linked,
their vectors are compared. Work thus grows with the balls, not with the square of
a group of copies, and only near balls, never pairs of copies, are written.

Only vectors with the same label and length are compared. NULL labels, NULL or
zero vectors and those with NULL or non-finite components link with nothing. Of an
id's repeated rows the smallest counts; rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.nearest import unit, usable
from comptoir.operators.components import smallest_reachable
from comptoir.sources.storage import materialize

#: Hash tables, neighbouring cells probed in each, and the size of projections
#: against cells. A pair at cosine 0.93 meets with a chance of over 0.97.
TABLES, PROBES, SCALE = 8, 6, 0.8
#: Sign bits of 128 that may differ: between vectors at cosine 0.93 it is 15 and 4
#: more or less, between centres of balls that hold such vectors 31 at most and 5.
DIFFERING = 40
#: Vectors compared at once when balls are made, and the most that one holds.
BALL = 2048
#: Angles are rounded; closer calls are left to the cosine of the vectors themselves.
SLACK = 1e-7


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 points: whole or half-whole coordinates with an even sum."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def neighbour_steps() -> np.ndarray:
    """The 240 steps from a lattice point to those next to it."""
    pairs = [[a * (k == i) + b * (k == j) for k in range(8)] for i, j in combinations(range(8), 2) for a, b in product((1, -1), repeat=2)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(pairs + halves)


class Hashes:
    """Lattice cells and sign bits of vectors of one length."""

    def __init__(self, dimensions: int):
        rng = np.random.default_rng([dimensions, 8])
        self.planes = rng.normal(size=(TABLES, dimensions, 8)) * SCALE
        self.signs = rng.normal(size=(dimensions, 128))
        self.mix = rng.integers(1, 2**62, size=(TABLES, 9)) * 2 + 1
        self.steps = neighbour_steps()

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each vector's own cells (a column for each table), and of those probed."""
        own, probed = [], []
        for planes, mix in zip(self.planes, self.mix):
            x = vectors @ planes
            point = lattice_point(x)
            nearest = np.argpartition(-(x - point) @ self.steps.T, PROBES, axis=1)[:, :PROBES]
            around = point[:, None, :] + np.concatenate([np.zeros((len(x), 1, 8)), self.steps[nearest]], axis=1)
            keys = ((2 * around).astype(np.int64) * mix[:8]).sum(2) + mix[8]  # wraps around
            own.append(keys[:, 0])
            probed.append(keys)
        return np.stack(own, 1), np.concatenate(probed, 1)

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.signs > 0, axis=1).view(np.int64)


def balls(vectors: np.ndarray, angle: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """(members, centre, radius) of balls that hold each vector once; any two vectors
    of a ball are at most `angle` apart."""
    near = vectors @ vectors.T >= np.cos(0.7 * angle)
    free, found = np.ones(len(vectors), bool), []
    for leader in np.argsort(-near.sum(1), kind="stable"):
        if not free[leader]:
            continue
        members = np.flatnonzero(near[leader] & free)
        centre = vectors[members].mean(0)
        centre /= np.linalg.norm(centre)
        away = np.arccos(np.clip(vectors[members] @ centre, -1, 1))
        inside = away <= angle / 2 - SLACK
        if len(members) == 1 or not inside[members == leader].any():
            members, centre, radius = np.array([leader]), vectors[leader], 0.0
        else:
            members, radius = members[inside], away[inside].max() + SLACK
        if len(members) == 1:
            centre, radius = vectors[members[0]], 0.0
        free[members] = False
        found.append((members, centre, float(radius)))
    return found


BALLS = ("ball bigint, label string, size int, centre array<double>, radius double, ids array<bigint>, vectors array<double>, "
         "own array<bigint>, probed array<bigint>, low bigint, high bigint")


def gather(least_cosine: float):
    """Turns sorted vectors into balls."""
    angle, names = np.arccos(least_cosine), [x.split()[0] for x in BALLS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int32(), pa.list_(pa.float64()), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()),
             pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, Hashes] = {}
        for batch in batches:
            labels, sizes = batch["label"].to_pylist(), batch["dimensions"].to_numpy()
            ids = batch["id"].to_numpy()
            turns = [i for i in range(1, len(ids)) if labels[i] != labels[i - 1] or sizes[i] != sizes[i - 1]]
            for start, end in zip([0, *turns], [*turns, len(ids)]):
                for low in range(start, end, BALL):
                    own_ids, dimensions = ids[low : min(low + BALL, end)], int(sizes[start])
                    vectors = unit(batch["vector"].slice(low, len(own_ids)), dimensions)
                    hashed = hashes.setdefault(dimensions, Hashes(dimensions))
                    own, probed = hashed.cells(vectors)
                    rows = []
                    for members, centre, radius in balls(vectors, angle):
                        rows.append((own_ids[members].min(), labels[start], len(members), centre if len(members) > 1 else None, radius, own_ids[members], vectors[members].ravel(),
                                     np.unique(own[members]), np.unique(probed[members]), *hashed.bits(centre[None])[0]))
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)

    return run


def open_pairs(least_cosine: float):
    """Counts the links between the vectors of two balls, for each vector that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sides = [np.array(row[x]).reshape(len(row[y]), -1) for x, y in (("vectors", "ids"), ("other_vectors", "other_ids"))]
                linked = sides[0] @ sides[1].T >= least_cosine
                ids = np.concatenate([row["ids"], row["other_ids"]])
                counts = np.concatenate([linked.sum(1), linked.sum(0)])
                some = counts > 0
                yield pa.RecordBatch.from_pydict({"ball": np.full(some.sum(), row["ball"]), "other": np.full(some.sum(), row["other"]),
                                                  "id": ids[some], "links": counts[some]})

    return run


def cosine(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id): how many vectors each one is linked with, and the
    smallest id that links lead to, its own included."""
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.struct(
        F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector")).alias("row"))
    rows = materialize(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), spark, "labelled-vectors")
    clean = rows.where(usable(F.col("vector")) & F.col("label").isNotNull()).withColumn("dimensions", F.size("vector"))

    @F.arrow_udf("bigint")
    def first_cell(batch: pa.Array) -> pa.Array:
        """Sorts vectors so that near ones come together; any order is right."""
        lengths, found = np.diff(batch.offsets.to_numpy()), np.zeros(len(batch), np.int64)
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            planes = Hashes(int(size)).planes[0]
            point = lattice_point(unit(batch.take(pa.array(at)), int(size)) @ planes)
            found[at] = ((2 * point).astype(np.int64) + 64) @ (128 ** np.arange(8))
        return pa.array(found)

    order = ["label", "dimensions", "cell", "id"]
    dealt = clean.withColumn("cell", first_cell("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(dealt.mapInArrow(gather(least_cosine), BALLS), spark, "balls")

    own = found.select("ball", "label", "low", "high", F.explode("own").alias("cell"))
    probed = found.select(F.col("ball").alias("other"), "label", F.col("low").alias("low2"), F.col("high").alias("high2"), F.explode("probed").alias("cell"))
    differing = F.bit_count(F.col("low").bitwiseXOR(F.col("low2"))) + F.bit_count(F.col("high").bitwiseXOR(F.col("high2")))
    met = own.join(probed, ["label", "cell"]).where((F.col("ball") != F.col("other")) & (differing <= DIFFERING))
    met = met.select(F.least("ball", "other").alias("ball"), F.greatest("ball", "other").alias("other")).distinct()

    shape = lambda name, prefix: found.select(F.col("ball").alias(name), F.col("size").alias(prefix + "size"), F.col("radius").alias(prefix + "radius"),
                                              F.coalesce("centre", "vectors").alias(prefix + "centre"))
    near = met.join(shape("ball", ""), "ball").join(shape("other", "other_"), "other").withColumn("cosine", cosine(F.col("centre"), F.col("other_centre")))
    single = (F.col("size") == 1) & (F.col("other_size") == 1)
    apart, spread, angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cosine")))), F.col("radius") + F.col("other_radius"), float(np.arccos(least_cosine))
    linked = F.when(single, F.col("cosine") >= least_cosine).when(apart + spread <= angle - SLACK, True).when(apart - spread > angle + SLACK, False)
    near = near.withColumn("linked", linked).where("linked or linked is null")
    near = materialize(near.select("ball", "other", "size", "other_size", "linked"), spark, "near-balls")

    packed = lambda name, prefix: found.select(F.col("ball").alias(name), *[F.col(c).alias(prefix + c) for c in ("ids", "vectors")])
    unsure = near.where("linked is null").select("ball", "other").join(packed("ball", ""), "ball").join(packed("other", "other_"), "other")
    counted = materialize(unsure.mapInArrow(open_pairs(least_cosine), "ball bigint, other bigint, id bigint, links bigint"), spark, "vector-links")

    whole = near.where("linked")
    of_balls = whole.select("ball", F.col("other_size").alias("links")).union(whole.select("other", "size")).groupBy("ball").agg(F.sum("links").alias("links"))
    edges = whole.select("ball", "other").union(counted.select("ball", "other").distinct())
    roots = smallest_reachable(edges).select(F.col("node").alias("ball"), "root")
    members = found.join(of_balls, "ball", "left").join(roots, "ball", "left").select(
        F.explode("ids").alias("id"), (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "ball").alias("root"))
    singly = counted.groupBy("id").agg(F.sum("links").alias("more"))
    return rows.select("id").join(members, "id", "left").join(singly, "id", "left").select(
        F.col("id").alias(key), (F.coalesce("links", F.lit(0)) + F.coalesce("more", F.lit(0))).cast("bigint").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
