"""Centroid clustering in whole numbers, so that every run gives the same clusters.

Components are scaled and rounded down once. In each round a task tabulates, for
each dimension, every integer that occurs there and every centroid, the squared
difference; a vector's distances are then table look-ups and sums. New centroids
come from sums that Spark adds up in every task before it moves them.

Vectors of another length, NULL ones, those with NULL or non-finite components,
and those with a scaled component of LARGEST or more, whose distances a long
can't hold, are left out. Repeated rows each count. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.sources.storage import materialize

LARGEST = 2**27


def scaled(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; NULL where a long can't hold it."""
    near = lambda x: F.abs(x.cast("double") * scale) < LARGEST
    return F.transform(vector, lambda x: F.when(near(x) & ~F.isnan(x), F.floor(x.cast("double") * scale)))


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, by tables of the integers that occur."""
    total = np.zeros((len(rows), len(centroids)), np.int64)
    for column, centres in zip(rows.T, centroids.T):
        values, place = np.unique(column, return_inverse=True)
        total += ((values[:, None] - centres) ** 2)[place]
    return total


def cluster(vectors: DataFrame, first: Column, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid): each vector's
    nearest centroid after `rounds` rounds, ties going to the smaller number.

    Centroids start as the vectors with the least `first`, in that order; rows where
    it is NULL don't start one. A centroid that loses all its vectors stays."""
    spark = vectors.sparkSession
    rows = vectors.where(F.size(vector) == dimensions).select(F.col(key), scaled(F.col(vector), scale).alias("scaled"), first.alias("first"))
    rows = materialize(rows.where(F.forall("scaled", lambda x: x.isNotNull())), spark, "scaled-vectors")
    start = rows.where("first is not null").orderBy("first", "scaled").limit(clusters).select("scaled").collect()
    centroids = np.array([r["scaled"] for r in start], np.int64).reshape(-1, dimensions)

    def nearest(current: np.ndarray) -> Column:
        @F.arrow_udf("cluster int, distance bigint")
        def assign(batch: pa.Array) -> pa.Array:
            found = distances(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions), current)
            return pa.StructArray.from_arrays([pa.array(found.argmin(1), pa.int32()), pa.array(found.min(1))], ["cluster", "distance"])

        return assign("scaled")

    if len(centroids):
        for _ in range(rounds):
            sums = [F.sum(F.col("scaled")[i]).alias(f"s{i}") for i in range(dimensions)]
            for row in rows.withColumn("at", nearest(centroids)).groupBy("at.cluster").agg(F.count("*"), *sums).collect():
                centroids[row[0]] = [total // row[1] for total in row[2:]]
        found = rows.select(key, nearest(centroids).alias("at")).select(key, "at.*")
    else:
        found = rows.limit(0).selectExpr(key, "0 as cluster", "0L as distance")
    found = materialize(found, spark, "clustered-vectors")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row for each cluster
    summary = spark.createDataFrame([(i, n, sum(inertia.values()), centroids[i].tolist()) for i, n in inertia.items()],
                                    "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return found.join(F.broadcast(summary), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
