"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.storage import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: bigint): the smallest node
    it reaches, itself included. Links may repeat, go either way or be loops.

    Each turn points every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise, until only stars are left. A turn
    groups and joins links, never a whole component, and writes what is left, so
    that a lost executor repeats one turn. The number of turns grows with the
    logarithm of the longest path.
    """
    spark = links.sparkSession
    edges = materialize(oriented(links), spark, "links")
    seen = digest(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("least"))
        large = both.where("low > high").join(lowest, "high").select(F.col("low").alias("a"), F.least("high", "least").alias("b"))
        larger = oriented(large)
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        small = larger.join(least, "high")
        turned = oriented(small.select(F.col("low").alias("a"), F.col("least").alias("b")).union(small.select("high", "least")))
        edges, before = materialize(turned, spark, "links"), seen
        if (seen := digest(edges)) == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    ).distinct()


def oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    a, b = (F.col(c) for c in links.columns)
    return links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def digest(edges: DataFrame) -> tuple:
    """Tells whether a turn has changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.xxhash64("low", "high") % 1_000_003)).first())
