"""Maintained counts: add signed deltas to a count table instead of recounting.

Deltas commute, so applying a batch of inserts (+1) and moves (-1 old, +1 new)
in any order gives the same table as a recount. Keys reaching zero are dropped,
and keys appearing for the first time are created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_count_deltas(counts: DataFrame, deltas: DataFrame, key: str, count: str) -> DataFrame:
    """`counts` has (key, count); `deltas` has (key, delta). Returns (key, count) with count > 0."""
    merged = counts.select(key, F.col(count).cast("long").alias("__d")).unionByName(
        deltas.select(key, F.col("delta").cast("long").alias("__d"))
    )
    return (
        merged.groupBy(key)
        .agg(F.sum("__d").alias(count))
        .where(F.col(count) > 0)
    )
