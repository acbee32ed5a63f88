"""Rule checks that give each row the first reason it fails, or `accepted`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"


def first_failure(checks: list[tuple[str, Column]], column: str = "status") -> Column:
    """`checks` is an ordered list of (reason, failed?) pairs; the first failing
    reason wins, and a row failing none is `accepted`. A NULL check counts as passed."""
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(ACCEPTED)).alias(column)


def exists_in(df: DataFrame, key: str, reference: DataFrame, ref_key: str, flag: str) -> DataFrame:
    """Add a boolean `flag`: does `key` match a value of `reference.ref_key`?

    A left join to the distinct reference keys, so each row is kept exactly once
    and the reference side is reduced (and shuffled) only by its key column.
    NULL keys give NULL.
    """
    keys = reference.select(F.col(ref_key).alias("__ref_key")).where(F.col("__ref_key").isNotNull()).distinct()
    joined = df.join(keys, df[key] == keys["__ref_key"], "left")
    return joined.withColumn(
        flag, F.when(F.col(key).isNull(), F.lit(None)).otherwise(F.col("__ref_key").isNotNull())
    ).drop("__ref_key")
