"""Dropping repeated deliveries of a row."""

from pyspark.sql import DataFrame

from comptoir.operators.dealing import deal


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key.

    Only for inputs whose repeats are identical copies: then which copy
    survives does not matter. A table's rows are dealt over more tasks as it grows;
    a stream keeps the partitions of its state store.
    """
    return (df if df.isStreaming else deal(df, keys)).dropDuplicates(keys)
