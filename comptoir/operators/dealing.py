"""Dealing rows out over as many tasks as their number asks for."""

from pyspark.sql import DataFrame

#: About as many rows go to one task, so that its memory stays the same as a table grows.
ROWS_EACH = 500_000


def deal(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Rows with equal keys in one partition, and more partitions for more rows.

    `rows` is about the number of rows; without it they are counted, which for a
    plain table reads only the footers of its files. Up to ROWS_EACH rows the number
    of partitions is left to Spark.
    """
    parts = -(-(df.count() if rows is None else rows) // ROWS_EACH)
    if parts <= 1:
        return df.repartition(*keys)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys)
