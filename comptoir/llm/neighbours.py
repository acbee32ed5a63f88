"""The rows next to each row in the order of a key, over a whole table.

A window over the whole table would put it in one task. Here the range of keys, and
of hashes of the rows that share one, is cut into buckets, and each bucket borrows
the rows just outside its ends.
"""

from __future__ import annotations

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys read per bucket to find even cuts.
SAMPLED_KEYS = 50


def with_neighbours(rows: DataFrame, key: list[str], carried: list[str], around: bool = False, tie: list[str] | None = None) -> DataFrame:
    """`rows` with `before` and `after`: structs of the carried columns of the rows
    next to each by rising key, NULL at the ends, or with `around` from the other
    end. NULL keys come first; ties are ordered by a hash of the carried columns, or of
    those in `tie` where the carried ones are costly to make."""
    spark = rows.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = lambda values: tuple((v is not None, v) for v in values)
    rows = rows.withColumn("_tie", F.xxhash64(*(tie or carried)))
    sampled = rows.select(*key, "_tie").sample(min(1.0, buckets * SAMPLED_KEYS / max(rows.count(), 1)), seed=5)
    found = sorted(rank(r) for r in sampled.collect())
    cuts = sorted({found[i * len(found) // buckets] for i in range(1, buckets)}) if found else []

    @F.arrow_udf("int")
    def bucket(*columns: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, rank(v)) for v in zip(*(c.to_pylist() for c in columns))], pa.int32())

    placed = rows.withColumns({"_order": F.struct(*key, F.col("_tie").alias("tie")), "_bucket": bucket(*key, "_tie")}).drop("_tie")
    ends = sorted((r["_bucket"], r["low"], r["high"]) for r in placed.groupBy("_bucket").agg(
        F.min("_order").alias("low"), F.max("_order").alias("high")).collect())  # a row for each bucket
    lent = []
    for i, (at, _, _) in enumerate(ends):
        if i or around:
            lent.append((at, *ends[i - 1][2], -1))
        if i + 1 < len(ends) or around:
            lent.append((at, *ends[(i + 1) % len(ends)][1], 1))
    kind = placed.schema["_order"].dataType
    schema = "_to int, " + ", ".join(f"_k{i} {f.dataType.simpleString()}" for i, f in enumerate(kind.fields)) + ", _side int"
    wanted = spark.createDataFrame(lent, schema)
    same = F.lit(True)
    for i, field in enumerate(kind.fields):
        same = same & F.col(f"_order.{field.name}").eqNullSafe(F.col(f"_k{i}"))
    borrowed = placed.join(F.broadcast(wanted), same).dropDuplicates(["_to", "_side"]).withColumn("_bucket", F.col("_to"))
    both = placed.withColumn("_side", F.lit(0)).unionByName(borrowed.select(*placed.columns, "_side"))
    window = Window.partitionBy("_bucket").orderBy("_side", "_order")
    carry = F.struct(*carried)
    return both.withColumns({"before": F.lag(carry).over(window), "after": F.lead(carry).over(window)}).where("_side = 0").drop("_side", "_order", "_bucket")
