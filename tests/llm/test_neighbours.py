"""Neighbouring rows against a sorted list; rows of one key spread over tasks."""

from pyspark.sql import functions as F

from comptoir.llm.neighbours import with_neighbours


def test_neighbours_in_order(spark):
    keys = [None, *range(0, 900, 3), 6, 6]
    rows = spark.createDataFrame([(k, f"t{i}") for i, k in enumerate(keys)], "k int, t string")
    found = with_neighbours(rows, ["k"], ["k", "t"]).collect()
    assert len(found) == len(keys)
    follow = {r["t"]: r["after"] and r["after"]["t"] for r in found}
    first, = [r["t"] for r in found if r["before"] is None]
    chain = [first]
    while follow[chain[-1]]:
        chain.append(follow[chain[-1]])
    order = [keys[int(t[1:])] for t in chain]
    assert order == sorted(keys, key=lambda k: (k is not None, k or 0))
    around = with_neighbours(rows, ["k"], ["t"], around=True)
    assert around.where("before is null or after is null").count() == 0
    assert with_neighbours(rows.limit(0), ["k"], ["t"]).count() == 0


def test_one_repeated_key_spreads_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("same").alias("k"), F.col("id").alias("t"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = with_neighbours(rows, ["k"], ["t"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(found) >= 6 and max(r["count"] for r in found) < 10_000
