"""Patrons who registered twice: nearly the same name, within weeks.

Names are never compared pair by pair. Two names differ by one character replaced
if they are equal without the character at the same place, and by one inserted if
one of them is the other without a character. So patrons meet under such shortened
names. Under each they pass by in the order of sign-up, and each is linked only to
the nearest in time before and after: whoever else is near in time is linked to
those. Links thus grow with the patrons, even where thousands share a name.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.clock import wall_clock_micros
from comptoir.operators.components import smallest_reachable
from comptoir.sources.storage import materialize
from comptoir.sources.tables import read_table


def plain_name(names: pa.Array) -> pa.Array:
    """Names in lower case, without accents, with single spaces between words."""

    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", " ".join(name.split()).lower())
        return "".join(c for c in letters if not unicodedata.combining(c))

    return pa.array([None if name is None else plain(name) for name in names.to_pylist()], pa.string())


def near_sign_ups(patrons: DataFrame, days: int) -> DataFrame:
    """Links (patron_id, other) that join all patrons who match, directly or by others."""
    full = F.concat("last_name", F.lit(" "), "first_name")
    named = patrons.where("signed_up_at is not null").select("patron_id", wall_clock_micros(F.col("signed_up_at")).alias("at"), F.arrow_udf(plain_name, "string")(full).alias("name"))
    named = materialize(named.where("length(name) > 0"), patrons.sparkSession, "patron-names")
    places = F.sequence(F.lit(1), F.length("name"))
    cut = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    # place 0 holds whole names; the others are the places of the missing character
    shortened = named.select("patron_id", "at", F.explode(F.transform(places, lambda i: F.struct(i.alias("place"), cut(i).alias("key")))).alias("k")).select("patron_id", "at", "k.*")
    whole = named.select("patron_id", "at", F.lit(0).alias("place"), F.col("name").alias("key"))

    def nearest(rows: DataFrame, by: list[str], other) -> DataFrame:
        """Each row linked to the nearest `other` before it and after it."""
        order = Window.partitionBy(*by).orderBy("at", "patron_id")
        seen = F.when(other, F.struct("patron_id", "at"))
        before = F.last(seen, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
        after = F.first(seen, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
        links = rows.withColumn("both", F.array(before, after)).select("patron_id", "at", F.explode("both").alias("near"))
        return links.where(F.abs(F.col("near.at") - F.col("at")) <= days * 86_400_000_000).select("patron_id", F.col("near.patron_id").alias("other"))

    same = whole.unionByName(shortened)
    one_more = whole.unionByName(shortened.select("patron_id", "at", F.lit(1).alias("place"), "key").distinct())
    return nearest(same, ["place", "key"], F.lit(True)).union(nearest(one_more, ["key"], F.col("place") == 0)).distinct()


def duplicate_patrons(patrons: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """Groups of patrons who match: signed up at most `days` days apart under names at
    most one character apart, whatever their case, accents and spaces."""
    groups = smallest_reachable(near_sign_ups(patrons, days)).select(F.col("node").alias("patron_id"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("patrons"))
    bought = purchases.join(groups, "patron_id", "left_semi").groupBy("patron_id").agg(F.count(F.lit(1)).alias("purchases"))
    return groups.join(sizes, "group_id").join(patrons.select("patron_id", "last_name", "first_name"), "patron_id").join(bought, "patron_id", "left").select(
        "patron_id", "group_id", "patrons", "last_name", "first_name", F.coalesce("purchases", F.lit(0)).alias("purchases"))


def duplicate_patrons_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return duplicate_patrons(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "purchases"), days)


# Reference SQL (DuckDB, raw tables): all pairs by edit distance, then links followed
# until nothing changes.
DUPLICATE_PATRONS_SQL = r"""
WITH RECURSIVE n AS (
  SELECT patron_id, signed_up_at AS at,
         trim(regexp_replace(strip_accents(lower(last_name || ' ' || first_name)), '[\s\x{00A0}\x{202F}\x{2007}]+', ' ', 'g')) AS name
  FROM patrons WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND signed_up_at IS NOT NULL
),
l AS (
  SELECT a.patron_id AS a, b.patron_id AS b FROM n a JOIN n b
  ON a.patron_id <> b.patron_id AND a.name <> '' AND b.name <> '' AND abs(length(a.name) - length(b.name)) <= 1
  AND a.at <= b.at + INTERVAL 30 DAY AND b.at <= a.at + INTERVAL 30 DAY AND levenshtein(a.name, b.name) <= 1
),
r AS (SELECT DISTINCT a AS patron_id, a AS root FROM l UNION SELECT l.b, r.root FROM r JOIN l ON l.a = r.patron_id),
g AS (SELECT patron_id, min(root) AS group_id FROM r GROUP BY 1)
SELECT g.patron_id, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS patrons, p.last_name, p.first_name,
       (SELECT count(*) FROM purchases b WHERE b.patron_id = g.patron_id) AS purchases
FROM g JOIN patrons p USING (patron_id)
"""
