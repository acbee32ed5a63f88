"""Visits under way: technicians in two places at once, and how many visits a
company has at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.clock import seconds_between, wall_clock_micros
from comptoir.functions.dates import month_start
from comptoir.functions.money import MONEY
from comptoir.operators.dedupe import distinct_by_key
from comptoir.plans.billing import priced_interventions
from comptoir.sources.tables import read_tables


def overlapping_interventions(priced: DataFrame) -> DataFrame:
    """Groups of two or more visits of a technician linked by overlaps.

    A visit starts a new group unless an earlier one of the technician is still open.
    """
    order = Window.partitionBy("tech_id").orderBy("started_at", "intervention_id")
    open_until = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(open_until > F.col("started_at"), 0).otherwise(1)
    visits = priced.where("ended_at > started_at").withColumn("begins", begins).withColumn("part", F.sum("begins").over(order))
    groups = visits.groupBy("tech_id", "part").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count(F.lit(1)).alias("visits"),
        F.sum("duration_seconds").alias("billed_seconds"), F.sum("total").cast(MONEY).alias("billed"))
    excess = F.col("billed_seconds") - seconds_between(F.col("started_at"), F.col("ended_at"))
    return groups.where("visits >= 2").select("tech_id", "started_at", "ended_at", "visits", "billed_seconds", excess.alias("excess_seconds"), "billed")


def peak_concurrent_visits(interventions: DataFrame, technicians: DataFrame) -> DataFrame:
    """Per company and month: visits under way at any time, the most at once and when first.

    A sweep over starts (+1) and ends (-1), summed up in two levels: one row per
    company and day carries the number under way into the day, and the running sum
    within a day starts from it. So no window holds more than a company's day, or
    its days. A change of 0 at the start of each month counts visits carried over.
    """
    visits = distinct_by_key(interventions, ["intervention_id"]).where("ended_at > started_at").join(
        technicians.select("tech_id", "company_id"), "tech_id").select("company_id", "started_at", "ended_at")
    last = month_start(F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND"))
    months = F.explode(F.sequence(month_start(F.col("started_at")), last, F.expr("INTERVAL 1 MONTH")))
    monthly = visits.select("company_id", months.alias("month")).groupBy("company_id", "month").agg(F.count(F.lit(1)).alias("visits"))

    turns = F.inline(F.array(*[F.struct(F.col(c).alias("at"), F.lit(d).cast("bigint").alias("change")) for c, d in (("started_at", 1), ("ended_at", -1))]))
    turns = visits.select("company_id", turns).unionByName(monthly.select("company_id", F.col("month").cast("timestamp_ntz").alias("at"), F.lit(0).cast("bigint").alias("change")))
    turns = turns.groupBy("company_id", "at").agg(F.sum("change").alias("change")).withColumn("day", F.col("at").cast("date"))
    days = Window.partitionBy("company_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = turns.groupBy("company_id", "day").agg(F.sum("change").alias("change")).select(
        "company_id", "day", F.coalesce(F.sum("change").over(days), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("company_id", "day").orderBy("at")
    level = turns.join(carried, ["company_id", "day"]).withColumn("level", F.col("carried") + F.sum("change").over(in_day))
    peaks = level.groupBy("company_id", month_start(F.col("day")).alias("month")).agg(
        F.max("level").alias("peak"), F.max_by("at", F.struct("level", -wall_clock_micros(F.col("at")))).alias("peak_at"))
    staff = technicians.groupBy("company_id").agg(F.count(F.lit(1)).alias("technicians"))
    return monthly.join(peaks, ["company_id", "month"]).join(staff, "company_id").select("company_id", "month", "visits", "peak", "peak_at", "technicians")


def peak_concurrent_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_visits(*read_tables(spark, data_dir, "interventions", "technicians"))


def overlapping_interventions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_interventions(priced_interventions(*read_tables(spark, data_dir, "interventions", "technicians", "job_roles", "companies", "patrons")))


# Reference SQL (DuckDB, raw tables): the number under way is counted anew at every
# start and at the start of each month.
PEAK_VISITS_SQL = """
WITH v AS (
  SELECT t.company_id, i.started_at AS s, i.ended_at AS e
  FROM (SELECT DISTINCT * FROM interventions) i JOIN technicians t USING (tech_id) WHERE i.ended_at > i.started_at
),
m AS (
  SELECT company_id, s, e, unnest(generate_series(date_trunc('month', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS month FROM v
),
points AS (SELECT DISTINCT company_id, month, greatest(s, month) AS at FROM m),
levels AS (
  SELECT p.company_id, p.month, p.at, count(*) AS level
  FROM points p JOIN v ON v.company_id = p.company_id AND v.s <= p.at AND v.e > p.at GROUP BY ALL
)
SELECT l.company_id, CAST(l.month AS DATE) AS month,
       (SELECT count(*) FROM m WHERE m.company_id = l.company_id AND m.month = l.month) AS visits,
       l.level AS peak, l.at AS peak_at,
       (SELECT count(*) FROM technicians t WHERE t.company_id = l.company_id) AS technicians
FROM levels l QUALIFY row_number() OVER (PARTITION BY l.company_id, l.month ORDER BY l.level DESC, l.at) = 1
"""
