"""How many units of each article will be asked for in the coming weeks.

Demand of an article moves between its recent level and its level over the year. How
much each of these counts is learnt by least squares from past weeks: from what was
known at several earlier dates, and what came in the four weeks after each. Only a
few sums over all articles are collected for that.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.clock import wall_clock_literal
from comptoir.plans.sales import distinct_lines
from comptoir.sources.storage import materialize
from comptoir.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2024, 12, 2)
#: Weeks ahead, weeks that each level looks back, and how many weeks before the cutoff the past dates lie.
AHEAD, LEVELS, PAST = 4, (4, 13, 52), (4, 8, 12, 16)


def weekly_demand_forecast(lines: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """(article_id, week, units) for the four weeks from `cutoff`, for articles with
    demand in the 52 weeks before it. Lines from `cutoff` on have no influence."""
    spark = lines.sparkSession
    first = cutoff - timedelta(weeks=max(LEVELS) + max(PAST))
    asked = distinct_lines(lines.where((F.col("purchased_at") < wall_clock_literal(cutoff)) & (F.col("purchased_at") >= wall_clock_literal(first)))).where("quantity > 0")
    ago = F.ceil(F.datediff(F.lit(cutoff.date()), (F.col("purchased_at") - F.lit(cutoff - datetime.combine(cutoff.date(), datetime.min.time()))).cast("date")) / 7)

    def level(since: int, weeks: int) -> Column:
        """Mean weekly demand over `weeks` weeks that ended `since` weeks before the cutoff."""
        return F.coalesce(F.sum(F.when((F.col("ago") > since) & (F.col("ago") <= since + weeks), F.col("quantity"))), F.lit(0)) / F.lit(float(weeks))

    levels = [level(since, weeks).alias(f"l{since}_{weeks}") for since in (0, *PAST) for weeks in LEVELS]
    came = [level(since - AHEAD, AHEAD).alias(f"came{since}") for since in PAST]
    known = materialize(asked.withColumn("ago", ago).groupBy("article_id").agg(*levels, *came), spark, "article-demand")

    # least squares: products of levels with each other and with what came, added up over articles and dates
    pairs = [(F.col(f"l{s}_{a}"), F.col(f"l{s}_{b}") if b else F.col(f"came{s}")) for a in LEVELS for b in (*LEVELS, None) for s in PAST]
    sums = known.agg(*[F.coalesce(F.sum(a * b), F.lit(0.0)) for a, b in pairs]).first()
    table = np.array(sums, float).reshape(len(LEVELS), len(LEVELS) + 1, len(PAST)).sum(2)
    weights = np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=1e-9)[0]

    units = sum((F.col(f"l0_{weeks}") * float(w) for weeks, w in zip(LEVELS, weights)), F.lit(0.0))
    weeks = F.array(*[F.lit(date.fromordinal(cutoff.toordinal() + 7 * i)) for i in range(AHEAD)])
    return known.where(F.col(f"l0_{max(LEVELS)}") > 0).select("article_id", F.explode(weeks).alias("week"), F.greatest(units, F.lit(0.0)).alias("units"))


def weekly_demand_forecast_job(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    return weekly_demand_forecast(read_table(spark, data_dir, "purchase_lines"), cutoff)
