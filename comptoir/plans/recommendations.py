"""Articles that each patron hasn't bought yet and may want.

Articles are ranked by how many patrons bought them, and raised for a patron by what
tends to follow the articles that the patron has. Whether sales of one article are
followed by another more often than chance is counted on lines close together in time,
a fixed number for each line, so no pairs of a patron's whole history are made. How far
such counts are believed is learnt from how much all of them vary beyond chance: where
they say nothing, everyone gets the most popular articles.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.clock import wall_clock_literal
from comptoir.functions.dates import month_start
from comptoir.plans.catalog import catalog_as_of
from comptoir.plans.sales import distinct_lines
from comptoir.sources.storage import materialize
from comptoir.sources.tables import read_tables

DEFAULT_CUTOFF = datetime(2024, 7, 1)
#: Lines after each line that count as following it, and articles kept that follow each article.
REACH, COMPANIONS = 4, 50


def followers(lines: DataFrame) -> DataFrame:
    """(article_id, other_id, lift): the COMPANIONS articles that most often follow each
    article beyond chance. Lift is how many times as often as chance, drawn towards 1.

    Counts of pairs are taken as Poisson around chance times a lift, and lifts as Gamma
    around 1. The Gamma's strength comes from the chi-square sum over all possible pairs,
    which needs only the pairs that occurred.
    """
    order = Window.partitionBy("patron_id", month_start(F.col("purchased_at"))).orderBy("purchased_at", "purchase_id", "line_no")
    later = F.array(*[F.lead("article_id", i).over(order) for i in range(1, REACH + 1)])
    pairs = lines.select("article_id", later.alias("later")).select("article_id", F.explode("later").alias("other_id")).where("article_id <> other_id")
    pairs = materialize(pairs.groupBy("article_id", "other_id").agg(F.count(F.lit(1)).alias("times")), lines.sparkSession, "following-articles")

    sold = lines.groupBy("article_id").agg(F.count(F.lit(1)).alias("sold"))
    every, articles = sold.agg(F.coalesce(F.sum("sold"), F.lit(0)), F.count(F.lit(1))).first()
    share = sold.select("article_id", (F.col("sold") / F.lit(float(max(every, 1)))).alias("share"))
    first = pairs.groupBy("article_id").agg(F.sum("times").alias("starts")).join(share, "article_id").select(
        "article_id", (F.col("starts") / (1 - F.col("share"))).alias("starts"))
    chance = pairs.join(first, "article_id").join(share.withColumnRenamed("article_id", "other_id"), "other_id").select(
        "article_id", "other_id", "times", (F.col("starts") * F.col("share")).alias("chance"))

    total, squares, starting = chance.agg(F.sum("times"), F.sum(F.col("times") * F.col("times") / F.col("chance")), F.count_distinct("article_id")).first()
    beyond = (squares - total - starting * (articles - 1)) / total if total else 0.0
    if beyond <= 0:  # no more than chance
        return chance.select("article_id", "other_id", F.lit(1.0).alias("lift")).limit(0)
    lift = (F.col("times") + 1 / beyond) / (F.col("chance") + 1 / beyond)
    best = Window.partitionBy("article_id").orderBy(F.desc(F.col("chance") * (F.col("lift") - 1)), "other_id")
    return chance.withColumn("lift", lift).where("lift > 1").withColumn("place", F.row_number().over(best)).where(
        F.col("place") <= COMPANIONS).select("article_id", "other_id", "lift")


def article_recommendations(lines: DataFrame, catalog: DataFrame, cutoff: datetime = DEFAULT_CUTOFF, n: int = 10) -> DataFrame:
    """(patron_id, rank, article_id): the `n` best articles of `catalog` for every patron
    with a line before `cutoff`, none of them bought before; fewer where fewer are left.

    An article's score is the number of its buyers times its mean lift over the articles
    that the patron has. Of popular articles each patron meets as many as needed for `n` new ones.
    """
    spark = lines.sparkSession
    known = lines.where(F.col("patron_id").isNotNull() & (F.col("purchased_at") < wall_clock_literal(cutoff)))
    bought = materialize(known.select("patron_id", "article_id").distinct(), spark, "patron-articles")
    buyers = bought.groupBy("article_id").agg(F.count(F.lit(1)).alias("buyers"))
    offered = catalog.select("article_id").join(buyers, "article_id", "left").fillna(0, ["buyers"])
    offered = materialize(offered, spark, "offered-articles")

    held = bought.groupBy("patron_id").agg(F.count(F.lit(1)).alias("held"))
    deepest = n + (held.agg(F.max("held")).first()[0] or 0)
    order = [F.desc("buyers"), F.col("article_id")]
    popular = offered.orderBy(*order).limit(deepest).withColumn("place", F.row_number().over(Window.orderBy(*order)))
    met = held.select("patron_id", F.explode(F.sequence(F.lit(1), (F.col("held") + n).cast("int"))).alias("place")).join(popular, "place").select(
        "patron_id", "article_id", "buyers", F.lit(0.0).alias("gain"))

    following = followers(distinct_lines(known)).join(offered.withColumnRenamed("article_id", "other_id"), "other_id")
    raised = bought.join(following, "article_id").join(held, "patron_id").select(
        "patron_id", F.col("other_id").alias("article_id"), "buyers", ((F.col("lift") - 1) / F.col("held")).alias("gain"))

    scored = met.unionByName(raised).groupBy("patron_id", "article_id").agg((F.max("buyers") * (1 + F.sum("gain"))).alias("score"))
    best = F.row_number().over(Window.partitionBy("patron_id").orderBy(F.desc("score"), "article_id"))
    return scored.join(bought, ["patron_id", "article_id"], "left_anti").withColumn("rank", best).where(F.col("rank") <= n).select("patron_id", "rank", "article_id")


def article_recommendations_job(spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF, n: int = 10) -> DataFrame:
    lines, articles, changes = read_tables(spark, data_dir, "purchase_lines", "articles", "article_changes")
    return article_recommendations(lines, catalog_as_of(articles, changes, cutoff.replace(tzinfo=timezone.utc)), cutoff, n)
