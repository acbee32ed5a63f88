"""Reports on how shoppers and receipts behave over time: returning and active
patrons, articles bought together, sales that follow store events, and revenue that
arrives after a month has closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.clock import utc_instant, wall_clock_micros
from comptoir.functions.dates import month_start
from comptoir.functions.money import MONEY, round_money
from comptoir.operators.dealing import deal
from comptoir.plans.sales import RECEIPT_TOTALS_SQL, distinct_lines, line_amount, receipt_totals
from comptoir.sources.storage import materialize
from comptoir.sources.tables import read_table, read_tables


def patron_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of its patrons bought.

    A patron's purchases are reduced to distinct months before the shuffle.
    """
    active = purchases.where(F.col("patron_id").isNotNull()).select("patron_id", month_start(F.col("purchased_at")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("patron_id"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.withColumn("cohort", first).groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("patrons"))
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("patrons"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", everyone.alias("cohort_patrons"), "patrons")


def month_close_adjustments(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Per store and month of sale: revenue loaded by the end of the month (UTC), and later."""
    receipts = purchases.select("purchase_id", "store_id", F.coalesce("discount", F.lit(0).cast("decimal(3,2)")).alias("discount"), month_start(F.col("purchased_at")).alias("sale_month"))
    sold = distinct_lines(lines).where("unit_price is not null and quantity is not null").select("purchase_id", "recorded_at", line_amount().alias("amount"))
    closed_at = utc_instant(F.add_months("sale_month", 1).cast("timestamp_ntz"))
    late, net = F.coalesce(F.col("recorded_at") >= closed_at, F.lit(False)), F.col("amount") * (F.lit(1) - F.col("discount"))
    total = lambda which: round_money(F.coalesce(F.sum(F.when(which, net)), F.lit(0)))
    return sold.join(receipts, "purchase_id").groupBy("store_id", "sale_month").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"), total(~late).alias("booked"), total(late).alias("adjustment"))


def articles_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of articles that two or more receipts hold, and how far that exceeds chance.

    `lines` is read twice. Pairs are made within a receipt, which is a till's few lines,
    and counted beforehand, so that they are dealt over enough tasks.
    """
    held = deal(lines.select("purchase_id", "article_id"), ["purchase_id"]).distinct()
    sizes = held.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("n"))
    count, twice = sizes.agg(F.count("purchase_id"), F.sum(F.col("n") * (F.col("n") - 1))).first()
    per_article = held.groupBy("article_id").agg(F.count(F.lit(1)).alias("article_receipts"))
    other = held.select("purchase_id", F.col("article_id").alias("other_article_id"))
    pair = ["article_id", "other_article_id"]
    met = held.join(other, "purchase_id").where("article_id < other_article_id").select(*pair)
    pairs = deal(met, pair, (twice or 0) // 2).groupBy(*pair).agg(F.count(F.lit(1)).alias("receipts"))
    others = per_article.select(F.col("article_id").alias("other_article_id"), F.col("article_receipts").alias("other_receipts"))
    lift = F.col("receipts").cast("double") * count / (F.col("article_receipts").cast("double") * F.col("other_receipts"))
    return pairs.where("receipts >= 2").join(per_article, "article_id").join(others, "other_article_id").select(
        "article_id", "other_article_id", "receipts", "article_receipts", "other_receipts", lift.alias("lift"))


def rolling_active_patrons(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Distinct buyers per store over the `days` days up to each calendar day.

    A patron is active from a purchase until `days` days later or the next purchase,
    whichever comes first, so that these spans never overlap. Their starts and ends
    add up to the number of active patrons; no day looks back at purchases.
    """
    bought = purchases.where("patron_id is not null").select("store_id", "patron_id", F.col("purchased_at").cast("date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("store_id", "patron_id").orderBy("day"))
    until = F.least(F.date_add("day", days), F.coalesce(following, F.date_add("day", days)))
    turns = F.inline(F.array(F.struct("day", F.lit(1).alias("change"), F.lit(1).alias("buyer")),
                             F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("buyer"))))
    daily = bought.withColumn("until", until).select("store_id", turns).groupBy("store_id", "day").agg(
        F.sum("change").alias("change"), F.sum("buyer").alias("buyers"))
    last = F.lit(bought.agg(F.max("day")).first()[0]).cast("date")
    calendar = bought.groupBy("store_id").agg(F.explode(F.sequence(F.min("day"), last)).alias("day"))
    active = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("store_id").orderBy("day"))
    return calendar.join(daily, ["store_id", "day"], "left").select(
        "store_id", "day", active.alias("active_patrons"), F.coalesce("buyers", F.lit(0)).alias("buyers"))


def event_sales_attribution(events: DataFrame, registrations: DataFrame, receipts: DataFrame, days: int = 30) -> DataFrame:
    """Sales credited to store events: each receipt to the latest event before it that
    its buyer had registered for, if it took place less than `days` days earlier.

    `receipts` has purchase_id, patron_id, purchased_at and net. A patron's events and
    receipts pass by in the order of time, so each receipt meets one event only.
    """
    attended = registrations.where("patron_id is not null").select("event_name", "patron_id").distinct().join(events.select("event_name", "event_at"), "event_name")
    marks = attended.where("event_at is not null").select("patron_id", F.col("event_at").alias("at"), F.struct("event_at", "event_name").alias("event"))
    sold = receipts.where("patron_id is not null").select("patron_id", F.col("purchased_at").alias("at"), "purchase_id", "net")
    # of events at the same time the one whose name comes first is seen last
    order = Window.partitionBy("patron_id").orderBy("at", F.col("purchase_id").isNotNull(), F.desc("event.event_name"))
    latest = marks.unionByName(sold, allowMissingColumns=True).withColumn("latest", F.last("event", ignorenulls=True).over(order))
    age = wall_clock_micros(F.col("at")) - wall_clock_micros(F.col("latest.event_at"))
    credited = latest.where(F.col("purchase_id").isNotNull() & (age < days * 86_400_000_000)).groupBy(F.col("latest.event_name").alias("event_name")).agg(
        F.count_distinct("patron_id").alias("buyers"), F.count(F.lit(1)).alias("receipts"), F.sum("net").cast(MONEY).alias("net"))
    counts = attended.groupBy("event_name").agg(F.count(F.lit(1)).alias("attendees"))
    whole = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return events.select("event_name", "event_at").join(counts, "event_name", "left").join(credited, "event_name", "left").select(
        "event_name", "event_at", whole("attendees"), whole("buyers"), whole("receipts"), "net")


def rolling_active_patrons_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return rolling_active_patrons(read_table(spark, data_dir, "purchases"), days)


def event_sales_attribution_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    events, registrations, purchases, lines = read_tables(spark, data_dir, "store_events", "registrations", "purchases", "purchase_lines")
    known = purchases.where("patron_id is not null")
    receipts = receipt_totals(known, lines).select("purchase_id", "purchased_at", "net").join(known.select("purchase_id", "patron_id"), "purchase_id")
    return event_sales_attribution(events, registrations, receipts, days)


def patron_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patron_retention(read_table(spark, data_dir, "purchases"))


def month_close_adjustments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_close_adjustments(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "purchase_lines"))


def articles_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    held = deal(read_table(spark, data_dir, "purchase_lines").select("purchase_id", "article_id"), ["purchase_id"]).distinct()
    return articles_bought_together(materialize(held, spark, "receipt-articles"))


# Reference SQL (DuckDB, raw tables): every day looks back at its purchases, every
# receipt at all events of its patron.
ACTIVE_PATRONS_SQL = """
WITH b AS (SELECT DISTINCT store_id, patron_id, CAST(purchased_at AS DATE) AS d FROM purchases WHERE patron_id IS NOT NULL),
days AS (
  SELECT store_id, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM b), INTERVAL 1 DAY)) AS DATE) AS day FROM b GROUP BY store_id
)
SELECT days.store_id, days.day, count(DISTINCT b.patron_id) AS active_patrons,
       count(DISTINCT CASE WHEN b.d = days.day THEN b.patron_id END) AS buyers
FROM days LEFT JOIN b ON b.store_id = days.store_id AND b.d <= days.day AND b.d > days.day - 30
GROUP BY ALL
"""

EVENT_SALES_SQL = (
    "WITH totals AS (" + RECEIPT_TOTALS_SQL + "), "
    "a AS (SELECT DISTINCT r.event_name, r.patron_id, e.event_at FROM registrations r JOIN store_events e USING (event_name) WHERE r.patron_id IS NOT NULL), "
    "c AS (SELECT p.purchase_id, p.patron_id, a.event_name FROM purchases p JOIN a ON a.patron_id = p.patron_id "
    "AND p.purchased_at >= a.event_at AND p.purchased_at < a.event_at + INTERVAL 30 DAY "
    "QUALIFY row_number() OVER (PARTITION BY p.purchase_id ORDER BY a.event_at DESC, a.event_name) = 1), "
    "s AS (SELECT c.event_name, count(DISTINCT c.patron_id) AS buyers, count(*) AS receipts, sum(t.net) AS net "
    "FROM c JOIN totals t USING (purchase_id) GROUP BY 1) "
    "SELECT e.event_name, e.event_at, (SELECT count(*) FROM a WHERE a.event_name = e.event_name) AS attendees, "
    "coalesce(s.buyers, 0) AS buyers, coalesce(s.receipts, 0) AS receipts, CAST(s.net AS DECIMAL(18,2)) AS net "
    "FROM store_events e LEFT JOIN s USING (event_name)"
)
