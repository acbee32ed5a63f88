"""Purchases and purchase lines: receipts, invoices, revenue, ingest of lines.

Lines arrive with about 1% repeated deliveries; every report here first keeps
one copy per (purchase_id, line_no). Dedupe shuffles on both key columns, so
a receipt with very many lines still spreads over tasks, and per-receipt sums
are then partial aggregates before the shuffle on purchase_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.clock import seconds_between_instants, utc_instant
from comptoir.functions.dates import invoice_due_date, last_saturday, month_start, monthly_periods
from comptoir.functions.money import MONEY
from comptoir.functions.sql_functions import register_date_functions
from comptoir.operators.dealing import deal
from comptoir.operators.dedupe import distinct_by_key
from comptoir.operators.validation import exists_in, first_failure
from comptoir.sources.storage import append_new, fresh_dir, write_and_read
from comptoir.sources.tables import read_table

LINE_KEY = ["purchase_id", "line_no"]
LINE_COLUMNS = ["purchase_id", "line_no", "patron_id", "purchased_at", "article_id", "unit_price", "quantity", "recorded_at"]
DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH = "2022-01-01", "2024-12-01"


def distinct_lines(lines: DataFrame) -> DataFrame:
    return distinct_by_key(lines, LINE_KEY)


def line_amount(price: Column | None = None, quantity: Column | None = None) -> Column:
    """unit_price x quantity, NULL unless both are present."""
    price = F.col("unit_price") if price is None else price
    quantity = F.col("quantity") if quantity is None else quantity
    return price * quantity


# ---------------------------------------------------------------- periods


def period_frame(spark: SparkSession, periods: list[tuple] | None = None) -> DataFrame:
    """(period_start, period_end) rows: the given list, or every month of 2022 to 2024."""
    if periods is None:
        return spark.range(1).select(F.inline(monthly_periods(DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH)))
    return spark.createDataFrame(list(periods), "period_start timestamp_ntz, period_end timestamp_ntz")


def _period_months(periods: DataFrame) -> DataFrame:
    """Each period with every calendar month it overlaps (its join buckets)."""
    first = F.trunc(F.col("period_start").cast("date"), "month")
    last = F.trunc((F.col("period_end") - F.expr("INTERVAL 1 MICROSECOND")).cast("date"), "month")
    return periods.where(F.col("period_end") > F.col("period_start")).withColumn(
        "month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    )


def within(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """The lines between the first start and the last end, a filter that reaches the scan."""
    start, end = periods.agg(F.min("period_start"), F.max("period_end")).first()
    if start is None or end is None:
        return lines.limit(0)
    return lines.where((F.col("purchased_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("purchased_at") < F.lit(end).cast("timestamp_ntz")))


def distinct_articles_sold(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct articles sold in each [period_start, period_end); 0 for an empty period.

    A range join made an equi-join: each period is listed once per calendar
    month it overlaps, lines are matched on their month, then the exact bounds
    are checked. Each line meets only the periods of its own
    month instead of every period. The distinct count is planned as an
    aggregate on (period, article) first, so a best-selling article is reduced
    map-side before any shuffle.
    """
    p = periods.select("period_start", "period_end").distinct()
    buckets = _period_months(p)
    sold = within(lines, periods).select("article_id", "purchased_at", F.trunc(F.col("purchased_at").cast("date"), "month").alias("month")).where(
        F.col("article_id").isNotNull()
    )
    hits = sold.join(buckets, "month", "inner").where(
        (F.col("purchased_at") >= F.col("period_start")) & (F.col("purchased_at") < F.col("period_end"))
    )
    counts = hits.groupBy("period_start", "period_end").agg(F.count_distinct("article_id").alias("articles"))
    return p.join(counts, ["period_start", "period_end"], "left").select(
        "period_start", "period_end", F.coalesce(F.col("articles"), F.lit(0)).cast("long").alias("articles")
    )


def approx_distinct_articles_sold(lines: DataFrame, periods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct articles per calendar month, estimated with a HyperLogLog++ sketch
    (mergeable, so a month's sketch is built from partial sketches per task)."""
    per_month = (
        within(lines, periods).where(F.col("article_id").isNotNull())
        .groupBy(month_start(F.col("purchased_at")).cast("timestamp_ntz").alias("period_start"))
        .agg(F.approx_count_distinct("article_id", rsd).alias("articles_approx"))
    )
    p = periods.select("period_start", "period_end")
    return p.join(per_month, "period_start", "left").select(
        "period_start",
        "period_end",
        F.coalesce(F.col("articles_approx"), F.lit(0)).cast("long").alias("articles_approx"),
    )


# ---------------------------------------------------------------- receipts and invoices


def receipt_totals(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Gross and net amount of every receipt of `purchases`.

    Extra columns purchased_at and discount are kept for the reports built on it.
    """
    per_receipt = (
        distinct_lines(lines)
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).alias("gross"))
    )
    one_minus = F.lit(1) - F.coalesce(F.col("discount"), F.lit(0).cast("decimal(3,2)"))
    return (
        purchases.select("purchase_id", "store_id", "purchased_at", "discount")
        .join(per_receipt, "purchase_id", "left")
        .select(
            "purchase_id",
            "store_id",
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            F.col("gross").cast(MONEY).alias("gross"),
            F.round(F.col("gross") * one_minus, 2).cast(MONEY).alias("net"),
            "purchased_at",
            "discount",
        )
    )


def create_invoices(purchases: DataFrame) -> DataFrame:
    """Every purchase, with the invoice due on the last Saturday of the following month."""
    return purchases.select(
        "purchase_id", "patron_id", "purchased_at", "discount", "store_id",
        invoice_due_date(F.col("purchased_at")).alias("due_date"),
    )


def invoice_schedule(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Invoices and net amount falling due per due date and store."""
    return (
        receipt_totals(purchases, lines)
        .withColumn("due_date", invoice_due_date(F.col("purchased_at")))
        .groupBy("due_date", "store_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("net").cast(MONEY).alias("amount_due"))
    )


def daily_store_revenue(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts, gross and net per store and calendar day."""
    return (
        receipt_totals(purchases, lines)
        .withColumn("sale_date", F.col("purchased_at").cast("date"))
        .groupBy("store_id", "sale_date")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("gross").cast(MONEY).alias("gross"),
            F.sum("net").cast(MONEY).alias("net"),
        )
    )


def daily_line_revenue(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, gross and net per store and sale date, over distinct lines of known
    receipts; net is rounded once per group. The batch form of the revenue stream."""
    one_minus = F.lit(1) - F.coalesce(F.col("discount"), F.lit(0).cast("decimal(3,2)"))
    return (
        distinct_lines(lines)
        .join(purchases.select("purchase_id", "store_id", "discount"), "purchase_id", "inner")
        .groupBy("store_id", F.col("purchased_at").cast("date").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(line_amount()).cast(MONEY).alias("gross"),
            F.round(F.sum(line_amount() * one_minus), 2).cast(MONEY).alias("net"),
        )
    )


def month_last_saturdays(purchases: DataFrame) -> DataFrame:
    """Last Saturday of every month holding a purchase."""
    months = purchases.select(month_start(F.col("purchased_at")).alias("month")).distinct()
    return months.select("month", last_saturday(F.col("month")).alias("last_saturday"))


def purchase_key_collisions(purchases: DataFrame) -> DataFrame:
    """(patron, second) pairs shared by several receipts."""
    return (
        purchases.where(F.col("patron_id").isNotNull())
        .groupBy("patron_id", "purchased_at")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.min("purchase_id").alias("first_purchase_id"),
            F.max("purchase_id").alias("last_purchase_id"),
        )
        .where(F.col("receipts") >= 2)
    )


def patrons_without_purchases(patrons: DataFrame, purchases: DataFrame) -> DataFrame:
    buyers = purchases.select("patron_id").where(F.col("patron_id").isNotNull()).distinct()
    return patrons.join(buyers, "patron_id", "left_anti").select("patron_id", "last_name", "first_name", "signed_up_at")


# ---------------------------------------------------------------- lines


def article_sales_summary(lines: DataFrame) -> DataFrame:
    """Units, revenue, receipts and first and last sale per article.

    The receipt count is a distinct count; Spark plans it as an aggregate on
    (article, receipt) first, and lines are dealt out by both, which spreads a
    best-selling article over tasks.
    """
    return (
        deal(distinct_lines(lines), ["article_id", "purchase_id"], lines.count())
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
            F.sum(line_amount()).cast(MONEY).alias("revenue"),
            F.count_distinct("purchase_id").alias("receipts"),
            F.min("purchased_at").alias("first_sold_at"),
            F.max("purchased_at").alias("last_sold_at"),
        )
    )


def late_line_report(lines: DataFrame, min_delay_seconds: int = 86400) -> DataFrame:
    """Lines loaded more than a day after the sale (the sale time read as UTC)."""
    delay = seconds_between_instants(utc_instant(F.col("purchased_at")), F.col("recorded_at"))
    return (
        distinct_lines(lines)
        .select("purchase_id", "line_no", "article_id", "purchased_at", "recorded_at", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > min_delay_seconds)
    )


def known_article_ids(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Article ids of the catalog snapshot plus ids created by an insert of the feed."""
    inserted = changes.where(F.col("op") == "insert").select("article_id")
    return articles.select("article_id").unionByName(inserted)


def line_checks() -> list[tuple[str, Column]]:
    """Ingest checks of a purchase line, in the order their reasons are reported."""
    return [
        ("missing_quantity", F.col("quantity").isNull()),
        ("negative_quantity", F.col("quantity") < 0),
        ("missing_price", F.col("unit_price").isNull()),
        ("unknown_article", ~F.col("__known_article")),
        ("unknown_purchase", ~F.col("__known_purchase")),
    ]


def ingest_purchase_lines(lines: DataFrame, purchases: DataFrame, articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct line with its status: the first failed check, or accepted."""
    checked = exists_in(distinct_lines(lines), "article_id", known_article_ids(articles, changes), "article_id", "__known_article")
    checked = exists_in(checked, "purchase_id", purchases, "purchase_id", "__known_purchase")
    return checked.select(*LINE_COLUMNS, first_failure(line_checks()))


# ---------------------------------------------------------------- jobs


def _pl(spark, d):
    return read_table(spark, d, "purchases"), read_table(spark, d, "purchase_lines")


def distinct_articles_sold_job(spark, data_dir, periods=None):
    return distinct_articles_sold(read_table(spark, data_dir, "purchase_lines"), period_frame(spark, periods))


def approx_distinct_articles_sold_job(spark, data_dir):
    return approx_distinct_articles_sold(read_table(spark, data_dir, "purchase_lines"), period_frame(spark))


def receipt_totals_job(spark, data_dir):
    return receipt_totals(*_pl(spark, data_dir)).drop("purchased_at", "discount")


def create_invoices_job(spark, data_dir, out_dir=None):
    invoices = create_invoices(read_table(spark, data_dir, "purchases"))
    return append_new(invoices, out_dir or fresh_dir(spark, "invoices"), ["purchase_id"], invoices.schema)


def invoice_schedule_job(spark, data_dir):
    return invoice_schedule(*_pl(spark, data_dir))


def daily_store_revenue_job(spark, data_dir):
    return daily_store_revenue(*_pl(spark, data_dir))


def purchase_date_calendar_job(spark, data_dir):
    """Register month_last_saturday / invoice_due_date and apply them, from SQL,
    to every distinct purchase date."""
    register_date_functions(spark)
    read_table(spark, data_dir, "purchases").createOrReplaceTempView("purchase_dates_source")
    calendar = spark.sql(
        "SELECT purchase_date, month_last_saturday(purchase_date) AS last_saturday, "
        "invoice_due_date(purchase_date) AS due_date "
        "FROM (SELECT DISTINCT CAST(purchased_at AS DATE) AS purchase_date FROM purchase_dates_source)"
    )
    spark.catalog.dropTempView("purchase_dates_source")
    return calendar


def month_last_saturdays_job(spark, data_dir):
    return month_last_saturdays(read_table(spark, data_dir, "purchases"))


def purchase_key_collisions_job(spark, data_dir):
    return purchase_key_collisions(read_table(spark, data_dir, "purchases"))


def patrons_without_purchases_job(spark, data_dir):
    return patrons_without_purchases(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "purchases"))


def article_sales_summary_job(spark, data_dir):
    return article_sales_summary(read_table(spark, data_dir, "purchase_lines"))


def late_line_report_job(spark, data_dir):
    return late_line_report(read_table(spark, data_dir, "purchase_lines"))


def dedupe_purchase_lines_job(spark, data_dir):
    return distinct_lines(read_table(spark, data_dir, "purchase_lines"))


def ingest_purchase_lines_job(spark, data_dir, clean_dir=None, quarantine_dir=None):
    """Write accepted lines to the clean table and the rest, with their reason, to
    quarantine. Both are overwritten, so a rerun replaces its own output."""
    tables = [read_table(spark, data_dir, n) for n in ("purchase_lines", "purchases", "articles", "article_changes")]
    staged = write_and_read(ingest_purchase_lines(*tables), fresh_dir(spark, "lines_checked"))
    clean = clean_dir or fresh_dir(spark, "lines_clean")
    quarantine = quarantine_dir or fresh_dir(spark, "lines_quarantine")
    staged.where(F.col("status") == "accepted").drop("status").write.mode("overwrite").parquet(clean)
    staged.where(F.col("status") != "accepted").write.mode("overwrite").parquet(quarantine)
    return staged


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables)

# Last Saturday of a date's month: the month's last day minus the days since
# Saturday (DuckDB numbers Sunday 0 to Saturday 6).
_LAST_SAT = "(last_day({d}) - CAST((dayofweek(last_day({d})) + 1) % 7 AS INTEGER))"
_DUE = _LAST_SAT.format(d="(CAST(date_trunc('month', purchased_at) AS DATE) + INTERVAL 1 MONTH)")

CREATE_INVOICES_SQL = (
    "SELECT purchase_id, patron_id, purchased_at, discount, store_id, CAST(" + _DUE + " AS DATE) AS due_date FROM purchases"
)

MONTH_LAST_SATURDAYS_SQL = (
    "SELECT month, CAST(" + _LAST_SAT.format(d="month") + " AS DATE) AS last_saturday "
    "FROM (SELECT DISTINCT CAST(date_trunc('month', purchased_at) AS DATE) AS month FROM purchases)"
)

PURCHASE_DATE_CALENDAR_SQL = (
    "SELECT purchase_date, CAST(" + _LAST_SAT.format(d="purchase_date") + " AS DATE) AS last_saturday, "
    "CAST(" + _LAST_SAT.format(d="(CAST(date_trunc('month', purchase_date) AS DATE) + INTERVAL 1 MONTH)") + " AS DATE) AS due_date "
    "FROM (SELECT DISTINCT CAST(purchased_at AS DATE) AS purchase_date FROM purchases)"
)

RECEIPT_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
r AS (SELECT purchase_id, count(*) AS lines, sum(unit_price * quantity) AS gross FROM l GROUP BY purchase_id)
SELECT p.purchase_id, p.store_id, coalesce(r.lines, 0) AS lines, CAST(r.gross AS DECIMAL(18,2)) AS gross,
       CAST(round(r.gross * (1 - coalesce(p.discount, 0)), 2) AS DECIMAL(18,2)) AS net
FROM purchases p LEFT JOIN r USING (purchase_id)
"""

INVOICE_SCHEDULE_SQL = (
    "WITH t AS (" + RECEIPT_TOTALS_SQL + "), i AS (SELECT t.*, CAST(" + _DUE + " AS DATE) AS due_date "
    "FROM t JOIN purchases USING (purchase_id)) "
    "SELECT due_date, store_id, count(*) AS invoices, CAST(sum(net) AS DECIMAL(18,2)) AS amount_due FROM i GROUP BY 1, 2"
)

DAILY_STORE_REVENUE_SQL = (
    "WITH t AS (" + RECEIPT_TOTALS_SQL + ") "
    "SELECT t.store_id, CAST(p.purchased_at AS DATE) AS sale_date, count(*) AS receipts, "
    "CAST(sum(gross) AS DECIMAL(18,2)) AS gross, CAST(sum(net) AS DECIMAL(18,2)) AS net "
    "FROM t JOIN purchases p USING (purchase_id) GROUP BY 1, 2"
)

DAILY_LINE_REVENUE_SQL = """
SELECT p.store_id, CAST(l.purchased_at AS DATE) AS sale_date, count(*) AS lines,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(18,2)) AS gross,
       CAST(round(sum(l.unit_price * l.quantity * (1 - coalesce(p.discount, 0))), 2) AS DECIMAL(18,2)) AS net
FROM (SELECT DISTINCT * FROM purchase_lines) l JOIN purchases p USING (purchase_id)
GROUP BY 1, 2
"""

DISTINCT_ARTICLES_SOLD_SQL = """
WITH p AS (
  SELECT CAST(m AS TIMESTAMP) AS period_start, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS period_end
  FROM generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)
)
SELECT p.period_start, p.period_end,
       (SELECT count(DISTINCT article_id) FROM purchase_lines l
        WHERE l.purchased_at >= p.period_start AND l.purchased_at < p.period_end) AS articles
FROM p
"""

PURCHASE_KEY_COLLISIONS_SQL = """
SELECT patron_id, purchased_at, count(*) AS receipts, min(purchase_id) AS first_purchase_id,
       max(purchase_id) AS last_purchase_id
FROM purchases WHERE patron_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

PATRONS_WITHOUT_PURCHASES_SQL = """
SELECT patron_id, last_name, first_name, signed_up_at FROM patrons p
WHERE NOT EXISTS (SELECT 1 FROM purchases b WHERE b.patron_id = p.patron_id)
"""

DEDUPE_LINES_SQL = "SELECT DISTINCT * FROM purchase_lines"

LATE_LINES_SQL = """
SELECT * FROM (
  SELECT purchase_id, line_no, article_id, purchased_at, recorded_at,
         CAST(trunc(epoch(recorded_at) - epoch(CAST(purchased_at AS TIMESTAMP))) AS BIGINT) AS delay_seconds
  FROM (SELECT DISTINCT * FROM purchase_lines)
) WHERE delay_seconds > 86400
"""

ARTICLE_SALES_SUMMARY_SQL = """
SELECT article_id, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(unit_price * quantity) AS DECIMAL(18,2)) AS revenue, count(DISTINCT purchase_id) AS receipts,
       min(purchased_at) AS first_sold_at, max(purchased_at) AS last_sold_at
FROM (SELECT DISTINCT * FROM purchase_lines) GROUP BY article_id
"""

INGEST_LINES_SQL = """
SELECT l.*,
  CASE WHEN quantity IS NULL THEN 'missing_quantity'
       WHEN quantity < 0 THEN 'negative_quantity'
       WHEN unit_price IS NULL THEN 'missing_price'
       WHEN article_id NOT IN (SELECT article_id FROM articles UNION SELECT article_id FROM article_changes WHERE op = 'insert')
            THEN 'unknown_article'
       WHEN purchase_id NOT IN (SELECT purchase_id FROM purchases) THEN 'unknown_purchase'
       ELSE 'accepted' END AS status
FROM (SELECT DISTINCT * FROM purchase_lines) l
"""
