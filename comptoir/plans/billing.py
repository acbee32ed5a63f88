"""Field-service billing.

An intervention is billed at the technician's role hourly rate times the
duration in hours (rounded to 2 places) times the company multiplier, then
discounted by the client's loyalty tier and again if it started in April.
Each step is rounded to cents, half away from zero, as the shop's procedure
stores every intermediate amount in a 2-decimal column.

Plan shape: the deduplicated interventions are the only large input. All other
tables are left to the planner, which broadcasts them only while their measured
size is under the broadcast threshold (roles and companies always are) and otherwise
shuffles both sides on the join key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.clock import seconds_between
from comptoir.functions.dates import month_start
from comptoir.functions.money import MONEY, format_duration, hours_from_seconds, round_money
from comptoir.functions.tiers import canonical_tier, normalize_tier
from comptoir.operators.dedupe import distinct_by_key
from comptoir.operators.validation import exists_in, first_failure
from comptoir.sources.storage import fresh_dir, merge_into_partitions, table_exists, write_and_read
from comptoir.sources.tables import read_table

# Price factor per loyalty tier (10%, 5% and 2% off), and the extra factor for
# interventions started in April (5% off).
TIER_FACTORS = {"or": Decimal("0.90"), "argent": Decimal("0.95"), "bronze": Decimal("0.98")}
APRIL_FACTOR = Decimal("0.95")
APRIL = 4

BILL_COLUMNS = [
    "intervention_id",
    "patron_id",
    "client_name",
    "tech_id",
    "company_id",
    "company_name",
    "started_at",
    "duration_seconds",
    "duration",
    "total",
]


def _factor(value: Decimal):
    return F.lit(value).cast("decimal(3,2)")


def priced_interventions(
    interventions: DataFrame,
    technicians: DataFrame,
    job_roles: DataFrame,
    companies: DataFrame,
    patrons: DataFrame,
    unknown_tier: str = "full_price",
) -> DataFrame:
    """One row per distinct intervention with every billing input and amount.

    Columns are the bill columns plus role_id, hourly_rate, multiplier, tier
    (normalized), ended_at and base (the amount before discounts).
    `unknown_tier='error'` fails the job on a client tier that is not valid, as
    the original procedure did; the default bills such clients at full price.
    """
    visits = distinct_by_key(interventions, ["intervention_id"])
    techs = technicians.select("tech_id", "role_id", "company_id")
    roles = job_roles.select("role_id", "hourly_rate")
    firms = companies.select("company_id", "company_name", "multiplier")
    clients = patrons.select("patron_id", "last_name", "first_name", "card_tier")

    joined = (
        visits.join(techs, "tech_id", "left")
        .join(roles, "role_id", "left")
        .join(firms, "company_id", "left")
        .join(clients, "patron_id", "left")
    )

    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    tier = F.col("valid_tier")
    factor = None
    for name, value in TIER_FACTORS.items():
        cond = tier == F.lit(name)
        factor = F.when(cond, _factor(value)) if factor is None else factor.when(cond, _factor(value))
    if unknown_tier == "error":
        message = F.concat(F.lit("invalid card tier: "), F.coalesce(F.col("card_tier"), F.lit("NULL")))
        factor = factor.otherwise(F.raise_error(message).cast("decimal(3,2)"))
    else:
        factor = factor.otherwise(_factor(Decimal("1.00")))

    base = round_money(F.col("hourly_rate") * F.col("hours") * F.col("multiplier"))
    after_tier = round_money(F.col("base") * F.col("tier_factor"))
    total = F.when(
        F.month("started_at") == APRIL, round_money(F.col("after_tier") * _factor(APRIL_FACTOR))
    ).otherwise(F.col("after_tier"))

    return (
        joined.withColumn("duration_seconds", seconds)
        .withColumn("valid_tier", canonical_tier(F.col("card_tier")))
        .withColumn("hours", hours_from_seconds(F.col("duration_seconds")))
        .withColumn("tier_factor", factor)
        .withColumn("base", base)
        .withColumn("after_tier", after_tier)
        .select(
            "intervention_id",
            "patron_id",
            F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("client_name"),
            "tech_id",
            "company_id",
            "company_name",
            "started_at",
            "ended_at",
            "duration_seconds",
            format_duration(F.col("duration_seconds")).alias("duration"),
            total.cast(MONEY).alias("total"),
            F.col("base").cast(MONEY).alias("base"),
            "role_id",
            "hourly_rate",
            "multiplier",
            normalize_tier(F.col("card_tier")).alias("tier"),
        )
    )


def bill_interventions(interventions, technicians, job_roles, companies, patrons, unknown_tier="full_price") -> DataFrame:
    """The bills table: one row per distinct intervention."""
    return priced_interventions(
        interventions, technicians, job_roles, companies, patrons, unknown_tier
    ).select(*BILL_COLUMNS)


def company_billing_totals(bills: DataFrame, companies: DataFrame) -> DataFrame:
    """Bills and billed amount per company that has at least one bill."""
    totals = (
        bills.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").cast(MONEY).alias("billed_total"))
    )
    names = companies.select("company_id", "company_name")
    return totals.join(names, "company_id", "left").select(
        "company_id", "company_name", "bills", "billed_total"
    )


def technician_monthly_workload(priced: DataFrame) -> DataFrame:
    """Interventions, worked seconds and billed amount per technician and month."""
    worked = F.when(F.col("duration_seconds") >= 0, F.col("duration_seconds"))
    return (
        priced.withColumn("month", month_start(F.col("started_at")))
        .groupBy("tech_id", "month")
        .agg(
            F.count(F.lit(1)).alias("interventions"),
            F.coalesce(F.sum(worked), F.lit(0)).cast("long").alias("worked_seconds"),
            F.sum(F.when(worked.isNotNull(), F.col("total"))).cast(MONEY).alias("billed"),
        )
    )


def monthly_billing_by_company_tier(priced: DataFrame) -> DataFrame:
    """Bills and billed amount per company, month and normalized client tier."""
    return (
        priced.withColumn("month", month_start(F.col("started_at")))
        .groupBy("company_id", "month", "tier")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("total").cast(MONEY).alias("billed_total"))
    )


def tier_discount_savings(priced: DataFrame) -> DataFrame:
    """What the tier and April discounts cost, per normalized client tier."""
    return (
        priced.where(F.col("total").isNotNull())
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("bills"),
            F.sum("base").cast(MONEY).alias("base_total"),
            F.sum("total").cast(MONEY).alias("billed_total"),
        )
        .withColumn("savings", (F.col("base_total") - F.col("billed_total")).cast(MONEY))
    )


def duration_quantiles(interventions: DataFrame, technicians: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of closed, non-negative durations per role.

    `percentile_approx` keeps a mergeable quantile sketch per group, so the
    aggregate is partial before the shuffle and a hot role does not gather its
    rows in one task. Its rank error is at most n / accuracy.
    """
    visits = distinct_by_key(interventions, ["intervention_id"]).where(
        F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    )
    seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    return (
        visits.join(technicians.select("tech_id", "role_id"), "tech_id", "left")
        .withColumn("seconds", seconds)
        .groupBy("role_id")
        .agg(
            F.count(F.lit(1)).alias("interventions"),
            F.percentile_approx("seconds", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
        )
        .select(
            "role_id",
            "interventions",
            F.col("q")[0].cast("long").alias("p50_seconds"),
            F.col("q")[1].cast("long").alias("p90_seconds"),
        )
    )


def ingest_interventions(interventions: DataFrame, technicians: DataFrame, patrons: DataFrame) -> DataFrame:
    """Every distinct intervention with its status: open, negative_duration,
    unknown_technician, unknown_client (first that applies) or accepted."""
    visits = distinct_by_key(interventions, ["intervention_id"])
    checked = exists_in(visits, "tech_id", technicians, "tech_id", "__known_tech")
    checked = exists_in(checked, "patron_id", patrons, "patron_id", "__known_client")
    checks = [
        ("open", F.col("ended_at").isNull()),
        ("negative_duration", F.col("ended_at") < F.col("started_at")),
        ("unknown_technician", ~F.col("__known_tech")),
        ("unknown_client", ~F.col("__known_client")),
    ]
    return checked.select("intervention_id", "tech_id", "patron_id", "started_at", "ended_at", first_failure(checks))


def rebill_corrected_interventions(interventions: DataFrame, corrections: DataFrame, technicians, job_roles, companies, patrons) -> DataFrame:
    """New bills of visits whose end has arrived, moved or been withdrawn since they
    were billed: the bill columns, was_open, previous_total and corrected_at.

    The correction with the greatest correction_seq decides. Only visits whose end
    really changes are billed, once with each end.
    """
    latest = corrections.groupBy("intervention_id").agg(F.max_by(F.struct("ended_at", "corrected_at"), "correction_seq").alias("new"))
    changed = distinct_by_key(interventions, ["intervention_id"]).join(latest, "intervention_id").where(~F.col("ended_at").eqNullSafe(F.col("new.ended_at")))
    statics = (technicians, job_roles, companies, patrons)
    before = bill_interventions(changed, *statics).select("intervention_id", F.col("total").alias("previous_total"))
    after = bill_interventions(changed.withColumn("ended_at", F.col("new.ended_at")), *statics)
    why = changed.select("intervention_id", F.col("ended_at").isNull().alias("was_open"), F.col("new.corrected_at").alias("corrected_at"))
    return after.join(before, "intervention_id").join(why, "intervention_id").select(*BILL_COLUMNS, "was_open", "previous_total", "corrected_at")


def _merge_bills(spark: SparkSession, table_root: str, bills: DataFrame) -> DataFrame:
    month = F.date_format(F.col("started_at"), "yyyyMM").cast("int")
    table = merge_into_partitions(spark, table_root, bills.select(*BILL_COLUMNS, month.alias("bill_month")), "intervention_id", "bill_month")
    return table.select(*BILL_COLUMNS)


def upsert_bills(spark: SparkSession, table_root: str, interventions: DataFrame, technicians, job_roles, companies, patrons) -> DataFrame:
    """Bill a batch of arrived interventions and merge the bills into the bills
    table by intervention_id. Batches may overlap or be applied again after a
    stop; the table always holds one bill per intervention, the latest computed.

    The table is partitioned by the month the intervention started (which never
    changes for an intervention), so a batch rewrites only the months it
    touches, not the whole table.
    """
    return _merge_bills(spark, table_root, bill_interventions(interventions, technicians, job_roles, companies, patrons))


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in ("interventions", "technicians", "job_roles", "companies", "patrons")]


def bill_interventions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bill every intervention of `data_dir` and write the bills table."""
    bills = bill_interventions(*_inputs(spark, data_dir))
    return write_and_read(bills, out_dir or fresh_dir(spark, "bills"))


def rebill_closed_interventions_job(spark: SparkSession, data_dir: str, bills_dir: str | None = None, feed_dir: str | None = None) -> DataFrame:
    """Write the correction feed and merge its bills into the bills table, which is
    made from all visits as first delivered unless `bills_dir` holds it already.
    Returns the feed. Running again leaves the same table."""
    visits, *statics = _inputs(spark, data_dir)
    corrections = read_table(spark, data_dir, "intervention_corrections")
    feed = write_and_read(rebill_corrected_interventions(visits, corrections, *statics), feed_dir or fresh_dir(spark, "bill_corrections"))
    table = bills_dir or fresh_dir(spark, "bills_table")
    if not table_exists(spark, table):
        upsert_bills(spark, table, visits, *statics)
    _merge_bills(spark, table, feed)
    return feed


def ingest_interventions_job(spark: SparkSession, data_dir: str, clean_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Write accepted interventions to the clean table and the others, with their
    reason, to quarantine; return every row with its status."""
    tables = [read_table(spark, data_dir, n) for n in ("interventions", "technicians", "patrons")]
    staged = write_and_read(ingest_interventions(*tables), fresh_dir(spark, "interventions_checked"))
    staged.where(F.col("status") == "accepted").drop("status").write.mode("overwrite").parquet(
        clean_dir or fresh_dir(spark, "interventions_clean")
    )
    staged.where(F.col("status") != "accepted").write.mode("overwrite").parquet(
        quarantine_dir or fresh_dir(spark, "interventions_quarantine")
    )
    return staged


def company_billing_totals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    bills = bill_interventions(*_inputs(spark, data_dir))
    totals = company_billing_totals(bills, read_table(spark, data_dir, "companies"))
    return write_and_read(totals, out_dir or fresh_dir(spark, "company_totals"))


def technician_monthly_workload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return technician_monthly_workload(priced_interventions(*_inputs(spark, data_dir)))


def monthly_billing_by_company_tier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_billing_by_company_tier(priced_interventions(*_inputs(spark, data_dir)))


def tier_discount_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_discount_savings(priced_interventions(*_inputs(spark, data_dir)))


def duration_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(read_table(spark, data_dir, "interventions"), read_table(spark, data_dir, "technicians"))


# Reference SQL for the bills, written for DuckDB over the raw tables. Hours are
# rounded half away from zero with integer arithmetic, (|s| + 18) // 36 cents.
BILLS_SQL = """
WITH iv AS (SELECT DISTINCT * FROM interventions),
j AS (
  SELECT iv.intervention_id, iv.patron_id,
         p.last_name || ' ' || p.first_name AS client_name,
         iv.tech_id, t.company_id, c.company_name, iv.started_at,
         date_sub('second', iv.started_at, iv.ended_at) AS duration_seconds,
         r.hourly_rate, c.multiplier,
         CASE WHEN strip_accents(lower(p.card_tier)) IN ('or', 'argent', 'bronze')
              THEN strip_accents(lower(p.card_tier)) END AS tier
  FROM iv
  LEFT JOIN technicians t ON iv.tech_id = t.tech_id
  LEFT JOIN job_roles r ON t.role_id = r.role_id
  LEFT JOIN companies c ON t.company_id = c.company_id
  LEFT JOIN patrons p ON iv.patron_id = p.patron_id
),
h AS (
  SELECT *, CAST(sign(duration_seconds) * ((abs(duration_seconds) + 18) // 36) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS hours
  FROM j
),
b AS (SELECT *, round(hourly_rate * hours * multiplier, 2) AS base FROM h),
d AS (
  SELECT *, round(base * CASE tier WHEN 'or' THEN 0.90 WHEN 'argent' THEN 0.95
                                   WHEN 'bronze' THEN 0.98 ELSE 1.00 END, 2) AS after_tier
  FROM b
)
SELECT intervention_id, patron_id, client_name, tech_id, company_id, company_name, started_at,
       duration_seconds,
       CASE WHEN duration_seconds IS NULL THEN NULL ELSE
         (CASE WHEN duration_seconds < 0 THEN '-' ELSE '' END)
         || lpad(CAST(abs(duration_seconds) // 3600 AS VARCHAR), CAST(greatest(2, length(CAST(abs(duration_seconds) // 3600 AS VARCHAR))) AS INTEGER), '0')
         || ':' || lpad(CAST(abs(duration_seconds) % 3600 // 60 AS VARCHAR), 2, '0')
         || ':' || lpad(CAST(abs(duration_seconds) % 60 AS VARCHAR), 2, '0') END AS duration,
       CAST(CASE WHEN month(started_at) = 4 THEN round(after_tier * 0.95, 2) ELSE after_tier END
            AS DECIMAL(18,2)) AS total
FROM d
"""

COMPANY_TOTALS_SQL = (
    "WITH bills AS (" + BILLS_SQL + ") "
    "SELECT b.company_id, c.company_name, count(*) AS bills, CAST(sum(total) AS DECIMAL(18,2)) AS billed_total "
    "FROM bills b LEFT JOIN companies c USING (company_id) WHERE b.company_id IS NOT NULL "
    "GROUP BY b.company_id, c.company_name"
)

# Reference SQL for bills after corrections: the bills query over visits with their
# corrected ends, beside the one over visits as first delivered.
REBILLED_SQL = (
    "WITH latest AS (SELECT intervention_id, ended_at, corrected_at FROM intervention_corrections "
    "QUALIFY row_number() OVER (PARTITION BY intervention_id ORDER BY correction_seq DESC) = 1), "
    "first_bills AS (" + BILLS_SQL + "), "
    "corrected AS (SELECT DISTINCT i.* REPLACE (l.ended_at AS ended_at) FROM interventions i JOIN latest l USING (intervention_id) "
    "WHERE l.ended_at IS DISTINCT FROM i.ended_at), "
    "new_bills AS (" + BILLS_SQL.replace("FROM interventions)", "FROM corrected)") + ") "
    "SELECT n.*, o.duration_seconds IS NULL AS was_open, o.total AS previous_total, l.corrected_at "
    "FROM new_bills n JOIN first_bills o USING (intervention_id) JOIN latest l USING (intervention_id)"
)

# Reference SQL for the bills with their base amount and normalized tier.
PRICED_SQL = BILLS_SQL.replace(
    "FROM d\n",
    "FROM d\n",
).replace(
    "AS DECIMAL(18,2)) AS total\nFROM d",
    "AS DECIMAL(18,2)) AS total, CAST(base AS DECIMAL(18,2)) AS base, ended_at, norm_tier AS tier\nFROM d",
).replace(
    "THEN strip_accents(lower(p.card_tier)) END AS tier",
    "THEN strip_accents(lower(p.card_tier)) END AS tier, iv.ended_at,\n"
    "         CASE WHEN p.card_tier IS NULL THEN NULL\n"
    "              WHEN strip_accents(lower(p.card_tier)) IN ('or', 'argent', 'bronze') THEN strip_accents(lower(p.card_tier))\n"
    "              ELSE 'inconnue' END AS norm_tier",
)

WORKLOAD_SQL = (
    "WITH b AS (" + PRICED_SQL + ") "
    "SELECT tech_id, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS interventions, "
    "CAST(coalesce(sum(CASE WHEN duration_seconds >= 0 THEN duration_seconds END), 0) AS BIGINT) AS worked_seconds, "
    "CAST(sum(CASE WHEN duration_seconds >= 0 THEN total END) AS DECIMAL(18,2)) AS billed "
    "FROM b GROUP BY 1, 2"
)

COMPANY_TIER_MONTH_SQL = (
    "WITH b AS (" + PRICED_SQL + ") "
    "SELECT company_id, CAST(date_trunc('month', started_at) AS DATE) AS month, tier, count(*) AS bills, "
    "CAST(sum(total) AS DECIMAL(18,2)) AS billed_total FROM b GROUP BY 1, 2, 3"
)

DISCOUNT_SAVINGS_SQL = (
    "WITH b AS (" + PRICED_SQL + ") "
    "SELECT tier, count(*) AS bills, CAST(sum(base) AS DECIMAL(18,2)) AS base_total, "
    "CAST(sum(total) AS DECIMAL(18,2)) AS billed_total, CAST(sum(base) - sum(total) AS DECIMAL(18,2)) AS savings "
    "FROM b WHERE total IS NOT NULL GROUP BY 1"
)

INGEST_INTERVENTIONS_SQL = """
SELECT i.intervention_id, i.tech_id, i.patron_id, i.started_at, i.ended_at,
  CASE WHEN i.ended_at IS NULL THEN 'open'
       WHEN i.ended_at < i.started_at THEN 'negative_duration'
       WHEN NOT EXISTS (SELECT 1 FROM technicians t WHERE t.tech_id = i.tech_id) THEN 'unknown_technician'
       WHEN NOT EXISTS (SELECT 1 FROM patrons p WHERE p.patron_id = i.patron_id) THEN 'unknown_client'
       ELSE 'accepted' END AS status
FROM (SELECT DISTINCT * FROM interventions) i
"""
