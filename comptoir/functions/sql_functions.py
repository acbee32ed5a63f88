"""Business rules made callable from SQL text by name.

Scalar rules are SQL functions (their body is a Spark SQL expression, so they
run in generated code like any built-in). Per-key reports are SQL table
functions over temporary views: `patron_report(array(...))` and
`bill_by_key(array(named_struct(...)))` take a short key list;
`patron_report_for(id)` and `bill_for(tech_id, started_at)` take one key
and are meant for a LATERAL call over a table of keys, which Spark turns into
an equi-join instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATE_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION month_last_saturday(d DATE) RETURNS DATE "
    "RETURN next_day(date_sub(last_day(d), 7), 'SAT')",
    "CREATE OR REPLACE TEMPORARY FUNCTION invoice_due_date(d DATE) RETURNS DATE "
    "RETURN month_last_saturday(add_months(trunc(d, 'MM'), 1))",
]

ACTIVITY_VIEW = "patron_activity"
BILLS_VIEW = "intervention_bills"

_ACTIVITY_COLUMNS = "patron_id BIGINT, purchases BIGINT, registrations BIGINT, spend DECIMAL(18,2)"
_BILL_COLUMNS = (
    "intervention_id BIGINT, patron_id BIGINT, client_name STRING, tech_id BIGINT, company_id INT, "
    "company_name STRING, started_at TIMESTAMP_NTZ, duration_seconds BIGINT, duration STRING, total DECIMAL(18,2)"
)
_BILL_SELECT = (
    "b.intervention_id, b.patron_id, b.client_name, b.tech_id, b.company_id, b.company_name, "
    "b.started_at, b.duration_seconds, b.duration, b.total"
)


def register_date_functions(spark: SparkSession) -> None:
    """month_last_saturday(date) and invoice_due_date(date)."""
    for statement in DATE_FUNCTIONS:
        spark.sql(statement)


def register_patron_report(spark: SparkSession, activity: DataFrame) -> None:
    """patron_report(ids ARRAY<BIGINT>) and patron_report_for(id BIGINT) over `activity`."""
    activity.createOrReplaceTempView(ACTIVITY_VIEW)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION patron_report(ids ARRAY<BIGINT>) RETURNS TABLE ({_ACTIVITY_COLUMNS}) "
        f"RETURN SELECT a.patron_id, a.purchases, a.registrations, a.spend FROM {ACTIVITY_VIEW} a "
        "LEFT SEMI JOIN (SELECT explode(ids) AS patron_id) k ON a.patron_id = k.patron_id"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION patron_report_for(id BIGINT) RETURNS TABLE ({_ACTIVITY_COLUMNS}) "
        f"RETURN SELECT a.patron_id, a.purchases, a.registrations, a.spend FROM {ACTIVITY_VIEW} a WHERE a.patron_id = id"
    )


def register_bill_lookup(spark: SparkSession, bills: DataFrame) -> None:
    """bill_by_key(keys ARRAY<STRUCT<tech_id, started_at>>) and bill_for(tech_id, started_at)."""
    bills.createOrReplaceTempView(BILLS_VIEW)
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION bill_by_key(keys ARRAY<STRUCT<tech_id: BIGINT, started_at: TIMESTAMP_NTZ>>) "
        f"RETURNS TABLE ({_BILL_COLUMNS}) RETURN SELECT {_BILL_SELECT} FROM {BILLS_VIEW} b "
        "LEFT SEMI JOIN (SELECT inline(keys)) k ON b.tech_id = k.tech_id AND b.started_at = k.started_at"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION bill_for(tech BIGINT, started TIMESTAMP_NTZ) "
        f"RETURNS TABLE ({_BILL_COLUMNS}) RETURN SELECT {_BILL_SELECT} FROM {BILLS_VIEW} b "
        "WHERE b.tech_id = tech AND b.started_at = started"
    )
