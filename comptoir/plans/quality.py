"""Data quality reports: declared-rule violations and dangling references.

Each table is scanned once, with all its rules as conditional counts in one
aggregate. Reference checks first count the child rows per referenced value
(a partial aggregate, so a hot value such as the shopping bag collapses to one
row per task), then join those distinct values to the parent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.sales import known_article_ids
from comptoir.sources.storage import fresh_dir, write_and_read
from comptoir.sources.tables import read_table


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _rules(df: DataFrame, table: str, rules: dict) -> DataFrame:
    row = df.agg(*[_count_if(cond).alias(name) for name, cond in rules.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in rules])
    return row.select(F.lit(table).alias("table_name"), F.inline(pairs))


def _duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("rule"), "violations"
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {n: read_table(spark, data_dir, n) for n in
         ("purchase_lines", "purchases", "patrons", "store_events", "interventions", "technicians", "article_changes")}
    parts = [
        _duplicates(t["purchase_lines"], "purchase_lines", ["purchase_id", "line_no"]),
        _duplicates(t["interventions"], "interventions", ["intervention_id"]),
        _duplicates(t["article_changes"], "article_changes", ["change_seq"]),
        _rules(t["purchase_lines"], "purchase_lines", {
            "quantity_null": F.col("quantity").isNull(),
            "quantity_range": (F.col("quantity") < 0) | (F.col("quantity") > 255),
        }),
        _rules(t["patrons"], "patrons", {"tier_null": F.col("card_tier").isNull()}),
        _rules(t["store_events"], "store_events", {"event_at_null": F.col("event_at").isNull()}),
        _rules(t["interventions"], "interventions", {
            "end_null": F.col("ended_at").isNull(),
            "end_before_start": F.col("ended_at") < F.col("started_at"),
        }),
        _rules(t["technicians"], "technicians", {"role_null": F.col("role_id").isNull()}),
        _rules(t["purchases"], "purchases", {
            "discount_range": (F.col("discount") < 0) | (F.col("discount") > 1),
        }),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", F.col("violations").cast("long"))


def dangling_references(child: DataFrame, column: str, parent_keys: DataFrame, relation: str) -> DataFrame:
    per_value = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__v")).where(F.col("__v").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    joined = per_value.join(keys, "__v", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("__hit").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("orphans"),
    ).select(F.lit(relation).alias("relation"), "checked", "orphans")


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = {n: read_table(spark, data_dir, n) for n in (
        "purchase_lines", "purchases", "articles", "article_changes", "patrons", "registrations",
        "store_events", "interventions", "technicians", "job_roles", "companies", "txn_log")}
    patron_keys = t["patrons"].select("patron_id")
    checks = [
        (t["purchase_lines"], "article_id", known_article_ids(t["articles"], t["article_changes"])),
        (t["purchase_lines"], "purchase_id", t["purchases"].select("purchase_id")),
        (t["purchases"], "patron_id", patron_keys),
        (t["registrations"], "patron_id", patron_keys),
        (t["interventions"], "patron_id", patron_keys),
        (t["txn_log"], "patron_id", patron_keys),
        (t["registrations"], "event_name", t["store_events"].select("event_name")),
        (t["interventions"], "tech_id", t["technicians"].select("tech_id")),
        (t["technicians"], "role_id", t["job_roles"].select("role_id")),
        (t["technicians"], "company_id", t["companies"].select("company_id")),
    ]
    names = ["purchase_lines", "purchase_lines", "purchases", "registrations", "interventions", "txn_log",
             "registrations", "interventions", "technicians", "technicians"]
    parts = [dangling_references(child, col, keys, f"{name}.{col}") for (child, col, keys), name in zip(checks, names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_violations_job(spark, data_dir, out_dir=None):
    return write_and_read(constraint_violations(spark, data_dir), out_dir or fresh_dir(spark, "violations"))


def referential_integrity_report_job(spark, data_dir):
    return referential_integrity_report(spark, data_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables)

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'purchase_lines' AS table_name, 'duplicate_key' AS rule,
       (SELECT count(*) FROM purchase_lines) - (SELECT count(*) FROM (SELECT DISTINCT purchase_id, line_no FROM purchase_lines)) AS violations
UNION ALL SELECT 'interventions', 'duplicate_key',
       (SELECT count(*) FROM interventions) - (SELECT count(DISTINCT intervention_id) FROM interventions)
UNION ALL SELECT 'article_changes', 'duplicate_key',
       (SELECT count(*) FROM article_changes) - (SELECT count(DISTINCT change_seq) FROM article_changes)
UNION ALL SELECT 'purchase_lines', 'quantity_null', (SELECT count(*) FROM purchase_lines WHERE quantity IS NULL)
UNION ALL SELECT 'purchase_lines', 'quantity_range', (SELECT count(*) FROM purchase_lines WHERE quantity < 0 OR quantity > 255)
UNION ALL SELECT 'patrons', 'tier_null', (SELECT count(*) FROM patrons WHERE card_tier IS NULL)
UNION ALL SELECT 'store_events', 'event_at_null', (SELECT count(*) FROM store_events WHERE event_at IS NULL)
UNION ALL SELECT 'interventions', 'end_null', (SELECT count(*) FROM interventions WHERE ended_at IS NULL)
UNION ALL SELECT 'interventions', 'end_before_start', (SELECT count(*) FROM interventions WHERE ended_at < started_at)
UNION ALL SELECT 'technicians', 'role_null', (SELECT count(*) FROM technicians WHERE role_id IS NULL)
UNION ALL SELECT 'purchases', 'discount_range', (SELECT count(*) FROM purchases WHERE discount < 0 OR discount > 1)
"""

_REF = (
    "SELECT '{rel}' AS relation, count({col}) AS checked, "
    "count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphans "
    "FROM {child}"
)

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    _REF.format(rel=f"{child}.{col}", col=col, child=child, pcol=pcol, parent=parent)
    for child, col, parent, pcol in [
        ("purchase_lines", "article_id",
         "(SELECT article_id FROM articles UNION SELECT article_id FROM article_changes WHERE op = 'insert')", "article_id"),
        ("purchase_lines", "purchase_id", "purchases", "purchase_id"),
        ("purchases", "patron_id", "patrons", "patron_id"),
        ("registrations", "patron_id", "patrons", "patron_id"),
        ("interventions", "patron_id", "patrons", "patron_id"),
        ("txn_log", "patron_id", "patrons", "patron_id"),
        ("registrations", "event_name", "store_events", "event_name"),
        ("interventions", "tech_id", "technicians", "tech_id"),
        ("technicians", "role_id", "job_roles", "role_id"),
        ("technicians", "company_id", "companies", "company_id"),
    ]
)
