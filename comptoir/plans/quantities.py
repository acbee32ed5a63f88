"""Per-article quantity caps on purchase lines.

Two rules, over the distinct lines with non-negative (or NULL) quantity, each
article's lines taken in order of (recorded_at, purchase_id, line_no), cap c:

* as written (`cap_line_quantities`): with q requested and p the sum of the
  values already stored for the article (NULL while none is stored), store
  min(q, c) if p is NULL, p >= c or p + q <= c; p if p < c < p + q and q <= c;
  p + q - c if p < c and q > c. Each stored value feeds the next line's p.
* budget (`allocate_quantity_budget`): store max(0, min(q, c - prior)), prior
  being the total requested before; an article never stores more than c.

A positive request always stores at least 1, so after an article's first c
positive lines p >= c and the written rule stores min(q, c); the budget rule
stores 0 once c positive lines came before. Only those first c positive lines
need a sequential fold. They are found with `row_number() <= c`, which Spark
plans as a partial per-task limit before the shuffle, so a best-selling article
does not gather its lines in one task. The fold runs JVM-side over that
bounded array; every other line is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.operators.dedupe import distinct_by_key
from comptoir.sources.tables import read_table

CAP = 10
ORDER = ["recorded_at", "purchase_id", "line_no"]


def eligible_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines, negative quantities rejected."""
    distinct = distinct_by_key(lines, ["purchase_id", "line_no"])
    return distinct.where(F.col("quantity").isNull() | (F.col("quantity") >= 0)).select(
        "purchase_id", "line_no", "article_id", "recorded_at", F.col("quantity").alias("requested")
    )


def _order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _fold_heads(eligible: DataFrame, cap: int, before: DataFrame | None = None) -> DataFrame:
    """Per article its total stored so far, up to the cap (more counts alike), and the
    stored values (written rule and budget) of its first `cap` positive lines.
    `before` has totals (article_id, total) of lines that came earlier."""
    w = Window.partitionBy("article_id").orderBy(*ORDER)
    heads = (
        eligible.where(F.col("requested") > 0)
        .withColumn("__rank", F.row_number().over(w))
        .where(F.col("__rank") <= cap)
    )
    first_zero = eligible.where(F.col("requested") == 0).groupBy("article_id").agg(F.min(_order_key()).alias("first_zero"))
    c = F.lit(cap).cast("bigint")  # sums of requests can exceed an int

    def step(acc: Column, line: Column) -> Column:
        p, prior, out = acc["p"], acc["prior"], acc["out"]
        q = line["requested"].cast("bigint")
        written = (
            F.when(p.isNull() | (p >= c) | (p + q <= c), F.least(q, c))
            .when(q <= c, p)
            .otherwise(p + q - c)
        )
        budget = F.greatest(F.lit(0).cast("bigint"), F.least(q, c - prior))
        row = F.struct(line["purchase_id"].alias("purchase_id"), line["line_no"].alias("line_no"),
                       written.alias("stored_written"), budget.alias("stored_budget"))
        return F.struct(
            (F.coalesce(p, F.lit(0).cast("bigint")) + written).alias("p"),
            (prior + q).alias("prior"),
            F.concat(out, F.array(row)).alias("out"),
        )

    packed = heads.groupBy("article_id").agg(
        F.array_sort(F.collect_list(F.struct(_order_key().alias("k"), "purchase_id", "line_no", "requested"))).alias("rows"),
        F.min(_order_key()).alias("first_positive"),
    )
    start_p = F.when(F.col("first_zero") < F.col("first_positive"), F.lit(0))
    empty = F.array().cast("array<struct<purchase_id:bigint,line_no:int,stored_written:bigint,stored_budget:bigint>>")
    joined = packed.join(first_zero, "article_id", "left")
    if before is not None:
        joined = joined.join(before, "article_id", "left")
        start_p = F.coalesce("total", start_p)
    start = F.struct(start_p.cast("bigint").alias("p"), F.lit(0).cast("bigint").alias("prior"), empty.alias("out"))
    return joined.select("article_id", F.aggregate("rows", start, step).alias("fold")).select("article_id", F.col("fold.p").alias("total"), "fold.out")


def cap_arriving_lines(lines: DataFrame, before: DataFrame, cap: int = CAP) -> tuple[DataFrame, DataFrame]:
    """The written rule for distinct lines that follow those summed up in `before`
    (article_id, total), and the totals after them."""
    eligible = eligible_lines(lines)
    heads = _fold_heads(eligible, cap, before)
    zeros = eligible.where("requested = 0").select("article_id", F.lit(0).cast("bigint").alias("total"))
    totals = before.unionByName(heads.select("article_id", "total")).unionByName(zeros)
    return (
        _stored(eligible, heads, cap).select("purchase_id", "line_no", "article_id", "requested", F.col("stored_written").alias("stored")),
        totals.groupBy("article_id").agg(F.max("total").alias("total")),  # totals never fall
    )


def capped_lines(lines: DataFrame, cap: int = CAP) -> DataFrame:
    """Every eligible line with requested, stored_written and stored_budget."""
    eligible = eligible_lines(lines)
    return _stored(eligible, _fold_heads(eligible, cap), cap)


def _stored(eligible: DataFrame, heads: DataFrame, cap: int) -> DataFrame:
    q = F.col("requested")
    return eligible.join(heads.select(F.inline("out")), ["purchase_id", "line_no"], "left").select(
        "purchase_id",
        "line_no",
        "article_id",
        "requested",
        F.when(q.isNull(), F.lit(None)).otherwise(F.coalesce(F.col("stored_written"), F.least(q, F.lit(cap)))).cast("int").alias("stored_written"),
        F.when(q.isNull(), F.lit(None)).otherwise(F.coalesce(F.col("stored_budget"), F.lit(0))).cast("int").alias("stored_budget"),
    )


def cap_line_quantities(lines: DataFrame, cap: int = CAP) -> DataFrame:
    return capped_lines(lines, cap).select("purchase_id", "line_no", "article_id", "requested", F.col("stored_written").alias("stored"))


def allocate_quantity_budget(lines: DataFrame, cap: int = CAP) -> DataFrame:
    return capped_lines(lines, cap).select("purchase_id", "line_no", "article_id", "requested", F.col("stored_budget").alias("stored"))


def quantity_cap_impact(lines: DataFrame, cap: int = CAP) -> DataFrame:
    return (
        capped_lines(lines, cap)
        .groupBy("article_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("requested"), F.lit(0)).cast("long").alias("requested"),
            F.coalesce(F.sum("stored_written"), F.lit(0)).cast("long").alias("stored_as_written"),
            F.coalesce(F.sum("stored_budget"), F.lit(0)).cast("long").alias("stored_budget"),
        )
    )


def cap_line_quantities_job(spark, data_dir):
    return cap_line_quantities(read_table(spark, data_dir, "purchase_lines"))


def allocate_quantity_budget_job(spark, data_dir):
    return allocate_quantity_budget(read_table(spark, data_dir, "purchase_lines"))


def quantity_cap_impact_job(spark, data_dir):
    return quantity_cap_impact(read_table(spark, data_dir, "purchase_lines"))


# Reference SQL (DuckDB, raw tables) for the budget rule.
ALLOCATE_BUDGET_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchase_lines),
e AS (SELECT * FROM l WHERE quantity IS NULL OR quantity >= 0),
p AS (
  SELECT purchase_id, line_no, article_id, quantity AS requested,
         coalesce(sum(quantity) OVER (PARTITION BY article_id ORDER BY recorded_at, purchase_id, line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior
  FROM e
)
SELECT purchase_id, line_no, article_id, requested,
       CAST(CASE WHEN requested IS NULL THEN NULL ELSE greatest(0, least(requested, 10 - prior)) END AS INTEGER) AS stored
FROM p
"""

# Reference SQL (DuckDB, raw tables) for the rule as written: a recursive walk
# over each article's lines in order, carrying the stored total. DuckDB's
# least() skips NULLs, so a NULL request is handled before it.
CAP_WRITTEN_SQL = """
WITH RECURSIVE
l AS (SELECT DISTINCT * FROM purchase_lines),
e AS (
  SELECT purchase_id, line_no, article_id, quantity AS requested,
         row_number() OVER (PARTITION BY article_id ORDER BY recorded_at, purchase_id, line_no) AS rn
  FROM l WHERE quantity IS NULL OR quantity >= 0
),
walk AS (
  SELECT purchase_id, line_no, article_id, requested, rn,
         CAST(CASE WHEN requested IS NOT NULL THEN least(requested, 10) END AS BIGINT) AS stored,
         CAST(CASE WHEN requested IS NOT NULL THEN least(requested, 10) END AS BIGINT) AS total
  FROM e WHERE rn = 1
  UNION ALL
  SELECT n.purchase_id, n.line_no, n.article_id, n.requested, n.rn,
         CASE WHEN n.requested IS NULL THEN NULL
              WHEN w.total IS NULL OR w.total >= 10 OR w.total + n.requested <= 10 THEN least(n.requested, 10)
              WHEN n.requested <= 10 THEN w.total
              ELSE w.total + n.requested - 10 END,
         CASE WHEN n.requested IS NULL THEN w.total
              ELSE coalesce(w.total, 0) +
                   CASE WHEN w.total IS NULL OR w.total >= 10 OR w.total + n.requested <= 10 THEN least(n.requested, 10)
                        WHEN n.requested <= 10 THEN w.total
                        ELSE w.total + n.requested - 10 END END
  FROM walk w JOIN e n ON n.article_id = w.article_id AND n.rn = w.rn + 1
)
SELECT purchase_id, line_no, article_id, requested, CAST(stored AS INTEGER) AS stored FROM walk
"""

QUANTITY_CAP_IMPACT_SQL = (
    "WITH w AS (" + CAP_WRITTEN_SQL + "), b AS (" + ALLOCATE_BUDGET_SQL + ") "
    "SELECT w.article_id, count(*) AS lines, CAST(coalesce(sum(w.requested), 0) AS BIGINT) AS requested, "
    "CAST(coalesce(sum(w.stored), 0) AS BIGINT) AS stored_as_written, CAST(coalesce(sum(b.stored), 0) AS BIGINT) AS stored_budget "
    "FROM w JOIN b USING (purchase_id, line_no) GROUP BY w.article_id"
)
