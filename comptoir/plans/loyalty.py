"""Loyalty card tiers: validation, counts, and tier changes from a statement log.

The statement log holds, per transaction, tier changes, savepoints, rollbacks
to savepoints, and a final commit or rollback. Only changes of committed
transactions that no `rollback_to` undid take effect; they are then applied
to patrons through the update guard (see `comptoir.functions.tiers.guarded_tier`).

Tier counts are maintained by signed deltas (+1 new tier, -1 old tier), which
commute, so the maintained table always equals a recount.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.clock import wall_clock_literal
from comptoir.functions.tiers import UNKNOWN_TIER, canonical_tier, normalize_tier
from comptoir.operators.counts import apply_count_deltas
from comptoir.sources.storage import fresh_dir, write_and_read
from comptoir.sources.tables import read_table

DEFAULT_CUTOFF = datetime(2024, 1, 1)
DEFAULT_TIER_INSTANT = datetime(2024, 1, 1, tzinfo=timezone.utc)
CHANGE, SAVEPOINT, ROLLBACK_TO, COMMIT, ROLLBACK = "change", "savepoint", "rollback_to", "commit", "rollback"


def normalize_patron_tiers(patrons: DataFrame) -> DataFrame:
    return patrons.select(
        "patron_id", normalize_tier(F.col("card_tier")).alias("card_tier"), F.col("card_tier").alias("original_tier")
    )


def tier_counts(patrons: DataFrame) -> DataFrame:
    """Patrons per normalized tier; NULL tiers are rejects and not counted."""
    return (
        patrons.select(normalize_tier(F.col("card_tier")).alias("tier"))
        .where(F.col("tier").isNotNull())
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("clients"))
    )


def tier_rejects(patrons: DataFrame) -> DataFrame:
    return patrons.where(F.col("card_tier").isNull())


def incremental_tier_counts(stored_counts: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch of new patrons to stored counts by +1 deltas (NULL tiers set aside)."""
    deltas = (
        batch.select(normalize_tier(F.col("card_tier")).alias("tier"))
        .where(F.col("tier").isNotNull())
        .groupBy("tier")
        .agg(F.count(F.lit(1)).alias("delta"))
    )
    return apply_count_deltas(stored_counts, deltas, "tier", "clients")


# ---------------------------------------------------------------- transaction log


def _effective_rollbacks(control: DataFrame) -> DataFrame:
    """(txn_id, rollback_seq, target_seq) for every rollback_to that takes effect.

    A rollback_to S can only return to the latest savepoint named S set before
    it in its transaction (an earlier one of that name was replaced); a window
    per (transaction, name) finds it, and a rollback_to with none does nothing.
    That savepoint is still in force unless an earlier effective rollback,
    placed after it, went back to a point before it (which forgets every
    savepoint set in between). So each candidate is checked, in log order,
    against the effective rollbacks found so far. Only candidate rollbacks are
    gathered per transaction, never its changes or its other savepoints; the
    check runs JVM-side on that sorted array.
    """
    named = control.where(F.col("savepoint").isNotNull()).select(
        "txn_id", "savepoint", "log_seq", (F.col("action") == SAVEPOINT).alias("is_set")
    )
    before = Window.partitionBy("txn_id", "savepoint").orderBy("log_seq").rowsBetween(Window.unboundedPreceding, -1)
    latest_set = F.last(F.when(F.col("is_set"), F.col("log_seq")), ignorenulls=True).over(before)
    candidates = (
        named.withColumn("target_seq", latest_set)
        .where(~F.col("is_set") & F.col("target_seq").isNotNull())
        .select("txn_id", F.col("log_seq").alias("rollback_seq"), "target_seq")
    )
    rows = F.array_sort(F.collect_list(F.struct("rollback_seq", "target_seq")))
    empty = F.array().cast("array<struct<rollback_seq:bigint,target_seq:bigint>>")

    def step(effective: Column, cand: Column) -> Column:
        forgotten = F.exists(
            effective, lambda e: (e["rollback_seq"] > cand["target_seq"]) & (e["target_seq"] < cand["target_seq"])
        )
        return F.when(forgotten, effective).otherwise(F.concat(effective, F.array(cand)))

    folded = candidates.groupBy("txn_id").agg(F.aggregate(rows, empty, step).alias("out"))
    return folded.select("txn_id", F.inline("out"))


def _committed(log: DataFrame) -> DataFrame:
    """The tier changes that took effect, with the instant of their commit.

    Changes pass through one shuffle, by transaction, together with the ends of
    transactions and the rollbacks to a savepoint that took effect: the first end
    must be a commit, and no such rollback may come after a change and go back to
    before it. Only savepoints, rollbacks and ends are read a second time.
    """
    is_end = F.col("action").isin(COMMIT, ROLLBACK)
    earlier = Window.partitionBy("txn_id").orderBy("log_seq").rowsBetween(Window.unboundedPreceding, -1)
    control = log.where(F.col("action") != CHANGE).select("txn_id", "log_seq", "action", "savepoint")
    control = control.withColumn("ended", F.count_if(is_end).over(earlier)).where(~is_end & (F.col("ended") == 0))
    columns = ["log_seq", "txn_id", "patron_id", "requested_tier", "action", "logged_at"]
    marks = log.where((F.col("action") == CHANGE) | is_end).select(*columns).unionByName(
        _effective_rollbacks(control).select("txn_id", F.col("rollback_seq").alias("log_seq"), "target_seq"), allowMissingColumns=True)
    later = Window.partitionBy("txn_id").orderBy(F.col("log_seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    first_end = F.min(F.when(is_end, F.struct("log_seq", "action", "logged_at"))).over(Window.partitionBy("txn_id"))
    return (
        marks.withColumn("back_to", F.min("target_seq").over(later))
        .withColumn("end", first_end)
        .where((F.col("action") == CHANGE) & (F.col("end.action") == COMMIT) & (F.col("log_seq") < F.col("end.log_seq")))
        .where(F.col("back_to").isNull() | (F.col("back_to") > F.col("log_seq")))
        .select("log_seq", "txn_id", "patron_id", "requested_tier", F.col("end.logged_at").alias("committed_at"))
    )


def committed_transaction_changes(log: DataFrame) -> DataFrame:
    """The tier changes that took effect: rows of committed transactions, before
    their first end, not undone by a rollback_to."""
    return _committed(log).drop("committed_at")


# ---------------------------------------------------------------- applying changes


def _request_kinds(requested: Column):
    wanted = canonical_tier(requested)
    resets = requested.isNull() | wanted.isNotNull()
    invalid = requested.isNotNull() & wanted.isNull()
    return wanted, resets, invalid


def _guard(start: Column, has_reset: Column, reset_value: Column, invalid_after: Column) -> Column:
    """Tier after a run of changes, from the latest resetting change (a valid or
    NULL request) and whether an invalid request came after it."""
    base = F.when(has_reset, reset_value).otherwise(start)
    kept = F.when(canonical_tier(base).isNotNull(), base).otherwise(F.lit(UNKNOWN_TIER))
    return F.when(invalid_after, kept).otherwise(base)


def _applicable_changes(patrons: DataFrame, log: DataFrame) -> DataFrame:
    known = patrons.select("patron_id", normalize_tier(F.col("card_tier")).alias("start_tier"))
    return committed_transaction_changes(log).join(known, "patron_id", "inner")


# What decides a patron's tier: the latest request that sets it (a valid tier or
# NULL), and the latest invalid one.
REQUESTS = "patron_id long, changes long, reset_seq long, reset_value string, invalid_seq long"


def decisive_requests(changes: DataFrame) -> DataFrame:
    """REQUESTS of committed changes: an aggregate per patron, without ordering."""
    wanted, resets, invalid = _request_kinds(F.col("requested_tier"))
    return changes.groupBy("patron_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.max(F.when(resets, F.col("log_seq"))).alias("reset_seq"),
        F.max_by(wanted, F.when(resets, F.col("log_seq"))).alias("reset_value"),
        F.max(F.when(invalid, F.col("log_seq"))).alias("invalid_seq"),
    )


def merge_requests(requests: DataFrame) -> DataFrame:
    """REQUESTS of several batches as one, whichever came first."""
    return requests.groupBy("patron_id").agg(
        F.sum("changes").alias("changes"), F.max("reset_seq").alias("reset_seq"),
        F.max_by("reset_value", "reset_seq").alias("reset_value"), F.max("invalid_seq").alias("invalid_seq"))


def _tier_after(start: Column) -> Column:
    """The tier that the joined REQUESTS lead to from `start`."""
    invalid_after = F.coalesce(F.col("invalid_seq") > F.coalesce(F.col("reset_seq"), F.lit(-1)), F.lit(False))
    return _guard(start, F.col("reset_seq").isNotNull(), F.col("reset_value"), invalid_after)


def guard_tier_updates(patrons: DataFrame, log: DataFrame, committed_by=None) -> DataFrame:
    """Each patron's tier after all committed changes, or those committed by an
    instant, and how many were addressed to it."""
    changes = _committed(log)
    if committed_by is not None:
        changes = changes.where(F.col("committed_at") <= F.lit(committed_by).cast("timestamp"))
    return patrons.select("patron_id", "card_tier").join(decisive_requests(changes), "patron_id", "left").select(
        "patron_id",
        _tier_after(normalize_tier(F.col("card_tier"))).alias("card_tier"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"),
    )


def tier_moves(patrons: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """(tier, delta) of the patrons in `after`, whose REQUESTS were as in `before`."""
    start = patrons.join(after.select("patron_id"), "patron_id", "left_semi").select("patron_id", normalize_tier(F.col("card_tier")).alias("start"))
    tier = lambda requests, delta: start.join(requests, "patron_id", "left").select(_tier_after(F.col("start")).alias("tier"), F.lit(delta).alias("delta"))
    return tier(before, -1).unionByName(tier(after, 1)).where("tier is not null")


def patron_tier_as_of(patrons: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Each patron's tier in force at the instant `as_of`: the guard applied to the
    changes of transactions committed at or before it, in log order."""
    return guard_tier_updates(patrons, log, committed_by=as_of).select("patron_id", "card_tier", "changes")


def patron_tier_history(patrons: DataFrame, log: DataFrame) -> DataFrame:
    """Old, requested and new tier of every applied committed change."""
    wanted, resets, invalid = _request_kinds(F.col("requested_tier"))
    w = Window.partitionBy("patron_id").orderBy("log_seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        _applicable_changes(patrons, log)
        .withColumn("reset_seq", F.max(F.when(resets, F.col("log_seq"))).over(upto))
        .withColumn("reset_value", F.last(F.when(resets, F.struct(wanted.alias("v"))), ignorenulls=True).over(upto)["v"])
        .withColumn("invalid_seq", F.max(F.when(invalid, F.col("log_seq"))).over(upto))
    )
    invalid_after = F.coalesce(F.col("invalid_seq") > F.coalesce(F.col("reset_seq"), F.lit(-1)), F.lit(False))
    new_tier = _guard(F.col("start_tier"), F.col("reset_seq").isNotNull(), F.col("reset_value"), invalid_after)
    hist = hist.withColumn("new_tier", new_tier)
    old_tier = F.when(F.lag("log_seq").over(w).isNull(), F.col("start_tier")).otherwise(F.lag("new_tier").over(w))
    return hist.select("log_seq", "patron_id", old_tier.alias("old_tier"), "requested_tier", "new_tier")


def tier_count_deltas(history: DataFrame) -> DataFrame:
    """(tier, delta): -1 for each old tier and +1 for each new tier of applied changes."""
    moves = history.select(
        F.explode(F.array(F.struct(F.col("old_tier").alias("tier"), F.lit(-1).alias("delta")),
                          F.struct(F.col("new_tier").alias("tier"), F.lit(1).alias("delta")))).alias("m")
    ).select("m.*")
    return moves.where(F.col("tier").isNotNull()).groupBy("tier").agg(F.sum("delta").alias("delta"))


def tier_counts_after_changes(patrons: DataFrame, log: DataFrame) -> DataFrame:
    """Stored tier counts updated by the signed deltas of every applied change."""
    return apply_count_deltas(tier_counts(patrons), tier_count_deltas(patron_tier_history(patrons, log)), "tier", "clients")


# ---------------------------------------------------------------- jobs


def normalize_patron_tiers_job(spark, data_dir, out_dir=None):
    return write_and_read(normalize_patron_tiers(read_table(spark, data_dir, "patrons")), out_dir or fresh_dir(spark, "patrons_validated"))


def tier_counts_job(spark, data_dir, out_dir=None, rejects_dir=None):
    patrons = read_table(spark, data_dir, "patrons")
    tier_rejects(patrons).write.mode("overwrite").parquet(rejects_dir or fresh_dir(spark, "tier_rejects"))
    return write_and_read(tier_counts(patrons), out_dir or fresh_dir(spark, "tier_counts"))


def incremental_tier_counts_job(spark, data_dir, cutoff=DEFAULT_CUTOFF):
    """Patrons signed up before `cutoff` are the stored table; the rest arrive as
    a batch: appended to the stored patrons, counted by deltas, NULL tiers set aside."""
    patrons = read_table(spark, data_dir, "patrons")
    before = F.col("signed_up_at") < wall_clock_literal(cutoff)
    table = fresh_dir(spark, "patrons_table")
    patrons.where(before).write.mode("overwrite").parquet(table)
    counts = write_and_read(tier_counts(spark.read.parquet(table)), fresh_dir(spark, "tier_counts"))
    batch = patrons.where(~before | F.col("signed_up_at").isNull())
    batch.write.mode("append").parquet(table)
    tier_rejects(batch).write.mode("overwrite").parquet(fresh_dir(spark, "tier_rejects"))
    return write_and_read(incremental_tier_counts(counts, batch), fresh_dir(spark, "tier_counts"))


def committed_transaction_changes_job(spark, data_dir):
    return committed_transaction_changes(read_table(spark, data_dir, "txn_log"))


def guard_tier_updates_job(spark, data_dir, out_dir=None, patrons_dir=None):
    """Merge each patron's tier after the committed changes into the patrons
    table (written as a new table), and return patron_id, card_tier, changes."""
    patrons = read_table(spark, data_dir, "patrons")
    merged = write_and_read(guard_tier_updates(patrons, read_table(spark, data_dir, "txn_log")), out_dir or fresh_dir(spark, "patron_tiers"))
    updated = patrons.drop("card_tier").join(merged.select("patron_id", "card_tier"), "patron_id", "left")
    updated.select(*patrons.columns).write.mode("overwrite").parquet(patrons_dir or fresh_dir(spark, "patrons_merged"))
    return merged


def tier_counts_after_changes_job(spark, data_dir, out_dir=None):
    counts = tier_counts_after_changes(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "txn_log"))
    return write_and_read(counts, out_dir or fresh_dir(spark, "tier_counts"))


def patron_tier_as_of_job(spark, data_dir, as_of=DEFAULT_TIER_INSTANT):
    return patron_tier_as_of(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "txn_log"), as_of)


def patron_tier_history_job(spark, data_dir):
    return patron_tier_history(read_table(spark, data_dir, "patrons"), read_table(spark, data_dir, "txn_log"))


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables)

_NORMALIZED_TIER_SQL = (
    "CASE WHEN card_tier IS NULL THEN NULL "
    "WHEN strip_accents(lower(card_tier)) IN ('or', 'argent', 'bronze') THEN strip_accents(lower(card_tier)) "
    "ELSE 'inconnue' END"
)

NORMALIZE_TIERS_SQL = f"SELECT patron_id, {_NORMALIZED_TIER_SQL} AS card_tier, card_tier AS original_tier FROM patrons"

TIER_COUNTS_SQL = (
    f"SELECT tier, count(*) AS clients FROM (SELECT {_NORMALIZED_TIER_SQL} AS tier FROM patrons) "
    "WHERE tier IS NOT NULL GROUP BY tier"
)


# Reference SQL (DuckDB, raw tables) for the statement log: a recursive walk of
# each transaction in log order, carrying the savepoints in force (a MAP) and
# the pending changes (a LIST), then a recursive walk of each patron's
# committed changes in log order applying the update guard.
_TXN_WALK = """
t AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY log_seq) AS rn FROM txn_log),
walk AS (
  SELECT txn_id, 0::BIGINT AS rn, NULL::VARCHAR AS ended, NULL::TIMESTAMPTZ AS ended_at,
         MAP {}::MAP(VARCHAR, BIGINT) AS sp, []::BIGINT[] AS pending
  FROM (SELECT DISTINCT txn_id FROM txn_log)
  UNION ALL
  SELECT w.txn_id, t.rn,
         CASE WHEN w.ended IS NULL AND t.action IN ('commit', 'rollback') THEN t.action ELSE w.ended END,
         CASE WHEN w.ended IS NULL AND t.action IN ('commit', 'rollback') THEN t.logged_at ELSE w.ended_at END,
         CASE WHEN w.ended IS NOT NULL OR t.savepoint IS NULL THEN w.sp
              WHEN t.action = 'savepoint' THEN map_concat(map_from_entries(list_filter(map_entries(w.sp), lambda e: e.key <> t.savepoint)), MAP {t.savepoint: t.log_seq})
              WHEN t.action = 'rollback_to' AND w.sp[t.savepoint] IS NOT NULL
                   THEN map_from_entries(list_filter(map_entries(w.sp), lambda e: e.value <= w.sp[t.savepoint]))
              ELSE w.sp END,
         CASE WHEN w.ended IS NOT NULL THEN w.pending
              WHEN t.action = 'change' THEN list_append(w.pending, t.log_seq)
              WHEN t.action = 'rollback_to' AND t.savepoint IS NOT NULL AND w.sp[t.savepoint] IS NOT NULL
                   THEN list_filter(w.pending, lambda x: x < w.sp[t.savepoint])
              ELSE w.pending END
  FROM walk w JOIN t ON t.txn_id = w.txn_id AND t.rn = w.rn + 1
),
final AS (SELECT w.* FROM walk w JOIN (SELECT txn_id, max(rn) AS rn FROM walk GROUP BY txn_id) m USING (txn_id, rn)),
kept AS (SELECT unnest(pending) AS log_seq, ended_at AS committed_at FROM final WHERE ended = 'commit'),
committed AS (SELECT t.log_seq, t.txn_id, t.patron_id, t.requested_tier, kept.committed_at FROM txn_log t JOIN kept USING (log_seq))"""

COMMITTED_CHANGES_SQL = (
    "WITH RECURSIVE" + _TXN_WALK + " SELECT log_seq, txn_id, patron_id, requested_tier FROM committed"
)

_GUARD_WALK = """,
start AS (SELECT patron_id, """ + _NORMALIZED_TIER_SQL + """ AS start_tier FROM patrons),
ch AS (
  SELECT c.log_seq, c.patron_id, c.requested_tier,
         CASE WHEN strip_accents(lower(c.requested_tier)) IN ('or', 'argent', 'bronze')
              THEN strip_accents(lower(c.requested_tier)) END AS wanted,
         row_number() OVER (PARTITION BY c.patron_id ORDER BY c.log_seq) AS rn
  FROM committed c JOIN start USING (patron_id) {filter}
),
g AS (
  SELECT patron_id, 0::BIGINT AS rn, start_tier AS tier, NULL::BIGINT AS log_seq,
         NULL::VARCHAR AS old_tier, NULL::VARCHAR AS requested_tier
  FROM start
  UNION ALL
  SELECT g.patron_id, ch.rn,
         CASE WHEN ch.requested_tier IS NULL THEN NULL
              WHEN ch.wanted IS NOT NULL THEN ch.wanted
              WHEN g.tier IN ('or', 'argent', 'bronze') THEN g.tier
              ELSE 'inconnue' END,
         ch.log_seq, g.tier, ch.requested_tier
  FROM g JOIN ch ON ch.patron_id = g.patron_id AND ch.rn = g.rn + 1
),
patron_final AS (SELECT g.* FROM g JOIN (SELECT patron_id, max(rn) AS rn FROM g GROUP BY patron_id) m USING (patron_id, rn))
"""

GUARD_TIER_UPDATES_SQL = (
    "WITH RECURSIVE" + _TXN_WALK + _GUARD_WALK.format(filter="")
    + " SELECT patron_id, tier AS card_tier, rn AS changes FROM patron_final"
)

PATRON_TIER_HISTORY_SQL = (
    "WITH RECURSIVE" + _TXN_WALK + _GUARD_WALK.format(filter="")
    + " SELECT log_seq, patron_id, old_tier, requested_tier, tier AS new_tier FROM g WHERE rn > 0"
)

TIER_COUNTS_AFTER_CHANGES_SQL = (
    "WITH RECURSIVE" + _TXN_WALK + _GUARD_WALK.format(filter="")
    + " SELECT tier, count(*) AS clients FROM patron_final WHERE tier IS NOT NULL GROUP BY tier"
)

TIER_AS_OF_SQL = (
    "WITH RECURSIVE" + _TXN_WALK
    + _GUARD_WALK.format(filter="WHERE c.committed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")
    + " SELECT patron_id, tier AS card_tier, rn AS changes FROM patron_final"
)


# Reference SQL for transactions open for more than ten minutes.
STUCK_TRANSACTIONS_SQL = """
WITH s AS (SELECT txn_id, min(logged_at) AS started_at, min(logged_at) + INTERVAL 10 MINUTE AS deadline FROM txn_log GROUP BY 1)
SELECT s.txn_id, s.started_at, s.deadline, count(*) AS statements, count(DISTINCT t.patron_id) AS patrons
FROM s JOIN txn_log t ON t.txn_id = s.txn_id AND t.logged_at <= s.deadline
WHERE s.deadline < (SELECT max(logged_at) FROM txn_log)
GROUP BY ALL HAVING count(*) FILTER (t.action IN ('commit', 'rollback')) = 0
"""
