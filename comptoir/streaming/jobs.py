"""Stream jobs. Each takes the folder of input tables, streams one table from
it (the others are static), and writes to a sink under `out_dir` with its
checkpoint beside it. Calling again with the same `out_dir` resumes.

The `*_stream` functions build the streaming DataFrame and are what a service
would start; the `*_job` functions run it until caught up and return the sink
content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.money import MONEY
from comptoir.operators.counts import apply_count_deltas
from comptoir.plans import billing, catalog, events, loyalty, quantities, sales
from comptoir.sources.storage import fresh_dir, materialize
from comptoir.sources.tables import read_table, stream_table
from comptoir.streaming import runner, transactions
from comptoir.streaming.state import KeyedRows


def _dirs(spark: SparkSession, out_dir: str | None, name: str) -> tuple[str, str]:
    base = out_dir or fresh_dir(spark, name)
    return f"{base}/data", f"{base}/_checkpoint"


def _append_job(spark, stream: DataFrame, out_dir, name) -> DataFrame:
    path, ckpt = _dirs(spark, out_dir, name)
    runner.append_to_files(stream, path, ckpt)
    return runner.read_files(spark, path, stream)


# ---------------------------------------------------------------- stateless rules


def validate_patrons_stream(spark, data_dir, max_files=None) -> DataFrame:
    return loyalty.normalize_patron_tiers(stream_table(spark, data_dir, "patrons", max_files))


def clamp_event_dates_stream(spark, data_dir, max_files=None) -> DataFrame:
    return events.clamp_event_dates(stream_table(spark, data_dir, "store_events", max_files))


def invoices_stream(spark, data_dir, max_files=None) -> DataFrame:
    return sales.create_invoices(stream_table(spark, data_dir, "purchases", max_files))


def stream_validate_patrons_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, validate_patrons_stream(spark, data_dir, max_files), out_dir, "patrons_validated_stream")


def stream_clamp_event_dates_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, clamp_event_dates_stream(spark, data_dir, max_files), out_dir, "events_validated_stream")


def stream_invoices_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, invoices_stream(spark, data_dir, max_files), out_dir, "invoices_stream")


# ---------------------------------------------------------------- dedupe and joins to static tables


def dedupe_lines_stream(spark, data_dir, max_files=None) -> DataFrame:
    """Distinct lines; the seen keys are kept in the state store with no expiry,
    because a repeat may come however late."""
    return stream_table(spark, data_dir, "purchase_lines", max_files).dropDuplicates(["purchase_id", "line_no"])


def stream_dedupe_purchase_lines_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, dedupe_lines_stream(spark, data_dir, max_files), out_dir, "lines_dedup_stream")


def bill_interventions_stream(spark, data_dir, max_files=None) -> DataFrame:
    """Bills of arriving interventions: stateful dedupe by intervention_id, then
    stream-static joins to technicians, roles, companies and patrons."""
    visits = stream_table(spark, data_dir, "interventions", max_files)
    statics = [read_table(spark, data_dir, n) for n in ("technicians", "job_roles", "companies", "patrons")]
    return billing.bill_interventions(visits, *statics)


def stream_bill_interventions_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, bill_interventions_stream(spark, data_dir, max_files), out_dir, "bills_stream")


def ingest_lines_stream(spark, data_dir, max_files=None) -> DataFrame:
    """Arriving lines with their status. The batch rule drops repeats itself, so the
    seen keys are kept in the state store once."""
    lines = stream_table(spark, data_dir, "purchase_lines", max_files)
    statics = [read_table(spark, data_dir, n) for n in ("purchases", "articles", "article_changes")]
    return sales.ingest_purchase_lines(lines, *statics)


def stream_ingest_purchase_lines_job(spark, data_dir, out_dir=None, max_files=None):
    """Accepted lines go to `clean`, the rest with their reason to `quarantine`;
    each micro-batch writes its own folder in both, overwritten if replayed."""
    base = out_dir or fresh_dir(spark, "lines_ingest_stream")
    stream = ingest_lines_stream(spark, data_dir, max_files)

    def route(batch: DataFrame, epoch_id: int) -> None:
        checked = materialize(batch, spark, "checked_lines")  # a persisted batch cannot be read after a sort-merge join
        checked.where(F.col("status") == "accepted").drop("status").write.mode("overwrite").parquet(f"{base}/clean/epoch={epoch_id:012d}")
        checked.where(F.col("status") != "accepted").write.mode("overwrite").parquet(f"{base}/quarantine/epoch={epoch_id:012d}")

    runner.run_until_caught_up(stream.writeStream.outputMode("append").foreachBatch(route), f"{base}/_checkpoint")
    columns = stream.columns
    clean = runner.read_files(spark, f"{base}/clean", stream.drop("status")).withColumn("status", F.lit("accepted"))
    quarantine = runner.read_files(spark, f"{base}/quarantine", stream)
    return clean.select(*columns).unionByName(quarantine.select(*columns))


def price_discrepancies_stream(spark, data_dir, max_files=None) -> DataFrame:
    """Arriving lines priced away from the list price in force at the sale: the
    line stream, repeats dropped, as-of joined to the static table of catalog
    versions built from the catalog snapshot and its change feed."""
    history = catalog.article_price_history(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "article_changes"))
    history = materialize(history, spark, "price_history")  # once, not in every micro-batch
    return catalog.mispriced_lines(dedupe_lines_stream(spark, data_dir, max_files), history)


def stream_price_discrepancies_job(spark, data_dir, out_dir=None, max_files=None):
    return _append_job(spark, price_discrepancies_stream(spark, data_dir, max_files), out_dir, "price_discrepancies_stream")


# ---------------------------------------------------------------- running aggregates


def stream_event_registration_counts_job(spark, data_dir, out_dir=None, max_files=None):
    counts = stream_table(spark, data_dir, "registrations", max_files).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("registrations")
    )
    path, ckpt = _dirs(spark, out_dir, "registration_counts_stream")
    runner.write_each_epoch(counts, path, ckpt)
    return runner.read_latest_epoch(spark, path, spark.createDataFrame([], counts.schema))


def daily_revenue_stream(spark, data_dir, max_files=None) -> DataFrame:
    """Running line revenue per store and day; late lines update their day's
    group whenever they arrive (no watermark, so no group is ever closed)."""
    lines = dedupe_lines_stream(spark, data_dir, max_files)
    receipts = read_table(spark, data_dir, "purchases").select("purchase_id", "store_id", "discount")
    one_minus = F.lit(1) - F.coalesce(F.col("discount"), F.lit(0).cast("decimal(3,2)"))
    amount = F.col("unit_price") * F.col("quantity")
    return (
        lines.join(receipts, "purchase_id", "inner")
        .groupBy("store_id", F.col("purchased_at").cast("date").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(amount).alias("gross"),
            F.sum(amount * one_minus).alias("net_exact"),
        )
    )


def _round_revenue(batch: DataFrame) -> DataFrame:
    return batch.select(
        "store_id", "sale_date", "lines",
        F.col("gross").cast(MONEY).alias("gross"),
        F.round(F.col("net_exact"), 2).cast(MONEY).alias("net"),
    )


def stream_daily_store_revenue_job(spark, data_dir, out_dir=None, max_files=None):
    path, ckpt = _dirs(spark, out_dir, "daily_revenue_stream")
    revenue = daily_revenue_stream(spark, data_dir, max_files)
    runner.write_each_epoch(revenue, path, ckpt, finish=_round_revenue)
    return runner.read_latest_epoch(spark, path, _round_revenue(spark.createDataFrame([], revenue.schema)))


# ---------------------------------------------------------------- rules that depend on earlier rows


def _fold_stream(spark, stream: DataFrame, base: str, fold, like: str) -> DataFrame:
    """Writes `fold(batch, epoch)` of each micro-batch to a folder of its own, which a
    replayed one overwrites, and returns all that has been written."""

    def store(batch: DataFrame, epoch_id: int) -> None:
        fold(batch, epoch_id).write.mode("overwrite").parquet(f"{base}/data/epoch={epoch_id:012d}")

    runner.run_until_caught_up(stream.writeStream.outputMode("append").foreachBatch(store), f"{base}/_checkpoint")
    empty = spark.createDataFrame([], like)
    return runner.read_files(spark, f"{base}/data", empty).select(*empty.columns)


def stream_article_audit_job(spark, data_dir, out_dir=None, max_files=None):
    """The old row of every streamed update or delete. Values of changed articles are
    kept between micro-batches; other articles are as in the starting catalog."""
    base = out_dir or fresh_dir(spark, "article_audit_stream")
    values = "label string, price decimal(12,2), cost decimal(12,2)"
    known = KeyedRows(spark, f"{base}/articles", f"article_id long, present boolean, {values}")
    snapshot = read_table(spark, data_dir, "articles").select(*catalog.CATALOG_COLUMNS)

    def audit(batch: DataFrame, epoch: int) -> DataFrame:
        changes = materialize(batch, spark, "arrived_changes")
        touched = changes.select("article_id").distinct()
        changed = known.before(epoch).join(touched, "article_id", "left_semi")
        untouched = snapshot.join(touched, "article_id", "left_semi").join(changed, "article_id", "left_anti")
        before = materialize(changed.where("present").drop("present").unionByName(untouched), spark, "articles_before")
        after = catalog.merge_article_changes(before, changes).withColumn("present", F.lit(True))
        known.store(epoch, touched.join(after, "article_id", "left").fillna(False, ["present"]))
        return catalog.article_audit_log(before, changes)

    changes = stream_table(spark, data_dir, "article_changes", max_files).dropDuplicates(["change_seq"])
    return _fold_stream(spark, changes, base, audit, f"change_seq long, article_id long, {values}, event_type string, operation_at timestamp")


def stream_cap_quantities_job(spark, data_dir, out_dir=None, max_files=None):
    """Stored quantities of arriving lines. Each micro-batch is folded like a whole
    table, starting from the totals of its articles, so a popular article is never
    gathered in one task."""
    base = out_dir or fresh_dir(spark, "capped_lines_stream")
    known = KeyedRows(spark, f"{base}/totals", "article_id long, total long")

    def cap(batch: DataFrame, epoch: int) -> DataFrame:
        arrived = materialize(batch, spark, "arrived_lines")
        before = known.before(epoch).join(arrived.select("article_id").distinct(), "article_id", "left_semi")
        stored, totals = quantities.cap_arriving_lines(arrived, before)
        known.store(epoch, totals)
        return stored

    return _fold_stream(spark, dedupe_lines_stream(spark, data_dir, max_files), base, cap,
                        "purchase_id long, line_no int, article_id long, requested int, stored int")


COMMITTED = "log_seq long, txn_id long, patron_id long, requested_tier string"


def stream_committed_changes_job(spark, data_dir, out_dir=None, max_files=None):
    base = out_dir or fresh_dir(spark, "committed_changes_stream")
    open_ones = transactions.OpenTransactions(spark, base)
    release = lambda batch, epoch: transactions.release_committed(batch, epoch, open_ones)
    return _fold_stream(spark, stream_table(spark, data_dir, "txn_log", max_files), base, release, COMMITTED)


def stream_tier_counts_job(spark, data_dir, out_dir=None, max_files=None):
    """Tier counts kept live from the statement log: committed changes move patrons
    between tiers. Of each patron only the requests that decide the tier are kept."""
    base = out_dir or fresh_dir(spark, "tier_counts_stream")
    patrons = read_table(spark, data_dir, "patrons")
    open_ones = transactions.OpenTransactions(spark, base)
    decisive = KeyedRows(spark, f"{base}/requests", loyalty.REQUESTS)
    counts = lambda epoch: f"{base}/counts/epoch={epoch:012d}"

    def count(batch: DataFrame, epoch: int) -> DataFrame:
        released = materialize(transactions.release_committed(batch, epoch, open_ones), spark, "released_changes")
        new = loyalty.decisive_requests(released.join(patrons.select("patron_id"), "patron_id", "left_semi"))
        before = decisive.before(epoch).join(released.select("patron_id").distinct(), "patron_id", "left_semi")
        after = materialize(loyalty.merge_requests(before.unionByName(new)), spark, "decisive_requests")
        deltas = loyalty.tier_moves(patrons, before, after)
        decisive.store(epoch, after)
        current = spark.read.schema("tier string, clients long").parquet(counts(epoch - 1)) if epoch else loyalty.tier_counts(patrons)
        apply_count_deltas(current, deltas, "tier", "clients").write.mode("overwrite").parquet(counts(epoch))
        return released

    _fold_stream(spark, stream_table(spark, data_dir, "txn_log", max_files), base, count, COMMITTED)
    return runner.read_latest_epoch(spark, f"{base}/counts", loyalty.tier_counts(patrons))


def stream_stuck_transactions_job(spark, data_dir, out_dir=None, max_files=None, limit_minutes: float = 10):
    """Transactions that stay open longer than `limit_minutes`, reported once each as
    soon as the log, which comes in the order of its clock, has gone on beyond that."""
    base = out_dir or fresh_dir(spark, "stuck_transactions_stream")
    open_ones = transactions.OpenTransactions(spark, base)
    report = lambda batch, epoch: transactions.report_stuck(batch, epoch, open_ones, limit_minutes)
    return _fold_stream(spark, stream_table(spark, data_dir, "txn_log", max_files), base, report,
                        "txn_id long, started_at timestamp, deadline timestamp, statements long, patrons long")
