"""Open transactions of a streamed statement log.

The rows of open transactions are kept until something settles them; the ids of
settled ones are kept too, since later rows of theirs are to be ignored. What a
micro-batch works on is its own rows and the kept rows that concern it, to which
the same rules apply as to a whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans import loyalty
from comptoir.sources.storage import materialize
from comptoir.streaming.state import KeyedRows

LOG = "log_seq long, txn_id long, action string, savepoint string, patron_id long, requested_tier string, logged_at timestamp"


class OpenTransactions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = KeyedRows(spark, f"{root}/open", LOG)
        self.settled = KeyedRows(spark, f"{root}/settled", "txn_id long, settled_in int")

    def with_arrived(self, batch: DataFrame, epoch: int, all_open: bool = False) -> DataFrame:
        """Arrived rows of unsettled transactions with the earlier rows of the same
        ones, or of all that are open."""
        arrived = materialize(batch.join(self.settled.before(epoch), "txn_id", "left_anti"), self.spark, "arrived-statements")
        kept = self.rows.before(epoch)
        if not all_open:
            kept = kept.join(arrived.select("txn_id").distinct(), "txn_id", "left_semi")
        rows = arrived.withColumn("is_new", F.lit(True)).unionByName(kept.withColumn("is_new", F.lit(False)))
        return materialize(rows, self.spark, "open-statements")

    def settle(self, epoch: int, rows: DataFrame, settled: DataFrame) -> None:
        """Forgets the rows of transactions in `settled` (txn_id); keeps the other new ones."""
        ids = settled.select("txn_id").distinct()
        gone = rows.where("not is_new").join(ids, "txn_id", "left_semi")
        self.rows.store(epoch, rows.where("is_new").join(ids, "txn_id", "left_anti"), gone)
        self.settled.store(epoch, ids.withColumn("settled_in", F.lit(epoch)))


def release_committed(batch: DataFrame, epoch: int, transactions: OpenTransactions) -> DataFrame:
    """The changes that take effect because their transaction's commit has arrived."""
    rows = transactions.with_arrived(batch, epoch)
    transactions.settle(epoch, rows, rows.where(F.col("action").isin(loyalty.COMMIT, loyalty.ROLLBACK)))
    return loyalty.committed_transaction_changes(rows)


def report_stuck(batch: DataFrame, epoch: int, transactions: OpenTransactions, limit_minutes: float) -> DataFrame:
    """Transactions still open `limit_minutes` after their first row, once the log has
    gone on beyond that: (txn_id, started_at, deadline, statements, patrons)."""
    rows = transactions.with_arrived(batch, epoch, all_open=True)
    now = F.lit(batch.agg(F.max(F.unix_micros("logged_at"))).first()[0])
    limit = int(limit_minutes * 60_000_000)
    starts = rows.groupBy("txn_id").agg((F.min(F.unix_micros("logged_at")) + limit).alias("until"))
    in_time = rows.join(starts, "txn_id").where(F.unix_micros("logged_at") <= F.col("until"))
    found = in_time.groupBy("txn_id", "until").agg(
        F.max(F.col("action").isin(loyalty.COMMIT, loyalty.ROLLBACK)).alias("ended"), F.count(F.lit(1)).alias("statements"),
        F.count_distinct("patron_id").alias("patrons"))
    found = materialize(found.where(F.col("ended") | (F.col("until") < now)), transactions.spark, "settled-transactions")
    transactions.settle(epoch, rows, found)
    return found.where("not ended").select("txn_id", F.timestamp_micros(F.col("until") - limit).alias("started_at"),
                                           F.timestamp_micros("until").alias("deadline"), "statements", "patrons")
