"""Each stream, fed one file per micro-batch and stopped and restarted halfway,
ends equal to its batch twin."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from comptoir.plans import  sales
from comptoir.streaming import jobs as streams
from tests.helpers import sorted_rows

ALL = ["articles", "patrons", "purchases", "purchase_lines", "store_events", "registrations", "article_changes",
       "job_roles", "companies", "technicians", "interventions", "txn_log"]
PARTS = 4

# The order in which a source delivers rows: a change feed and a statement log
# arrive in sequence order, purchase lines in order of loading.
ARRIVAL_ORDER = {
    "article_changes": ["change_seq"],
    "txn_log": ["log_seq"],
    "purchase_lines": ["recorded_at", "purchase_id", "line_no"],
}


def _stage(source: str, table: str, parts: range, dst: str) -> None:
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    if table in ARRIVAL_ORDER:
        data = data.sort_by([(c, "ascending") for c in ARRIVAL_ORDER[table]])
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // PARTS)
    for i in parts:
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_over_empty_source_returns_no_rows(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(src, "purchases.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    got = streams.stream_invoices_job(spark, src, out_dir=out)
    assert got.count() == 0 and "due_date" in got.columns


def test_lines_are_ingested_when_receipts_are_too_many_to_broadcast(spark, small_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        got = sorted_rows(streams.stream_ingest_purchase_lines_job(spark, small_dir).collect())
    finally:
        spark.conf.set(limit, before)
    assert got == sorted_rows(sales.ingest_purchase_lines_job(spark, small_dir).collect())
