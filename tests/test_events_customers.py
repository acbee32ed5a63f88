"""Event and patron rules on hand-made rows (made up for these tests)."""

import datetime as dt
import unicodedata

EVENTS = "event_name string, event_at timestamp_ntz, store_id int, created_at timestamp"
REGS = "registration_id long, patron_id long, event_name string, registered_at timestamp_ntz"
PATRONS = "patron_id long, last_name string, first_name string, card_tier string, signed_up_at timestamp_ntz"
NOW = dt.datetime(2023, 7, 19, 10, 0, tzinfo=dt.timezone.utc)


def test_approximate_counts_within_five_percent(spark, medium_dir):
    from comptoir.plans import sales

    exact = {(r.period_start, r.articles) for r in sales.distinct_articles_sold_job(spark, medium_dir).collect()}
    approx = {r.period_start: r.articles_approx for r in sales.approx_distinct_articles_sold_job(spark, medium_dir).collect()}
    for start, n in exact:
        assert (approx[start] == 0) == (n == 0)
        assert abs(approx[start] - n) <= 0.05 * n


def test_distinct_articles_for_odd_periods(spark, small_dir):
    import pandas as pd

    from comptoir.plans import sales

    periods = [
        (dt.datetime(2022, 3, 15, 12, 30), dt.datetime(2022, 5, 2, 0, 0)),
        (dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)),
        (dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1)),
        (dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 3, 1, 0, 0, 1)),
        (dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)),
    ]
    lines = pd.read_parquet(f"{small_dir}/purchase_lines.parquet")
    got = {(r.period_start, r.period_end): r.articles for r in sales.distinct_articles_sold_job(spark, small_dir, periods).collect()}
    for start, end in periods:
        inside = lines[(lines.purchased_at >= start) & (lines.purchased_at < end)]
        assert got[(start, end)] == inside.article_id.nunique()


def test_ingest_rerun_replaces_its_output(spark, small_dir):
    import os
    import tempfile

    from comptoir.plans import sales

    base = tempfile.mkdtemp(prefix="run-")
    clean, quarantine = os.path.join(base, "clean"), os.path.join(base, "quarantine")
    first = sales.ingest_purchase_lines_job(spark, small_dir, clean, quarantine)
    counts = (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count())
    sales.ingest_purchase_lines_job(spark, small_dir, clean, quarantine)
    assert (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()) == counts
    assert sum(counts) == first.count()
