"""Rebilling, peaks, active patrons, event sales, duplicate patrons and stuck transactions on hand-worked rows."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

from comptoir.plans import billing, duplicates, trends, visits
from comptoir.sources.schemas import SCHEMAS
from comptoir.streaming import jobs


def at(text):
    return datetime.fromisoformat(text)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_closed_moved_and_withdrawn_ends(spark, tmp_path):
    """Rate 10 an hour, nobody has a discount: totals are ten times the hours."""
    start, end = at("2024-01-31T10:00"), lambda h: at(f"2024-01-31T{h}:00")
    tables = {
        "interventions": [(1, 5, 9, start, None), (2, 5, 9, start, end(12)), (3, 5, 9, start, end(11)), (4, 5, 9, start, end(11)), (5, 5, 9, start, None), (3, 5, 9, start, end(11))],
        "intervention_corrections": [(i, v, e, datetime(2024, 2, d, tzinfo=timezone.utc)) for i, v, e, d in [
            (1, 1, end(15), 9), (3, 1, end(13), 1), (2, 1, end(14), 8), (4, 2, end(13), 1), (5, 3, None, 1), (6, 4, end(11), 1), (7, 99, end(11), 1), (8, 5, None, 1), (5, 3, None, 1)]],
        "technicians": [(5, "A", "B", 1, 1, None)], "job_roles": [(1, "r", D(10))], "companies": [(1, "c", D(1))], "patrons": [(9, "L", "F", None, None)],
    }
    for name, made in tables.items():
        spark.createDataFrame(made, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    table = str(tmp_path / "bills")
    feed = billing.rebill_closed_interventions_job(spark, str(tmp_path), table)
    found = sorted((r["intervention_id"], r["total"], r["was_open"], r["previous_total"], r["corrected_at"].day) for r in feed.collect())
    assert found == [(1, D(30), True, None, 1), (2, D(30), False, D(20), 1), (3, None, False, D(10), 1)]
    totals = lambda: sorted((r["intervention_id"], r["total"]) for r in spark.read.parquet(table).collect())
    after = [(1, D(30)), (2, D(30)), (3, None), (4, D(10)), (5, None)]
    assert totals() == after
    billing.rebill_closed_interventions_job(spark, str(tmp_path), table)
    assert totals() == after


def test_peak_counts_visits_carried_into_a_month(spark):
    made = [(1, 5, "2024-01-31T09:00", "2024-03-01T00:00"), (2, 5, "2024-01-31T10:00", "2024-01-31T12:00"), (3, 6, "2024-01-31T11:00", "2024-01-31T13:00"),
            (4, 6, "2024-02-02T11:00", "2024-02-02T11:00"), (5, 7, "2024-02-02T11:00", "2024-02-02T12:00"), (6, 5, "2024-01-31T12:00", "2024-01-31T12:30")]
    frame = spark.createDataFrame([(i, t, 1, at(a), at(b)) for i, t, a, b in made], SCHEMAS["interventions"])
    techs = spark.createDataFrame([(t, "L", "F", 1, 1, None) for t in (5, 6)], SCHEMAS["technicians"])
    assert rows(visits.peak_concurrent_visits(frame, techs)) == [
        (1, date(2024, 1, 1), 4, 3, at("2024-01-31T11:00"), 2), (1, date(2024, 2, 1), 1, 1, at("2024-02-01"), 2)]


def test_patrons_stay_active_for_the_given_days(spark):
    made = [(1, 1, "2024-01-01"), (2, 1, "2024-01-02"), (3, 1, "2024-01-02"), (4, 2, "2024-01-02"), (5, None, "2024-01-09"), (6, 2, "2024-01-06")]
    frame = spark.createDataFrame([(i, p, at(t), None, 7) for i, p, t in made], SCHEMAS["purchases"])
    found = rows(trends.rolling_active_patrons(frame, days=3))
    assert found == [(7, date(2024, 1, d), a, b) for d, a, b in [(1, 1, 1), (2, 2, 2), (3, 2, 0), (4, 2, 0), (5, 0, 0), (6, 1, 1)]]
    assert all(r[2] == r[3] for r in rows(trends.rolling_active_patrons(frame, days=1)))
    assert trends.rolling_active_patrons(frame.limit(0)).count() == 0


def test_a_sale_goes_to_the_latest_event(spark):
    events = spark.createDataFrame([(n, t and at(t), 1, None) for n, t in [("a", "2024-01-01"), ("b", "2024-01-05"), ("c", "2024-01-05"), ("d", None)]], SCHEMAS["store_events"])
    signed = spark.createDataFrame([(i, p, n, at("2024-01-01")) for i, (p, n) in enumerate([(1, "a"), (1, "c"), (1, "b"), (1, "b"), (2, "a"), (2, "d"), (None, "a")])], SCHEMAS["registrations"])
    sold = [(1, 1, "2024-01-04"), (2, 1, "2024-01-05"), (3, 1, "2024-02-03T23:59:59"), (4, 1, "2024-02-04"), (5, 2, "2023-12-31"), (6, 2, "2024-01-30"), (7, None, "2024-01-06")]
    receipts = spark.createDataFrame([(i, p, at(t), D(i) if i != 6 else None) for i, p, t in sold], "purchase_id long, patron_id long, purchased_at timestamp_ntz, net decimal(18,2)")
    found = trends.event_sales_attribution(events, signed, receipts).drop("event_at").orderBy("event_name").collect()
    assert list(map(tuple, found)) == [("a", 2, 2, 2, D(1)), ("b", 1, 1, 2, D(5)), ("c", 1, 0, 0, None), ("d", 1, 0, 0, None)]


def test_near_names_are_joined_by_chains(spark):
    names = [(1, "Martin", "Zoé", 0), (2, " MARTIN", "Zoé ", 29), (3, "Martin", "Zo", 58), (4, "Martin", "Zo", 89), (5, "Marti", "Zoé", 200),
             (6, "Martins", "Zoé", 201), (7, "Martin ", "Zoé", 230), (8, None, "Zoé", 0), (9, " ", " ", 0), (10, "", "", 0), (11, "Nartin", "Zoa", 0)]
    frame = spark.createDataFrame([(i, a, b, None, at("2024-01-01") + timedelta(days=d)) for i, a, b, d in names], SCHEMAS["patrons"])
    bought = spark.createDataFrame([(1, 2, at("2024-01-01"), None, 1)], SCHEMAS["purchases"])
    found = {r["patron_id"]: (r["group_id"], r["patrons"], r["purchases"]) for r in duplicates.duplicate_patrons(frame, bought).collect()}
    assert found == {1: (1, 3, 0), 2: (1, 3, 1), 3: (1, 3, 0), 5: (5, 3, 0), 6: (5, 3, 0), 7: (5, 3, 0)}


def test_stuck_transactions_are_reported_once(spark, tmp_path):
    """Seven files, one each micro-batch, with a stop after four."""
    moment = lambda minute: datetime(2024, 1, 1, 0, minute, tzinfo=timezone.utc)
    log = [(1, 1, "change", 7, 0), (2, 2, "change", 8, 1), (3, 1, "change", 7, 5), (4, 2, "commit", None, 11), (5, 3, "change", None, 11), (6, 1, "change", 9, 12), (7, 1, "commit", None, 30)]
    folder = tmp_path / "txn_log.parquet"

    def deliver(part):
        for seq, txn, action, patron, minute in part:
            spark.createDataFrame([(seq, txn, action, None, patron, None, moment(minute))], SCHEMAS["txn_log"]).coalesce(1).write.mode("append").parquet(str(folder))

    deliver(log[:4])
    out = str(tmp_path / "out")
    first = jobs.stream_stuck_transactions_job(spark, str(tmp_path), out, max_files=1)
    assert rows(first.select("txn_id", "statements", "patrons")) == [(1, 2, 1)]
    deliver(log[4:])
    found = jobs.stream_stuck_transactions_job(spark, str(tmp_path), out, max_files=1)
    assert rows(found.select("txn_id", "statements", "patrons")) == [(1, 2, 1), (3, 1, 0)]
