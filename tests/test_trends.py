"""Retention, month close, baskets, overlapping visits and anonymized patrons on hand-worked rows."""

from datetime import date, datetime
from decimal import Decimal as D

from comptoir.operators import dealing
from comptoir.plans import privacy, trends, visits
from tests.helpers import dealt_parts


def at(text):
    return datetime.fromisoformat(text)


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_retention_counts_calendar_months(spark):
    data = [(1, "2023-01-31"), (1, "2023-02-01"), (1, "2023-02-09"), (2, "2023-01-05"), (3, "2023-12-31"), (3, "2024-02-01"), (None, "2022-01-01")]
    frame = spark.createDataFrame([(p, at(t)) for p, t in data], "patron_id long, purchased_at timestamp_ntz")
    jan, dec = date(2023, 1, 1), date(2023, 12, 1)
    assert rows(trends.patron_retention(frame)) == [(jan, 0, 2, 2), (jan, 1, 2, 1), (dec, 0, 1, 1), (dec, 2, 1, 1)]


def test_lines_loaded_after_the_month_are_adjustments(spark):
    purchases = spark.createDataFrame([(1, at("2023-01-31T23:00"), D("0.10"), 7), (2, at("2023-01-02"), None, 7)], "purchase_id long, purchased_at timestamp_ntz, discount decimal(3,2), store_id int")
    made = [(1, 1, D("10.05"), 1, "2023-01-31T23:59:59"), (1, 2, D("2.00"), 2, "2023-02-01T00:00:00"), (1, 2, D("2.00"), 2, "2023-02-01T00:00:00"),
            (2, 1, D("1.00"), -1, "2023-01-02"), (2, 2, None, 1, "2023-01-02"), (9, 1, D("5.00"), 1, "2023-01-02")]
    lines = spark.createDataFrame([(*x[:4], x[4] + ("Z" if "T" in x[4] else "T00:00:00Z")) for x in made], "purchase_id long, line_no int, unit_price decimal(12,2), quantity int, recorded_at string")
    lines = lines.withColumn("recorded_at", lines.recorded_at.cast("timestamp"))
    assert rows(trends.month_close_adjustments(purchases, lines)) == [(7, date(2023, 1, 1), 3, 1, D("8.05"), D("3.60"))]


def test_pairs_need_two_receipts(spark):
    lines = spark.createDataFrame([(1, 10), (1, 20), (1, 20), (2, 20), (2, 10), (2, 30), (3, 30), (4, 10)], "purchase_id long, article_id long")
    assert rows(trends.articles_bought_together(lines)) == [(10, 20, 2, 3, 2, 2 * 4 / 6)]


def test_pairs_are_dealt_over_more_tasks_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_EACH", 10)
    lines = spark.range(900).selectExpr("id div 3 purchase_id", "id % 3 article_id")
    pairs = trends.articles_bought_together(lines)
    assert min(dealt_parts(pairs)) == 90
    assert rows(pairs) == [(a, b, 300, 300, 300, 1.0) for a, b in [(0, 1), (0, 2), (1, 2)]]


def test_visits_that_touch_do_not_overlap(spark):
    times = [("09:00", "11:00"), ("10:00", "10:30"), ("10:45", "12:00"), ("12:00", "13:00"), ("12:30", "12:10"), ("12:40", None)]
    moment = lambda t: t and at(f"2023-05-02T{t}")
    made = [(i, 5, moment(a), moment(b), int((moment(b) - moment(a)).total_seconds()) if b else None, D("10.00") if i else None) for i, (a, b) in enumerate(times)]
    priced = spark.createDataFrame(made, "intervention_id long, tech_id long, started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds long, total decimal(18,2)")
    assert rows(visits.overlapping_interventions(priced)) == [(5, moment("09:00"), moment("12:00"), 3, 13500, 2700, D("20.00"))]


def test_only_inactive_patrons_lose_their_names(spark):
    patrons = spark.createDataFrame([(i, f"L{i}", " f", "or", at(t) if t else None) for i, t in [(1, "2022-01-01"), (2, "2022-01-01"), (3, None), (4, "2024-07-01")]],
                                    "patron_id long, last_name string, first_name string, card_tier string, signed_up_at timestamp_ntz")
    events = lambda made, column: spark.createDataFrame(made, f"patron_id long, {column} timestamp_ntz")
    found = privacy.anonymize_inactive_patrons(patrons, events([(1, at("2024-06-30T23:59:59")), (None, at("2024-12-01"))], "purchased_at"),
                                               events([(2, at("2024-08-01"))] * 2, "registered_at"), events([(1, None)], "started_at"))
    assert [(r[0], r[1], r[5], r[6]) for r in sorted(found.collect())] == [
        (1, None, at("2024-06-30T23:59:59"), True), (2, "L2", at("2024-08-01"), False), (3, "L3", None, False), (4, "L4", at("2024-07-01"), False)]
