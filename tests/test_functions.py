"""Column rules on hand-made values (made up for these tests)."""

import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.functions.dates import invoice_due_date, last_saturday, plus_one_year
from comptoir.functions.money import format_duration, hours_from_seconds
from comptoir.functions.tiers import guarded_tier, normalize_tier


def test_tier_normalization(spark):
    raw = ["or", "OR", "Argent", " bronze", "bronze ", "argile", "", "inconnue", None,
           unicodedata.normalize("NFD", "ÁRGENT"), "Ôr", "platine"]
    df = spark.createDataFrame([(v,) for v in raw], "t string")
    got = [r[0] for r in df.select(normalize_tier(F.col("t"))).collect()]
    assert got == ["or", "or", "argent", "inconnue", "inconnue", "inconnue", "inconnue", "inconnue", None,
                   "argent", "or", "inconnue"]


def test_tier_guard(spark):
    rows = [("or", "argile"), ("inconnue", "argile"), (None, "argile"), ("or", None), ("bronze", "ARGENT"), (None, "or")]
    df = spark.createDataFrame(rows, "cur string, req string")
    got = [r[0] for r in df.select(guarded_tier(F.col("cur"), F.col("req"))).collect()]
    assert got == ["or", "inconnue", "inconnue", None, "argent", "or"]


def test_durations_and_hours(spark):
    df = spark.createDataFrame([(5000,), (-5000,), (0,), (360000 * 3 + 59,), (None,), (18,), (17,)], "s long")
    got = df.select(format_duration(F.col("s")).alias("d"), hours_from_seconds(F.col("s")).alias("h")).collect()
    assert [r.d for r in got] == ["01:23:20", "-01:23:20", "00:00:00", "300:00:59", None, "00:00:18", "00:00:17"]
    assert [r.h for r in got] == [Decimal("1.39"), Decimal("-1.39"), Decimal("0.00"), Decimal("300.02"), None,
                                  Decimal("0.01"), Decimal("0.00")]


def test_last_saturday_and_due_date(spark):
    days = [dt.date(2023, 3, 27), dt.date(2016, 4, 2), dt.date(2020, 2, 10), dt.date(2020, 1, 20),
            dt.date(2020, 1, 31), dt.date(2020, 12, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(last_saturday(F.col("d")).alias("ls"), invoice_due_date(F.col("d")).alias("due")).collect()
    assert [r.ls for r in got][:2] == [dt.date(2023, 3, 25), dt.date(2016, 4, 30)]
    assert [r.due for r in got][2:] == [dt.date(2020, 3, 28), dt.date(2020, 2, 29), dt.date(2020, 2, 29), dt.date(2021, 1, 30)]


def test_one_year_later_from_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 10, 0),)], "t timestamp_ntz")
    assert df.select(plus_one_year(F.col("t"))).first()[0] == dt.datetime(2025, 2, 28, 10, 0)
