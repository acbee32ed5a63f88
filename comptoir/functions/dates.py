"""Calendar rules: month starts, last Saturdays, invoice due dates, date clamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(ts.cast("date"), "month")


def last_saturday(day: Column) -> Column:
    """Last Saturday of the month of `day`: the first Saturday after the
    month's last day minus seven days. No loop over days."""
    return F.next_day(F.date_sub(F.last_day(day.cast("date")), 7), "SAT")


def invoice_due_date(ts: Column) -> Column:
    """Last Saturday of the month following the calendar date of `ts`."""
    return last_saturday(F.add_months(month_start(ts), 1))


def plus_one_year(ts: Column) -> Column:
    """Same wall-clock time one calendar year later (February 29 goes to February 28)."""
    return ts + F.expr("INTERVAL 1 YEAR")


def plus_one_day(ts: Column) -> Column:
    """Same time of day, one day later."""
    return ts + F.expr("INTERVAL 1 DAY")


def monthly_periods(first_month: str, last_month: str) -> Column:
    """Array of (period_start, period_end) structs, one per calendar month."""
    months = F.sequence(
        F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)), F.expr("INTERVAL 1 MONTH")
    )
    return F.transform(
        months,
        lambda m: F.struct(
            m.cast("timestamp_ntz").alias("period_start"),
            F.add_months(m, 1).cast("timestamp_ntz").alias("period_end"),
        ),
    )
