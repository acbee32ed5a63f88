"""Money and duration arithmetic in exact decimals.

Spark's `round` on decimals rounds half away from zero, as the shop's rules
require. Every intermediate stays decimal; a Python float operand would turn the
expression into a double.
"""


from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def hours_from_seconds(seconds: Column) -> Column:
    """seconds / 3600 rounded to 2 places, half away from zero, exactly."""
    quotient = seconds.cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)")
    return F.round(quotient, 2).cast("decimal(12,2)")


def round_money(amount: Column) -> Column:
    return F.round(amount, 2).cast(MONEY)


def format_duration(seconds: Column) -> Column:
    """[-]HH:MM:SS with at least two hour digits and no upper bound."""
    magnitude = F.abs(seconds)
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(
        seconds.isNotNull(),
        F.format_string(
            "%s%02d:%02d:%02d",
            sign,
            F.floor(magnitude / 3600).cast("long"),
            F.floor((magnitude % 3600) / 60).cast("long"),
            (magnitude % 60).cast("long"),
        ),
    )
