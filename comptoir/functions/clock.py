"""Conversions between UTC instants and local business times, independent of
the session time zone.

`timestamp` columns are instants; `timestamp_ntz` columns are wall-clock
times. Casting between the two goes through the session time zone, which
shifts values (and, around daylight-saving changes, makes some wall-clock
times ambiguous). These helpers work on microseconds since the epoch instead,
so results are the same whatever `spark.sql.session.timeZone` is.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_EPOCH = date(1970, 1, 1)


def wall_clock_micros(wall_clock: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz read as UTC."""
    days = F.datediff(wall_clock.cast("date"), F.lit(_EPOCH)).cast("long")
    of_day = (F.hour(wall_clock).cast("long") * 3600 + F.minute(wall_clock).cast("long") * 60) * 1_000_000 + (
        F.date_part(F.lit("SECOND"), wall_clock) * 1_000_000
    ).cast("long")
    return days * _DAY_MICROS + of_day


def utc_instant(wall_clock: Column) -> Column:
    """The instant at which a UTC wall-clock time (timestamp_ntz) occurs."""
    return F.timestamp_micros(wall_clock_micros(wall_clock))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time (timestamp_ntz) of an instant."""
    micros = F.unix_micros(instant)
    of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    days = ((micros - of_day) / F.lit(_DAY_MICROS)).cast("int")
    midnight = F.date_add(F.lit(_EPOCH), days).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(secs=(of_day.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))


def _truncated_seconds(micros: Column) -> Column:
    return (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one wall-clock time (timestamp_ntz) to another, truncated."""
    return _truncated_seconds(wall_clock_micros(end) - wall_clock_micros(start))


def seconds_between_instants(start: Column, end: Column) -> Column:
    """Whole seconds from one instant to another, truncated."""
    return _truncated_seconds(F.unix_micros(end) - F.unix_micros(start))


def wall_clock_literal(value: datetime | str) -> Column:
    """A timestamp_ntz literal, taken as written (no time-zone conversion)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")
