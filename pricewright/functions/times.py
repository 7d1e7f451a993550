"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``duration``, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_microseconds(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    day_micros = _to_microseconds(timedelta(days=1))
    return F.date_from_unix_date(
        F.round((micros - F.pmod(micros, F.lit(day_micros))) / day_micros).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(
        F.unix_date(day).cast("long") * _to_microseconds(timedelta(days=1))
    )


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")
