"""Local time buckets.

Stored times are UTC instants.  Reports bucket them on the wall clock of a
caller-chosen IANA zone, so daylight-saving shifts follow the zone.  Buckets
are ``timestamp_ntz`` values: local wall-clock times without a zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitlens.functions.text import col

UNITS = ("minute", "hour", "day", "month", "year")


def _add_months(t: datetime, n: int) -> datetime:
    y, m = divmod(t.month - 1 + n, 12)
    year, month = t.year + y, m + 1
    days = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return t.replace(year=year, month=month, day=min(t.day, days[month - 1]))


def effective_unit(start: datetime, end: datetime, unit: str) -> str:
    """The requested unit, made coarser when the range is too long for it.

    Minute buckets are allowed up to a 60-minute range, hours up to 30 days,
    days up to 7 months; longer ranges use months.  Years stay years.
    """
    if unit not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}")
    span = end - start
    if span <= timedelta(minutes=60):
        finest = "minute"
    elif span <= timedelta(days=30):
        finest = "hour"
    elif end <= _add_months(start, 7):
        finest = "day"
    else:
        finest = "month"
    return UNITS[max(UNITS.index(unit), UNITS.index(finest))]


def local_time(c: str | Column, tz: str) -> Column:
    """Wall-clock time of a UTC instant in zone ``tz``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), col(c).cast("timestamp_ntz"))


def local_date(c: str | Column, tz: str) -> Column:
    """Local calendar date of an instant in zone ``tz``."""
    return F.to_date(local_time(c, tz))


def truncate_local(local: Column, unit: str) -> Column:
    """Truncate a ``timestamp_ntz`` wall-clock value to ``unit``."""
    return F.date_trunc(unit, local).cast("timestamp_ntz")


def bucket(c: str | Column, unit: str, tz: str) -> Column:
    """Local bucket of an instant: wall-clock time in ``tz`` truncated to ``unit``."""
    return truncate_local(local_time(c, tz), unit)


def local_literal(t: datetime, tz: str) -> Column:
    """A Python UTC datetime as local wall-clock ``timestamp_ntz`` in ``tz``."""
    return local_time(F.lit(t).cast("timestamp"), tz)
