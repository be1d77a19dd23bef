"""Date and time column expressions.

Month boundaries are taken in UTC from the instant's epoch microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, as a DATE."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    return F.trunc(utc_day(ts), "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Days of 24 hours from one timestamp to another, fractions included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(_MICROS_PER_DAY)


def utc_timestamp(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def month_name_year(period: Column | str) -> Column:
    """English month name and four-digit year, e.g. 'March 2026'."""
    return F.date_format(_col(period), "MMMM yyyy")
