"""Hour and day buckets from epoch microseconds, independent of session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
SECOND_US = 1_000_000


def _floor_micros(ts: Column, unit_us: int) -> Column:
    m = F.unix_micros(ts)
    return m - F.pmod(m, F.lit(unit_us))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(_floor_micros(ts, HOUR_US))


def floor_second(ts: Column) -> Column:
    """``ts`` floored to the whole second."""
    return F.timestamp_micros(_floor_micros(ts, SECOND_US))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    days = (_floor_micros(ts, DAY_US) / F.lit(DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def iso_z(ts: Column) -> Column:
    """``ts`` as ``yyyy-MM-ddTHH:mm:ssZ``; needs a UTC session time zone."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
