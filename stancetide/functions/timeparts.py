"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``date_format`` follow the session time
zone.  These helpers work on epoch microseconds instead, so a job gives UTC
days, hours and clock strings whatever zone the cluster is configured with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch, rounded down (also before 1970)."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_SECOND)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_SECOND * _SECONDS_PER_DAY)).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """The Monday on which a timestamp's UTC week begins."""
    # Day 0 was a Thursday.
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_SECOND * _SECONDS_PER_DAY))
    return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    hours = F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_SECOND * _SECONDS_PER_HOUR)).cast("long")
    return F.timestamp_seconds(hours * F.lit(_SECONDS_PER_HOUR))


def utc_hour_ceil(ts: Column | str) -> Column:
    """The first whole UTC hour at or after a timestamp."""
    us = F.unix_micros(_c(ts))
    step = F.lit(_US_PER_SECOND * _SECONDS_PER_HOUR)
    hours = (F.floor(us / step) + F.when(us % step == 0, 0).otherwise(1)).cast("long")
    return F.timestamp_seconds(hours * F.lit(_SECONDS_PER_HOUR))


def utc_clock(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a timestamp in UTC (24-hour clock)."""
    secs = F.pmod(epoch_seconds(ts), F.lit(_SECONDS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d",
        (secs / _SECONDS_PER_HOUR).cast("int"),
        ((secs % _SECONDS_PER_HOUR) / 60).cast("int"),
        (secs % 60).cast("int"),
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in whole seconds, rounded down."""
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(_US_PER_SECOND)).cast("long")
