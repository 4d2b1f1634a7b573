"""UTC calendar keys from instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / _DAY_US).cast("int"))


def utc_hour_start(col: Column | str) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / _HOUR_US) * _HOUR_US)


def utc_day_number(col: Column | str) -> Column:
    """Days since 1970-01-01 UTC, as a bucket key for time-ordered work."""
    return F.floor(F.unix_micros(_c(col)) / _DAY_US).cast("long")
