"""Calendar buckets in UTC that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _truncate(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros).cast("bigint") * micros)


def utc_minute(ts) -> Column:
    """Timestamp truncated to the minute."""
    return _truncate(_col(ts), _MICROS_PER_MINUTE)


def utc_hour(ts) -> Column:
    """Timestamp truncated to the hour in UTC."""
    return _truncate(_col(ts), _MICROS_PER_HOUR)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int"))


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / 1000).cast("bigint")
