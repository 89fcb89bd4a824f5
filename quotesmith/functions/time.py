"""UTC time buckets computed from epoch microseconds.

They do not depend on the session time zone, so a day or an hour means the
same thing on every cluster, and they stay inside whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_bucket_start(ts, micros: int) -> Column:
    """Start of the fixed-width UTC bucket (hour, day, ...) holding a timestamp."""
    start = F.floor(F.unix_micros(_col(ts)) / F.lit(micros)) * F.lit(micros)
    return F.timestamp_micros(start.cast("long"))


def utc_hour_start(ts) -> Column:
    return utc_bucket_start(ts, MICROS_PER_HOUR)


def utc_day_start(ts) -> Column:
    return utc_bucket_start(ts, MICROS_PER_DAY)


def whole_seconds_between(earlier, later) -> Column:
    """Seconds from ``earlier`` to ``later``, rounded down (towards minus infinity)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("long")


def to_timestamp_utc(text: str) -> Column:
    """A literal instant such as ``2026-03-28T00:00:00Z``, independent of the session zone."""
    return F.lit(text).cast("timestamp")
