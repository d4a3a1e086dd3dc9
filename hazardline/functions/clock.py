"""Timestamp arithmetic in plant-local time.

Plant timestamps have no time zone (TIMESTAMP_NTZ). Several Spark functions implicitly cast them to the session time
zone, which shifts values that fall in a daylight-saving gap. The expressions here avoid that cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An origin in year 1 keeps offsets non-negative, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_ORIGIN = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return F.expr(f"({timestamp} - {_ORIGIN}) div {_MICROSECOND}")


def from_micros(micros: str) -> Column:
    return F.expr(f"{_ORIGIN} + {_MICROSECOND} * {micros}")


def time_bucket_index(timestamp: str, minutes: int) -> Column:
    """Return the index of the ``minutes``-long time bucket that contains the timestamp."""
    return F.expr(f"({timestamp} - {_ORIGIN}) div INTERVAL {minutes} MINUTES")


def time_bucket_start(timestamp: str, minutes: int) -> Column:
    return F.expr(
        f"{_ORIGIN} + INTERVAL {minutes} MINUTES * (({timestamp} - {_ORIGIN}) div INTERVAL {minutes} MINUTES)"
    )


def as_instant(timestamp: str) -> Column:
    """Interpret a plant timestamp as UTC, because watermarks do not accept TIMESTAMP_NTZ."""
    return F.expr(
        f"timestamp_micros(({timestamp} - {_UNIX_ORIGIN}) div {_MICROSECOND})"
    )


def from_unix_micros(micros: str) -> Column:
    return F.expr(f"{_UNIX_ORIGIN} + {_MICROSECOND} * {micros}")


def format_minute(timestamp: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return F.expr(f"substring_index(CAST({timestamp} AS STRING), ':', 2)")
