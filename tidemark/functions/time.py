"""Event-time conversions.

Event times arrive either as epoch milliseconds in a ``bigint`` or as Spark
timestamps (microsecond precision, shown in the session time zone, which the
library pins to UTC).  Windows are epoch aligned: ``start = t - t mod size``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output pattern for formatted times: date, time and milliseconds.
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
# Input pattern of text date-times in the order table and the taxi CSV lines.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
# The exact shape a text date-time must have: two-digit fields, no fraction, no blanks.
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_c(ms))


def to_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds (sub-millisecond digits are truncated)."""
    return F.unix_millis(_c(ts))


def format_millis(ts: Column | str) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` in the session zone (UTC)."""
    return F.date_format(_c(ts), MILLIS_PATTERN)


def shift_millis(ts: Column | str, millis: int) -> Column:
    """Add (or subtract, if negative) a duration to a timestamp."""
    return _c(ts) + F.make_dt_interval(secs=F.lit(millis / 1000.0))


def time_diff_ms(later: Column | str, earlier: Column | str) -> Column:
    """Milliseconds from ``earlier`` to ``later``; negative when reversed."""
    return F.unix_millis(_c(later)) - F.unix_millis(_c(earlier))


def window_start_ms(t_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_ms`` holding ``t_ms``."""
    t = _c(t_ms)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def parse_datetime_strict(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC) or give null for any other shape or date."""
    t = _c(text)
    return F.when(
        t.rlike(DATETIME_SHAPE), F.try_to_timestamp(t, F.lit(DATETIME_PATTERN))
    )
