"""Window labels and epoch-millisecond conversions.

Labels are always rendered in an explicit zone, whatever the session zone:
the instant is turned into a wall-clock time of the session zone, then moved
into the target zone, then formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The table job's label: a 12-hour clock with no AM/PM marker, so windows
#: twelve hours apart print alike.
TABLE_LABEL_PATTERN = "yyyy_MM_dd_hh_mm_ss"
#: The stream jobs' label: a 24-hour clock.
STREAM_LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: str | Column, zone: str = "UTC") -> Column:
    """The wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(ts).cast("timestamp_ntz"))


def format_time(ts: str | Column, pattern: str, zone: str = "UTC") -> Column:
    """Render an instant with a datetime pattern in ``zone``."""
    return F.date_format(wall_clock(ts, zone), pattern)


def table_label(ts: str | Column) -> Column:
    """12-hour label of the table job, in UTC."""
    return format_time(ts, TABLE_LABEL_PATTERN, "UTC")


def stream_label(ts: str | Column, zone: str = "UTC") -> Column:
    """24-hour label of the stream jobs, in ``zone`` (UTC unless given)."""
    return format_time(ts, STREAM_LABEL_PATTERN, zone)


def from_epoch_millis(ms: str | Column) -> Column:
    """Timestamp from milliseconds since 1970-01-01 UTC."""
    return F.timestamp_millis(_col(ms))


def to_epoch_millis(ts: str | Column) -> Column:
    """Milliseconds since 1970-01-01 UTC, dropping sub-millisecond digits."""
    return F.unix_millis(_col(ts))


def truncate_millis(ts: str | Column) -> Column:
    """Drop the microseconds below one millisecond."""
    return F.date_trunc("millisecond", _col(ts))
