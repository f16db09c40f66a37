"""Outage timestamps and durations.

Source timestamps are wall-clock times without a time zone. Durations are computed directly on
those values, so they are unaffected by the session time zone and daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_timestamp(text_col: str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(
        F.col(text_col).rlike(_TIMESTAMP_PATTERN),
        F.col(text_col).try_cast("timestamp_ntz"),
    )


def elapsed_minutes(start: str = "started_at", end: str = "ended_at") -> Column:
    """Return the duration in minutes, rounded half away from zero. Used by the indicators."""
    seconds = f"CAST({end} - {start} AS bigint)"
    return F.expr(f"({seconds} + IF({end} < {start}, -30, 30)) div 60")


def clock_minutes(start: str = "started_at", end: str = "ended_at") -> Column:
    """Count the minute boundaries crossed, e.g. 1 from 10:00:50 to 10:01:10. Used for profiling.

    This makes durations comparable between utilities reporting at second and minute precision.
    """
    start_minute, end_minute = (
        f"CAST({timestamp_col} - {_MIN_TIMESTAMP_SQL} AS bigint) div 60"
        for timestamp_col in (start, end)
    )
    return F.expr(f"{end_minute} - {start_minute}")


def has_start_and_end() -> Column:
    """Return whether an outage has both a start and an end timestamp."""
    return F.expr("started_at IS NOT NULL AND ended_at IS NOT NULL")
