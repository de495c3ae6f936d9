"""Date and time helpers. Tables store timestamps as `timestamp_ntz` in UTC.

These helpers avoid Spark's time-zone-aware timestamp type, so the session time zone has no effect.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default business time for a job. Jobs never read the system clock, so reruns are deterministic.
DEFAULT_RUN_TIME = datetime(2025, 7, 1, 12)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert an aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal in UTC."""
    return F.lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `timestamp`, counted from the Unix epoch."""
    epoch_micros = micros_between(timestamp_literal(EPOCH), timestamp)
    period_micros = F.lit(duration // MICROSECOND)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(day_of(timestamp_col), "month")


def normalize_month(month: str) -> str:
    """Normalize a month to `YYYY-MM`, so that `2025-7` and `2025-07` identify the same run."""
    return f"{datetime.strptime(month, '%Y-%m'):%Y-%m}"
