"""Expressions on ``timestamp_ntz`` values, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit(value)`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def last_day_before(midnight: datetime) -> date:
    """Return the date that ends at ``midnight``. Any other time of day raises ``ValueError``."""
    if midnight.time() != time.min:
        raise ValueError(f"{midnight} is not a midnight, and would cut a day in two")
    return midnight.date() - ONE_DAY


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``column`` is in ``[start, end)``. None means unbounded; nulls give false."""
    timestamp = F.col(column)
    condition = timestamp.isNotNull()
    if start is not None:
        condition &= timestamp >= timestamp_ntz_lit(start)
    if end is not None:
        condition &= timestamp < timestamp_ntz_lit(end)
    return condition


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the exact, signed number of microseconds from ``start_col`` to ``end_col``."""
    seconds = (F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def subtract_years(timestamp: Column, years: int) -> Column:
    """Subtract calendar years, clamping 29 February to 28 February in non-leap years."""
    return timestamp - F.make_ym_interval(F.lit(years))
