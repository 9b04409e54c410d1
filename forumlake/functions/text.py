"""Parsing and formatting of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

# Spark's casts also accept tabs, bare dates, time zones and year 0, which are invalid in a feed.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TAG_PATTERN = r"<([^<>]+)>"

# Units increase by a factor of 1024. The first one that keeps the value below the limit is used.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        text = F.when(text.rlike(INTEGER_PATTERN), text)
    elif isinstance(data_type, TimestampNTZType):
        text = F.when(text.rlike(TIMESTAMP_PATTERN), text)
    return text.try_cast(data_type)


def parse_tags(column: str) -> Column:
    """Parse a string like ``<a><b>`` into a sorted array of distinct tags."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(column, F.lit(TAG_PATTERN), 1))
    )


def format_size(size_bytes: Column) -> Column:
    """Format a byte count as a human-readable size, rounded half up, e.g. ``64 MB``."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        amount = _shift_right_rounded(size_bytes, 10 * power)
        text = F.concat(amount.cast("string"), F.lit(f" {unit}"))
        candidates.append(
            text if unit == SIZE_UNITS[-1] else F.when(amount < SIZE_UNIT_LIMIT, text)
        )
    return F.coalesce(*candidates)


def _shift_right_rounded(value: Column, bits: int) -> Column:
    """Return ``value / 2**bits`` rounded half up, without overflowing near the bigint maximum."""
    return F.shiftright(F.shiftright(value, bits - 1) + 1, 1) if bits else value
