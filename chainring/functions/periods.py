"""Calendar month helpers: labels for display and sequential indices for arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, floor, format_string, month, when, year

# Output format for accounting months. Labels sort chronologically.
MONTH_FORMAT = "yyyy/MM"


def month_label(day: Column | str) -> Column:
    """Format a date as its accounting month, such as 2024/07."""
    return date_format(day, MONTH_FORMAT)


def month_number(day: Column | str) -> Column:
    """Return a date's month index, where consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_number_to_label(index: Column) -> Column:
    """Convert a ``month_number`` index to its accounting month label."""
    return when(
        index.isNotNull(), format_string("%04d/%02d", floor(index / 12), index % 12 + 1)
    )
