"""Strict parsers for string columns. Malformed values become null regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length, substring, when

# Spark's cast would also accept whitespace padding, missing leading zeros and a trailing time.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_BELOW_ANY_DECIMAL = 1e-40
_ABOVE_ANY_DECIMAL = 1e40


def _is_unpadded_ascii_number(text: Column) -> Column:
    """Reject whitespace padding and non-ASCII digits, which Spark's numeric casts accept.

    Signs, the decimal point and digits fall in one narrow ASCII range. Range comparisons are much
    cheaper than a regex, and this check runs on nearly every value in every extract.
    """
    has_valid_start = (text >= "+") & (text < ":")
    has_valid_end = substring(text, -1, 1).between(".", "9")
    return has_valid_start & has_valid_end & (octet_length(text) == length(text))


def parse_text(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return when(text != "", text)


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse unpadded, optionally signed ASCII digits as ``sql_type``; overflow yields null."""
    return when(_is_unpadded_ascii_number(text), text.try_cast(sql_type))


def parse_amount(text: Column, sql_type: str) -> Column:
    """Parse plain or scientific notation as decimal ``sql_type``, rounding half away from zero."""
    # Even try_cast raises on 1e-999999999 and 1e2147483647, because it expands the power of ten.
    magnitude = when(
        text.contains("e") | text.contains("E"), F.abs(text.try_cast("double"))
    )
    range_guard = when(magnitude < _BELOW_ANY_DECIMAL, "0").when(
        magnitude > _ABOVE_ANY_DECIMAL, None
    )
    return when(
        _is_unpadded_ascii_number(text), range_guard.otherwise(text).try_cast(sql_type)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_cell(text: Column, sql_type: str) -> Column:
    """Convert a string column to ``sql_type`` using the strict parser for that type."""
    if sql_type == "string":
        return parse_text(text)
    if sql_type == "date":
        return parse_date(text)
    if sql_type in ("int", "bigint"):
        return parse_integer(text, sql_type)
    if sql_type.startswith("decimal"):
        return parse_amount(text, sql_type)
    raise ValueError(f"cells cannot be read as {sql_type}")
