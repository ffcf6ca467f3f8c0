"""Arithmetic and aggregation helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null if the denominator is 0 or null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over rows matching ``condition``, returning 0 if none match."""
    return zero_if_null(F.sum(when(condition, amount)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Applied once, to the final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _as_double(name) for name in decimal_cols})
