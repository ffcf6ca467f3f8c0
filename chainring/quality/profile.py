"""Table profiling audits. Each scans its table once and shuffles only aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    regexp_replace,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from chainring.entities import Entity
from chainring.functions.parsing import parse_cell
from chainring.operators.cleaning import rule_violations, is_valid_row, parse_columns


def _column_summary(field: StructField) -> Column:
    min_max = (F.min(field.name), F.max(field.name))
    nulls = (lit(None), lit(None))
    is_numeric = isinstance(field.dataType, NumericType)
    numeric_bounds, text_bounds = (min_max, nulls) if is_numeric else (nulls, min_max)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(field.name)).alias("null_count"),
        numeric_bounds[0].cast("double").alias("min_number"),
        numeric_bounds[1].cast("double").alias("max_number"),
        text_bounds[0].cast("string").alias("min_text"),
        text_bounds[1].cast("string").alias("max_text"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its row count, null count, min and max."""
    summaries = df.agg(array(*map(_column_summary, df.schema)).alias("columns"))
    return summaries.select(lit(table_name).alias("table_name"), inline("columns"))


def _control_value(field: StructField) -> Column:
    value = col(field.name)
    match field.dataType:
        case StringType():
            return length(value)
        case DateType():
            return unix_date(value)
        case IntegralType():
            return value.cast("decimal(38,0)")
    return value


def compute_column_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its row count, null count and ``control_total``.

    The control total sums numbers by value, dates as days since the Unix epoch and strings by
    length in code points. It is null if the column has no non-null values.
    """
    totals = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            F.sum(_control_value(field)).cast("double").alias("control_total"),
        )
        for field in df.schema
    ]
    summaries = df.agg(array(*totals).alias("columns"))
    return summaries.select(lit(table_name).alias("table_name"), inline("columns"))


def audit_rules(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each cleaning rule's violation count, with the table's input and valid row counts."""
    violation_counts = [
        struct(lit(rule).alias("rule"), count_if(is_violated).alias("failed_rows"))
        for rule, is_violated in rule_violations(entity).items()
    ]
    counts = parse_columns(raw_df, entity).agg(
        array(*violation_counts).alias("rules"),
        count("*").alias("input_rows"),
        count_if(is_valid_row(entity)).alias("kept_rows"),
    )
    table_name = lit(entity.name).alias("table_name")
    return counts.select(table_name, inline("rules"), "input_rows", "kept_rows")


def count_unparsed_formats(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count unparseable dates and ZIP codes by format pattern (``shape``).

    The pattern replaces each digit with ``9`` and each run of letters with ``a``. This separates
    values in an unexpected format, which can be repaired, from invalid data.
    """
    unparsed_values = [
        struct(
            lit(name).alias("column_name"),
            when(parse_cell(col(name), sql_type).isNull(), col(name)).alias("text"),
        )
        for name, sql_type in entity.parsed.items()
    ]
    format_pattern = regexp_replace(
        regexp_replace("text", "[0-9]", "9"), r"\p{L}+", "a"
    )
    return (
        raw_df.select(
            lit(entity.name).alias("table_name"), inline(array(*unparsed_values))
        )
        .filter(col("text").isNotNull())
        .groupBy("table_name", "column_name", format_pattern.alias("shape"))
        .agg(count("*").alias("cells"), F.min("text").alias("example"))
    )
