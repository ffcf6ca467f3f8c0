"""Detect and repair errors in incoming CSV files that positional column mapping would hide.

The input has one row per line: ``file_name``, ``entity``, ``line_no`` (1-based) and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    from_csv,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from chainring.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, Entity
from chainring.functions.parsing import parse_cell
from chainring.operators.joins import skew_join

FILE_KEY_COLUMNS = ["file_name", "entity"]

# Matches from a quote to the next quote not preceded by a backslash, or to the end of the line.
_QUOTED_PATTERN = r'(?s)".*?(?:(?<!\\)"|\z)'


def cell_count(line: Column) -> Column:
    """Return the number of fields in a CSV line, including empty ones."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_PATTERN, "")
    ).otherwise(line)
    return size(split(unquoted, ","))


def _headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(col("line_no") == 1).select(
        *FILE_KEY_COLUMNS, col("line_text").alias("header")
    )


def _by_entity(values: Mapping[str, object]) -> Column:
    return coalesce(
        *[when(col("entity") == name, value) for name, value in values.items()]
    )


def audit_files(
    lines_df: DataFrame, entities: Sequence[Entity] = (ORDERS, ORDER_ITEMS, CUSTOMERS)
) -> DataFrame:
    """Validate each file's header against the entity's schema and count its malformed lines."""
    expected_width = _by_entity(
        {entity.name: len(entity.columns) for entity in entities}
    )
    expected_header = _by_entity(
        {entity.name: ",".join(entity.columns) for entity in entities}
    )
    lines_df = lines_df.filter(col("entity").isin([entity.name for entity in entities]))
    text = col("line_text")
    is_header = col("line_no") == 1
    is_blank = ~is_header & (trim(text) == "")
    is_data = ~is_header & ~is_blank
    return (
        skew_join(lines_df, _headers(lines_df), FILE_KEY_COLUMNS, "left")
        .withColumn("surplus", cell_count(text) - expected_width)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.max(is_header & (text == expected_header)).alias("header_ok"),
            count_if(is_data).alias("data_lines"),
            count_if(is_blank).alias("blank_lines"),
            count_if(is_data & (col("surplus") < 0)).alias("short_lines"),
            count_if(is_data & (col("surplus") > 0)).alias("long_lines"),
            count_if(is_data & (text == col("header"))).alias("repeated_headers"),
        )
    )


def _parse_cells(line_col: str, num_fields: int) -> Column:
    names = [f"cell_{position}" for position in range(num_fields)]
    parsed = from_csv(line_col, ", ".join(f"{name} string" for name in names))
    # Binding the struct to a lambda argument parses the line once instead of once per field.
    return transform(array(parsed), lambda row: array(*[row[name] for name in names]))[
        0
    ]


def realign_by_header(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's data lines, mapping fields to columns by header name instead of position.

    This handles files with reordered or extra columns. Name matching ignores case and punctuation.
    A column missing from the header falls back to its schema position, or is null if the header
    has another schema column there. ``bound_by`` records whether a file's columns were mapped by
    ``name``, by ``position`` (as in a file without a line 1) or by ``both``.
    Blank lines and repeated headers are dropped.
    """
    lines_df = lines_df.filter(col("entity") == entity.name)
    text = col("line_text")
    expected_names = [name.replace("_", "") for name in entity.columns]
    max_header_width = (
        _headers(lines_df).agg(F.max(cell_count(col("header")))).first()[0]
    )
    num_fields = max(max_header_width or 0, len(expected_names))
    header_names = transform(
        _parse_cells("header", num_fields),
        lambda name: regexp_replace(lower(name), "[^a-z0-9]", ""),
    )

    def resolve_column(schema_index: int, name: str) -> Column:
        header_index = (
            nullif(
                array_position("names", expected_names[schema_index]).cast("int"),
                lit(0),
            )
            - 1
        )
        is_position_mapped = (
            get("names", schema_index).isin(expected_names).eqNullSafe(True)
        )
        position = coalesce(header_index, when(~is_position_mapped, schema_index))
        return parse_cell(get("cells", position), entity.columns[name]).alias(name)

    match_count = array_size(array_intersect("names", lit(expected_names)))
    bound_by = when(match_count == len(expected_names), "name").when(
        match_count > 0, "both"
    )
    return (
        skew_join(
            lines_df,
            _headers(lines_df).withColumn("names", header_names),
            FILE_KEY_COLUMNS,
            "left",
        )
        .filter(~text.eqNullSafe(col("header")) & (trim(text) != ""))
        .withColumn("cells", _parse_cells("line_text", num_fields))
        .select(
            "file_name",
            "line_no",
            *[resolve_column(index, name) for index, name in enumerate(entity.columns)],
            bound_by.otherwise("position").alias("bound_by"),
        )
    )
