"""Row-level cleaning and validation of raw data, for both batch and streaming DataFrames."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, datediff, expr, struct, when

from chainring.entities import ORDER_ITEMS, ORDERS, Entity
from chainring.functions.money import discount_percentage
from chainring.functions.parsing import parse_cell
from chainring.functions.periods import month_label


def parse_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's dates and ZIP codes and convert empty strings to null. Keeps all rows."""
    return raw_df.withColumns(
        {
            name: parse_cell(col(name), entity.parsed.get(name, "string"))
            for name, sql_type in entity.columns.items()
            if sql_type == "string"
        }
    )


def is_valid_row(entity: Entity) -> Column:
    """Return a predicate for whether a parsed row passes validation. Never evaluates to null."""
    not_null_checks = [col(name).isNotNull() for name in entity.required]
    return reduce(and_, [*not_null_checks, *map(expr, entity.checks.values())])


def rule_violations(entity: Entity) -> dict[str, Column]:
    """Map each of the entity's rule names to a predicate for whether a parsed row violates it.

    A null value violates only its ``_missing`` rule, not the other checks on that column.
    """
    missing = {f"{name}_missing": col(name).isNull() for name in entity.required}
    failed = {
        reason: expr(check).eqNullSafe(False) for reason, check in entity.checks.items()
    }
    return missing | failed


def _derived_columns(entity: Entity, keep_required_date: bool) -> dict[str, Column]:
    if entity.name == ORDERS.name:
        return {
            "required_date": col(
                "required_date" if keep_required_date else "shipped_date"
            ),
            "delivery_span": datediff("shipped_date", "order_date"),
            "order_compet": month_label("order_date"),
        }
    if entity.name == ORDER_ITEMS.name:
        return {"discount_percentage": discount_percentage()}
    return {}


def clean(
    raw_df: DataFrame, entity: Entity, keep_required_date: bool = False
) -> DataFrame:
    """Return the valid rows with parsed and derived columns. Does not deduplicate.

    Adds ``delivery_span`` (days from order to shipment) and ``order_compet`` (accounting month) to
    orders. In the existing orders schema, ``required_date`` is a copy of ``shipped_date``; set
    ``keep_required_date`` to preserve the promised date instead. Adds ``discount_percentage`` to
    order items. Columns that the entity does not declare pass through unchanged.
    """
    valid_df = parse_columns(raw_df, entity).filter(is_valid_row(entity))
    return valid_df.withColumns(_derived_columns(entity, keep_required_date))


def get_rejected_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows that ``clean`` drops, with the violated rules listed in ``reasons``."""
    reasons = [
        when(is_violated, name) for name, is_violated in rule_violations(entity).items()
    ]
    return (
        parse_columns(raw_df.withColumn("as_received", struct(*raw_df.columns)), entity)
        .filter(~is_valid_row(entity))
        .select("as_received.*", concat_ws(",", *reasons).alias("reasons"))
    )
