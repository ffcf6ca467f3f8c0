"""Reconcile published monthly revenue between two snapshots of the clean orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    sum_where,
    sum_columns,
)
from chainring.functions.money import line_value
from chainring.operators.joins import skew_join
from chainring.sources.scratch import materialize

CAUSES = ("added", "removed", "moved_in", "moved_out", "repeats_dropped")


def _count_old_and_new_rows(old_orders: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Count ``old_rows`` and ``new_rows`` for each order, store and month in either snapshot."""
    key_columns = ["order_id", "store_id", col("order_compet").alias("month")]
    return (
        old_orders.select(
            *key_columns, lit(1).alias("old_rows"), lit(0).alias("new_rows")
        )
        .union(new_orders.select(*key_columns, lit(0), lit(1)))
        .groupBy("order_id", "store_id", "month")
        .agg(*sum_columns("old_rows", "new_rows"))
    )


def compute_restatement(
    old_orders: DataFrame, new_orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute old and new revenue per store and month, with the signed difference split by cause.

    An order's value counts once per row. A change in its row count is attributed to the first
    matching cause: ``added`` to or ``removed`` from the table, ``moved_in`` or ``moved_out`` of the
    store and month, or ``repeats_dropped`` (deduplicated). Undated orders are grouped as a separate
    month, and lines with a null discount contribute no revenue.
    """
    row_counts = materialize(_count_old_and_new_rows(old_orders, new_orders))
    line_values = items.select("order_id", line_value().alias("value"))
    order_summary = (
        row_counts.unionByName(line_values, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            (F.sum("old_rows") == 0).alias("is_added"),
            (F.sum("new_rows") == 0).alias("is_removed"),
            zero_if_null(F.sum("value")).alias("value"),
        )
    )
    old_count = col("old_rows")
    new_count = col("new_rows")
    value = col("value")
    conditions = (
        col("is_added"),
        col("is_removed"),
        old_count == 0,
        new_count == 0,
        lit(True),
    )
    cause = coalesce(*map(when, conditions, CAUSES))
    return cast_decimals_to_double(
        skew_join(row_counts, order_summary, "order_id")
        .groupBy("store_id", "month")
        .agg(
            F.sum(old_count * value).alias("old_revenue"),
            F.sum(new_count * value).alias("new_revenue"),
            count_if(old_count != new_count).alias("restated_orders"),
            *[
                sum_where(cause == name, (new_count - old_count) * value).alias(name)
                for name in CAUSES
            ],
        )
    )
