"""Publish and diff versioned snapshots of the clean orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from chainring.sources.folders import numeric_partition_values
from chainring.sources.tables import Table
from chainring.sources.warehouse import Warehouse

COMPARED_COLUMNS = (
    "customer_id",
    "order_status",
    "order_date",
    "shipped_date",
    "store_id",
    "staff_id",
)


def get_orders_version(warehouse: Warehouse, version: int) -> Table:
    path = warehouse.folder("versions", f"version={version}")
    return Table(warehouse.spark, path, "orders", warehouse.format)


def publish_version(orders: DataFrame, warehouse: Warehouse) -> Table:
    """Write the orders under the next version number. Earlier versions remain readable."""
    versions = numeric_partition_values(
        warehouse.spark, warehouse.folder("versions"), "version"
    )
    table = get_orders_version(warehouse, max(versions, default=0) + 1)
    table.overwrite(orders)
    return table


def diff_orders(
    old_orders: DataFrame,
    new_orders: DataFrame,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return added, removed and changed orders. Both inputs must have one row per ``order_id``."""
    before, after = col("before"), col("after")
    change_type = when(before.isNull(), "added").when(after.isNull(), "removed")
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in columns
    ]
    return (
        old_orders.select("order_id", struct(*columns).alias("before"))
        .join(
            new_orders.select("order_id", struct(*columns).alias("after")),
            "order_id",
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "order_id",
            change_type.otherwise("changed").alias("change_type"),
            when(change_type.isNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
