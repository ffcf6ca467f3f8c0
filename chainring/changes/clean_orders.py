"""The clean orders table, updated incrementally from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainring.changes.feed import get_latest_records
from chainring.changes.per_order import SeededTable
from chainring.entities import ORDERS
from chainring.operators.cleaning import clean
from chainring.operators.joins import salted_join

SCHEMA = """
    order_id bigint, customer_id bigint, order_status int, order_date date, shipped_date date,
    store_id bigint, staff_id bigint, delivery_span int, order_compet string, change_id bigint
"""


def current_clean_orders(records: DataFrame) -> DataFrame:
    """Return one row for each order whose latest record passes the cleaning rules."""
    return clean(get_latest_records(records), ORDERS).drop("required_date")


def apply_changes(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Apply change records as ``CleanOrders`` would, returning the same columns as ``orders``."""
    changed_ids = records.select("order_id").distinct()
    unchanged = salted_join(orders, changed_ids, "order_id", "left_anti")
    return unchanged.unionByName(
        clean(get_latest_records(records), ORDERS).select(*orders.columns)
    )


class CleanOrders(SeededTable):
    """A table that upserts each order's latest record, or deletes the order if it fails cleaning.

    ``change_id`` identifies the applied record and is null for orders with no change records.
    """

    def __init__(self, spark: SparkSession, path: str, block_size: int | None = None):
        super().__init__(spark, path, SCHEMA, current_clean_orders, block_size)

    def start_from(self, snapshot: DataFrame) -> None:
        super().start_from(snapshot.withColumn("change_id", lit(None).cast("bigint")))
