"""Change log jobs. Jobs that maintain a table return its persisted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chainring.changes.clean_orders import (
    CleanOrders,
    current_clean_orders,
    apply_changes,
)
from chainring.changes.feed import landed_before, split_by_landing_time
from chainring.changes.monthly_units import MonthlyUnits
from chainring.changes.restatement import compute_restatement
from chainring.changes.status_history import StatusHistory, compute_dwell_times
from chainring.changes.versions import diff_orders, publish_version
from chainring.entities import ORDER_ITEMS, ORDERS, STORES
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse

BATCH_BOUNDARY = "2025-02-15"


def orders_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    borders: Sequence[str] = (BATCH_BOUNDARY,),
    replays: Sequence[int] = (0,),
) -> DataFrame:
    """Seed the table with clean orders, then merge the change log in batches split at ``borders``.

    The batches at the indices in ``replays`` are merged again to simulate redelivery. Replays are
    idempotent: stale records neither overwrite newer ones nor restore deleted orders.
    """
    source = Source(spark, source_dir)
    table = CleanOrders(
        spark, Warehouse.at(spark, output_dir).folder("changes", "orders")
    )
    table.start_from(*source.clean(ORDERS))
    batches = split_by_landing_time(source.feed(), borders)
    for batch in [*batches, *(batches[index] for index in replays)]:
        table.merge(batch)
    return table.read()


def order_status_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    borders: Sequence[str] = (BATCH_BOUNDARY,),
) -> DataFrame:
    """Load the SCD Type 2 history of each order's status, store and staff member in batches."""
    path = Warehouse.at(spark, output_dir).folder("changes", "status_history")
    history = StatusHistory(spark, path)
    for batch in split_by_landing_time(Source(spark, source_dir).feed(), borders):
        history.merge(batch)
    return history.read()


def status_dwell_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the time orders spend in each status per store to identify bottlenecks."""
    return compute_dwell_times(Source(spark, source_dir).feed())


def orders_version_diff(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    since: str = BATCH_BOUNDARY,
) -> DataFrame:
    """Publish and diff two snapshots of the log's clean orders: before ``since`` and current."""
    feed = Source(spark, source_dir).feed()
    warehouse = Warehouse.at(spark, output_dir)
    old_version = publish_version(
        current_clean_orders(feed.filter(landed_before(since))), warehouse
    )
    new_version = publish_version(current_clean_orders(feed), warehouse)
    return diff_orders(old_version.read(), new_version.read())


def store_month_incremental_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly units per store, then rewrite only the months affected by the change log."""
    source = Source(spark, source_dir)
    orders, items, stores = source.clean(ORDERS, ORDER_ITEMS, STORES)
    path = Warehouse.at(spark, output_dir).folder("changes", "monthly_units")
    report = MonthlyUnits(spark, path, stores)
    report.rebuild(orders, items)
    report.apply_changes(orders, items, source.feed(), batch_id=0)
    return report.read()


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down how change log corrections affect each store's published monthly revenue."""
    source = Source(spark, source_dir)
    orders, items = source.clean(ORDERS, ORDER_ITEMS)
    return compute_restatement(orders, apply_changes(orders, source.feed()), items)
