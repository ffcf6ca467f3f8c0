"""Factories that pair each streaming job with its input stream.

An inbox has a subdirectory for each source: ``order_feed`` receives Parquet files of change
records, and ``orders`` and ``order_items`` receive CSV extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainring.entities import FEED_SCHEMA, ORDER_ITEMS, ORDERS, STORES, Entity
from chainring.sources.extracts import read_extract_stream
from chainring.sources.warehouse import Warehouse
from chainring.streaming.ingest import CleanIngest, FeedIngest
from chainring.streaming.job import FILES_PER_BATCH, StreamJob, read_parquet_stream
from chainring.streaming.orders import CurrentOrders, OverdueAlerts, StoreActivity
from chainring.streaming.sales import (
    StreamingMonthlyUnits,
    SalesJoin,
    union_headers_and_lines,
)

JobWithStream = tuple[StreamJob, DataFrame]


def _read_feed_stream(warehouse: Warehouse, inbox: str) -> DataFrame:
    return read_parquet_stream(warehouse.spark, f"{inbox}/order_feed", FEED_SCHEMA)


def _read_entity_stream(warehouse: Warehouse, inbox: str, entity: Entity) -> DataFrame:
    options = {"maxFilesPerTrigger": FILES_PER_BATCH}
    return read_extract_stream(
        warehouse.spark, f"{inbox}/{entity.name}", entity, options
    )


def raw_feed(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = FeedIngest(warehouse.spark, warehouse.folder("streams", "raw_feed"))
    return job, _read_feed_stream(warehouse, inbox)


def clean_orders(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = CleanIngest(
        warehouse.spark, warehouse.folder("streams", "clean_orders"), ORDERS
    )
    return job, _read_entity_stream(warehouse, inbox, ORDERS)


def monthly_units(warehouse: Warehouse, inbox: str) -> JobWithStream:
    """Build the monthly units job, using the silver orders and stores as of startup."""
    orders, stores = warehouse.clean(ORDERS, STORES)
    job = StreamingMonthlyUnits(
        warehouse.spark, warehouse.folder("streams", "monthly_units"), stores
    )
    job.index_stored_orders(orders)
    return job, _read_entity_stream(warehouse, inbox, ORDER_ITEMS)


def sales(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = SalesJoin(warehouse.spark, warehouse.folder("streams", "sales"))
    streams = [
        _read_entity_stream(warehouse, inbox, entity)
        for entity in (ORDERS, ORDER_ITEMS)
    ]
    return job, union_headers_and_lines(*streams)


def current_orders(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = CurrentOrders(warehouse.spark, warehouse.folder("streams", "current_orders"))
    return job, _read_feed_stream(warehouse, inbox)


def store_activity(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = StoreActivity(warehouse.spark, warehouse.folder("streams", "store_activity"))
    return job, _read_feed_stream(warehouse, inbox)


def overdue_alerts(warehouse: Warehouse, inbox: str) -> JobWithStream:
    job = OverdueAlerts(warehouse.spark, warehouse.folder("streams", "overdue_alerts"))
    return job, _read_feed_stream(warehouse, inbox)


STREAMS = {
    factory.__name__: factory
    for factory in (
        raw_feed,
        clean_orders,
        monthly_units,
        sales,
        current_orders,
        store_activity,
        overdue_alerts,
    )
}
