"""Erase the PII of inactive customers from every dataset in the warehouse.

Rows, IDs and location columns other than street are retained, so counts and reports do not change.
Datasets with nothing left to erase are not rewritten, so erasure is idempotent and a rerun
completes an interrupted one.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from chainring.entities import CUSTOMERS, ORDERS
from chainring.functions.parsing import parse_date, parse_integer
from chainring.operators.joins import salted_join, union_all
from chainring.plans.bronze import extract_path, get_raw_feed_table, read_stored_extract
from chainring.plans.loads import FileLoader
from chainring.sources.extracts import cast_cells, write_extract
from chainring.sources.folders import exists
from chainring.sources.scratch import materialize
from chainring.sources.tables import Table
from chainring.sources.warehouse import Warehouse

PII_COLUMNS = ("first_name", "last_name", "phone", "email", "street")
ERASED = "erased"


def find_inactive_customers(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer_id whose raw orders all predate ``cutoff``.

    A customer with an undated order is treated as active.
    """
    is_before_cutoff = (parse_date(col("order_date")) < lit(cutoff)).eqNullSafe(True)
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(bool_and(is_before_cutoff).alias("is_inactive"))
        .filter("is_inactive")
        .select("customer_id")
    )


def _has_pii(name: str) -> Column:
    return ~col(name).isin("", ERASED)


def _flag_for_erasure(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add an ``is_due`` flag, true for rows of the given customers that still contain PII."""
    join_key = col("customer_id")
    if dict(df.dtypes)["customer_id"] == "string":
        join_key = parse_integer(join_key)
    erasure_keys = customers.select(
        col("customer_id").alias("account"), lit(True).alias("is_due")
    )
    return (
        salted_join(df.withColumn("account", join_key), erasure_keys, "account", "left")
        .withColumn("is_due", col("is_due") & reduce(or_, map(_has_pii, PII_COLUMNS)))
        .drop("account")
    )


def _redact_pii(flagged_df: DataFrame) -> DataFrame:
    redacted_cols = {
        name: when(col("is_due") & _has_pii(name), ERASED).otherwise(col(name))
        for name in PII_COLUMNS
    }
    return flagged_df.withColumns(redacted_cols).drop("is_due")


def _erase_in_table(table: Table, customers: DataFrame) -> None:
    if table.exists():
        flagged_df = _flag_for_erasure(table.read(), customers)
        if not flagged_df.filter("is_due").isEmpty():
            table.overwrite(_redact_pii(flagged_df))


def _erase_in_extract(warehouse: Warehouse, customers: DataFrame) -> None:
    """Redact the extract through a staging table, as it cannot be swapped like a table."""
    spark = warehouse.spark
    path = extract_path(warehouse, CUSTOMERS)
    staging = Table(spark, warehouse.folder("bronze"), "customers_in_erasure")

    def rewrite_extract() -> None:
        write_extract(staging.read(), path, CUSTOMERS)

    if staging.has_rows():
        if not exists(spark, f"{path}/_SUCCESS"):
            rewrite_extract()
        staging.clear()
    if exists(spark, path):
        flagged_df = _flag_for_erasure(
            read_stored_extract(warehouse, CUSTOMERS), customers
        )
        if not flagged_df.filter("is_due").isEmpty():
            staging.overwrite(_redact_pii(flagged_df), merge_schema=False)
            rewrite_extract()
            staging.clear()


def _erase_in_file_loads(warehouse: Warehouse, customers: DataFrame) -> None:
    raw_table = FileLoader(warehouse, CUSTOMERS).cells
    if not raw_table.stored_partitions():
        return
    if partitions := raw_table.partitioning.values_in(
        _flag_for_erasure(raw_table.read(), customers).filter("is_due")
    ):
        raw_table.replace(
            partitions,
            _redact_pii(_flag_for_erasure(raw_table.read(partitions), customers)),
        )


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Erase the PII of each customer_id from the bronze, quarantine and silver tables.

    Bronze is erased first, so reprocessing it never restores PII. Files outside the warehouse are
    not modified, and table formats that retain history must be vacuumed afterwards.
    """
    customers = materialize(customers.select("customer_id").distinct())
    # An unfinished load would otherwise publish its staged rows after the erasure.
    FileLoader(warehouse, CUSTOMERS).finish()
    _erase_in_extract(warehouse, customers)
    _erase_in_file_loads(warehouse, customers)
    for get_table in (warehouse.quarantine, warehouse.held, warehouse.silver):
        _erase_in_table(get_table(CUSTOMERS), customers)


def erase_inactive(
    warehouse: Warehouse, cutoff: date, raw_orders: DataFrame | None = None
) -> None:
    """Erase the PII of customers who have placed orders, but only before ``cutoff``.

    All bronze orders are considered, including unshipped ones: the extract, the change log and file
    loads. A warehouse refreshed from CSV stores no extract of its own and requires ``raw_orders``.
    """
    order_dfs = [
        read_stored_extract(warehouse, ORDERS) if raw_orders is None else raw_orders,
        get_raw_feed_table(warehouse).days.read(),
        FileLoader(warehouse, ORDERS).cells.read().select(cast_cells(ORDERS)),
    ]
    order_dates = union_all(df.select("customer_id", "order_date") for df in order_dfs)
    erase_customers(warehouse, find_inactive_customers(order_dates, cutoff))
