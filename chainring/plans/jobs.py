"""Jobs that build the warehouse. Each writes its tables and returns the persisted rows.

Without ``output_dir``, tables are written to a temporary directory scoped to the application.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainring.changes.feed import landed_by
from chainring.entities import (
    BRANDS,
    CATEGORIES,
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STOCKS,
    STORES,
    Entity,
)
from chainring.functions.measures import cast_decimals_to_double
from chainring.operators.joins import union_all
from chainring.plans import gold
from chainring.plans.adhoc import REVENUE_BY_STATE_AND_BRAND, run_sql
from chainring.plans.bronze import (
    get_raw_feed_table,
    land_extract,
    ingest_extract,
    read_stored_extract,
)
from chainring.plans.compaction import compact
from chainring.plans.erasure import PII_COLUMNS, erase_inactive
from chainring.plans.fact_table import publish_facts, build_sales_facts
from chainring.plans.migration import migrate, compute_warehouse_column_totals
from chainring.plans.refresh import compute_control_totals, refresh
from chainring.plans.silver import publish_clean
from chainring.plans.threads import run_concurrently
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse

CATCH_UP_RUNS = ("2025-02-01 17:00:00", "2025-02-02 17:00:00")


def bronze_watermark_copy(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    catch_up_runs: Sequence[str] = CATCH_UP_RUNS,
) -> DataFrame:
    """Incrementally ingest the change log into bronze, tagging each record with its run number.

    Each catch-up run reads the log as of its timestamp. The next run ingests the remainder, and a
    final run picks up any records that arrived in the meantime (normally none).
    """
    source = Source(spark, source_dir)
    bronze = get_raw_feed_table(Warehouse.at(spark, output_dir))
    for run_time in catch_up_runs:
        bronze.run(source.feed().filter(landed_by(run_time)))
    bronze.run(source.feed())
    bronze.run(source.feed())
    return bronze.read()


def bronze_log_compaction(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    horizon: date = date(2025, 3, 1),
) -> DataFrame:
    """Ingest the change log and compact days before ``horizon`` to the latest record per order.

    A second compaction confirms the result and is normally a no-op.
    """
    warehouse = Warehouse.at(spark, output_dir)
    bronze_watermark_copy(spark, source_dir, warehouse.root)
    change_log = get_raw_feed_table(warehouse)
    compact(change_log, horizon)
    compact(change_log, horizon)
    return change_log.days.partitioning.assign(change_log.read().drop("run_no"))


def _run_silver_job(
    entity: Entity, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.at(spark, output_dir)
    extract_df = ingest_extract(Source(spark, source_dir), entity, warehouse)
    return cast_decimals_to_double(publish_clean(extract_df, entity, warehouse).read())


def silver_brands(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the brands that have an id and a name."""
    return _run_silver_job(BRANDS, spark, source_dir, output_dir)


def silver_categories(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the categories that have an id and a name."""
    return _run_silver_job(CATEGORIES, spark, source_dir, output_dir)


def silver_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customers that have a first name, an email, a location and a numeric ZIP code."""
    return _run_silver_job(CUSTOMERS, spark, source_dir, output_dir)


def silver_stores(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stores that have a name, a city and a state."""
    return _run_silver_job(STORES, spark, source_dir, output_dir)


def silver_staffs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the active staff who have a first name and a store."""
    return _run_silver_job(STAFFS, spark, source_dir, output_dir)


def silver_products(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the products that have a name and a non-negative price."""
    return _run_silver_job(PRODUCTS, spark, source_dir, output_dir)


def silver_stocks(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the complete stock rows, including zero and negative quantities."""
    return _run_silver_job(STOCKS, spark, source_dir, output_dir)


def silver_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the shipped orders, with parsed dates, delivery span and accounting month."""
    return _run_silver_job(ORDERS, spark, source_dir, output_dir)


def silver_order_items(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order lines with a positive quantity and price, adding a discount percentage."""
    return _run_silver_job(ORDER_ITEMS, spark, source_dir, output_dir)


def _resolve_silver_warehouse(
    spark: SparkSession, source_dir: str, entities: Sequence[Entity]
) -> Warehouse:
    """Return the warehouse at ``source_dir``, or build a temporary one if it holds raw input."""
    source = Source(spark, source_dir)
    if all(map(source.has_only_stored, entities)):
        return Warehouse.at(spark, source_dir)
    warehouse = Warehouse.at(spark, None)
    run_concurrently(
        spark,
        lambda entity: publish_clean(source.raw(entity), entity, warehouse),
        entities,
    )
    return warehouse


def _run_gold_job(
    report: gold.Report, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    """Publish a report from ``source_dir`` without modifying any existing silver tables.

    A source warehouse is read as is and is also the default output location. Raw input is first
    cleaned into temporary tables.
    """
    target = Warehouse.at(spark, output_dir) if output_dir else None
    return gold.run_report(
        _resolve_silver_warehouse(spark, source_dir, report.reads), report.name, target
    )


def gold_sales_by_store_location(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue per store city and state, descending. Discounts apply once per line."""
    return _run_gold_job(gold.SALES_BY_STORE_LOCATION, spark, source_dir, output_dir)


def gold_sales_by_category_year(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue per category and order year. Discounts apply per unit."""
    return _run_gold_job(gold.SALES_BY_CATEGORY_YEAR, spark, source_dir, output_dir)


def gold_avg_price_by_staff_month(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the average line price per active staff member and month."""
    return _run_gold_job(gold.AVG_PRICE_BY_STAFF_MONTH, spark, source_dir, output_dir)


def gold_units_by_store_month(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the units sold per store and month, descending."""
    return _run_gold_job(gold.UNITS_BY_STORE_MONTH, spark, source_dir, output_dir)


def full_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all silver tables and reports, and return their row counts and control totals."""
    warehouse = Warehouse.at(spark, output_dir)
    refresh(Source(spark, source_dir), warehouse)
    return compute_control_totals(warehouse)


def warehouse_format_migration(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    table_format: str = "orc",
) -> DataFrame:
    """Migrate silver tables to another format, publish reports there and return column totals."""
    target = Warehouse(spark, Warehouse.at(spark, output_dir).root, table_format)
    migrate(_resolve_silver_warehouse(spark, source_dir, ENTITIES), target)
    return compute_warehouse_column_totals(target)


def inactive_customer_erasure(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    limit: date = date(2023, 1, 1),
) -> DataFrame:
    """Load customers into bronze and silver, then erase the PII of those with no recent orders."""
    source = Source(spark, source_dir)
    warehouse = Warehouse.at(spark, output_dir)
    customers_df, _ = run_concurrently(
        spark,
        lambda entity: land_extract(source.raw(entity), entity, warehouse),
        [CUSTOMERS, ORDERS],
    )
    silver = publish_clean(customers_df, CUSTOMERS, warehouse)
    get_raw_feed_table(warehouse).run(source.feed())
    erase_inactive(warehouse, limit)
    layers = {
        "bronze": read_stored_extract(warehouse, CUSTOMERS),
        "silver": silver.read(),
    }
    columns = ["customer_id", *PII_COLUMNS, "city", "state"]
    return union_all(
        df.select(lit(name).alias("layer"), *columns) for name, df in layers.items()
    )


def sales_fact_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales facts with store, product, brand and category names, partitioned by month."""
    source = Source(spark, source_dir)
    dimensions = map(source.raw, (STORES, PRODUCTS, BRANDS, CATEGORIES))
    facts_df = build_sales_facts(*source.clean(ORDERS, ORDER_ITEMS), *dimensions)
    return cast_decimals_to_double(
        publish_facts(facts_df, Warehouse.at(spark, output_dir)).read()
    )


def sql_over_clean_tables(
    spark: SparkSession, source_dir: str, statement: str = REVENUE_BY_STATE_AND_BRAND
) -> DataFrame:
    """Run a SQL query on the silver tables. Defaults to revenue per customer state and brand."""
    source = Source(spark, source_dir)
    entities = [entity for entity in ENTITIES if source.has_clean(entity)]
    tables = {entity.name: df for entity, df in zip(entities, source.clean(*entities))}
    return cast_decimals_to_double(run_sql(spark, tables, statement))
