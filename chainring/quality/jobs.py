"""Data quality jobs that audit a raw input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainring.entities import ENTITIES, ORDER_ITEMS, ORDERS, STAFFS, STORES
from chainring.functions.measures import cast_decimals_to_double
from chainring.operators.joins import union_all
from chainring.plans.silver import publish_clean, publish_quarantine
from chainring.quality import files, keys, lateness, orders, prices, profile, revenue
from chainring.sources.raw import Source
from chainring.sources.warehouse import Warehouse


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the nine extracts: row count, null count, min and max."""
    source = Source(spark, source_dir)
    return union_all(
        profile.profile_columns(source.raw(e), e.raw_name) for e in ENTITIES
    )


def cleaning_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows that violate each cleaning rule and the valid rows in each table."""
    source = Source(spark, source_dir)
    return union_all(
        profile.audit_rules(source.raw(entity), entity) for entity in ENTITIES
    )


def order_items_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split order lines into clean and quarantine tables, and return the quarantined rows."""
    raw_df = Source(spark, source_dir).raw(ORDER_ITEMS)
    warehouse = Warehouse.at(spark, output_dir)
    publish_clean(raw_df, ORDER_ITEMS, warehouse)
    return cast_decimals_to_double(
        publish_quarantine(raw_df, ORDER_ITEMS, warehouse).read()
    )


def csv_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check incoming CSV files for header drift and malformed lines."""
    return files.audit_files(Source(spark, source_dir).csv_lines())


def realigned_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read incoming order line files by header name to correct reordered columns."""
    return cast_decimals_to_double(
        files.realign_by_header(Source(spark, source_dir).csv_lines(), ORDER_ITEMS)
    )


def unparsed_value_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the dates and ZIP codes that fail to parse during cleaning, grouped by format."""
    source = Source(spark, source_dir)
    return union_all(
        profile.count_unparsed_formats(source.raw(e), e) for e in ENTITIES if e.parsed
    )


def order_consistency_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders with an inconsistent status, dates or seller for each store."""
    source = Source(spark, source_dir)
    return orders.count_inconsistencies(source.raw(ORDERS), source.raw(STAFFS))


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate keys in all extracts, distinguishing exact duplicates from conflicts."""
    source = Source(spark, source_dir)
    return union_all(
        keys.find_duplicate_keys(source.raw(entity), entity) for entity in ENTITIES
    )


def orphan_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphaned foreign keys by cause: parent rejected by cleaning or missing at source."""
    return keys.count_orphans(Source(spark, source_dir).raw)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile raw order lines with the reported store revenue."""
    source = Source(spark, source_dir)
    raw_orders = source.raw(ORDERS)
    raw_items = source.raw(ORDER_ITEMS)
    return revenue.reconcile_revenue(raw_orders, raw_items, *source.clean(STORES))


def discount_reading_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each store's revenue under different interpretations of the discount column."""
    return revenue.compare_discount_interpretations(
        *Source(spark, source_dir).clean(ORDERS, ORDER_ITEMS)
    )


def line_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find order lines whose price is far from their product's median price."""
    return prices.find_price_outliers(*Source(spark, source_dir).clean(ORDER_ITEMS))


def watermark_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the late-arriving records that a daily event-time watermark would miss."""
    return lateness.audit_watermark_losses(Source(spark, source_dir).feed())
