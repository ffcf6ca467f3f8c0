"""Denormalized sales fact table, so downstream reports do not need to repeat its joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainring.entities import BRANDS, CATEGORIES, PRODUCTS, STORES, Entity
from chainring.functions.money import line_value
from chainring.operators.cleaning import parse_columns
from chainring.operators.joins import find_hot_keys, min_per_key, salted_join, skew_join
from chainring.sources.partitioning import by_month
from chainring.sources.tables import PartitionedTable
from chainring.sources.warehouse import Warehouse


def _build_lookup(raw_df: DataFrame, entity: Entity, *attributes: str) -> DataFrame:
    return min_per_key(parse_columns(raw_df, entity), *entity.key, *attributes)


def build_sales_facts(
    orders: DataFrame,
    items: DataFrame,
    raw_stores: DataFrame,
    raw_products: DataFrame,
    raw_brands: DataFrame,
    raw_categories: DataFrame,
) -> DataFrame:
    """Build one row per sale, enriched with store, product, brand and category names.

    Names come from the raw tables, so stores rejected during cleaning still get a name. Each lookup
    is deduplicated to the minimum value per ID, so the joins neither drop nor duplicate sales.
    """
    products = _build_lookup(
        raw_products, PRODUCTS, "product_name", "brand_id", "category_id"
    )
    brands = _build_lookup(raw_brands, BRANDS, "brand_name")
    categories = _build_lookup(raw_categories, CATEGORIES, "category_name")
    products = products.withColumnRenamed("products_id", "product_id")
    products = skew_join(products, brands, "brand_id", "left")
    products = skew_join(products, categories, "category_id", "left")
    headers = skew_join(
        orders, _build_lookup(raw_stores, STORES, "store_name"), "store_id", "left"
    )
    sales = salted_join(items, headers, "order_id", spread_by="item_id")
    hot_keys = find_hot_keys(items, "product_id")
    return salted_join(
        sales, products, "product_id", "left", hot_keys, spread_by="order_id"
    ).select(
        "order_id",
        "item_id",
        "customer_id",
        "store_id",
        "staff_id",
        "product_id",
        "order_date",
        "order_compet",
        "quantity",
        line_value().alias("line_value"),
        "store_name",
        "product_name",
        "brand_id",
        "brand_name",
        "category_id",
        "category_name",
    )


def publish_facts(facts: DataFrame, warehouse: Warehouse) -> PartitionedTable:
    """Overwrite the fact table, partitioned by month with an extra partition for undated sales."""
    path = warehouse.folder("gold", "sales_facts")
    table = PartitionedTable(
        warehouse.spark, path, facts.schema, by_month("order_compet")
    )
    table.overwrite(facts)
    return table
