"""Sales aggregations. A sale is a clean order header joined to a clean line item on order_id.

Sources contain duplicate headers and line items, which fan out in a join. Reports never need the
individual pairs, so identical headers are counted first and the count weights these additive
measures:

- ``lines``: number of sales
- ``units``: total quantity
- ``price_sum``: sum of unit prices
- ``gross_value``: value before discounts
- ``revenue``: value after discounts

An order with a million duplicates and a million lines thus takes two million rows, not a trillion.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, year

from chainring.functions.measures import sum_columns
from chainring.functions.money import gross_value, line_value
from chainring.functions.periods import month_number
from chainring.operators.joins import min_per_key, salted_join, skew_join

# Periods derived from order_date that can be requested like order header columns.
PERIODS = {"year": year, "month": month, "month_no": month_number}


def _count_headers(orders: DataFrame, header: Sequence[str]) -> DataFrame:
    """Group orders by order_id and the ``header`` columns, with the row count in ``copies``."""
    period_cols = {
        name: func("order_date") for name, func in PERIODS.items() if name in header
    }
    grouped = orders.withColumns(period_cols).groupBy("order_id", *header)
    return grouped.agg(count("*").alias("copies"))


def _line_measures(revenue: Column | None) -> dict[str, Column]:
    return {
        "lines": lit(1),
        "units": col("quantity"),
        "price_sum": col("list_price"),
        "gross_value": gross_value(),
        "revenue": line_value() if revenue is None else revenue,
    }


def line_sales(
    orders: DataFrame, items: DataFrame, *header: str, revenue: Column | None = None
) -> DataFrame:
    """Join line items to their order's ``header`` columns and add the weighted measures.

    ``revenue`` is the per-line revenue expression; by default the discount applies once per line.
    """
    sales = salted_join(
        items, _count_headers(orders, header), "order_id", spread_by="product_id"
    )
    weighted = {
        name: expr * col("copies") for name, expr in _line_measures(revenue).items()
    }
    return sales.withColumns(weighted).drop("copies")


def sum_per_order(
    orders: DataFrame,
    items: DataFrame,
    header: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Sum line-level ``measures`` over sales, grouped by order_id and the ``header`` columns.

    Line items are aggregated before the join, so only one row per order and task is shuffled.
    """
    agg_exprs = [F.sum(expr).alias(name) for name, expr in measures.items()]
    order_totals = items.groupBy("order_id").agg(*agg_exprs)
    sales = _count_headers(orders, header).join(order_totals, "order_id")
    weighted = {name: col(name) * col("copies") for name in measures}
    return sales.withColumns(weighted).drop("copies")


def order_sales(
    orders: DataFrame, items: DataFrame, *header: str, revenue: Column | None = None
) -> DataFrame:
    """Aggregate the measures by order_id and the ``header`` columns, across all products."""
    return sum_per_order(orders, items, header, _line_measures(revenue))


def aggregate_sales(
    orders: DataFrame, items: DataFrame, *grain: str, revenue: Column | None = None
) -> DataFrame:
    """Sum the measures by any combination of header columns, ``PERIODS`` and product_id."""
    header_cols = [name for name in grain if name != "product_id"]
    build_sales = line_sales if "product_id" in grain else order_sales
    sales = build_sales(orders, items, *header_cols, revenue=revenue)
    return sales.groupBy(*grain).agg(*sum_columns(*_line_measures(revenue)))


def filter_valued_items(items: DataFrame) -> DataFrame:
    """Keep line items with a non-null discount, which is required to compute their value."""
    return items.filter(col("discount").isNotNull())


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null order_date."""
    return orders.filter(col("order_date").isNotNull())


def select_product_attributes(products: DataFrame, *attributes: str) -> DataFrame:
    """Select the given attributes and the join key, aliased to product_id as in other tables."""
    return products.select(col("products_id").alias("product_id"), *attributes)


def product_categories(products: DataFrame) -> DataFrame:
    """Map each categorized product_id to its category_id, taking the minimum if it has several."""
    categorized = select_product_attributes(products, "category_id").filter(
        col("category_id").isNotNull()
    )
    return min_per_key(categorized, "product_id", "category_id")


def with_category(
    totals: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add category_id to per-product totals. Unmatched rows are dropped unless ``how`` is left."""
    return skew_join(totals, product_categories(products), "product_id", how)
