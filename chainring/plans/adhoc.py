"""Ad hoc SQL queries over the silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Duplicate rows fan out in joins. Weighting by their counts gives the same totals with fewer rows.
REVENUE_BY_STATE_AND_BRAND = """
    WITH headers AS (
        SELECT order_id, customer_id, count(*) AS copies FROM orders GROUP BY ALL
    ),
    buyers AS (
        SELECT customer_id, state, count(*) AS copies FROM customers GROUP BY ALL
    ),
    branded AS (
        SELECT products_id AS product_id, brand_name, count(*) AS copies
        FROM products JOIN brands USING (brand_id)
        GROUP BY ALL
    ),
    lines AS (
        SELECT order_id, product_id, list_price - discount AS unit_value, sum(quantity) AS quantity
        FROM order_items
        GROUP BY ALL
    ),
    sales AS (
        SELECT state, brand_name, customer_id, unit_value,
               quantity * headers.copies * buyers.copies * branded.copies AS units
        FROM headers
        JOIN buyers USING (customer_id)
        JOIN lines USING (order_id)
        JOIN branded USING (product_id)
    )
    SELECT state, brand_name, sum(units) AS units, count(DISTINCT customer_id) AS customers,
           sum(units * unit_value) AS revenue
    FROM sales
    GROUP BY state, brand_name
"""


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], query: str
) -> DataFrame:
    """Register ``tables`` as temporary views and run the query. The views stay in the session."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
