"""Sales by product, brand and category. Order lines are aggregated before joining to products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    get,
    greatest,
    lit,
    row_number,
    when,
)

from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    sum_where,
    sum_columns,
)
from chainring.functions.money import DiscountMode, line_value
from chainring.operators.joins import min_per_key
from chainring.operators.sales import (
    select_product_attributes,
    filter_dated_orders,
    line_sales,
    aggregate_sales,
    filter_valued_items,
    with_category,
)
from chainring.operators.windows import ranked
from chainring.plans.gold import sales_by_category

# Labels with their SQL conditions, in order of precedence.
PRICE_TIERS = (
    ("free", "list_price = 0"),
    ("clearance", "model_year < 2021"),
    ("premium", "list_price >= 1000"),
    ("standard", "list_price >= 100"),
)


def _product_revenue() -> Column:
    """Return line revenue with per-unit discounts, matching the published category report."""
    return line_value(DiscountMode.PER_UNIT)


def _yearly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    return aggregate_sales(
        orders,
        filter_valued_items(items),
        "product_id",
        "year",
        revenue=_product_revenue(),
    )


def categorize_products(
    products: DataFrame,
    rules: Sequence[tuple[str, str]] = PRICE_TIERS,
    default: str = "budget",
) -> DataFrame:
    """Assign each product the label and number of the first matching rule."""
    matches = [
        when(expr(condition), number) for number, (_, condition) in enumerate(rules, 1)
    ]
    rule_no = coalesce(*matches, lit(None).cast("int"))
    labels = lit([default, *(label for label, _ in rules)])
    return cast_decimals_to_double(
        products.select(
            "products_id",
            "model_year",
            "list_price",
            get(labels, zero_if_null(rule_no)).alias("custom_category"),
            rule_no.alias("rule_no"),
        )
    )


def aggregate_product_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate units, distinct orders and revenue by product id and name."""
    product_row_counts = (
        select_product_attributes(products, "product_name")
        .groupBy("product_id", "product_name")
        .count()
    )
    return cast_decimals_to_double(
        line_sales(orders, items, revenue=_product_revenue())
        .groupBy("product_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            *sum_columns("units", "revenue"),
        )
        .join(product_row_counts, "product_id")
        .select(
            "product_id",
            "product_name",
            (col("units") * col("count")).alias("units"),
            "order_count",
            (col("revenue") * col("count")).alias("revenue"),
        )
    )


def aggregate_category_sales_by_month(
    orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the published category report at monthly grain."""
    period_cols = ("year", "month")
    sales = aggregate_sales(
        orders, items, "product_id", *period_cols, revenue=_product_revenue()
    )
    return cast_decimals_to_double(
        sales_by_category(sales, products, categories, period_cols)
    )


def get_top_products(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and year, breaking ties by lowest id."""
    # Spark keeps only the top N rows of each group per task before shuffling for this window.
    rank_window = Window.partitionBy("category_id", "year").orderBy(
        desc("revenue"), "product_id"
    )
    return cast_decimals_to_double(
        with_category(_yearly_revenue(filter_dated_orders(orders), items), products)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("category_id", "year", "place", "product_id", "revenue")
    )


def compute_brand_shares(
    orders: DataFrame, items: DataFrame, products: DataFrame, brands: DataFrame
) -> DataFrame:
    """Compute each brand's revenue share per category and year. Null keys form their own groups."""
    category_revenue = F.sum("revenue").over(Window.partitionBy("category_id", "year"))
    return cast_decimals_to_double(
        _yearly_revenue(orders, items)
        .join(
            select_product_attributes(products, "category_id", "brand_id"), "product_id"
        )
        .groupBy("category_id", "brand_id", "year")
        .agg(*sum_columns("revenue"))
        .join(min_per_key(brands, "brand_id", "brand_name"), "brand_id", "left")
        .select("category_id", "brand_id", "year", "brand_name", "revenue")
        .withColumn("revenue_share", safe_divide("revenue", category_revenue))
    )


def assign_abc_classes(
    orders: DataFrame, items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue by the cumulative share of higher-ranked products."""
    sales = aggregate_sales(
        orders, filter_valued_items(items), "product_id", revenue=_product_revenue()
    )
    positive_sales = sales.select("product_id", "revenue").filter(col("revenue") > 0)
    preceding_revenue_x100 = (col("running") - col("revenue")) * 100
    total = col("total")
    abc_class = when(preceding_revenue_x100 < total * a_percent, "A").when(
        preceding_revenue_x100 < total * b_percent, "B"
    )
    return cast_decimals_to_double(
        ranked(positive_sales, "revenue", "product_id").select(
            "product_id",
            "revenue",
            "place",
            safe_divide("running", "total").alias("cumulative_share"),
            abc_class.otherwise("C").alias("abc_class"),
        )
    )


def compute_seasonality(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Pivot units per category and year into twelve month columns, with the earliest peak month."""
    monthly_sales = aggregate_sales(
        filter_dated_orders(orders), items, "product_id", "year", "month"
    )
    month_conditions = {f"m{month:02}": col("month") == month for month in range(1, 13)}
    month_totals = [
        sum_where(condition, col("units")).alias(name)
        for name, condition in month_conditions.items()
    ]
    peak_units = greatest(*month_conditions)
    return (
        with_category(monthly_sales, products)
        .groupBy("category_id", "year")
        .agg(*month_totals, F.sum("units").alias("year_units"))
        .withColumn(
            "peak_month",
            array_position(array(*month_conditions), peak_units).cast("int"),
        )
        .withColumn("peak_share", safe_divide(peak_units, "year_units"))
        .drop("year_units")
    )
