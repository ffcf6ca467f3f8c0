"""Price history, discounts and their effects on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    lag,
    lead,
    lit,
    log,
    struct,
    var_pop,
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
from chainring.functions.periods import month_number_to_label
from chainring.operators.sales import (
    filter_dated_orders,
    line_sales,
    aggregate_sales,
    filter_valued_items,
    with_category,
)
from chainring.sources.scratch import materialize_with_metric


def build_price_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Derive each product's price periods from sales, since the catalogue keeps no history.

    A month's price is the mode over its order lines, with ties going to the higher price.
    ``until_month`` is exclusive, and ``price_ratio`` is relative to the previous period's price.
    """
    product_window = Window.partitionBy("product_id").orderBy("month_no")
    return cast_decimals_to_double(
        line_sales(filter_dated_orders(orders), items, "month_no")
        .groupBy("product_id", "month_no", "list_price")
        .agg(*sum_columns("lines"))
        .groupBy("product_id", "month_no")
        .agg(F.max(struct("lines", "list_price"))["list_price"].alias("price"))
        .withColumn("price_before", lag("price").over(product_window))
        .filter(~col("price").eqNullSafe(col("price_before")))
        .withColumn("from_month", month_number_to_label(col("month_no")))
        .select(
            "product_id",
            "from_month",
            lead("from_month").over(product_window).alias("until_month"),
            "price",
            safe_divide("price", "price_before").alias("price_ratio"),
        )
    )


def compute_revenue_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four effects.

    For a product sold in both years, the volume effect is the change in units at the old mean
    price, and the price effect is the remainder. Together with new and dropped products, they
    reconcile ``revenue_before`` to ``revenue``. A category that sold in only one of the two years
    has 0 for the other. The first year with any sales has no baseline and is excluded.
    """
    keys = ["product_id", "year"]
    line_revenue = line_value(DiscountMode.PER_UNIT)
    yearly_sales = aggregate_sales(
        filter_dated_orders(orders),
        filter_valued_items(items),
        *keys,
        revenue=line_revenue,
    )
    yearly_sales, (first_year, last_year) = materialize_with_metric(
        yearly_sales.select(*keys, "units", "revenue"),
        array(F.min("year"), F.max("year")),
    )
    prior_year_sales = yearly_sales.withColumn("year", col("year") + 1).toDF(
        *keys, "old_units", "old_revenue"
    )
    units, revenue = col("units"), col("revenue")
    old_units = col("old_units")
    old_revenue = col("old_revenue")
    price = safe_divide(revenue, units)
    old_price = safe_divide(old_revenue, old_units)
    price_effect = (price - old_price) * units
    volume_effect = (units - old_units) * old_price
    return cast_decimals_to_double(
        with_category(yearly_sales.join(prior_year_sales, keys, "full"), products)
        .filter((col("year") > lit(first_year)) & (col("year") <= lit(last_year)))
        .groupBy("category_id", "year")
        .agg(
            zero_if_null(F.sum(old_revenue)).alias("revenue_before"),
            zero_if_null(F.sum(price_effect)).alias("price_effect"),
            zero_if_null(F.sum(volume_effect)).alias("volume_effect"),
            sum_where(old_units.isNull(), revenue).alias("new_products"),
            sum_where(units.isNull(), -old_revenue).alias("dropped_products"),
            zero_if_null(F.sum(revenue)).alias("revenue"),
        )
    )


def aggregate_sales_by_discount_band(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    medium_percent: int = 10,
    deep_percent: int = 25,
) -> DataFrame:
    """Aggregate sales by category and discount band. Uncategorized sales form their own group."""
    discount = col("discount")
    price = col("list_price")
    band = (
        when(discount.isNull(), "unknown")
        .when(discount <= 0, "none")
        .when(discount * 100 < price * medium_percent, "light")
        .when(discount * 100 < price * deep_percent, "medium")
        .otherwise("deep")
    )
    sales_by_band = (
        line_sales(orders, items)
        .groupBy("product_id", band.alias("band"))
        .agg(*sum_columns("lines", "units", "gross_value"))
    )
    category_units = F.sum("units").over(Window.partitionBy("category_id"))
    return cast_decimals_to_double(
        with_category(sales_by_band, products, "left")
        .groupBy("category_id", "band")
        .agg(F.sum("lines").alias("line_count"), *sum_columns("units", "gross_value"))
        .withColumn("unit_share", safe_divide("units", category_units))
    )


def compute_price_elasticity(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate price elasticity per category by regressing log monthly units on log mean price.

    Only within-product variation across months is used (product fixed effects). The elasticity is
    null for a category with no price changes.
    """
    # Dividing whole cents guarantees identical doubles for months with the same mean price.
    log_price = log(safe_divide(F.sum("gross_value") * 100, F.sum("units")))
    observation_count = count("*")
    price_changed = F.min("x") < F.max("x")
    product_stats = (
        line_sales(filter_dated_orders(orders), items, "month_no")
        .groupBy("product_id", "month_no")
        .agg(log_price.alias("x"), log(F.sum("units")).alias("y"))
        .groupBy("product_id")
        .agg(
            observation_count.alias("points"),
            when(price_changed, covar_pop("x", "y") * observation_count).alias("xy"),
            when(price_changed, var_pop("x") * observation_count).alias("xx"),
        )
    )
    return (
        with_category(product_stats, products)
        .groupBy("category_id")
        .agg(
            count("*").alias("products"),
            *sum_columns("points"),
            safe_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
    )
