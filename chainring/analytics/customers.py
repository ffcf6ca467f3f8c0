"""Customer purchase behavior over time.

Orders can be heavily skewed towards one account, such as the one for walk-in customers. They are
therefore aggregated per customer and day or month before any window function is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    inline,
    lag,
    lead,
    struct,
    unix_date,
    when,
)

from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    sum_where,
    sum_columns,
)
from chainring.functions.periods import month_number_to_label, month_number
from chainring.operators.sales import filter_dated_orders, order_sales, aggregate_sales
from chainring.operators.windows import with_quantile_scores
from chainring.sources.scratch import materialize


def summarize_purchase_patterns(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Summarize each customer's order count, spend, first and last order, and days between orders.

    Undated orders count only towards ``order_count`` and ``spend``.
    """
    daily_sales = (
        order_sales(orders, items, "customer_id", "order_date")
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("day"), *sum_columns("revenue"))
        .groupBy("customer_id", "day")
        .agg(count("*").alias("orders"), *sum_columns("revenue"))
    )
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    gap_count = sum_where(col("day").isNotNull(), col("orders")) - 1
    span_days = datediff(F.max("day"), F.min("day"))
    return cast_decimals_to_double(
        daily_sales.withColumn("gap", datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("revenue").alias("spend"),
            F.min("day").alias("first_order"),
            F.max("day").alias("last_order"),
            when(gap_count > 0, safe_divide(span_days, gap_count)).alias(
                "mean_gap_days"
            ),
            when(gap_count > 0, zero_if_null(F.max("gap"))).alias("max_gap_days"),
        )
    )


def compute_customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate dated sales by customer: last order date, order count, revenue and gross value."""
    return (
        order_sales(filter_dated_orders(orders), items, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            count_distinct("order_id").alias("order_count"),
            *sum_columns("revenue", "gross_value"),
        )
    )


def compute_rfm_scores(
    orders: DataFrame, items: DataFrame, num_quantiles: int = 5
) -> DataFrame:
    """Score each customer's recency, frequency and spend by exact quantile; ties share a score."""
    customers = compute_customer_totals(orders, items).select(
        "customer_id",
        "last_order",
        "order_count",
        zero_if_null("revenue").alias("spend"),
    )
    measures = {
        "r_score": unix_date("last_order"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    return cast_decimals_to_double(
        with_quantile_scores(materialize(customers), measures, num_quantiles)
    )


def _active_months(orders: DataFrame, *keys: str) -> DataFrame:
    return (
        filter_dated_orders(orders)
        .select(*keys, month_number("order_date").alias("month_no"))
        .distinct()
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("first_month"))
    return (
        _active_months(orders, "customer_id")
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month_no")
        .agg(count("*").alias("active_customers"))
        .select(
            month_number_to_label(col("first_month")).alias("cohort"),
            (col("month_no") - col("first_month")).alias("months_since"),
            "active_customers",
            cohort_size.alias("cohort_size"),
        )
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
    )


def compute_cohort_lifetime_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute cumulative revenue per customer by month, with cohorts by first purchase month."""
    cumulative_window = Window.partitionBy("first_month").orderBy("month_no")
    cohort_size = first("buyers").over(cumulative_window)
    return cast_decimals_to_double(
        aggregate_sales(filter_dated_orders(orders), items, "customer_id", "month_no")
        .withColumn(
            "first_month", F.min("month_no").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month_no")
        .agg(
            count("*").alias("buyers"), zero_if_null(F.sum("revenue")).alias("revenue")
        )
        .select(
            month_number_to_label(col("first_month")).alias("cohort"),
            (col("month_no") - col("first_month")).alias("months_since"),
            cohort_size.alias("cohort_size"),
            "revenue",
            safe_divide(F.sum("revenue").over(cumulative_window), cohort_size).alias(
                "value_per_customer"
            ),
        )
    )


def count_customers_by_lifecycle_stage(orders: DataFrame) -> DataFrame:
    """Count new, retained, returned (reactivated) and lapsed customers per store and month."""
    customer_window = Window.partitionBy("store_id", "customer_id").orderBy("month_no")
    month = col("month_no")
    previous_month = col("before")
    next_month = col("after")
    active_stage = when(previous_month.isNull(), "new_customers").when(
        previous_month == month - 1, "retained"
    )
    lapsed_stage = when(~next_month.eqNullSafe(month + 1), "lapsed")

    def build_event(month_no: Column, stage: Column) -> Column:
        return struct(month_no.alias("month_no"), stage.alias("stage"))

    events = array(
        build_event(month, active_stage.otherwise("returned")),
        build_event(month + 1, lapsed_stage),
    )
    stages = ["new_customers", "retained", "returned", "lapsed"]
    return (
        _active_months(orders, "store_id", "customer_id")
        .withColumns(
            {
                "before": lag(month).over(customer_window),
                "after": lead(month).over(customer_window),
            }
        )
        .select("store_id", inline(events))
        .filter(col("stage").isNotNull())
        .groupBy("store_id", "month_no")
        .agg(*[count_if(col("stage") == stage).alias(stage) for stage in stages])
        .select("store_id", month_number_to_label(month).alias("month"), *stages)
    )
