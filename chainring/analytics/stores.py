"""Sales by order and by store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from chainring.entities import ORDER_ITEMS
from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    sum_columns,
)
from chainring.functions.money import gross_value, line_value
from chainring.functions.periods import month_number_to_label
from chainring.operators.joins import min_per_key
from chainring.operators.sales import (
    filter_dated_orders,
    order_sales,
    aggregate_sales,
    filter_valued_items,
)
from chainring.sources.scratch import materialize


def order_totals(items: DataFrame) -> DataFrame:
    """Aggregate line items per order.

    Lines with a null discount are counted in ``unvalued_lines`` and excluded from ``order_total``.
    """
    return cast_decimals_to_double(
        items.groupBy("order_id").agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(gross_value()).alias("gross_value"),
            F.sum(line_value()).alias("order_total"),
            count_if(col("discount").isNull()).alias("unvalued_lines"),
        )
    )


def compute_net_revenue(
    orders: DataFrame, items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute revenue per store, correcting the data quality issues in the published report.

    Each order is attributed once, to the store that shipped it first, and exact duplicate lines
    are dropped. Null discounts count as 0. Stores without a clean row are kept with a null name.
    """
    first_shipment = F.min(struct("shipped_date", "store_id"))
    order_headers = orders.groupBy("order_id").agg(
        first_shipment["store_id"].alias("store_id")
    )
    distinct_items = items.select(*ORDER_ITEMS.columns).distinct()
    return cast_decimals_to_double(
        order_sales(
            order_headers,
            distinct_items,
            "store_id",
            revenue=line_value(null_discount_as_zero=True),
        )
        .groupBy("store_id")
        .agg(count("*").alias("order_count"), *sum_columns("units", "revenue"))
        .join(min_per_key(stores, "store_id", "store_name"), "store_id", "left")
        .select("store_id", "store_name", "order_count", "units", "revenue")
    )


def _location_rollup_keys(store: Column) -> Column:
    """Build a store's total, state, city and store rollup keys, with finer-grained fields null."""
    fields = ("state", "city", "store_id")
    return array(
        *[
            struct(
                lit(level).alias("level"),
                *[
                    when(lit(name in fields[:depth]), store[name]).alias(name)
                    for name in fields
                ],
            )
            for depth, level in enumerate(("total", "state", "city", "store"))
        ]
    )


def roll_up_sales_by_location(
    orders: DataFrame, items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up sales by store, city, state and total, with distinct order and customer counts.

    Each order and customer is shuffled once with its set of stores, rather than once per level.
    """
    sales = materialize(
        order_sales(orders, items, "store_id", "customer_id")
        .join(stores.select("state", "city", "store_id"), "store_id")
        .withColumn("store", struct("state", "city", "store_id"))
        .select("store", "order_id", "customer_id", "units", "revenue")
    )

    def collect_stores_by(key: str, count_column: str) -> DataFrame:
        store_sets = sales.groupBy(key).agg(collect_set("store").alias("stores"))
        return store_sets.select("stores", lit(1).alias(count_column))

    totals = sales.groupBy(array("store").alias("stores")).agg(
        *sum_columns("units", "revenue")
    )
    rollup_keys = array_distinct(flatten(transform("stores", _location_rollup_keys)))
    return cast_decimals_to_double(
        totals.unionByName(
            collect_stores_by("order_id", "order_count"), allowMissingColumns=True
        )
        .unionByName(
            collect_stores_by("customer_id", "customers"), allowMissingColumns=True
        )
        .select("*", inline(rollup_keys))
        .groupBy("level", "state", "city", "store_id")
        .agg(*sum_columns("units", "order_count", "customers", "revenue"))
    )


def compute_monthly_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly revenue per store, with MoM and YoY ratios and a year-to-date total.

    A ratio is null if the calendar month used for comparison had no revenue.
    """
    monthly_window = Window.partitionBy("store_id").orderBy("month_no")
    ytd_window = Window.partitionBy("store_id", floor(col("month_no") / 12)).orderBy(
        "month_no"
    )

    def revenue_ratio(months_back: int) -> Column:
        prior_revenue = F.sum("revenue").over(
            monthly_window.rangeBetween(-months_back, -months_back)
        )
        return safe_divide("revenue", prior_revenue)

    return cast_decimals_to_double(
        aggregate_sales(
            filter_dated_orders(orders),
            filter_valued_items(items),
            "store_id",
            "month_no",
        ).select(
            "store_id",
            month_number_to_label(col("month_no")).alias("month"),
            "revenue",
            revenue_ratio(1).alias("month_ratio"),
            revenue_ratio(12).alias("year_ratio"),
            F.sum("revenue").over(ytd_window).alias("year_to_date"),
        )
    )


def compute_same_store_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute chain-wide monthly revenue and year-over-year same-store growth.

    Growth covers only stores with sales in both months, so openings and closures do not distort it.
    """
    prior_year_window = (
        Window.partitionBy("store_id").orderBy("month_no").rangeBetween(-12, -12)
    )
    comparable_revenue = F.sum(when(col("before").isNotNull(), col("revenue")))
    return cast_decimals_to_double(
        aggregate_sales(
            filter_dated_orders(orders),
            filter_valued_items(items),
            "store_id",
            "month_no",
        )
        .withColumn("before", F.sum("revenue").over(prior_year_window))
        .groupBy(month_number_to_label(col("month_no")).alias("month"))
        .agg(
            count("*").alias("stores"),
            *sum_columns("revenue"),
            count("before").alias("comparable_stores"),
            safe_divide(comparable_revenue, F.sum("before")).alias("comparable_ratio"),
        )
    )


def detect_daily_spikes(
    orders: DataFrame, items: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Compute daily units per store, a rolling 7-day sum and a z-score against a trailing baseline.

    Days without sales count as 0 but need no rows, because mean and variance are derived from the
    sum and sum of squares. Both sums are exact, so a zero-variance baseline gives a null score
    rather than a huge one caused by rounding error.
    """
    daily_window = Window.partitionBy("store_id").orderBy(unix_date("order_date"))
    baseline_window = daily_window.rangeBetween(-baseline_days, -1)
    units = col("units").cast("decimal(19,0)")
    baseline_sum = zero_if_null(F.sum(units).over(baseline_window))
    sum_of_squares = zero_if_null(F.sum(units * units).over(baseline_window))
    scaled_stddev = sqrt(baseline_days * sum_of_squares - baseline_sum * baseline_sum)
    return aggregate_sales(
        filter_dated_orders(orders), items, "store_id", "order_date"
    ).select(
        "store_id",
        "order_date",
        "units",
        F.sum("units").over(daily_window.rangeBetween(-6, 0)).alias("units_7d"),
        safe_divide(baseline_sum, lit(baseline_days)).alias("baseline_mean"),
        safe_divide(baseline_days * units - baseline_sum, scaled_stddev).alias(
            "spike_score"
        ),
    )
