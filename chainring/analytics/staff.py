"""Sales by staff member and team. Uses raw staff rows because cleaning drops former employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, when

from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    sum_columns,
)
from chainring.functions.periods import month_number_to_label
from chainring.operators.graphs import roll_up
from chainring.operators.sales import (
    filter_dated_orders,
    order_sales,
    aggregate_sales,
    filter_valued_items,
)
from chainring.sources.scratch import materialize


def rank_staff_by_month(
    orders: DataFrame, items: DataFrame, raw_staffs: DataFrame
) -> DataFrame:
    """Rank staff by revenue per store and month, keeping sales with former, unknown or no staff."""
    employment_status = raw_staffs.groupBy("staff_id").agg(
        F.max(col("active").eqNullSafe(1)).alias("employed")
    )
    staff_state = (
        when(col("staff_id").isNull(), "unassigned")
        .when(col("employed"), "active")
        .when(~col("employed"), "former")
        .otherwise("unknown")
    )
    rank_window = Window.partitionBy("store_id", "month_no").orderBy(desc("revenue"))
    return cast_decimals_to_double(
        order_sales(
            filter_dated_orders(orders),
            filter_valued_items(items),
            "store_id",
            "staff_id",
            "month_no",
        )
        .groupBy("store_id", "staff_id", "month_no")
        .agg(count("*").alias("order_count"), *sum_columns("revenue"))
        .join(employment_status, "staff_id", "left")
        .select(
            "store_id",
            "staff_id",
            month_number_to_label(col("month_no")).alias("month"),
            staff_state.alias("staff_state"),
            "order_count",
            "revenue",
            rank().over(rank_window).alias("store_rank"),
        )
    )


def compute_team_revenue(
    orders: DataFrame, items: DataFrame, raw_staffs: DataFrame
) -> DataFrame:
    """Compute each staff member's own revenue and team revenue.

    A team is the staff member plus all direct and indirect reports. Each member is counted once,
    even if the reporting hierarchy contains cycles or multiple paths.
    """
    staff = raw_staffs.filter(col("staff_id").isNotNull())
    edges = staff.select(
        col("staff_id").alias("source"), col("manager_id").alias("target")
    )
    staff_sales = aggregate_sales(orders, items, "staff_id")
    own_revenue = materialize(
        staff.select("staff_id")
        .distinct()
        .join(staff_sales, "staff_id", "left")
        .select(col("staff_id").alias("node"), zero_if_null("revenue").alias("amount"))
    )
    return cast_decimals_to_double(
        roll_up(own_revenue, edges)
        .join(own_revenue, "node")
        .select(
            col("node").alias("staff_id"),
            col("members").alias("team_size"),
            col("height").alias("levels_below"),
            col("amount").alias("own_revenue"),
            col("total").alias("team_revenue"),
        )
    )
