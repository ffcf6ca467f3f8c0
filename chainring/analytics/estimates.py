"""Approximate aggregations using bounded-size, mergeable sketches, so hot keys add no cost."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    sequence,
    spark_partition_id,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from chainring.functions.measures import sum_columns
from chainring.operators.joins import shuffle_partitions
from chainring.operators.sales import (
    filter_dated_orders,
    order_sales,
    filter_valued_items,
)
from chainring.sources.scratch import materialize_with_metric

# Sketches have 2**14 slots, for a standard error of about 0.8%.
SKETCH_LG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_NUM_MERGE_GROUPS = 64


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Assign each partition to a merge group, so that no single task merges every sketch."""
    return df.withColumn("merge_group", spark_partition_id() % _NUM_MERGE_GROUPS)


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count ``order_rows`` and build a HyperLogLog sketch of ``customers`` per store and month."""
    return (
        filter_dated_orders(orders)
        .groupBy("store_id", col("order_compet").alias("month"))
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("customer_id", SKETCH_LG_K).alias("customers"),
        )
    )


def estimate_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per store by month, year and ``all`` from monthly sketches."""
    periods = array("month", substring_index("month", "/", 1), lit("all"))
    customers_estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("store_id", "period")
        .agg(*sum_columns("order_rows"), customers_estimate.alias("customers_estimate"))
    )


def estimate_order_value_quantiles(
    orders: DataFrame, items: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate p50, p90 and p99 order values per store and year, each within ``rank_error``."""
    quantiles = percentile_approx(
        col("revenue").cast("double"),
        list(QUANTILES.values()),
        math.ceil(1 / rank_error),
    )
    return (
        order_sales(
            filter_dated_orders(orders), filter_valued_items(items), "store_id", "year"
        )
        .groupBy("store_id", "year")
        .agg(
            count("*").alias("order_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_best_sellers(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products on at least ``min_share`` of order lines without counting every product.

    Count error is below ``tolerance`` times the total line count, and products within that margin
    of the cutoff may also appear. Each task builds one frequent-items sketch, and only the sketches
    are shuffled.
    """
    # Sketch error is at most 3.5 / capacity, which keeps it within half the tolerance.
    capacity = math.ceil(8 / tolerance)
    threshold = min_share - tolerance / 2
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})"
    return (
        _with_merge_group(items.select("product_id"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(product_id, {capacity})").alias("sketch"),
            count("*").alias("total_lines"),
        )
        # Without a grouping key, Spark fails on a task that has no sketch to combine.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
            *sum_columns("total_lines"),
        )
        .select(
            inline(expr(top_k_expr)).alias("product_id", "lines_estimate"),
            "total_lines",
        )
        .filter(col("lines_estimate") >= col("total_lines") * threshold)
    )


def estimate_customer_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the size of the customer union and intersection for each pair of stores.

    Orders are aggregated into one theta sketch per store, and each result row compares two
    sketches. This avoids a self-join on customer, so only the scan grows with the order count.
    """
    sketches, store_count = materialize_with_metric(
        _with_merge_group(orders.select("store_id", "customer_id"))
        .groupBy("store_id", "merge_group")
        .agg(theta_sketch_agg("customer_id", SKETCH_LG_K).alias("customers"))
        .groupBy("store_id")
        .agg(theta_union_agg("customers", SKETCH_LG_K).alias("customers")),
        count("*"),
    )
    # This window is unpartitioned, but it processes only the store ids, not their sketches.
    store_number = row_number().over(Window.orderBy("store_id")).alias("number")
    sketches = sketches.join(sketches.select("store_id", store_number), "store_id")
    return (
        sketches.toDF("store_a", "a", "number_a")
        .filter(col("number_a") < store_count)
        .repartition(shuffle_partitions(sketches), "number_a")
        .withColumn(
            "number_b", explode(sequence(col("number_a") + 1, lit(store_count)))
        )
        .join(sketches.toDF("store_b", "b", "number_b"), "number_b")
        .select(
            "store_a",
            "store_b",
            theta_sketch_estimate(theta_union("a", "b", SKETCH_LG_K)).alias(
                "either_estimate"
            ),
            theta_sketch_estimate(theta_intersection("a", "b")).alias(
                "shared_estimate"
            ),
        )
    )
