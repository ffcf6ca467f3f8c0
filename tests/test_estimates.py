"""Test estimates against exact results, on inputs large enough that sketches must approximate."""

import math
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, current_date, explode, lit, when

from chainring.analytics import estimates, jobs
from tests.support import assert_same_rows, query_duckdb


def test_period_rollup_deduplicates_customers_across_months(spark):
    customer_ranges = {
        "2023/12": (0, 60_000),
        "2024/01": (30_000, 90_000),
        "2024/02": (80_000, 100_000),
    }
    monthly_dfs = [
        spark.range(*ids).withColumn("order_compet", lit(m))
        for m, ids in customer_ranges.items()
    ]
    orders_df = (
        monthly_dfs[0]
        .union(monthly_dfs[1])
        .union(monthly_dfs[2])
        .withColumnRenamed("id", "customer_id")
    )
    orders_df = orders_df.withColumns(
        {"store_id": lit(1), "order_date": current_date()}
    )
    rows = estimates.estimate_customers_by_period(
        estimates.build_monthly_customer_sketches(orders_df)
    ).collect()
    exact_counts = {
        month: end - start for month, (start, end) in customer_ranges.items()
    }
    exact_counts |= {"2023": 60_000, "2024": 70_000, "all": 100_000}
    assert {row.period: row.customers_estimate for row in rows} == pytest.approx(
        exact_counts, rel=0.05
    )


def test_customers_by_period_on_dirty_data(spark, messy_shop):
    exact_query = """
        SELECT store_id, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([order_compet, order_compet[:4], 'all']) AS period FROM clean_orders)
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    """
    result_df = jobs.approx_customers_by_store_period(spark, messy_shop)
    assert_same_rows(result_df, query_duckdb(messy_shop, exact_query))


def test_overlap_is_within_error_bounds(spark):
    customer_ranges = {
        1: range(200_000),
        2: range(150_000, 260_000),
        5: range(199_000, 201_000),
        9: range(3),
    }
    orders_df = spark.range(260_000).select(
        col("id").alias("customer_id"),
        explode(lit(list(customer_ranges))).alias("store_id"),
    )
    range_predicate = " OR ".join(
        f"store_id = {store} AND customer_id BETWEEN {ids[0]} AND {ids[-1]}"
        for store, ids in customer_ranges.items()
    )
    rows = estimates.estimate_customer_overlap(
        orders_df.filter(range_predicate)
    ).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(customer_ranges, 2))
    for a, b, union_estimate, intersection_estimate in rows:
        intersection_size = len(set(customer_ranges[a]) & set(customer_ranges[b]))
        union_size = (
            len(customer_ranges[a]) + len(customer_ranges[b]) - intersection_size
        )
        assert abs(union_estimate - union_size) <= 0.05 * union_size + 1
        assert (
            abs(intersection_estimate - intersection_size)
            <= 0.1 * intersection_size + 0.005 * union_size + 1
        )


def test_overlap_on_dirty_data(spark, messy_shop):
    exact_query = """
        WITH stores AS (SELECT store_id, list(customer_id) AS ids FROM clean_orders GROUP BY ALL)
        SELECT a.store_id, b.store_id,
               list_unique(a.ids || b.ids), len(list_intersect(a.ids, b.ids))
        FROM stores a JOIN stores b ON a.store_id < b.store_id
    """
    result_df = jobs.approx_store_customer_overlap(spark, messy_shop)
    assert_same_rows(result_df, query_duckdb(messy_shop, exact_query))


def test_best_sellers_are_detected_in_long_tail_distribution(spark):
    bucket = col("id") % 10_000
    product_id = when(bucket < 3300, -1).when(bucket < 3350, -2).when(bucket < 3389, -3)
    items_df = spark.range(500_000).select(
        product_id.otherwise(col("id")).alias("product_id")
    )
    rows = estimates.estimate_best_sellers(items_df).collect()
    counts = {row.product_id: row.lines_estimate for row in rows}
    assert counts == pytest.approx({-1: 165_000, -2: 2_500}, abs=500)
    assert {row.total_lines for row in rows} == {500_000}


def test_best_sellers_on_dirty_data_with_empty_partitions(
    spark, messy_shop, many_tasks
):
    exact_query = (
        "SELECT product_id, count(*), sum(count(*)) OVER () FROM clean_items GROUP BY 1"
    )
    assert_same_rows(
        jobs.approx_best_sellers(spark, messy_shop),
        query_duckdb(messy_shop, exact_query),
    )


def _assert_within_rank_error(row, values):
    values, count = sorted(values), len(values)
    assert row.order_count == count
    for name, quantile in estimates.QUANTILES.items():
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
        assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_quantiles_on_large_input(spark):
    order_ids_df = spark.range(1, 100_001).toDF("order_id")
    orders_df = order_ids_df.withColumns(
        {"store_id": lit(1), "order_date": current_date()}
    )
    items_df = order_ids_df.selectExpr(
        "*", "order_id AS quantity", "order_id AS list_price", "0 AS discount"
    )
    (row,) = estimates.estimate_order_value_quantiles(orders_df, items_df).collect()
    _assert_within_rank_error(row, [n * n for n in range(1, 100_001)])


def test_quantiles_on_dirty_data(spark, messy_shop):
    exact_query = """
        SELECT store_id, year(order_date), order_id, sum(per_line) FROM sales
        WHERE order_date IS NOT NULL AND discount IS NOT NULL
        GROUP BY ALL
    """
    order_values = defaultdict(list)
    for store_id, year, _, value in query_duckdb(messy_shop, exact_query):
        order_values[store_id, year].append(float(value))
    rows = jobs.approx_order_value_quantiles(spark, messy_shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(order_values)
    for row in rows:
        _assert_within_rank_error(row, order_values[row[:2]])
