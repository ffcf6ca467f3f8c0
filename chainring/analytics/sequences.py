"""Purchase sequence analysis.

Only distinct dates and categories are collected per customer, with partial aggregation before the
shuffle. Even for a hot account, the date range and the number of categories bound the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from chainring.functions.measures import safe_divide, sum_where
from chainring.operators.joins import find_hot_keys, salted_join, skew_join
from chainring.operators.sales import (
    filter_dated_orders,
    line_sales,
    product_categories,
)
from chainring.operators.windows import holds_median
from chainring.sources.scratch import materialize


def _category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    sales = line_sales(filter_dated_orders(orders), items, "customer_id", "order_date")
    hot_keys = find_hot_keys(items, "product_id")
    return salted_join(sales, product_categories(products), "product_id", hot=hot_keys)


def compute_category_transitions(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count transitions between all category pairs on a customer's consecutive purchase dates."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    outgoing_transitions = F.sum("moves").over(Window.partitionBy("from_category"))
    return (
        _category_sales(orders, items, products)
        .groupBy("customer_id", "order_date")
        .agg(collect_set("category_id").alias("bought"))
        .select(
            "bought",
            lead("bought").over(customer_window).alias("bought_next"),
            datediff(lead("order_date").over(customer_window), "order_date").alias(
                "gap"
            ),
        )
        .withColumn("from_category", explode("bought"))
        .withColumn("to_category", explode("bought_next"))
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("moves"), avg("gap").alias("mean_gap_days"))
        .withColumn("move_share", safe_divide("moves", outgoing_transitions))
    )


def mine_sequential_patterns(
    orders: DataFrame, items: DataFrame, products: DataFrame, min_percent: int = 2
) -> DataFrame:
    """Find frequent sequences of two or three categories bought on strictly increasing dates.

    A customer supports a sequence if and only if a greedy match succeeds: the earliest purchase of
    the first category, the next purchase of the second, and any later purchase of the third. Only
    the purchase matched as the second step emits the sequence, so each customer is counted once.
    """
    purchase_dates = materialize(
        _category_sales(orders, items, products)
        .groupBy("customer_id", "category_id")
        .agg(sort_array(collect_set("order_date")).alias("days"))
    )
    total_customers = purchase_dates.agg(count_distinct("customer_id")).first()[0]
    category_span = struct(
        "category_id", array_min("days").alias("first"), array_max("days").alias("last")
    )
    day = col("day")
    previous_day = get("days", col("position") - 1)
    first_step_spans = F.filter(
        "spans",
        lambda s: (s["first"] < day)
        & (previous_day.isNull() | (s["first"] >= previous_day)),
    )
    third_step_spans = F.filter("spans", lambda s: s["last"] > day)
    first = "first_category"
    second = "second_category"
    third = "third_category"

    def find_frequent(df: DataFrame, *step_cols: str) -> DataFrame:
        counts = df.groupBy(*step_cols).agg(count("*").alias("customers"))
        return counts.filter(col("customers") * 100 >= total_customers * min_percent)

    candidates = materialize(
        skew_join(
            purchase_dates,
            find_frequent(purchase_dates, "category_id"),
            "category_id",
            "left_semi",
        )
        .withColumn(
            "spans", collect_list(category_span).over(Window.partitionBy("customer_id"))
        )
        .select("*", posexplode("days").alias("position", "day"))
        .select(
            first_step_spans["category_id"].alias("firsts"),
            col("category_id").alias(second),
            third_step_spans["category_id"].alias("thirds"),
        )
    )
    pairs = materialize(
        find_frequent(candidates.withColumn(first, explode("firsts")), first, second)
    )
    # Apriori pruning: a triple can only be frequent if its prefix and suffix pairs are.
    predecessors = pairs.groupBy(second).agg(collect_list(first).alias("leading"))
    successors = (
        pairs.groupBy(first).agg(collect_list(second)).toDF(second, "following")
    )
    triples = (
        skew_join(candidates, predecessors.join(successors, second), second)
        .withColumn("thirds", array_intersect("thirds", "following"))
        .withColumn(first, explode(array_intersect("firsts", "leading")))
        .withColumn(third, explode("thirds"))
    )
    return (
        find_frequent(triples, first, second, third)
        .unionByName(pairs, allowMissingColumns=True)
        .withColumn("support", safe_divide("customers", lit(total_customers)))
    )


def compute_repurchase_cycles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's buyers, repeat buyers and exact median days between purchases."""
    purchase_window = Window.partitionBy("customer_id", "product_id").orderBy(
        "order_date"
    )
    # A first purchase has a null gap, so the histogram's null bin counts a product's buyers.
    histogram = (
        line_sales(filter_dated_orders(orders), items, "customer_id", "order_date")
        .select("customer_id", "product_id", "order_date")
        .distinct()
        .select(
            "product_id",
            datediff("order_date", lag("order_date").over(purchase_window)).alias(
                "gap"
            ),
            (row_number().over(purchase_window) == 2).alias("is_second"),
        )
        .groupBy("product_id", "gap")
        .agg(
            count("*").alias("purchases"),
            count_if("is_second").alias("second_purchases"),
        )
        .withColumn("gaps", when(col("gap").isNull(), 0).otherwise(col("purchases")))
    )
    product_window = Window.partitionBy("product_id")
    running_count = F.sum("gaps").over(product_window.orderBy("gap"))
    total_count = F.sum("gaps").over(product_window)
    median_candidate = when(
        holds_median(col("gaps"), running_count, total_count), col("gap")
    )
    return (
        histogram.withColumn("middle", median_candidate)
        .groupBy("product_id")
        .agg(
            sum_where(col("gap").isNull(), col("purchases")).alias("buyers"),
            F.sum("second_purchases").alias("repeat_buyers"),
            F.sum("gaps").alias("gap_count"),
            ((F.min("middle") + F.max("middle")) / 2).alias("median_gap_days"),
        )
    )
