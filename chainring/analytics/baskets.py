"""Market basket analysis. A basket is the set of products in one order, with no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, size

from chainring.functions.measures import safe_divide
from chainring.operators.graphs import page_rank
from chainring.operators.itemsets import frequent_pairs, frequent_sets, item_counts
from chainring.operators.joins import skew_join
from chainring.sources.scratch import materialize


def _distinct_basket_items(items: DataFrame) -> DataFrame:
    basket_items = items.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    return materialize(basket_items.distinct())


def find_copurchase_pairs(items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find frequent product pairs, with their lift and their confidence in both directions."""
    basket_items = _distinct_basket_items(items)
    pairs = frequent_pairs(basket_items, min_baskets)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, item_counts(basket_items).toDF(side, f"baskets_{side}"), side
        )
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "baskets",
        safe_divide("baskets", "baskets_a").alias("confidence_ab"),
        safe_divide("baskets", "baskets_b").alias("confidence_ba"),
        (
            safe_divide("baskets", "baskets_a")
            * safe_divide(total_baskets, "baskets_b")
        ).alias("lift"),
    )


def find_frequent_itemsets(items: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Find all frequent itemsets of two or more products, listed as comma-separated ids."""
    return frequent_sets(_distinct_basket_items(items), min_baskets).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
    )


def compute_copurchase_pagerank(
    items: DataFrame, min_baskets: int = 3, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared basket count."""
    pairs = frequent_pairs(_distinct_basket_items(items), min_baskets)
    edges = materialize(pairs.withColumnRenamed("baskets", "weight"))
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "product_id")
