"""Revenue reconciliation and discount audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from chainring.entities import ORDER_ITEMS, ORDERS
from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    sum_where,
)
from chainring.functions.money import DiscountMode, gross_value, line_value
from chainring.operators.cleaning import is_valid_row, parse_columns
from chainring.operators.joins import salted_join
from chainring.operators.sales import sum_per_order


def _report_multiplicity(raw_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the store report's join fan-out per order ID, or null if no order header is valid."""
    store_counts = stores.groupBy("store_id").agg(count("*").alias("listings"))
    return (
        salted_join(parse_columns(raw_orders, ORDERS), store_counts, "store_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("headers"),
            F.sum(when(is_valid_row(ORDERS), zero_if_null("listings"))).alias(
                "times_reported"
            ),
        )
    )


def reconcile_revenue(
    raw_orders: DataFrame, raw_items: DataFrame, stores: DataFrame
) -> DataFrame:
    """Group raw order lines by the first reason, if any, that the store report excludes them.

    For reported lines, ``value_once`` counts each line once, while ``value_reported`` includes the
    report's join fan-out: once per matching pair of clean order and store rows.
    """
    line_groups = raw_items.groupBy(
        "order_id",
        is_valid_row(ORDER_ITEMS).alias("acceptable"),
        col("discount").isNull().alias("unvalued"),
    ).agg(
        count("*").alias("lines"),
        F.sum(gross_value()).alias("gross_value"),
        F.sum(line_value()).alias("value"),
    )
    times_reported = col("times_reported")
    outcome = (
        when(~col("acceptable"), "line_rejected")
        .when(col("headers").isNull(), "no_order")
        .when(times_reported.isNull(), "order_rejected")
        .when(times_reported == 0, "no_store")
        .when(col("unvalued"), "no_discount")
        .otherwise("reported")
    )
    is_reported = col("outcome") == "reported"
    return cast_decimals_to_double(
        line_groups.join(_report_multiplicity(raw_orders, stores), "order_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.sum("lines").alias("line_count"),
            zero_if_null(F.sum("gross_value")).alias("gross_value"),
            sum_where(is_reported, col("value")).alias("value_once"),
            sum_where(is_reported, col("value") * times_reported).alias(
                "value_reported"
            ),
        )
    )


def compare_discount_interpretations(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each store's revenue under every interpretation of the discount column.

    ``unvalued_gross`` is the revenue each interpretation would gain by treating null discounts as
    0. ``rate_like_share`` is the fraction of positive discounts that are at most 1; a high value
    indicates a store that records discounts as rates rather than monetary amounts.
    """
    discount = col("discount")
    amounts: dict[str, Column] = {
        "per_line": line_value(DiscountMode.PER_LINE),
        "per_unit": line_value(DiscountMode.PER_UNIT),
        "as_rate": line_value(DiscountMode.RATE),
        "unvalued_gross": when(discount.isNull(), gross_value()),
    }
    counts = {
        "discounted": (discount > 0).cast("int"),
        "rate_like": ((discount > 0) & (discount <= 1)).cast("int"),
    }
    return cast_decimals_to_double(
        sum_per_order(orders, items, ["store_id"], amounts | counts)
        .groupBy("store_id")
        .agg(
            *[zero_if_null(F.sum(name)).alias(name) for name in amounts],
            safe_divide(F.sum("rate_like"), F.sum("discounted")).alias(
                "rate_like_share"
            ),
        )
    )
