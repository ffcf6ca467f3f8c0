"""Cross-column consistency checks on order headers that the cleaning rules do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from chainring.entities import IN_WORK, ORDERS, PLACED, REJECTED, SHIPPED
from chainring.functions.measures import sum_where, sum_columns
from chainring.operators.cleaning import parse_columns


def count_inconsistencies(raw_orders: DataFrame, raw_staffs: DataFrame) -> DataFrame:
    """Count each store's raw order rows and how many of them fail each consistency check.

    Reports include any order with a shipped date, so ``rejected_but_shipped`` orders inflate them
    and ``shipped_without_day`` orders are missing from them.
    """
    status = col("order_status")
    has_shipped_date = col("shipped_date").isNotNull()
    violations = {
        "unknown_status": ~status.isin(PLACED, IN_WORK, REJECTED, SHIPPED)
        | status.isNull(),
        "shipped_without_day": (status == SHIPPED) & ~has_shipped_date,
        "open_but_shipped": status.isin(PLACED, IN_WORK) & has_shipped_date,
        "rejected_but_shipped": (status == REJECTED) & has_shipped_date,
        "shipped_before_ordered": col("shipped_date") < col("order_date"),
        "promised_before_ordered": col("required_date") < col("order_date"),
    }
    counts_by_staff = (
        parse_columns(raw_orders, ORDERS)
        .groupBy("store_id", "staff_id")
        .agg(
            count("*").alias("order_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
        )
    )
    store_staff = raw_staffs.select(
        "store_id", "staff_id", lit(True).alias("posted")
    ).distinct()
    is_unmatched_staff = col("staff_id").isNotNull() & col("posted").isNull()
    return (
        counts_by_staff.join(store_staff, ["store_id", "staff_id"], "left")
        .groupBy("store_id")
        .agg(
            *sum_columns("order_rows", *violations),
            sum_where(is_unmatched_staff, col("order_rows")).alias(
                "seller_not_of_store"
            ),
        )
    )
