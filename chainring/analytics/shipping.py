"""Shipping lead times and on-time performance by store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    desc,
    least,
    lit,
    posexplode,
    product,
    when,
)

from chainring.entities import ORDERS, REJECTED
from chainring.functions.measures import safe_divide, sum_where
from chainring.functions.periods import month_number_to_label, month_number
from chainring.operators.cleaning import clean, parse_columns
from chainring.operators.sales import filter_dated_orders


def compute_shipping_lead_times(orders: DataFrame) -> DataFrame:
    """Compute order-to-shipment lead time statistics, in days, per store and month.

    Negative lead times are counted but excluded from the other statistics. Percentiles are exact
    and come from a histogram with one bin per number of days.
    """
    lead_days = col("delivery_span")
    count = col("count")
    valid_lead_days = when(lead_days >= 0, lead_days)
    valid_count = when(lead_days >= 0, count)
    store_month_window = Window.partitionBy("store_id", "month_no")

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("running") * 100 >= col("total") * percent, valid_lead_days)
        )

    measures = {
        "order_count": F.sum(count),
        "negative_spans": sum_where(lead_days < 0, count),
        "mean_days": safe_divide(F.sum(valid_lead_days * count), F.sum(valid_count)),
        "p50_days": percentile(50),
        "p95_days": percentile(95),
        "max_days": F.max(valid_lead_days),
    }
    return (
        filter_dated_orders(orders)
        .groupBy("store_id", month_number("order_date").alias("month_no"), lead_days)
        .count()
        .withColumn(
            "running", F.sum(valid_count).over(store_month_window.orderBy(lead_days))
        )
        .withColumn("total", F.sum(valid_count).over(store_month_window))
        .groupBy("store_id", "month_no")
        .agg(*[expr.alias(name) for name, expr in measures.items()])
        .select(
            "store_id", month_number_to_label(col("month_no")).alias("month"), *measures
        )
    )


def summarize_on_time_shipping(raw_orders: DataFrame) -> DataFrame:
    """Summarize orders shipped on time, late or with no required date, per store and ship month."""
    days_late = datediff("shipped_date", "required_date")
    measures = {
        "on_time": count_if(days_late <= 0),
        "late": count_if(days_late > 0),
        "no_promise": count_if(days_late.isNull()),
        "on_time_share": safe_divide(count_if(days_late <= 0), F.count(days_late)),
        "mean_days_late": avg(when(days_late > 0, days_late)),
    }
    return (
        clean(raw_orders, ORDERS, keep_required_date=True)
        .groupBy("store_id", month_number("shipped_date").alias("month_no"))
        .agg(*[expr.alias(name) for name, expr in measures.items()])
        .select(
            "store_id", month_number_to_label(col("month_no")).alias("month"), *measures
        )
    )


def _order_open_intervals(raw_orders: DataFrame) -> DataFrame:
    """Return the ``opens`` and ``closes`` dates per order and store (null ``closes`` if open).

    The close date is the first ship date, clamped to be no earlier than the open date. Rejected
    orders that never shipped are excluded.
    """
    open_date = F.min("order_date")
    first_ship_date = F.min("shipped_date")
    return (
        parse_columns(raw_orders, ORDERS)
        .dropna(subset=["order_id", "store_id", "order_date"])
        .groupBy("order_id", "store_id")
        .agg(
            open_date.alias("opens"),
            when(first_ship_date < open_date, open_date)
            .otherwise(first_ship_date)
            .alias("closes"),
            F.max(col("order_status").eqNullSafe(REJECTED)).alias("rejected"),
        )
        .filter(col("closes").isNotNull() | ~col("rejected"))
    )


def compute_order_backlog(raw_orders: DataFrame) -> DataFrame:
    """Count each store's unshipped orders on every day that an order opens or closes.

    The backlog is a running sum of these events, which avoids exploding orders to one row per day.
    """
    is_open_event = col("event") == 0
    daily_window = Window.partitionBy("store_id").orderBy("day")
    return (
        _order_open_intervals(raw_orders)
        .select("store_id", posexplode(array("opens", "closes")).alias("event", "day"))
        .filter(col("day").isNotNull())
        .groupBy("store_id", "day")
        .agg(
            count_if(is_open_event).alias("opened"),
            count_if(~is_open_event).alias("closed"),
        )
        .withColumn("backlog", F.sum(col("opened") - col("closed")).over(daily_window))
    )


def compute_shipping_curve(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of each store's orders that ship within N days (Kaplan-Meier).

    Using only shipped orders understates lead times when slow orders are still open. Open orders
    are therefore right-censored: they count as ``waiting`` up to their age on ``as_of``.
    """
    duration_days = datediff(least("closes", lit(as_of)), "opens").alias("days")
    store_window = Window.partitionBy("store_id")
    survival = product(1 - safe_divide("shipped", "waiting")).over(
        store_window.orderBy("days")
    )
    return (
        _order_open_intervals(raw_orders)
        .filter(col("opens") <= as_of)
        .groupBy("store_id", duration_days)
        .agg(
            F.count("*").alias("orders"),
            count_if(col("closes") <= as_of).alias("shipped"),
        )
        .withColumn("waiting", F.sum("orders").over(store_window.orderBy(desc("days"))))
        .filter(col("shipped") > 0)
        .select(
            "store_id",
            "days",
            "waiting",
            "shipped",
            (1 - survival).alias("shipped_share"),
        )
    )
