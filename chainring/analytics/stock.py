"""Stock valuation, days of cover, replenishment and allocation.

A position is one product in one store. It may have multiple stock rows, which sum to ``on_hand``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    every,
    greatest,
    isnull,
    last,
    lead,
    least,
    lit,
    sqrt,
    when,
)

from chainring.entities import IN_WORK, ORDERS, PLACED
from chainring.functions.measures import (
    cast_decimals_to_double,
    zero_if_null,
    safe_divide,
    sum_where,
)
from chainring.operators.cleaning import parse_columns
from chainring.operators.joins import salted_join, skew_join
from chainring.operators.sales import (
    select_product_attributes,
    line_sales,
    aggregate_sales,
)
from chainring.operators.windows import SlicedWindow

POSITION_KEYS = ["store_id", "product_id"]
DEMAND_WINDOW_DAYS = 90


def _aggregate_stock_positions(stocks: DataFrame) -> DataFrame:
    return stocks.groupBy(*POSITION_KEYS).agg(F.sum("quantity").alias("on_hand"))


def _available_units() -> Column:
    """Return a position's available units, treating a negative or null balance as 0."""
    return greatest("on_hand", lit(0))


def _is_recent(snapshot_date: date) -> Column:
    return col("order_date").between(
        snapshot_date - timedelta(DEMAND_WINDOW_DAYS - 1), snapshot_date
    )


def compute_stock_valuation(stocks: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock units and value per store and category at each product's highest list price."""
    product_prices = (
        select_product_attributes(products, "category_id", "list_price")
        .groupBy("product_id")
        .agg(
            F.min("category_id").alias("category_id"),
            F.max("list_price").alias("price"),
        )
    )
    return cast_decimals_to_double(
        skew_join(
            _aggregate_stock_positions(stocks), product_prices, "product_id", "left"
        )
        .groupBy("store_id", "category_id")
        .agg(
            count("*").alias("positions"),
            count_if(col("on_hand") <= 0).alias("empty_positions"),
            F.sum(_available_units()).alias("units"),
            sum_where(col("price").isNull(), _available_units()).alias(
                "unpriced_units"
            ),
            zero_if_null(F.sum(_available_units() * col("price"))).alias("stock_value"),
        )
    )


def compute_days_of_cover(
    orders: DataFrame, items: DataFrame, stocks: DataFrame, snapshot_date: date
) -> DataFrame:
    """Compute days of cover per position from sales in the 90 days ending on ``snapshot_date``.

    Positions with recent sales but no stock rows are included. Cover is null for positions with no
    recent sales.
    """
    position_sales = (
        line_sales(orders, items, "store_id", "order_date")
        .groupBy(*POSITION_KEYS)
        .agg(
            F.sum(when(_is_recent(snapshot_date), col("units"))).alias("units_90d"),
            F.max("order_date").alias("last_sold"),
        )
    )
    return (
        _aggregate_stock_positions(stocks)
        .join(position_sales, POSITION_KEYS, "full")
        .dropna("all", subset=["on_hand", "units_90d"])
        .select(
            *POSITION_KEYS,
            zero_if_null("on_hand").alias("on_hand"),
            zero_if_null("units_90d").alias("units_90d"),
            safe_divide(_available_units() * DEMAND_WINDOW_DAYS, "units_90d").alias(
                "days_of_cover"
            ),
            "last_sold",
        )
    )


def compute_reorder_points(
    orders: DataFrame,
    items: DataFrame,
    stocks: DataFrame,
    snapshot_date: date,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute the reorder point for each position with recent sales.

    The reorder point is mean demand over ``lead_days`` plus ``safety_factor`` standard deviations
    of that demand, estimated from daily units in the 90 days ending on ``snapshot_date``. Days
    without sales count as 0.
    """
    units = col("units").cast("double")
    mean = F.sum(units) / DEMAND_WINDOW_DAYS
    variance = greatest(F.sum(units * units) / DEMAND_WINDOW_DAYS - mean * mean, lit(0))
    reorder_point = lead_days * mean + safety_factor * sqrt(lead_days * variance)
    return (
        aggregate_sales(
            orders.filter(_is_recent(snapshot_date)),
            items,
            *POSITION_KEYS,
            "order_date",
        )
        .groupBy(*POSITION_KEYS)
        .agg(mean.alias("daily_units"), reorder_point.alias("reorder_point"))
        .join(_aggregate_stock_positions(stocks), POSITION_KEYS, "left")
        .select(
            *POSITION_KEYS,
            _available_units().alias("available"),
            "daily_units",
            "reorder_point",
        )
        .withColumn("needs_reorder", col("available") < col("reorder_point"))
    )


def plan_stock_transfers(
    orders: DataFrame, items: DataFrame, stocks: DataFrame, snapshot_date: date
) -> DataFrame:
    """Plan transfers of each product from stores with over 90 days of cover to stores with less.

    Surpluses are matched to deficits, largest first. Their running totals are merged into one
    sorted sequence, and each interval between consecutive totals is one transfer. This avoids a
    cross join of source and destination stores; each window partition has one row per store.
    """
    surplus = col("surplus")
    store_id = col("store_id")
    priority_window = Window.partitionBy("product_id").orderBy(
        F.abs(surplus).desc(), store_id
    )
    cumulative_surplus = F.sum(greatest(surplus, lit(0))).over(priority_window)
    cumulative_deficit = F.sum(greatest(-surplus, lit(0))).over(priority_window)
    reverse_window = Window.partitionBy("product_id").orderBy(desc("end"))
    return (
        compute_days_of_cover(
            orders.filter(_is_recent(snapshot_date)), items, stocks, snapshot_date
        )
        .withColumn("surplus", _available_units() - col("units_90d"))
        .filter(surplus != 0)
        .withColumn(
            "end", when(surplus > 0, cumulative_surplus).otherwise(cumulative_deficit)
        )
        .select(
            "product_id",
            last(when(surplus > 0, store_id), True)
            .over(reverse_window)
            .alias("from_store"),
            last(when(surplus < 0, store_id), True)
            .over(reverse_window)
            .alias("to_store"),
            (col("end") - lead("end", default=0).over(reverse_window)).alias("units"),
        )
        .dropna()
        .filter(col("units") > 0)
    )


def _open_orders(raw_orders: DataFrame) -> DataFrame:
    """Return orders whose rows are all unshipped and have status ``PLACED`` or ``IN_WORK``."""
    is_pending = (
        col("order_status").isin(PLACED, IN_WORK) & col("shipped_date").isNull()
    )
    return (
        parse_columns(raw_orders, ORDERS)
        .dropna(subset=["order_id", "store_id"])
        .groupBy("order_id")
        .agg(
            F.min("store_id").alias("store_id"),
            F.min("order_date").alias("order_date"),
            every(is_pending.eqNullSafe(True)).alias("is_open"),
        )
        .filter("is_open")
    )


def allocate_stock(
    raw_orders: DataFrame, items: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Allocate each position's stock to the store's open orders, FIFO with undated orders last."""
    demand = (
        salted_join(items, _open_orders(raw_orders), "order_id", spread_by="product_id")
        .groupBy(
            *POSITION_KEYS,
            isnull("order_date").alias("undated"),
            "order_date",
            "order_id",
        )
        .agg(F.sum("quantity").alias("wanted"))
    )
    fifo_window = SlicedWindow(POSITION_KEYS, ["undated", "order_date", "order_id"])
    requested = col("wanted")
    cumulative_demand = fifo_window.running_sum(fifo_window.slice(demand), requested)
    remaining_stock = greatest(
        _available_units() - (col("running") - requested), lit(0)
    )
    return (
        skew_join(
            cumulative_demand, _aggregate_stock_positions(stocks), POSITION_KEYS, "left"
        )
        .withColumn("allocated", least(requested, remaining_stock))
        .select("order_id", "product_id", "store_id", "wanted", "allocated")
        .withColumn("shortfall", requested - col("allocated"))
    )
