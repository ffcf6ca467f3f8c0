"""Monthly demand forecasts: chain-wide trend and seasonality scaled by recent store levels."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    col,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from chainring.functions.measures import (
    zero_if_null,
    safe_divide,
    sum_where,
    sum_columns,
)
from chainring.functions.periods import month_label, month_number
from chainring.operators.sales import filter_dated_orders, order_sales
from chainring.sources.scratch import materialize_with_metric

# Monthly exponential decay factors: short for the store level, long for everything else.
_SHORT_MEMORY, _LONG_MEMORY = 0.85, 0.98
# Orders start to count as bulk at roughly this multiple of the mean units per order.
_BULK_ORDER_THRESHOLD = 10


def _fit_chain_curve(
    observed_months: np.ndarray, units: np.ndarray, months: np.ndarray
) -> np.ndarray:
    """Fit a trend and two annual harmonics to chain-wide totals, and evaluate at ``months``.

    The trend is damped over the years, so an outlier date cannot skew the fit or cause overflow.
    """
    if not len(observed_months):
        return np.ones(len(months))

    def build_design_matrix(month: np.ndarray) -> np.ndarray:
        angle = month * (2 * np.pi / 12)
        trend = 5 * np.arcsinh((month - observed_months.max()) / 60)
        fourier_terms = [
            func(angle * harmonic) for harmonic in (1, 2) for func in (np.sin, np.cos)
        ]
        return np.column_stack([np.ones(len(month)), trend, *fourier_terms])

    inputs = build_design_matrix(observed_months)
    recency_weights = _LONG_MEMORY ** (observed_months.max() - observed_months)
    # High-volume months get more weight. The ridge penalty flattens the curve for short histories.
    weighted = inputs.T * (
        recency_weights * units / np.average(units, weights=recency_weights)
    )
    penalty = np.diag([0.0, *[0.3] * (inputs.shape[1] - 1)])
    coefficients = np.linalg.solve(
        weighted @ inputs + penalty, weighted @ np.log(units)
    )
    return np.exp(build_design_matrix(months) @ coefficients)


def _aggregate_store_months(
    orders: DataFrame, items: DataFrame, start: date
) -> DataFrame:
    """Sum units ``sold`` per store and ``month``, split into ``steady`` and ``bulk`` components.

    A typical order is almost entirely steady demand, while a fleet order is mostly bulk. Months
    are offsets from the month of ``start``, so historical months are negative.
    """
    sales = order_sales(filter_dated_orders(orders), items, "store_id", "month_no")
    month = (col("month_no") - month_number(lit(start))).alias("month")
    units = col("units")
    count = col("count")
    is_past = col("month") < 0
    order_sizes, mean_order_size = materialize_with_metric(
        sales.groupBy("store_id", month, "units").count(),
        safe_divide(sum_where(is_past, units * count), sum_where(is_past, count)),
    )
    scale = _BULK_ORDER_THRESHOLD * (mean_order_size or 1)
    steady = scale * asinh(units / scale)
    return order_sizes.groupBy("store_id", "month").agg(
        F.sum(units * count).alias("sold"),
        F.sum(steady * count).alias("steady"),
        F.sum(greatest(units - steady, lit(0)) * count).alias("bulk"),
    )


def _exponentially_weighted_sum(units_col: str, decay: float) -> Column:
    """Sum ``units_col`` over historical months, discounted by a factor of ``decay`` per month."""
    return F.sum(when(col("month") < 0, col(units_col) * F.pow(decay, -col("month"))))


def _store_level(observed_months: np.ndarray, past_curve: np.ndarray) -> Column:
    """Aggregate a store's steady units relative to the chain-wide curve since its first sale."""
    weighted_curve = past_curve * _SHORT_MEMORY ** np.arange(len(past_curve), 0, -1)
    suffix_sums = np.cumsum(weighted_curve[::-1])[-1 - observed_months]
    expected = map_from_arrays(
        lit([0, *observed_months.tolist()]), lit([0.0, *suffix_sums.tolist()])
    )
    return zero_if_null(
        safe_divide(
            _exponentially_weighted_sum("steady", _SHORT_MEMORY),
            expected[F.min("month")],
        )
    )


def _bulk_share(
    recency_weights: np.ndarray, steady: np.ndarray, bulk: np.ndarray
) -> Column:
    """Aggregate the bulk-to-steady ratio, smoothed with chain totals since bulk orders are rare."""
    store_bulk, store_steady = (
        _exponentially_weighted_sum(name, _LONG_MEMORY) for name in ("bulk", "steady")
    )
    return zero_if_null(
        safe_divide(
            store_bulk + float(recency_weights @ bulk),
            store_steady + float(recency_weights @ steady),
        )
    )


def forecast_store_demand(
    orders: DataFrame, items: DataFrame, start: date, horizon: int = 6
) -> DataFrame:
    """Forecast units for each store with sales history, from the month of ``start`` onwards.

    Uses the full history with exponentially decaying weights. Store-level data is too noisy to
    estimate seasonality, so the curve is fitted to chain-wide monthly totals, the only rows
    collected to the driver. A fleet order is a poor predictor of the next month, so bulk units are
    added back at their long-run share. ``actual_units`` holds the observed sales.
    """
    monthly_sales = _aggregate_store_months(orders, items, start)
    month = col("month")
    chain_totals = (
        monthly_sales.filter(month < 0)
        .groupBy(month)
        .agg(*sum_columns("steady", "bulk"))
        .collect()
    )
    observed_months, steady, bulk = np.array(sorted(chain_totals)).reshape(-1, 3).T
    observed_months = observed_months.astype(int)
    curve = _fit_chain_curve(
        observed_months, steady, np.arange(observed_months.min(initial=0), horizon)
    )
    uplift = 1 + _bulk_share(_LONG_MEMORY**-observed_months, steady, bulk)
    level = _store_level(observed_months, curve[:-horizon]) * uplift
    forecasts = [
        struct(
            month_label(add_months(lit(start), months_ahead)).alias("month"),
            sum_where(month == months_ahead, col("sold")).alias("actual_units"),
            (level * float(chain_units)).alias("forecast_units"),
        )
        for months_ahead, chain_units in enumerate(curve[-horizon:])
    ]
    return (
        monthly_sales.groupBy("store_id")
        .agg((F.min(month) < 0).alias("has_past"), array(*forecasts).alias("forecasts"))
        .filter("has_past")
        .select("store_id", inline("forecasts"))
    )
