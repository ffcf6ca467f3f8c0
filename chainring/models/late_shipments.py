"""Predict the probability that an order ships after its required date."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    datediff,
    dayofyear,
    log1p,
    signum,
    sin,
    when,
)

from chainring.entities import ORDERS
from chainring.functions.measures import zero_if_null
from chainring.models.logistic import fit_logistic_regression
from chainring.operators.cleaning import clean
from chainring.operators.joins import min_per_key, skew_join
from chainring.sources.scratch import materialize_with_metric

# Pseudo-count of orders used to shrink each store's lead time towards the chain-wide mean.
_PRIOR_ORDERS = 10


def _log_days_until(date_col: str) -> Column:
    """Return the signed log of the days from ``order_date`` to ``date_col``.

    This keeps durations distinct while limiting the effect of outliers such as a mistyped century.
    """
    days = datediff(date_col, "order_date")
    return signum(days) * log1p(F.abs(days))


def predict_late_probability(
    raw_orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders placed before ``cutoff`` and score the remaining orders.

    Uses only features available at order time: promised lead time, the store's historical lead
    time, seasonality and order size. ``is_late`` holds the observed outcome.
    """
    dated_orders = clean(raw_orders, ORDERS, keep_required_date=True).dropna(
        subset=["order_date", "required_date"]
    )
    headers = min_per_key(dated_orders, "order_id", "store_id", *ORDERS.parsed)
    order_sizes = items.groupBy("order_id").agg(
        count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    is_training = col("order_date") < cutoff
    log_lead_time = _log_days_until("shipped_date")
    orders, chain_mean = materialize_with_metric(
        headers.join(order_sizes, "order_id", "left"),
        zero_if_null(avg(when(is_training, log_lead_time))),
    )
    store_effect = F.sum(log_lead_time - chain_mean) / (count("*") + _PRIOR_ORDERS)
    stores = (
        orders.filter(is_training)
        .groupBy("store_id")
        .agg(store_effect.alias("store_pace"))
    )
    orders = skew_join(orders, stores, "store_id", "left").withColumn(
        "is_late", col("shipped_date") > col("required_date")
    )
    seasonal_angle = dayofyear("order_date") * (2 * math.pi / 365.25)
    features = [
        _log_days_until("required_date"),
        zero_if_null("store_pace"),
        sin(seasonal_angle),
        cos(seasonal_angle),
        log1p(zero_if_null("lines")),
        log1p(zero_if_null("units")),
    ]
    probability = fit_logistic_regression(
        orders.filter(is_training), features, "is_late"
    )
    return orders.filter(~is_training).select(
        "order_id", "is_late", probability.alias("probability")
    )
