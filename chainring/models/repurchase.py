"""Predict the probability that a customer orders again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    least,
    lit,
    log1p,
    percentile,
    when,
)

from chainring.models.logistic import fit_logistic_regression
from chainring.operators.sales import filter_dated_orders
from chainring.sources.scratch import materialize

# Weight of each day beyond the training horizon. Discounted because engaged customers return early.
_LATER_DAYS = 0.2


def _build_customer_features(
    order_days: DataFrame, cutoff: Column, horizon: int
) -> DataFrame:
    """Build customer features from before ``cutoff`` and a repurchase label for the horizon."""
    order_date = col("order_date")
    age_days = when(order_date < cutoff, datediff(cutoff, order_date))
    return (
        order_days.filter(order_date < date_add(cutoff, horizon))
        .groupBy("customer_id")
        .agg(
            date_sub(cutoff, F.min(age_days)).alias("last_order"),
            F.max(order_date >= cutoff).alias("repurchased"),
            F.min(age_days).alias("recency"),
            F.max(age_days).alias("tenure"),
            count(age_days).alias("visits"),
            count_if(age_days <= 365).alias("visits_in_year"),
        )
        .filter(col("visits") > 0)
    )


def _compute_horizons(
    order_days: DataFrame, cutoff: Column, months: int
) -> tuple[int, int]:
    """Return the prediction and training horizons in days.

    The training horizon is capped to leave half of the historical visits for building features.
    """
    horizon = datediff(add_months(cutoff, months), cutoff)
    age_counts = order_days.groupBy(datediff(cutoff, "order_date").alias("age")).count()
    median_age = percentile("age", 0.5, col("count")).cast("int")
    return (
        age_counts.filter(col("age") > 0)
        .agg(horizon, least(horizon, median_age))
        .first()
    )


def predict_repurchase_probability(
    orders: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``months`` of ``cutoff``.

    The model trains on an earlier window whose labels are fully observed by the cutoff. With a
    short history, it trains on a shorter horizon and scales the probability up.
    ``repurchased`` holds the observed outcome for model evaluation.
    """
    order_days = materialize(
        filter_dated_orders(orders).select("customer_id", "order_date").distinct()
    )
    horizon, training_horizon = _compute_horizons(order_days, lit(cutoff), months)
    training = _build_customer_features(
        order_days, date_sub(lit(cutoff), training_horizon), training_horizon
    )
    features = [
        *map(log1p, ("recency", "tenure", "visits", "visits_in_year")),
        col("recency") / col("tenure"),
    ]
    churn_probability = 1 - fit_logistic_regression(training, features, "repurchased")
    probability = 1 - churn_probability ** (
        1 + _LATER_DAYS * (horizon - training_horizon) / training_horizon
    )
    return _build_customer_features(order_days, lit(cutoff), horizon).select(
        "customer_id", "last_order", "repurchased", probability.alias("probability")
    )
