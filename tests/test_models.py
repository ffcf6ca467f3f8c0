"""Test each model against simple baselines on holdout data, and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, regexp_replace, upper, when

from chainring.entities import ORDER_ITEMS, ORDERS, PRODUCTS
from chainring.models.categories import predict_categories
from chainring.models.demand import forecast_store_demand
from chainring.models.late_shipments import predict_late_probability
from chainring.models.repurchase import predict_repurchase_probability
from chainring.models.segments import segment_customers
from chainring.sources.raw import Source
from tests.support import assert_same_rows, data_folder, create_df, query_duckdb

MIDYEAR = date(2024, 7, 1)


@pytest.fixture
def shop():
    return data_folder("sf0.01")


def _brier_score(probabilities, labels) -> float:
    return float(((probabilities - labels.astype(float)) ** 2).mean())


def _roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def _purchases_by_customer(folder: str, condition: str) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM sales WHERE {condition}"
    for customer, product in query_duckdb(folder, query):
        purchases[customer].add(product)
    return purchases


def _rank_by_popularity(purchases: dict[int, set[int]]) -> list[int]:
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    return sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))


def _collect_recommendations(df) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(df.collect()):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


@pytest.mark.parametrize("customers", [1, 2, 5])
def test_segmentation_handles_fewer_customers_than_segments(
    spark, messy_shop, customers
):
    orders, items = Source(spark, messy_shop).clean(ORDERS, ORDER_ITEMS)
    rows = segment_customers(
        orders.where(col("customer_id") <= customers), items, MIDYEAR
    ).collect()
    assert sorted(row.segment for row in rows) == list(range(customers))


@pytest.mark.parametrize("first_day", ["2024-01-01", "2024-04-01"])
def test_repurchase_model_learns_from_short_history(spark, first_day):
    (orders,) = Source(spark, data_folder("sf0.1")).clean(ORDERS)
    scored = predict_repurchase_probability(
        orders.where(col("order_date") >= first_day), MIDYEAR
    ).toPandas()
    labels = scored.repurchased
    assert _brier_score(scored.probability, labels) < _brier_score(
        labels.mean(), labels
    )
    recency_auc = _roc_auc(pd.to_datetime(scored.last_order), labels)
    assert _roc_auc(scored.probability, labels) >= recency_auc - 0.03


def test_repurchase_model_has_no_leakage_from_future_orders(spark, messy_shop):
    (orders,) = Source(spark, messy_shop).clean(ORDERS)
    without_future_df = predict_repurchase_probability(
        orders.where(col("order_date") < MIDYEAR), MIDYEAR
    )
    with_future_df = predict_repurchase_probability(orders, MIDYEAR)
    assert_same_rows(
        with_future_df.drop("repurchased"), without_future_df.drop("repurchased")
    )


def test_late_probability_decreases_with_longer_lead_time(spark, shop):
    source = Source(spark, shop)
    order_date = date(2024, 3, 1)
    required_dates = {
        -days: str(order_date + timedelta(days)) for days in (60, 90, 300)
    }
    extra_orders = [
        (n, 1, 4, str(order_date), required, "2024-03-02", 1, 1)
        for n, required in required_dates.items()
    ]
    raw_orders = source.raw(ORDERS).union(create_df(spark, ORDERS.schema, extra_orders))
    scored = predict_late_probability(
        raw_orders, *source.clean(ORDER_ITEMS), date(2024, 1, 1)
    ).where("order_id < 0")
    probabilities = dict(scored.select("order_id", "probability").collect())
    assert probabilities[-60] > probabilities[-90] > probabilities[-300]


def test_late_shipment_model_has_no_target_leakage(spark):
    source = Source(spark, data_folder("sf0.001"))
    cutoff = date(2024, 1, 1)
    raw_orders, (items,) = source.raw(ORDERS), source.clean(ORDER_ITEMS)
    expected = (
        predict_late_probability(raw_orders, items, cutoff).drop("is_late").collect()
    )
    is_scored = col("order_id").isin([row.order_id for row in expected])
    shipped_date = col("shipped_date")
    delayed_date = when(
        is_scored, regexp_replace(shipped_date, "^2024", "2028")
    ).otherwise(shipped_date)
    actual_df = predict_late_probability(
        raw_orders.withColumn("shipped_date", delayed_date), items, cutoff
    )
    assert_same_rows(actual_df.drop("is_late"), expected)


def _mean_forecast(spark, sales: list[tuple[int, date, int]]) -> dict[int, float]:
    headers = [(n, store, day) for n, (store, day, _) in enumerate(sales)]
    lines = [
        (n, 1, 1, units, Decimal(1), None) for n, (_, _, units) in enumerate(sales)
    ]
    orders = create_df(
        spark, "order_id bigint, store_id bigint, order_date date", headers
    )
    forecast = forecast_store_demand(
        orders, create_df(spark, ORDER_ITEMS.schema, lines), MIDYEAR, horizon=12
    )
    return dict(forecast.groupBy("store_id").avg("forecast_units").collect())


STEADY_SALES = [(1, date(2022 + n // 12, n % 12 + 1, 5), 2) for n in range(30)] * 50


def test_forecast_includes_old_sales_and_tolerates_outlier_dates(spark):
    old_sales = [(2, date(2020, month, 5), 2) for month in range(1, 13)] * 50
    outliers = [(1, date(1900, 1, 1), 3), (3, date(1, 1, 1), 7)]
    forecast = _mean_forecast(spark, STEADY_SALES + old_sales + outliers)
    assert forecast[1] == pytest.approx(100, rel=0.05)
    assert 0 < forecast[2] < 1 and forecast[3] == 0
    assert 0 <= _mean_forecast(spark, outliers)[1] < 1


def test_forecast_includes_all_units_of_bulk_order(spark):
    forecasts = [
        _mean_forecast(spark, [*STEADY_SALES, (1, date(2023, 4, 9), units)])[1]
        for units in (3000, 6000)
    ]
    assert forecasts == pytest.approx([200, 300], rel=0.2)


def test_forecast_has_no_leakage_from_future_sales(spark, messy_shop):
    orders, items = Source(spark, messy_shop).clean(ORDERS, ORDER_ITEMS)
    without_future_df = forecast_store_demand(
        orders.where(col("order_date") < MIDYEAR), items, MIDYEAR
    )
    with_future_df = forecast_store_demand(orders, items, MIDYEAR)
    assert_same_rows(
        with_future_df.drop("actual_units"), without_future_df.drop("actual_units")
    )


def test_category_predictions_ignore_known_category_and_name_case(spark):
    (products,) = Source(spark, data_folder("sf0.001")).clean(PRODUCTS)
    masked_category = when(col("model_year") >= 2024, -1).otherwise(col("category_id"))
    uppercase_name = concat(lit("  "), upper("product_name"))
    modified_products = products.withColumns(
        {"category_id": masked_category, "product_name": uppercase_name}
    )
    assert_same_rows(
        predict_categories(modified_products, 2024).drop("known_category"),
        predict_categories(products, 2024).drop("known_category"),
    )


def test_category_predictions_do_not_broadcast_tables(spark, monkeypatch):
    monkeypatch.setattr("chainring.models.categories.materialize", lambda df: df)
    names = ("road bike", "rain jacket")
    rows = [(n, names[n % 2], 1, n % 2, 2020 + n % 5, Decimal(10)) for n in range(10)]
    predictions = predict_categories(create_df(spark, PRODUCTS.schema, rows), 2024)
    assert_same_rows(predictions, [(4, 0, 0), (9, 1, 1)])
    assert (
        "Broadcast" not in predictions._jdf.queryExecution().executedPlan().toString()
    )
