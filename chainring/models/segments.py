"""Customer segmentation using k-means."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, datediff, lit, log1p, stddev_pop

from chainring.analytics.customers import compute_customer_totals
from chainring.sources.scratch import materialize_with_metric

RFM_COLUMNS = ("recency_days", "order_count", "gross_value")
_SPREAD_EPSILON = 1e-12


def segment_customers(
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    num_segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers on standardised log recency, frequency and monetary value (RFM)."""
    totals = compute_customer_totals(
        orders.filter(col("order_date") <= as_of), items
    ).select(
        "customer_id",
        datediff(lit(as_of), "last_order").alias("recency_days"),
        "order_count",
        col("gross_value").cast("double"),
    )
    log_features = [log1p(name) for name in RFM_COLUMNS]
    customers, moments = materialize_with_metric(
        totals, array(*[array(avg(value), stddev_pop(value)) for value in log_features])
    )
    if all(stddev is None or stddev <= _SPREAD_EPSILON for _, stddev in moments):
        return customers.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev > _SPREAD_EPSILON else lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    points = customers.withColumn("features", array_to_vector(array(*scaled_features)))
    # Spark's default solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    return (
        estimator.setPredictionCol("segment")
        .fit(points)
        .transform(points)
        .drop("features")
    )
