"""Outlier detection for prices that pass the cleaning rules but are implausible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chainring.functions.measures import cast_decimals_to_double
from chainring.operators.joins import salted_join
from chainring.operators.windows import exact_medians


def find_price_outliers(items: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor``, per product."""
    price = col("list_price")
    median = col("median")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return cast_decimals_to_double(
        salted_join(
            items, exact_medians(items, "product_id", "list_price"), "product_id"
        )
        .filter(direction.isNotNull())
        .select(
            "order_id",
            "item_id",
            "product_id",
            "list_price",
            median.alias("median_price"),
            direction.alias("direction"),
        )
    )
