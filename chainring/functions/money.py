"""Order line amounts computed from the quantity, list_price and discount columns.

Amounts stay decimal, so sums and rankings do not depend on summation order.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from chainring.functions.measures import safe_divide


class DiscountMode(StrEnum):
    """How the discount column is interpreted."""

    PER_LINE = "per_line"
    """A fixed amount deducted once per line."""

    PER_UNIT = "per_unit"
    """A fixed amount deducted per unit."""

    RATE = "rate"
    """A fraction of the price if in [0, 1]; otherwise a fixed amount deducted once per line."""


def gross_value() -> Column:
    """Return the line amount before discount."""
    return col("quantity") * col("list_price")


def line_value(
    mode: DiscountMode | str = DiscountMode.PER_LINE,
    null_discount_as_zero: bool = False,
) -> Column:
    """Return the net line amount. A null discount yields null unless ``null_discount_as_zero``."""
    discount = col("discount")
    if null_discount_as_zero:
        discount = coalesce(discount, lit(0))
    per_line_net = gross_value() - discount
    match DiscountMode(mode):
        case DiscountMode.PER_LINE:
            return per_line_net
        case DiscountMode.PER_UNIT:
            return col("quantity") * (col("list_price") - discount)
        case DiscountMode.RATE:
            rate_net = gross_value() * (1 - discount)
            return when(discount.between(0, 1), rate_net).otherwise(per_line_net)


def discount_percentage() -> Column:
    """Return the discount as a percentage of the unit price, or 0 if the price is 0 or null."""
    return when(
        col("list_price") != 0, safe_divide("discount", "list_price") * 100
    ).otherwise(0.0)
