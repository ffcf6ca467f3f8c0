"""Feature flags that affect the contents of the published tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column

from chainring.functions.money import DiscountMode, line_value
from chainring.sources.folders import make_folder, partition_values
from chainring.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes to the existing calculations. Each is off by default, as it changes results.

    Attributes:
        keep_required_date: Keep the required date in silver orders instead of overwriting it with
            the shipped date.
        discount_mode: Apply one discount mode to all revenue reports, overriding their defaults.
        null_discount_as_zero: Count lines with a null discount at full price instead of excluding
            them from revenue.
    """

    keep_required_date: bool = False
    discount_mode: DiscountMode | None = None
    null_discount_as_zero: bool = False

    def line_value(self, default_mode: DiscountMode) -> Column:
        """Return the line value expression, using the report's discount mode unless overridden."""
        return line_value(
            self.discount_mode or default_mode, self.null_discount_as_zero
        )

    def note_in(self, warehouse: Warehouse) -> None:
        """Persist the flags used by a refresh, for subsequent reports and updates."""
        for flag in fields(self):
            if value := getattr(self, flag.name):
                make_folder(
                    warehouse.spark, f"{warehouse.updates_folder()}/{flag.name}={value}"
                )

    @classmethod
    def noted_in(cls, warehouse: Warehouse) -> Corrections:
        """Load the flags used by the warehouse's latest refresh."""
        spark = warehouse.spark
        path = warehouse.updates_folder()
        keep_date, modes, null_as_zero = (
            partition_values(spark, path, flag.name) for flag in fields(cls)
        )
        return cls(
            bool(keep_date), DiscountMode(*modes) if modes else None, bool(null_as_zero)
        )


NO_CORRECTIONS = Corrections()
