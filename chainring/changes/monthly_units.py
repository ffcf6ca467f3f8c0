"""The monthly store report, partitioned by month so updates rewrite only the affected months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chainring.changes.feed import get_latest_records
from chainring.changes.totals import RunningTotals
from chainring.entities import ORDERS
from chainring.operators.cleaning import clean
from chainring.operators.joins import salted_join
from chainring.operators.sales import aggregate_sales
from chainring.plans.gold import UNITS_BY_STORE_MONTH
from chainring.sources.partitioning import Partitioning, by_month
from chainring.sources.scratch import materialize

_GRAIN = UNITS_BY_STORE_MONTH.grain


def _compute_row_deltas(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the net change in clean row count (``rows``) per changed order, store and month."""
    changes = materialize(get_latest_records(records))
    superseded_rows = salted_join(orders, changes, "order_id", "left_semi")
    return (
        superseded_rows.select("order_id", *_GRAIN, lit(-1).alias("rows"))
        .unionByName(
            clean(changes, ORDERS).select("order_id", *_GRAIN, lit(1).alias("rows"))
        )
        .groupBy("order_id", *_GRAIN)
        .agg(F.sum("rows").alias("rows"))
        .filter(col("rows") != 0)
    )


class MonthlyUnits:
    """Units sold per clean store and month, maintained incrementally.

    Each update needs a strictly increasing ``batch_id``. Retrying an update is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stores: DataFrame,
        partitioning: Partitioning | None = None,
    ):
        self._stores = stores
        self._totals = RunningTotals(
            spark,
            path,
            "total_venda_mes bigint, ano_mes_venda string, loja_codigo bigint, Loja string",
            keys=["ano_mes_venda", "loja_codigo", "Loja"],
            partitioning=partitioning or by_month("ano_mes_venda"),
        )

    def rebuild(self, orders: DataFrame, items: DataFrame) -> None:
        self._totals.reset(self._report(aggregate_sales(orders, items, *_GRAIN)))

    def add_lines(self, orders: DataFrame, new_items: DataFrame, batch_id: int) -> list:
        """Add new clean line items to the totals and return the rewritten partitions."""
        return self._totals.add(
            self._report(aggregate_sales(orders, new_items, *_GRAIN)), batch_id
        )

    def apply_changes(
        self, orders: DataFrame, items: DataFrame, records: DataFrame, batch_id: int
    ) -> list:
        """Apply each order's latest record in place of its rows and return the rewritten partitions.

        ``orders`` and ``items`` are the clean rows that the stored report reflects. Only the line
        items of orders whose row count changes in a store and month are aggregated.
        """
        unit_deltas = (
            salted_join(
                items, materialize(_compute_row_deltas(orders, records)), "order_id"
            )
            .groupBy(*_GRAIN)
            .agg(F.sum(col("quantity") * col("rows")).alias("units"))
        )
        return self._totals.add(self._report(unit_deltas), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()

    def _report(self, sales: DataFrame) -> DataFrame:
        return UNITS_BY_STORE_MONTH.build(sales, self._stores)
