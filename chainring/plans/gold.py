"""Gold layer: the four published reports.

Each starts from sales pre-aggregated by its dimension key, so a high-volume store, salesperson or
product contributes only a few rows to the dimension join. All joins are inner: sales without a
matching silver dimension row are dropped, and duplicate dimension rows count them multiple times.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from chainring.entities import (
    CATEGORIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STAFFS,
    STORES,
    Entity,
)
from chainring.functions.measures import (
    cast_decimals_to_double,
    safe_divide,
    sum_columns,
)
from chainring.functions.money import DiscountMode
from chainring.operators.joins import union_all
from chainring.operators.sales import select_product_attributes, aggregate_sales
from chainring.plans.corrections import NO_CORRECTIONS, Corrections
from chainring.sources.scratch import materialize
from chainring.sources.warehouse import Warehouse


def sales_by_store_location(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum revenue by city and state, combining stores in the same city."""
    return (
        sales.join(stores, "store_id")
        .groupBy(col("city").alias("Cidade"), col("state").alias("Estado"))
        .agg(F.sum("revenue").alias("TotalVendas"))
    )


def sales_by_category(
    sales: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    period: Sequence[str] = ("year",),
) -> DataFrame:
    """Sum revenue by category name and period, using charged rather than catalog prices."""
    return (
        sales.join(select_product_attributes(products, "category_id"), "product_id")
        .groupBy("category_id", *period)
        .agg(*sum_columns("revenue"))
        .join(categories, "category_id")
        .groupBy(col("category_name").alias("Categoria"), *period)
        .agg(F.sum("revenue").alias("total_sales"))
    )


def avg_price_by_staff_month(sales: DataFrame, staffs: DataFrame) -> DataFrame:
    """Average line item unit prices by active salesperson and month, unweighted by quantity."""
    return (
        sales.join(staffs, "staff_id")
        .groupBy(
            col("order_compet").alias("ano_mes_venda"),
            col("staff_id").alias("vendedor_codigo"),
            col("first_name").alias("Vendedor"),
        )
        .agg(safe_divide(F.sum("price_sum"), F.sum("lines")).alias("valor_media_venda"))
        .select("valor_media_venda", "ano_mes_venda", "vendedor_codigo", "Vendedor")
    )


def units_by_store_month(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum units sold by store and month."""
    return (
        sales.join(stores, "store_id")
        .groupBy(
            col("order_compet").alias("ano_mes_venda"),
            col("store_id").alias("loja_codigo"),
            col("store_name").alias("Loja"),
        )
        .agg(F.sum("units").alias("total_venda_mes"))
        .select("total_venda_mes", "ano_mes_venda", "loja_codigo", "Loja")
    )


@dataclass(frozen=True)
class Report:
    """Definition of a published report.

    Attributes:
        name: Output table name. Downstream consumers depend on it and on the column names.
        build: Builds the report from aggregated sales and the silver tables of ``dimensions``.
        grain: Grouping columns required in the aggregated sales.
        summed: Measures required in the aggregated sales.
        measure: The report's metric column.
        order: Sort columns, each mapped to ``F.asc`` or ``F.desc``.
        discount_mode: How discounts are applied, if the report sums revenue.
    """

    name: str
    build: Callable[..., DataFrame]
    grain: tuple[str, ...]
    summed: tuple[str, ...]
    dimensions: tuple[Entity, ...]
    measure: str
    order: Mapping[str, Callable[[str], Column]]
    discount_mode: DiscountMode = DiscountMode.PER_LINE

    @property
    def reads(self) -> tuple[Entity, ...]:
        return ORDERS, ORDER_ITEMS, *self.dimensions

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*[direction(name) for name, direction in self.order.items()])

    def store(self, df: DataFrame, warehouse: Warehouse) -> None:
        """Write the report as a table and a Parquet copy, evaluating ``df`` only once."""
        warehouse.gold(self.name).overwrite(self.in_order(cast_decimals_to_double(df)))
        warehouse.gold_copy(self.name).overwrite(
            self.read(warehouse), merge_schema=False
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read and sort the stored report, since multi-file reads do not preserve row order."""
        return self.in_order(warehouse.gold(self.name).read())


SALES_BY_STORE_LOCATION = Report(
    "totalVendasLoja",
    sales_by_store_location,
    grain=("store_id",),
    summed=("revenue",),
    dimensions=(STORES,),
    measure="TotalVendas",
    order={"TotalVendas": desc},
)

SALES_BY_CATEGORY_YEAR = Report(
    "vendaMesAnoCategoria",
    sales_by_category,
    grain=("product_id", "year"),
    summed=("revenue",),
    dimensions=(PRODUCTS, CATEGORIES),
    measure="total_sales",
    order={"year": asc, "Categoria": asc},
    discount_mode=DiscountMode.PER_UNIT,
)

AVG_PRICE_BY_STAFF_MONTH = Report(
    "vendasMesVendedor",
    avg_price_by_staff_month,
    grain=("staff_id", "order_compet"),
    summed=("price_sum", "lines"),
    dimensions=(STAFFS,),
    measure="valor_media_venda",
    order={"ano_mes_venda": asc},
)

UNITS_BY_STORE_MONTH = Report(
    "vendasMesLoja",
    units_by_store_month,
    grain=("store_id", "order_compet"),
    summed=("units",),
    dimensions=(STORES,),
    measure="total_venda_mes",
    order={"total_venda_mes": desc, "Loja": asc},
)

REPORTS = (
    SALES_BY_STORE_LOCATION,
    SALES_BY_CATEGORY_YEAR,
    AVG_PRICE_BY_STAFF_MONTH,
    UNITS_BY_STORE_MONTH,
)


class ReportPublisher:
    """Publishes the given reports from the silver tables, in any order or concurrently.

    Joining orders to line items dominates the cost of a report. Reports with the same discount mode
    therefore share one join, aggregated by the union of their grain columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        reports: Sequence[Report] = REPORTS,
        corrections: Corrections = NO_CORRECTIONS,
    ):
        self._warehouse = warehouse
        self._reports = reports
        self._corrections = corrections
        self._shared: dict[DiscountMode, DataFrame] = {}
        self._lock = Lock()

    def publish(self, report: Report, target: Warehouse | None = None) -> None:
        """Build the report and write it to ``target``, which defaults to the source warehouse."""
        warehouse = self._warehouse
        df = report.build(
            self._sales(report.discount_mode), *warehouse.clean(*report.dimensions)
        )
        report.store(df, target or warehouse)

    def _sales(self, mode: DiscountMode) -> DataFrame:
        matching_reports = [
            report for report in self._reports if report.discount_mode == mode
        ]
        if len(matching_reports) == 1:
            return self._summed(matching_reports, mode)
        with self._lock:
            if mode not in self._shared:
                self._shared[mode] = materialize(self._summed(matching_reports, mode))
            return self._shared[mode]

    def _summed(self, reports: Sequence[Report], mode: DiscountMode) -> DataFrame:
        revenue = self._corrections.line_value(mode)
        grain = sorted({column for report in reports for column in report.grain})
        sales = aggregate_sales(
            *self._warehouse.clean(ORDERS, ORDER_ITEMS), *grain, revenue=revenue
        )
        return sales.select(
            *grain, *sorted({name for report in reports for name in report.summed})
        )


def run_report(
    warehouse: Warehouse, name: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish one report from the existing silver tables and return the stored result.

    Only this report is written. Nothing is written if a required silver table is missing.
    """
    reports = {report.name: report for report in REPORTS}
    if name not in reports:
        raise ValueError(f"{name} is none of the reports {', '.join(reports)}")
    report = reports[name]
    warehouse.require(*report.reads)
    ReportPublisher(warehouse, [report], Corrections.noted_in(warehouse)).publish(
        report, target
    )
    return report.read(target or warehouse)


# Common schema for all reports: maps each column to its SQL type and candidate source columns.
_UNIFIED_REPORT_COLUMNS = {
    "label": ("string", ("Cidade", "Categoria", "Vendedor", "Loja")),
    "state": ("string", ("Estado",)),
    "code": ("bigint", ("vendedor_codigo", "loja_codigo")),
    "period": ("string", ("ano_mes_venda", "year")),
}


def read_stored_reports(warehouse: Warehouse) -> DataFrame:
    """Union all four stored reports under a common schema, filling missing columns with null."""

    def read_normalized(report: Report) -> DataFrame:
        df = warehouse.gold(report.name).read()
        common_cols = [
            next(
                (df[column] for column in source_cols if column in df.columns),
                lit(None),
            )
            .cast(sql_type)
            .alias(name)
            for name, (sql_type, source_cols) in _UNIFIED_REPORT_COLUMNS.items()
        ]
        measure = df[report.measure].cast("double").alias("measure")
        return df.select(lit(report.name).alias("report"), *common_cols, measure)

    return union_all(map(read_normalized, REPORTS))
