"""Daily incremental update: propagate order changes and order line files through all layers.

The update builds on the latest full refresh. It rewrites only the partitions of changed orders and
aggregates only their lines and newly loaded ones. Reports are then built from stored aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index, when

from chainring.changes.feed import landed_by, get_latest_records
from chainring.changes.per_order import SeededTable
from chainring.changes.totals import RunningTotals
from chainring.entities import ENTITIES, ORDER_ITEMS, ORDERS
from chainring.functions.measures import zero_if_null
from chainring.functions.money import DiscountMode
from chainring.operators.cleaning import clean
from chainring.operators.copies import COPIES, counted
from chainring.operators.joins import salted_join, skew_join, union_all
from chainring.plans.bronze import IncrementalTable, get_raw_feed_table
from chainring.plans.corrections import Corrections
from chainring.plans.gold import REPORTS
from chainring.plans.loads import FileLoader
from chainring.plans.threads import run_concurrently
from chainring.sources.folders import make_folder, numeric_partition_values
from chainring.sources.inbox import Inbox
from chainring.sources.partitioning import by_year
from chainring.sources.raw import Source
from chainring.sources.scratch import materialize
from chainring.sources.warehouse import Warehouse

_HEADER_COLUMNS = ("order_id", "store_id", "staff_id", "order_compet")
_LINE_COLUMNS = ("order_id", "product_id", "quantity", "list_price", "discount")
_MEASURE_TYPES = {
    "lines": "bigint",
    "valued_lines": "bigint",
    "units": "bigint",
    "price_sum": "decimal(38,2)",
    "revenue": "decimal(38,6)",
}


class _SalesAggregates:
    """Materialized aggregates backing the reports that share a discount mode.

    Unless a report needs monthly grain, ``order_compet`` is truncated to the year: with a large
    catalogue, monthly aggregates have nearly as many rows as the underlying sales.
    """

    def __init__(
        self, warehouse: Warehouse, mode: DiscountMode, corrections: Corrections
    ):
        self._warehouse = warehouse
        self._revenue = corrections.line_value(mode)
        self._reports = [report for report in REPORTS if report.discount_mode == mode]
        grain = {column for report in self._reports for column in report.grain}
        id_types = dict.fromkeys(sorted(grain - {"year", "order_compet"}), "bigint")
        self._keys = [*id_types, "order_compet"]
        self._year = substring_index("order_compet", "/", 1)
        self._coarser = {} if "order_compet" in grain else {"order_compet": self._year}
        measures = {"lines", "valued_lines", "revenue"}.union(
            *(r.summed for r in self._reports)
        )
        self._types = {
            name: sql_type
            for name, sql_type in _MEASURE_TYPES.items()
            if name in measures
        }
        schema = ", ".join(
            map(" ".join, (id_types | {"order_compet": "string"} | self._types).items())
        )
        folder = f"{warehouse.updates_folder()}/{mode}"
        partitioning = by_year("order_compet")
        self.totals = RunningTotals(
            warehouse.spark, folder, schema, self._keys, partitioning, self._coarser
        )

    def of(self, sales_df: DataFrame) -> DataFrame:
        """Aggregate sales weighted by ``copies``, which is negative for retracted rows."""
        line_measures = {
            "lines": lit(1),
            "valued_lines": self._revenue.isNotNull().cast("int"),
            "units": col("quantity"),
            "price_sum": col("list_price"),
            "revenue": zero_if_null(self._revenue),
        }
        agg_exprs = [
            F.sum(line_measures[name] * col(COPIES))
            .cast(_MEASURE_TYPES[name])
            .alias(name)
            for name in self._types
        ]
        return sales_df.withColumns(self._coarser).groupBy(*self._keys).agg(*agg_exprs)

    def publish(self) -> None:
        year = self._year.cast("int")
        revenue = when(col("valued_lines") > 0, col("revenue"))
        sales_df = self.totals.read().withColumns({"year": year, "revenue": revenue})
        for report in self._reports:
            dimensions = self._warehouse.clean(*report.dimensions)
            report.store(report.build(sales_df, *dimensions), self._warehouse)


def _sales(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join each order line to every header of its order, keeping the header's ``copies``."""
    return salted_join(lines_df.select(*_LINE_COLUMNS), headers_df, "order_id").drop(
        "order_id"
    )


def _negate_counts(headers_df: DataFrame) -> DataFrame:
    return headers_df.withColumn(COPIES, -col(COPIES))


def _read_stored_headers(
    orders: SeededTable, df: DataFrame, partitions: list
) -> DataFrame:
    """Return the stored headers of the orders referenced in ``df``, with their ``copies``."""
    headers_df = orders.rows.read(partitions).select(*_HEADER_COLUMNS)
    return skew_join(counted(headers_df), df.select("order_id").distinct(), "order_id")


def _compute_header_deltas(
    orders: SeededTable, batch_df: DataFrame, partitions: list
) -> DataFrame:
    """Return the net change in each header's ``copies`` that merging the batch will produce."""
    return materialize(
        _negate_counts(_read_stored_headers(orders, batch_df, partitions))
        .unionByName(
            orders.preview(batch_df).select(*_HEADER_COLUMNS, lit(1).alias(COPIES))
        )
        .groupBy(*_HEADER_COLUMNS)
        .agg(F.sum(COPIES).alias(COPIES))
        .filter(col(COPIES) != 0)
    )


class _IncrementalUpdater:
    """Applies new bronze data to the silver orders and the sales aggregates.

    Each step is identified by the last change log ingestion run it includes, and checkpoints the
    last order line load it includes. Step 0 is the state of the tables at the first update's start.
    """

    def __init__(self, warehouse: Warehouse, lines: FileLoader):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._lines = lines
        self._folder = warehouse.updates_folder()
        self._last_load = lines.finish()
        self._refreshed = warehouse.silver(ORDERS).read()
        corrections = Corrections.noted_in(warehouse)
        self._orders = SeededTable(
            self._spark,
            f"{self._folder}/orders",
            self._refreshed.schema.toDDL(),
            lambda df: clean(
                get_latest_records(df), ORDERS, corrections.keep_required_date
            ),
        )
        modes = dict.fromkeys(report.discount_mode for report in REPORTS)
        self._sums = [_SalesAggregates(warehouse, mode, corrections) for mode in modes]

    def catch_up(self, change_log: IncrementalTable, latest_run_no: int) -> None:
        """Resume any interrupted step, then process all changes up to ``latest_run_no``."""
        if self._done("merged") < 0:
            self._start()
        while (last_merged := self._done("merged")) < latest_run_no:
            step = (
                self._done("begun")
                if self._done("begun") > last_merged
                else latest_run_no
            )
            last_load = self._last_load_of(step, default=self._last_load)
            self._note(f"begun={step}/load_no={last_load}")
            batch_df = (
                change_log.read(after=last_merged)
                .filter(col("run_no") <= step)
                .drop("run_no")
            )
            has_records = not batch_df.isEmpty()
            if self._done("summed") < step:
                sales_deltas = self._sales_of_new_lines(
                    self._last_load_of(last_merged, default=0), last_load
                )
                if has_records:
                    sales_deltas += self._moved_sales(batch_df, last_load)
                self._add(sales_deltas, step)
                self._note(f"summed={step}")
            if has_records:
                self._orders.merge(batch_df)
            self._note(f"merged={step}")

    def publish(self) -> None:
        run_concurrently(self._spark, _SalesAggregates.publish, self._sums)

    def _start(self) -> None:
        self._orders.start_from(self._refreshed)
        headers_df = counted(self._refreshed.select(*_HEADER_COLUMNS))
        sales_df = _sales(headers_df, *self._warehouse.clean(ORDER_ITEMS))
        run_concurrently(
            self._spark, lambda agg: agg.totals.reset(agg.of(sales_df)), self._sums
        )
        self._note(f"begun=0/load_no={self._last_load}")
        self._note("merged=0")

    def _sales_of_new_lines(
        self, last_aggregated_load: int, last_load: int
    ) -> list[DataFrame]:
        """Join new lines to their pre-merge headers. Header deltas then reattribute them."""
        if last_aggregated_load == last_load:
            return []
        lines_df = materialize(
            self._lines.clean_rows(range(last_aggregated_load + 1, last_load + 1))
        )
        headers_df = _read_stored_headers(
            self._orders, lines_df, self._orders.partitions_of(lines_df)
        )
        return [_sales(headers_df, lines_df)]

    def _moved_sales(self, batch_df: DataFrame, last_load: int) -> list[DataFrame]:
        """Apply header deltas to all lines except those loaded after this step was interrupted.

        Only lines of orders in the batch's partitions can be affected, so no others are shuffled.
        """
        partitions, (lines_df,) = self._orders.partitions_of(
            batch_df
        ), self._warehouse.clean(ORDER_ITEMS)
        in_affected_partition = self._orders.rows.partitioning.value_for(lines_df).isin(
            partitions
        )
        header_deltas_df = _compute_header_deltas(self._orders, batch_df, partitions)
        sales_deltas = [
            _sales(header_deltas_df, lines_df.filter(in_affected_partition))
        ]
        if later_loads := range(last_load + 1, self._last_load + 1):
            sales_deltas.append(
                _sales(
                    _negate_counts(header_deltas_df),
                    self._lines.clean_rows(later_loads),
                )
            )
        return sales_deltas

    def _add(self, sales_deltas: list[DataFrame], step: int) -> None:
        """Add the deltas to every aggregate, materializing them so the header join runs once."""
        if sales_deltas:
            deltas_df = materialize(union_all(sales_deltas))
            run_concurrently(
                self._spark,
                lambda agg: agg.totals.add(agg.of(deltas_df), step),
                self._sums,
            )

    def _done(self, stage: str) -> int:
        return max(
            numeric_partition_values(self._spark, self._folder, stage), default=-1
        )

    def _last_load_of(self, step: int, default: int) -> int:
        load_numbers = numeric_partition_values(
            self._spark, f"{self._folder}/begun={step}", "load_no"
        )
        return max(load_numbers, default=default)

    def _note(self, checkpoint: str) -> None:
        make_folder(self._spark, f"{self._folder}/{checkpoint}")


def update(
    source: Source,
    warehouse: Warehouse,
    inbox: Inbox | None = None,
    run_time: str | None = None,
    max_bad_row_ratio: float = 1.0,
) -> int:
    """Run one incremental update on a refreshed warehouse and return the ingestion run number.

    New change log records (up to ``run_time``, if given) and new order line files from the inbox
    are ingested into bronze, then applied to the silver tables and all reports. A sale is counted
    whether its line or its order arrives first. Order line files are quarantined only if
    ``max_bad_row_ratio`` is lowered. The refresh's corrections still apply. Each stage is
    checkpointed on completion, so after a failure the next update resumes from there.
    """
    warehouse.require(
        *(entity for entity in ENTITIES if any(entity in r.reads for r in REPORTS))
    )
    change_log = get_raw_feed_table(warehouse)
    line_loader = FileLoader(warehouse, ORDER_ITEMS)
    latest_run_no = change_log.run(
        source.feed().filter(landed_by(run_time)) if run_time else source.feed()
    )
    if inbox:
        line_loader.run(inbox, max_bad_row_ratio)
    updater = _IncrementalUpdater(warehouse, line_loader)
    updater.catch_up(change_log, latest_run_no)
    updater.publish()
    return latest_run_no
