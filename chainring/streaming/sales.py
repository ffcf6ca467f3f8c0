"""Streaming jobs that compute sales from order lines."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from chainring.changes.monthly_units import MonthlyUnits
from chainring.entities import ORDER_ITEMS, ORDERS
from chainring.functions.money import line_value
from chainring.operators.cleaning import clean
from chainring.operators.copies import COPIES, counted
from chainring.operators.joins import skew_join
from chainring.sources.folders import exists, make_folder
from chainring.sources.partitioning import by_id_block, by_year
from chainring.sources.tables import PartitionedTable
from chainring.streaming.batch_log import BatchLog
from chainring.streaming.job import MicroBatchJob

_HEADER_SCHEMA = "customer_id bigint, store_id bigint, order_date date"
_LINE_SCHEMA = "item_id int, product_id bigint, quantity int, line_value double"


class StreamingMonthlyUnits(MicroBatchJob):
    """Incrementally aggregate units per store and month from a stream of raw order lines.

    Orders and stores are static tables. Call ``index_orders`` before the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stores: DataFrame,
        block_size: int | None = None,
    ):
        super().__init__(spark, folder)
        self._headers = PartitionedTable(
            spark,
            f"{folder}/headers",
            "order_id bigint, store_id bigint, order_compet string",
            by_id_block("order_id", folder, block_size),
        )
        self._report = MonthlyUnits(spark, folder, stores, by_year("ano_mes_venda"))

    def index_orders(self, orders: DataFrame) -> None:
        """Write the clean orders partitioned by id block, to avoid a full scan per batch."""
        self._headers.overwrite(counted(orders.select(*self._headers.schema.names)))

    def index_stored_orders(self, orders: DataFrame) -> None:
        """Run ``index_orders`` on a stored table, unless the same files were already indexed."""
        paths_hash = sha256(repr(sorted(orders.inputFiles())).encode()).hexdigest()
        if not exists(self.spark, f"{self.folder}/indexed={paths_hash}"):
            self.index_orders(orders)
            make_folder(self.spark, f"{self.folder}/indexed={paths_hash}")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        items = clean(batch_df, ORDER_ITEMS)
        orders = self._headers.read(self._headers.partitioning.values_in(items))
        self._report.add_lines(orders, items, batch_id)

    def read(self) -> DataFrame:
        return self._report.read()


def union_headers_and_lines(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Clean and union both streams into rows of order_id and a ``header`` or ``line`` struct."""
    header = struct("customer_id", "store_id", "order_date")
    value = line_value().cast("double").alias("line_value")
    line = struct("item_id", "product_id", "quantity", value)
    headers = clean(raw_orders, ORDERS).select("order_id", header.alias("header"))
    lines = clean(raw_items, ORDER_ITEMS).select("order_id", line.alias("line"))
    return headers.unionByName(lines, allowMissingColumns=True)


def _join_headers_and_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    def flatten(df: DataFrame, struct_col: str) -> DataFrame:
        count_col = col(COPIES).alias(f"{struct_col}s")
        return df.filter(col(struct_col).isNotNull()).select(
            "order_id", f"{struct_col}.*", count_col
        )

    sales = skew_join(
        flatten(lines_df, "line"), flatten(headers_df, "header"), "order_id"
    )
    return sales.withColumn(COPIES, col("headers") * col("lines")).drop(
        "headers", "lines"
    )


class SalesJoin(MicroBatchJob):
    """Append each sale once both its order header and line have arrived, in either order.

    Expects the output of ``union_headers_and_lines``. Duplicate rows are buffered and joined as
    a single row with a count.
    """

    def __init__(self, spark: SparkSession, folder: str, block_size: int | None = None):
        super().__init__(spark, folder)
        partitioning = by_id_block("order_id", folder, block_size)
        arrivals_schema = f"order_id bigint, header struct<{_HEADER_SCHEMA}>, line struct<{_LINE_SCHEMA}>, copies long"
        sales_schema = f"order_id bigint, {_HEADER_SCHEMA}, {_LINE_SCHEMA}"
        self._arrivals = BatchLog(
            spark, f"{folder}/arrivals", arrivals_schema, partitioning
        )
        self._sales = BatchLog(spark, f"{folder}/rows", sales_schema, partitioning)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        for log in (self._arrivals, self._sales):
            log.begin(batch_id)
        partitions = self._arrivals.write(counted(batch_df), batch_id)
        incoming = self._arrivals.of(batch_id, partitions)
        buffered = self._arrivals.before(batch_id, partitions)
        new_header_sales = _join_headers_and_lines(
            incoming, buffered.unionByName(incoming)
        )
        self._sales.write(
            new_header_sales.unionByName(_join_headers_and_lines(buffered, incoming)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._sales.read()
