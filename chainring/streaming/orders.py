"""Incrementally maintained views of the order change stream."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    substring,
    when,
    window,
)

from chainring.changes.feed import (
    RECORD_ORDERING_COLUMNS,
    latest_record_struct,
    drop_null_order_ids,
)
from chainring.changes.per_order import PerOrderTable
from chainring.changes.totals import RunningTotals
from chainring.entities import PLACED, REJECTED, SHIPPED
from chainring.functions.parsing import parse_date
from chainring.sources.partitioning import by_week
from chainring.sources.tables import PartitionedTable
from chainring.streaming.batch_log import BatchLog, log_deduplicated_records
from chainring.streaming.job import MicroBatchJob

STATE_SCHEMA = """
    order_id bigint, change_id bigint, order_status int, store_id bigint, staff_id bigint,
    shipped_date date, updated_at timestamp_ntz, first_updated_at timestamp_ntz, change_count bigint
"""
ACTIVITY_SCHEMA = """
    store_id bigint, window_start timestamp_ntz,
    changes bigint, placed bigint, rejected bigint, shipped bigint
"""
ALERT_SCHEMA = (
    "order_id bigint, store_id bigint, deadline timestamp_ntz, closed_at timestamp_ntz"
)
_COUNTED_SCHEMA = """
    change_id bigint, store_id bigint, order_status int,
    updated_at timestamp_ntz, landed_at timestamp_ntz
"""


def order_states(records: DataFrame) -> DataFrame:
    """Return the latest state of each order, with its first update time and change count."""
    state_cols = [
        "change_id",
        "order_status",
        "store_id",
        "staff_id",
        "shipped_date",
        "updated_at",
    ]
    return (
        records.select("order_id", *state_cols)
        .withColumn("shipped_date", parse_date(col("shipped_date")))
        .distinct()
        .groupBy("order_id")
        .agg(
            latest_record_struct(*state_cols).alias("state"),
            F.min("updated_at").alias("first_updated_at"),
            count("*").alias("change_count"),
        )
        .select("order_id", "state.*", "first_updated_at", "change_count")
    )


class CurrentOrders(MicroBatchJob):
    """Maintain one row per order, whether or not it has shipped.

    An out-of-order record is counted but does not overwrite newer state.
    """

    def __init__(self, spark: SparkSession, folder: str, block_size: int | None = None):
        super().__init__(spark, folder)
        self._states = PerOrderTable(
            spark, folder, STATE_SCHEMA, order_states, block_size
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._states.merge(batch_df)

    def read(self) -> DataFrame:
        return self._states.read()


class StoreActivity(MicroBatchJob):
    """Count change records per store in sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        duration: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        self._window = window("updated_at", duration, slide)
        self._seen = BatchLog(
            spark, f"{folder}/seen", _COUNTED_SCHEMA, by_week("landed_at")
        )
        self._counts = RunningTotals(
            spark,
            folder,
            ACTIVITY_SCHEMA,
            keys=["store_id", "window_start"],
            partitioning=by_week("window_start"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records = batch_df.filter(col("store_id").isNotNull())
        partitions = log_deduplicated_records(self._seen, records, batch_id)
        status = col("order_status")
        increments = (
            self._seen.of(batch_id, partitions)
            .withColumn("window", self._window)
            .groupBy("store_id", col("window.start").alias("window_start"))
            .agg(
                count("*").alias("changes"),
                count_if(status == PLACED).alias("placed"),
                count_if(status == REJECTED).alias("rejected"),
                count_if(status == SHIPPED).alias("shipped"),
            )
        )
        self._counts.add(increments, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


def unmet_deadlines(records: DataFrame, allowed: timedelta) -> DataFrame:
    """Return orders with no shipment or rejection recorded within ``allowed`` of placement."""
    status = col("order_status")
    placement = F.min(
        when(status == PLACED, struct(*RECORD_ORDERING_COLUMNS, "store_id"))
    )
    closed_at = F.min(when(status.isin(REJECTED, SHIPPED), col("updated_at")))
    return (
        records.groupBy("order_id")
        .agg(
            placement["store_id"].alias("store_id"),
            (placement["updated_at"] + lit(allowed)).alias("deadline"),
            closed_at.alias("closed_at"),
        )
        .filter(col("deadline").isNotNull())
        .filter(col("closed_at").isNull() | (col("closed_at") > col("deadline")))
    )


class OverdueAlerts(MicroBatchJob):
    """Maintain an alert for each placed order that was not closed by its deadline.

    The clock is the maximum event time seen, so an order can become overdue without a new record.
    A late record showing that the order closed in time retracts its alert. An index of pending
    deadlines identifies the partitions affected when the clock advances, so others are not read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed: timedelta = timedelta(hours=72),
        block_size: int | None = None,
    ):
        super().__init__(spark, folder)
        transform = partial(unmet_deadlines, allowed=allowed)
        self._unmet = PerOrderTable(
            spark, f"{folder}/unmet", ALERT_SCHEMA, transform, block_size
        )
        partitioning = self._unmet.rows.partitioning
        self._alerts = PartitionedTable(
            spark, f"{folder}/rows", ALERT_SCHEMA, partitioning
        )
        self._allowed = allowed
        self._calendar = PartitionedTable(
            spark,
            f"{folder}/calendar",
            "id_block int, deadline timestamp_ntz",
            by_week("deadline"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_time, current_time = self._advance_clock(batch_df, batch_id)
        partitions = {
            *self._unmet.merge(batch_df),
            *self._falling_due(previous_time, current_time),
        }
        is_overdue = col("deadline") < lit(current_time).cast("timestamp_ntz")
        self._note_deadlines(batch_df, is_overdue)
        self._alerts.replace(
            partitions, self._unmet.rows.read(partitions).filter(is_overdue)
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _note_deadlines(self, batch_df: DataFrame, is_overdue: Column) -> None:
        """Add each partition's pending deadlines to the index, truncated to the hour."""
        placements = drop_null_order_ids(batch_df).filter(col("order_status") == PLACED)
        deadlines = placements.withColumn(
            "deadline", col("updated_at") + lit(self._allowed)
        )
        hour = concat(substring(col("deadline").cast("string"), 1, 13), lit(":00:00"))
        pending = self._alerts.partitioning.assign(deadlines.filter(~is_overdue))
        self._calendar.append(
            pending.select(
                "id_block", hour.cast("timestamp_ntz").alias("deadline")
            ).distinct()
        )

    def _falling_due(self, start: str | None, end: str | None) -> list:
        """Return the partitions with a deadline in any hour from ``start`` through ``end``."""
        if start is None:
            return []
        first_week = str(date.fromisoformat(start[:10]) - timedelta(days=6))
        weeks = [
            week
            for week in self._calendar.stored_partitions()
            if first_week <= week <= end
        ]
        in_range = col("deadline").cast("string").between(start[:13], end)
        blocks = (
            self._calendar.read(weeks).filter(in_range).select("id_block").distinct()
        )
        return [row.id_block for row in blocks.collect()]

    def _advance_clock(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[str | None, str | None]:
        """Persist the maximum event time so far, and return its previous and current values."""
        times = batch_df.selectExpr(
            "CAST(NULL AS timestamp_ntz) AS before", "updated_at AS now"
        )
        if batch_id > 0:
            times = times.union(self._stored_clock(batch_id - 1).select("now", "now"))
        clock = times.agg(F.max("before").alias("before"), F.max("now").alias("now"))
        clock.write.parquet(f"{self.folder}/clock/batch_id={batch_id}", "overwrite")
        return (
            self._stored_clock(batch_id)
            .selectExpr("string(before)", "string(now)")
            .first()
        )

    def _stored_clock(self, batch_id: int) -> DataFrame:
        reader = self.spark.read.schema("before timestamp_ntz, now timestamp_ntz")
        return reader.parquet(f"{self.folder}/clock/batch_id={batch_id}")
