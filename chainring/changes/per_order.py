"""Merge change log batches into a persisted table whose rows are derived per order."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainring.changes.feed import drop_null_order_ids
from chainring.entities import FEED_SCHEMA
from chainring.operators.copies import COPIES, counted
from chainring.operators.joins import skew_join
from chainring.sources.partitioning import by_id_block
from chainring.sources.tables import PartitionedTable


class PerOrderTable:
    """A table in which each order's rows depend only on that order's change records.

    The change log is stored alongside the table with the same partitioning. A merge recomputes
    changed orders from their full history, so batch boundaries and late arrivals do not affect the
    result, and deletes need no tombstones. Only partitions of changed orders are read and written.

    ``derive`` transforms change records into rows matching ``schema`` and must ignore duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        derive: Callable[[DataFrame], DataFrame],
        block_size: int | None = None,
    ):
        partitioning = by_id_block("order_id", path, block_size)
        self.rows = PartitionedTable(spark, f"{path}/rows", schema, partitioning)
        self._log = PartitionedTable(spark, f"{path}/log", FEED_SCHEMA, partitioning)
        self._derive = derive

    def merge(self, batch: DataFrame) -> list:
        """Insert, update and delete rows for the batch's orders and return the affected partitions.

        Merging is idempotent, so an interrupted merge can be recovered by rerunning the batch.
        """
        batch = drop_null_order_ids(batch)
        affected_partitions = self._log.append(batch.distinct())
        if affected_partitions:
            changed_ids = batch.select("order_id").distinct()
            records = skew_join(
                self._log.read(affected_partitions),
                changed_ids,
                "order_id",
                "left_semi",
            )
            merged = self._merged(
                self.rows.read(affected_partitions), changed_ids, self._derive(records)
            )
            self.rows.replace(affected_partitions, merged)
        return affected_partitions

    def partitions_of(self, batch: DataFrame) -> list:
        return self.rows.partitioning.values_in(drop_null_order_ids(batch))

    def preview(self, batch: DataFrame) -> DataFrame:
        """Return the post-merge rows for the batch's orders without modifying the table."""
        logged_records = self._log.read(self.partitions_of(batch))
        changed_ids = batch.select("order_id")
        prior_records = skew_join(
            logged_records, changed_ids.distinct(), "order_id", "left_semi"
        )
        return self._derive(prior_records.unionByName(drop_null_order_ids(batch)))

    def compact(self, partitions: Collection) -> None:
        """Compact and deduplicate the given log partitions. Run only between merges.

        Every merge adds files to the affected partitions, which slows down later merges.
        """
        self._log.replace(partitions, self._log.read(partitions).distinct())

    def read(self) -> DataFrame:
        return self.rows.read()

    def _merged(
        self, existing: DataFrame, changed_ids: DataFrame, updates: DataFrame
    ) -> DataFrame:
        unchanged = skew_join(existing, changed_ids, "order_id", "left_anti")
        return unchanged.unionByName(updates.select(*existing.columns))


class SeededTable(PerOrderTable):
    """A ``PerOrderTable`` seeded from a source snapshot that may contain many duplicate rows."""

    def start_from(self, snapshot: DataFrame) -> None:
        """Overwrite the table with the initial snapshot that precedes the change log."""
        self.rows.overwrite(counted(snapshot))

    def _merged(
        self, existing: DataFrame, changed_ids: DataFrame, updates: DataFrame
    ) -> DataFrame:
        return super()._merged(
            counted(existing), changed_ids, updates.withColumn(COPIES, lit(1))
        )
