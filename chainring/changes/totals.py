"""A persisted table of counts, updated by numbered batches with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from chainring.sources.partitioning import Partitioning
from chainring.sources.tables import PartitionedTable


class RunningTotals:
    """Running counts per key. Every column of ``schema`` that is not in ``keys`` is a count.

    Each row records the last batch applied to it, so retrying a batch after a crash updates only
    the rows that it missed. A row is deleted once its first count column is no longer positive.

    ``key_rollups`` maps key columns to coarser-grained grouping expressions. Rows stored at a finer
    grain are re-aggregated the next time a batch updates their partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
        key_rollups: Mapping[str, Column] | None = None,
    ):
        table_schema = f"{schema}, batch_id bigint"
        self._table = PartitionedTable(
            spark, f"{path}/rows", table_schema, partitioning
        )
        self._increments_path = f"{path}/latest_increments"
        self._keys = keys
        self._coarser = dict(key_rollups or {})
        self._counts = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]

    def reset(self, totals: DataFrame) -> None:
        """Overwrite the table with ``totals`` and mark every row as having no batch applied."""
        self._table.overwrite(totals.withColumn("batch_id", lit(-1).cast("bigint")))

    def add(self, increments: DataFrame, batch_id: int) -> list:
        """Apply a batch's increments and return the rewritten partitions. Batch IDs must increase."""
        increments.write.parquet(self._increments_path, "overwrite")
        increments = self._table.spark.read.schema(increments.schema).parquet(
            self._increments_path
        )
        affected_partitions = self._table.partitioning.values_in(increments)
        combined = self._table.read(affected_partitions).unionByName(
            increments, allowMissingColumns=True
        )
        self._table.replace(affected_partitions, self._summed(combined, batch_id))
        return affected_partitions

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _summed(self, df: DataFrame, batch_id: int) -> DataFrame:
        is_stored = col("batch_id").isNotNull()
        already_applied = F.max("batch_id") >= batch_id
        totals = [
            when(already_applied, F.sum(when(is_stored, col(name))))
            .otherwise(F.sum(name))
            .alias(name)
            for name in self._counts
        ]
        return (
            df.withColumns(self._coarser)
            .groupBy(*self._keys)
            .agg(*totals, lit(batch_id).cast("bigint").alias("batch_id"))
            .filter(col(self._counts[0]) > 0)
        )
