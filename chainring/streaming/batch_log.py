"""A table with idempotent micro-batch writes, so a replayed batch is stored exactly once."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit

from chainring.sources.folders import partition_values
from chainring.sources.partitioning import Partitioning
from chainring.sources.tables import PartitionedTable, write_partitions

BATCHES_BETWEEN_COMPACTIONS = 32


class BatchLog:
    """A table subpartitioned by batch, so that a replayed batch overwrites its own files.

    The directories of earlier batches are periodically compacted into their parent partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self._table = PartitionedTable(
            spark, path, f"{schema}, batch_id bigint", partitioning
        )
        self.partitioning = partitioning

    def write(self, rows: DataFrame, batch_id: int) -> list:
        """Write a batch's rows and return the partition values written."""
        df = self._table.arranged(
            rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        output_df = df.withColumn("batch", lit(batch_id))
        columns = [self.partitioning.column]
        return write_partitions(
            output_df, self._table.path, [*columns, "batch"], "overwrite"
        )

    def begin(self, batch_id: int) -> None:
        """Run compaction if it is due. Call this before a batch reads from or writes to the log."""
        if batch_id % BATCHES_BETWEEN_COMPACTIONS:
            return
        table = self._table
        path_prefix = f"{table.path}/{self.partitioning.column}"
        fragmented = [
            value
            for value in table.stored_partitions()
            if len(partition_values(table.spark, f"{path_prefix}={value}", "batch")) > 1
        ]
        if fragmented:
            table.replace(
                fragmented, table.read(fragmented).filter(col("batch_id") < batch_id)
            )

    def before(self, batch_id: int, partitions: Collection) -> DataFrame:
        """Read the rows that batches before ``batch_id`` wrote to the given partitions."""
        return (
            self._table.read(partitions)
            .filter(col("batch_id") < batch_id)
            .drop("batch_id")
        )

    def of(self, batch_id: int, partitions: Collection) -> DataFrame:
        """Read the rows that batch ``batch_id`` wrote to the given partitions."""
        return (
            self._table.read(partitions)
            .filter(col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")


def log_deduplicated_records(log: BatchLog, records: DataFrame, batch_id: int) -> list:
    """Log the change records not seen in earlier batches, and return the affected partitions.

    A redelivered record is an exact duplicate, so only its own partition needs to be scanned.
    """
    log.begin(batch_id)
    existing = log.before(batch_id, log.partitioning.values_in(records))
    # Aggregate instead of using an anti join, so that duplicates collapse before the shuffle.
    combined = records.withColumn("known", lit(False)).unionByName(
        existing.select("change_id", lit(True).alias("known")), allowMissingColumns=True
    )
    agg_exprs = [
        first(name, True).alias(name) for name in records.columns if name != "change_id"
    ]
    deduplicated = combined.groupBy("change_id").agg(
        F.max("known").alias("known"), *agg_exprs
    )
    return log.write(deduplicated.filter(~col("known")), batch_id)
