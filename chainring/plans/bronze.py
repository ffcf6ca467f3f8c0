"""Bronze layer: ingest source data as is, without cleaning."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from chainring.entities import FEED_SCHEMA, Entity
from chainring.sources.extracts import read_extract, write_extract, extract_read_options
from chainring.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    exists,
    numeric_partition_values,
)
from chainring.sources.partitioning import by_day
from chainring.sources.raw import Source
from chainring.sources.tables import PartitionedTable, write_partitions
from chainring.sources.warehouse import Warehouse

_PARTITION_COLUMN = "landed_date"


def extract_path(warehouse: Warehouse, entity: Entity) -> str:
    return warehouse.folder("bronze", f"{entity.name}.csv")


def read_stored_extract(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the entity's extract from the bronze layer."""
    path = extract_path(warehouse, entity)
    options = extract_read_options(entity)
    return read_extract(warehouse.spark, path, entity, options, regular=True)


def land_extract(raw_df: DataFrame, entity: Entity, warehouse: Warehouse) -> DataFrame:
    """Write raw rows to the entity's bronze extract and read them back."""
    write_extract(raw_df, extract_path(warehouse, entity), entity)
    return read_stored_extract(warehouse, entity)


def ingest_extract(source: Source, entity: Entity, warehouse: Warehouse) -> DataFrame:
    """Read the entity's rows from its CSV extract.

    The extract records the input that a silver table was built from. If the source provides a
    snapshot instead, it is first written to the bronze layer as an extract.
    """
    raw_df = source.raw(entity)
    return (
        land_extract(raw_df, entity, warehouse)
        if source.has_snapshot(entity)
        else raw_df
    )


class IncrementalTable:
    """A bronze table partitioned by day and loaded incrementally using a high watermark.

    The watermark column ``mark`` must be a non-null timestamp_ntz that increases in the order rows
    become visible, such as ingestion time; event time would miss late-arriving rows. Each run adds
    a subdirectory to the ``days`` partitions it touches and commits by writing its watermark.
    Output from an interrupted run is ignored, then overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, mark: str):
        self.spark = spark
        self.path = path
        self.mark = mark
        table_schema = f"{schema}, run_no int"
        self.days = PartitionedTable(
            spark, f"{path}/rows", table_schema, by_day(_PARTITION_COLUMN, mark)
        )

    def run(self, source_df: DataFrame) -> int:
        """Append rows of ``source_df`` newer than the watermark and return the run number."""
        run_no = self._last_run() + 1
        watermark = self._watermark(run_no - 1)
        watermark_ts = lit(watermark).cast("timestamp_ntz")
        new_df = (
            source_df.filter(col(self.mark) > watermark_ts) if watermark else source_df
        )
        output_df = self.days.arranged(new_df.withColumn("run_no", lit(run_no)))
        output_df = output_df.withColumn("run", lit(run_no))
        written_days = set(
            map(
                str,
                write_partitions(
                    output_df, self.days.path, [_PARTITION_COLUMN, "run"], "overwrite"
                ),
            )
        )
        for day in self._days_from(watermark) - written_days:
            if run_no in self.runs_in(day):
                stale_path = f"{self.days.path}/{_PARTITION_COLUMN}={day}/run={run_no}"
                self.days.read([]).write.parquet(stale_path, "overwrite")
        last_day_df = self.days.read(sorted(written_days)[-1:])
        watermark_df = last_day_df.agg(
            greatest(F.max(self.mark), watermark_ts).alias("watermark")
        )
        watermark_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._run_folder(run_no), "overwrite"
        )
        return run_no

    def read(self, after: int = 0) -> DataFrame:
        """Read rows from committed runs later than ``after``, including their ``run_no``."""
        if not self._last_run():
            raise FileNotFoundError(f"no run has finished in {self.path}")
        days = self._days_from(self._watermark(after)) if after else None
        return self.read_days(days).filter(col("run_no") > after)

    def read_days(self, days: Collection[str] | None) -> DataFrame:
        """Read committed rows from the given daily partitions, or from all if ``days`` is None."""
        return self.days.read(days).filter(col("run_no") <= self._last_run())

    def runs_in(self, day: str) -> list[int]:
        """List the runs with a subdirectory in a daily partition; empty once it is compacted."""
        return numeric_partition_values(
            self.spark, f"{self.days.path}/{_PARTITION_COLUMN}={day}", "run"
        )

    def _run_folder(self, run_no: int) -> str:
        return f"{self.path}/watermarks/run_no={run_no}"

    def _last_run(self) -> int:
        runs = reversed(
            numeric_partition_values(self.spark, f"{self.path}/watermarks", "run_no")
        )
        committed_runs = (
            n for n in runs if exists(self.spark, f"{self._run_folder(n)}/_SUCCESS")
        )
        return next(committed_runs, 0)

    def _watermark(self, run_no: int) -> str | None:
        if not run_no:
            return None
        watermark_df = self.spark.read.schema("watermark timestamp_ntz").parquet(
            self._run_folder(run_no)
        )
        return watermark_df.select(col("watermark").cast("string")).first()[0]

    def _days_from(self, watermark: str | None) -> set[str]:
        first_day = (watermark or "").partition(" ")[0]
        return {day for day in self.days.stored_partitions() if day >= first_day}


def get_raw_feed_table(warehouse: Warehouse) -> IncrementalTable:
    """Return the bronze table for the order change log."""
    path = warehouse.folder("bronze", "order_feed")
    return IncrementalTable(warehouse.spark, path, FEED_SCHEMA, "landed_at")
