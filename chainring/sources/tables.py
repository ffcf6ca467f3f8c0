"""Table storage: unpartitioned tables overwritten in full, and tables updated by partition.

Both rely on Spark's dynamic partition overwrite, which stages new files and swaps them in when
the job commits. A failed write therefore leaves the existing rows intact, and a write may read
the rows it overwrites. The swap is not atomic: a table supports only one writer at a time, and
a crash during the commit can leave a partition behind in Spark's staging directory.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from chainring.operators.copies import COPIES, explode_copies
from chainring.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    has_glob_match,
    exists,
    move_data_files,
    partition_values,
)
from chainring.sources.partitioning import Partitioning

FILE_FORMATS = ("parquet", "orc")
MAX_ROWS_PER_FILE = 10_000_000


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    mode: str,
    file_format: str = "parquet",
) -> list:
    """Append to or overwrite only the partitions present in ``rows``.

    Returns the distinct values written for the first partition column.
    """
    observation = Observation()
    (
        rows.observe(observation, collect_set(columns[0]).alias("values"))
        .write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
        )
        .save(path, file_format, mode, partitionBy=list(columns))
    )
    return list(observation.get["values"])


def _overwrite_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: set[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate any others in ``values``."""
    written_values = write_partitions(rows, path, [column], "overwrite", file_format)
    for value in values - set(map(str, written_values)):
        empty_df = _create_empty_df(rows.sparkSession, rows.drop(column).schema)
        empty_df.write.save(f"{path}/{column}={value}", file_format, "overwrite")


@dataclass(frozen=True)
class Table:
    """A table that supports full overwrites and appends, stored in ``<folder>/table=<name>``.

    The directory is named like a partition so that dynamic partition overwrite can replace it.
    ``format`` is a file format, or a table format such as ``delta`` if its connector is installed.
    """

    spark: SparkSession
    folder: str
    name: str
    format: str = "parquet"

    @property
    def path(self) -> str:
        return f"{self.folder}/table={self.name}"

    def exists(self) -> bool:
        return exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.load(self.path, self.format)

    def overwrite(self, rows: DataFrame, merge_schema: bool = True) -> None:
        """Replace all rows.

        With ``merge_schema``, existing columns missing from ``rows`` keep their position and are
        filled with nulls, and new columns are added last, so downstream readers keep working.
        """
        if self.format not in FILE_FORMATS:
            schema_option = "mergeSchema" if merge_schema else "overwriteSchema"
            rows.write.option(schema_option, True).save(
                self.path, self.format, "overwrite"
            )
            return
        if merge_schema and self.exists():
            empty_df = _create_empty_df(rows.sparkSession, self.read().schema)
            rows = empty_df.unionByName(rows, allowMissingColumns=True)
        output_df = rows.select("*", lit(self.name).alias("table"))
        _overwrite_partitions(output_df, self.folder, "table", {self.name}, self.format)

    def append(self, rows: DataFrame, staging: str) -> None:
        """Append rows idempotently, using the ``staging`` path as the idempotency key.

        Rows are fully staged and then moved into the table, so a retry completes a partial move.
        """
        if self.format not in FILE_FORMATS:
            idempotent_writer = rows.write.options(txnAppId=staging, txnVersion=1)
            idempotent_writer.save(self.path, self.format, "append")
            return
        if not self._has_files():
            self.overwrite(
                _create_empty_df(self.spark, rows.schema), merge_schema=False
            )
        if not exists(self.spark, f"{staging}/_SUCCESS"):
            empty_df = _create_empty_df(self.spark, self.read().schema)
            aligned = empty_df.unionByName(rows, allowMissingColumns=True).select(
                *empty_df.columns
            )
            aligned.write.options(**SUCCESS_MARKER_OPTIONS).save(
                staging, self.format, "overwrite"
            )
        move_data_files(self.spark, staging, self.path)

    def has_rows(self) -> bool:
        return self._has_files() and not self.read().isEmpty()

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.overwrite(
            _create_empty_df(self.spark, self.read().schema), merge_schema=False
        )

    def _has_files(self) -> bool:
        return has_glob_match(self.spark, self.path, "part-*")


class PartitionedTable:
    """An initially empty Parquet table that is read and overwritten by partition.

    ``schema`` describes the input and output rows; the partition column is derived from them.
    Input rows with a ``copies`` count are written that many times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = [self.path]
        if partitions is not None:
            paths = [
                f"{self.path}/{self.partitioning.column}={value}"
                for value in partitions
            ]
        paths = [path for path in paths if exists(self.spark, path)]
        if not paths:
            return _create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)

    def append(self, rows: DataFrame) -> list:
        """Append rows and return the partition values written."""
        partition_cols = [self.partitioning.column]
        return write_partitions(
            self.arranged(rows), self.path, partition_cols, "append"
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._swap(self.stored_partitions(), rows)

    def replace(self, partitions: Collection, rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, leaving all other files untouched."""
        self._swap(self.stored_partitions() & set(map(str, partitions)), rows)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing: one task per small partition, several per large one."""
        count_cols = (
            [COPIES]
            if COPIES in rows.columns and COPIES not in self.schema.names
            else []
        )
        df = self.partitioning.assign(rows.select(*self.schema.names, *count_cols))
        return (
            explode_copies(df, self._by_partition)
            if count_cols
            else self._by_partition(df)
        )

    def stored_partitions(self) -> set[str]:
        return partition_values(self.spark, self.path, self.partitioning.column)

    def _by_partition(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.partitioning.column)

    def _swap(self, partitions: set[str], rows: DataFrame) -> None:
        _overwrite_partitions(
            self.arranged(rows), self.path, self.partitioning.column, partitions
        )
