"""Exactly-once loading of incoming CSV files through bronze into the silver tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split

from chainring.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, Entity
from chainring.operators.cleaning import clean
from chainring.operators.joins import skew_join, union_all
from chainring.operators.sales import select_product_attributes
from chainring.plans.corrections import Corrections
from chainring.plans.threads import run_concurrently
from chainring.quality.gate import HELD, LOADED, validate_files
from chainring.sources.extracts import string_schema, cast_cells
from chainring.sources.folders import make_folder, numeric_partition_values
from chainring.sources.inbox import Inbox
from chainring.sources.partitioning import Partitioning
from chainring.sources.tables import PartitionedTable
from chainring.sources.warehouse import Warehouse

INBOX_ENTITIES = (ORDERS, ORDER_ITEMS, CUSTOMERS)
MAX_BAD_ROW_RATIO = 0.25

_LOAD_PARTITIONING = Partitioning("load", lambda _: col("load_no"))
_VALIDATION_RESULT_SCHEMA = """
    load_no int, file_name string, entity string, data_rows bigint, faulty_rows bigint,
    orphan_rows bigint, verdict string, loaded_rows bigint
"""


def _file_names_to_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per file name. ``names`` must not be empty.

    The names are sent to the JVM as one slash-delimited string, since none can contain a slash.
    """
    return spark.range(1).select(
        explode(split(lit("/".join(names)), "/")).alias("file_name")
    )


class FileLoader:
    """Loads one entity's files into a warehouse in numbered batches.

    Each load writes the new files to ``cells`` as strings, then writes their validation results,
    and only then publishes. A load that fails before its results are committed is rerun from
    scratch; one that fails later resumes from those results. A full refresh overwrites the
    appended rows with the extract, and processed files are not reloaded.
    """

    def __init__(self, warehouse: Warehouse, entity: Entity):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._entity = entity
        self._folder = folder = warehouse.folder("bronze", "drops", entity.name)
        schema = f"load_no int, file_name string, {string_schema(entity)}"
        self.cells = PartitionedTable(
            self._spark, f"{folder}/cells", schema, _LOAD_PARTITIONING
        )
        self._verdicts = PartitionedTable(
            self._spark,
            f"{folder}/verdicts",
            _VALIDATION_RESULT_SCHEMA,
            _LOAD_PARTITIONING,
        )

    def run(self, inbox: Inbox, max_bad_row_ratio: float = MAX_BAD_ROW_RATIO) -> int:
        """Validate and load unprocessed files, and return the latest load number."""
        load_no = self.finish() + 1
        if file_names := self._unseen(inbox.names(self._entity)):
            if (
                self._entity.name == ORDERS.name
                and self._warehouse.follows_change_log()
            ):
                raise ValueError(
                    "these orders follow the change log; refresh before loading files"
                )
            reference_df = self._known_references()
            load_no_col = lit(load_no)
            cells_df = inbox.cells(self._entity, file_names)
            self.cells.replace([load_no], cells_df.withColumn("load_no", load_no_col))
            raw_df = self.cells.read([load_no]).select(
                "file_name", cast_cells(self._entity)
            )
            files_df = _file_names_to_df(self._spark, file_names)
            results_df = validate_files(
                files_df, raw_df, self._entity, reference_df, max_bad_row_ratio
            )
            self._verdicts.replace(
                [load_no], results_df.withColumn("load_no", load_no_col)
            )
            make_folder(self._spark, f"{self._folder}/judged={load_no}")
        return self.finish()

    def finish(self) -> int:
        """Publish the latest validated load if it is still pending, and return its number."""
        load_no = self._latest("judged")
        if load_no > self._latest("published"):
            warehouse = self._warehouse
            staging = f"{self._folder}/judged={load_no}"
            warehouse.held(self._entity).append(
                self._cells_of([load_no], HELD), f"{staging}/held"
            )
            warehouse.silver(self._entity).append(
                self.clean_rows([load_no]), f"{staging}/clean"
            )
            make_folder(self._spark, f"{self._folder}/published={load_no}")
        return load_no

    def clean_rows(self, load_numbers: Collection[int]) -> DataFrame:
        """Return the rows that the given loads append to the silver table."""
        raw_df = self._cells_of(load_numbers, LOADED).select(cast_cells(self._entity))
        return clean(
            raw_df,
            self._entity,
            Corrections.noted_in(self._warehouse).keep_required_date,
        )

    def verdicts(self) -> DataFrame:
        """Return the row counts and validation status of each file in the published loads."""
        is_published = col("load_no") <= self._latest("published")
        return self._verdicts.read().filter(is_published).drop("load_no")

    def _latest(self, stage: str) -> int:
        return max(
            numeric_partition_values(self._spark, self._folder, stage), default=0
        )

    def _unseen(self, file_names: list[str]) -> list[str]:
        if not file_names or not self._latest("published"):
            return file_names
        new_files_df = _file_names_to_df(self._spark, file_names).join(
            self.verdicts(), "file_name", "left_anti"
        )
        return [row.file_name for row in new_files_df.collect()]

    def _cells_of(self, load_numbers: Collection[int], status: str) -> DataFrame:
        files_df = (
            self._verdicts.read(load_numbers)
            .filter(col("verdict") == status)
            .select("file_name")
        )
        return skew_join(
            self.cells.read(load_numbers), files_df, "file_name", "left_semi"
        )

    def _known_references(self) -> DataFrame | None:
        if self._entity.name == ORDERS.name:
            return self._warehouse.silver(STORES).read().select("store_id")
        if self._entity.name == ORDER_ITEMS.name:
            return select_product_attributes(self._warehouse.silver(PRODUCTS).read())
        return None


def load_files(
    inbox: Inbox, warehouse: Warehouse, max_bad_row_ratio: float = MAX_BAD_ROW_RATIO
) -> DataFrame:
    """Load the inbox's valid order, order line and customer files; quarantine the rest in full.

    Requires the silver stores and products tables. Returns the validation results for all files
    processed so far.
    """
    loaders = [FileLoader(warehouse, entity) for entity in INBOX_ENTITIES]
    run_concurrently(
        warehouse.spark, lambda loader: loader.run(inbox, max_bad_row_ratio), loaders
    )
    return union_all(loader.verdicts() for loader in loaders)
