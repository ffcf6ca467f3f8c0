"""Access to the raw input directory that jobs read from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainring.entities import FEED_SCHEMA, Entity
from chainring.operators.cleaning import clean
from chainring.sources.extracts import Options, read_extract
from chainring.sources.folders import exists
from chainring.sources.warehouse import Warehouse

CSV_LINES_SCHEMA = "file_name string, line_no bigint, entity string, line_text string"


@dataclass(frozen=True)
class Source:
    """Raw input reader. Prefers a ``raw_<name>.parquet`` snapshot over a ``<name>.csv`` extract.

    The directory may also contain ``order_feed.parquet`` (the change log) and
    ``csv_lines.parquet`` (the unparsed lines of incoming files).
    """

    spark: SparkSession
    folder: str
    csv_options: Options | None = None

    def has_snapshot(self, entity: Entity) -> bool:
        return exists(self.spark, self._parquet_path(entity.raw_name))

    def extract_path(self, entity: Entity) -> str:
        return f"{self.folder}/{entity.name}.csv"

    def raw(self, entity: Entity) -> DataFrame:
        """Read the entity's uncleaned rows with its declared schema."""
        if self.has_snapshot(entity):
            return self._read_parquet(entity.raw_name, entity.schema)
        path = self.extract_path(entity)
        if not exists(self.spark, path):
            raise FileNotFoundError(
                f"found neither {path} nor {entity.raw_name}.parquet"
            )
        return read_extract(self.spark, path, entity, self.csv_options)

    def has_clean(self, entity: Entity) -> bool:
        return self.has_raw(entity) or self.has_only_stored(entity)

    def clean(self, *entities: Entity) -> list[DataFrame]:
        """Return a lazily cleaned DataFrame for each entity, without persisting anything.

        If the directory is a warehouse with no raw input at its root, read its stored tables.
        """
        return [self._clean(entity) for entity in entities]

    def feed(self) -> DataFrame:
        return self._read_parquet("order_feed", FEED_SCHEMA)

    def csv_lines(self) -> DataFrame:
        return self._read_parquet("csv_lines", CSV_LINES_SCHEMA)

    def has_raw(self, entity: Entity) -> bool:
        return self.has_snapshot(entity) or exists(
            self.spark, self.extract_path(entity)
        )

    def has_only_stored(self, entity: Entity) -> bool:
        """Return whether the directory has a silver table for the entity but no raw input."""
        silver_table = Warehouse(self.spark, self.folder).silver(entity)
        return not self.has_raw(entity) and silver_table.exists()

    def _clean(self, entity: Entity) -> DataFrame:
        if self.has_only_stored(entity):
            return Warehouse.at(self.spark, self.folder).clean(entity)[0]
        return clean(self.raw(entity), entity)

    def _parquet_path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read_parquet(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._parquet_path(name))
