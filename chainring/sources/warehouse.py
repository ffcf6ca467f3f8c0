"""Storage layout of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainring.entities import ORDERS, Entity
from chainring.sources.folders import has_glob_match, exists, numeric_partition_values
from chainring.sources.scratch import scratch_folder
from chainring.sources.tables import Table

# Glob patterns for detecting the format of existing silver tables. Parquet is the fallback.
_FORMAT_GLOBS = {"delta": "silver/*/_delta_log", "orc": "silver/*/*.orc"}


@dataclass(frozen=True)
class Warehouse:
    """The output directory. ``format`` applies to the silver, quarantine and gold tables."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Warehouse:
        """Open the warehouse at ``root``, detecting its format.

        Without ``root``, return a temporary warehouse that lasts until the application exits.
        """
        if not root:
            return cls(spark, scratch_folder(spark))
        formats = (
            fmt
            for fmt, glob in _FORMAT_GLOBS.items()
            if has_glob_match(spark, root, glob)
        )
        return cls(spark, root, next(formats, "parquet"))

    def folder(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def silver(self, entity: Entity) -> Table:
        return Table(self.spark, self.folder("silver"), entity.name, self.format)

    def quarantine(self, entity: Entity) -> Table:
        return Table(self.spark, self.folder("quarantine"), entity.name, self.format)

    def held(self, entity: Entity) -> Table:
        """Return the table that stores all rows of quarantined input files as strings."""
        return Table(
            self.spark, self.folder("quarantine"), f"held_{entity.name}", self.format
        )

    def gold(self, name: str) -> Table:
        return Table(self.spark, self.folder("gold"), name, self.format)

    def gold_copy(self, name: str) -> Table:
        """Return a gold table's Parquet copy, for readers that do not support the table format."""
        return Table(self.spark, self.folder("gold_parquet"), name, "parquet")

    def clean(self, *entities: Entity) -> list[DataFrame]:
        """Read each entity's silver rows, including all updates since the latest refresh."""
        return [self._current(entity) for entity in entities]

    def require(self, *entities: Entity) -> None:
        """Raise ``FileNotFoundError`` if the silver table of any given entity is missing."""
        if missing := [
            entity.name for entity in entities if not self.silver(entity).exists()
        ]:
            raise FileNotFoundError(f"{self.root} lacks the clean {', '.join(missing)}")

    def follows_change_log(self) -> bool:
        """Return whether daily updates have superseded the latest refresh's silver orders."""
        return exists(self.spark, f"{self.updates_folder()}/merged=0")

    def updates_folder(self) -> str:
        """Return the directory for daily update tables. Each refresh attempt gets a new one."""
        path_parts = []
        for column in ("refresh_no", "attempt_no"):
            values = numeric_partition_values(
                self.spark, self.folder("refresh_log", *path_parts), column
            )
            path_parts.append(f"{column}={max(values, default=0)}")
        return self.folder("updates", *path_parts)

    def _current(self, entity: Entity) -> DataFrame:
        silver_df = self.silver(entity).read()
        if entity.name == ORDERS.name and self.follows_change_log():
            reader = self.spark.read.schema(silver_df.schema).option(
                "recursiveFileLookup", True
            )
            return reader.parquet(f"{self.updates_folder()}/orders/rows")
        return silver_df
