"""Landing zone where upstream systems deliver CSV files with a header row."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, split_part, url_decode

from chainring.entities import Entity
from chainring.sources.extracts import read_cells
from chainring.sources.folders import escape_glob, depth, list_entry_names


@dataclass(frozen=True)
class Inbox:
    """Reader for deliveries in ``<folder>/<entity>/``, each a single file or a directory of files.

    A delivery is identified by its name and must appear atomically. Names that start with a dot or
    an underscore are ignored, so a producer can write under such a name and then rename.
    """

    spark: SparkSession
    folder: str

    def names(self, entity: Entity) -> list[str]:
        entry_names = list_entry_names(self.spark, f"{self.folder}/{entity.name}")
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def cells(self, entity: Entity, names: Collection[str]) -> DataFrame:
        """Read the named deliveries into ``file_name`` and the entity's columns as strings."""
        entity_dir = f"{self.folder}/{entity.name}"
        paths = [escape_glob(f"{entity_dir}/{name}") for name in names]
        df = read_cells(self.spark, paths, entity, {"recursiveFileLookup": True})
        path_from_root = regexp_replace("file_path", "^[^/]*(//[^/]*)?/", "")
        encoded_name = split_part(
            path_from_root, lit("/"), lit(depth(self.spark, entity_dir) + 1)
        )
        name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
        return df.select(name.alias("file_name"), *entity.columns)
