"""Migrate a warehouse's silver tables to another storage format and verify the copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from chainring.entities import ENTITIES, Entity
from chainring.operators.joins import union_all
from chainring.plans.corrections import Corrections
from chainring.plans.gold import REPORTS, ReportPublisher
from chainring.plans.refresh import begin_attempt
from chainring.plans.threads import run_concurrently
from chainring.quality.profile import compute_column_totals
from chainring.sources.folders import qualify_path
from chainring.sources.warehouse import Warehouse


class MigrationError(RuntimeError):
    """Raised when the migration target is invalid or a copied table differs from its source."""


def _checksum(df: DataFrame) -> tuple:
    """Return the schema, row count and an order-independent sum of row hashes in a single scan."""
    # xxhash64 skips nulls, so null flags are needed to detect a value shifting between columns.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.dtypes, *df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()


def migrate(source: Warehouse, target: Warehouse) -> None:
    """Copy the current silver tables into ``target`` in its format, and publish the reports there.

    The source is not modified. Reports are published only if every copy matches its source. The
    source's correction flags are migrated; its bronze layer and file load history are not.
    """
    spark = source.spark
    if qualify_path(spark, source.root) == qualify_path(spark, target.root):
        raise MigrationError("the target must be another folder than the source")
    source.require(*ENTITIES)
    begin_attempt(target, resume=False)
    corrections = Corrections.noted_in(source)
    corrections.note_in(target)

    def copy_table(entity: Entity) -> None:
        (source_df,), target_table = source.clean(entity), target.silver(entity)
        target_table.overwrite(source_df, merge_schema=False)
        if (actual := _checksum(target_table.read())) != (
            expected := _checksum(source_df)
        ):
            raise MigrationError(
                f"the copy of {entity.name} has {actual} instead of {expected}"
            )

    run_concurrently(spark, copy_table, ENTITIES)
    run_concurrently(
        spark, ReportPublisher(target, REPORTS, corrections).publish, REPORTS
    )


def compute_warehouse_column_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null count and control total of each silver and gold column."""
    tables = {
        entity.name: df for entity, df in zip(ENTITIES, warehouse.clean(*ENTITIES))
    }
    tables |= {report.name: warehouse.gold(report.name).read() for report in REPORTS}
    return union_all(compute_column_totals(df, name) for name, df in tables.items())
