"""Silver layer: one table per entity, each built in a single pass without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainring.entities import Entity
from chainring.operators.cleaning import clean, get_rejected_rows
from chainring.plans.corrections import NO_CORRECTIONS, Corrections
from chainring.sources.tables import Table
from chainring.sources.warehouse import Warehouse


def publish_clean(
    raw_df: DataFrame,
    entity: Entity,
    warehouse: Warehouse,
    corrections: Corrections = NO_CORRECTIONS,
) -> Table:
    """Overwrite the entity's silver table with the valid rows of ``raw_df``."""
    table = warehouse.silver(entity)
    table.overwrite(clean(raw_df, entity, corrections.keep_required_date))
    return table


def publish_quarantine(
    raw_df: DataFrame, entity: Entity, warehouse: Warehouse
) -> Table:
    """Overwrite the entity's quarantine table with rejected rows and their rejection reasons."""
    table = warehouse.quarantine(entity)
    table.overwrite(get_rejected_rows(raw_df, entity))
    return table
