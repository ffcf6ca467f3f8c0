"""Key uniqueness and referential integrity audits.

No source enforces these constraints. Duplicates inflate totals and orphans drop out of joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from chainring.entities import ENTITIES, Entity
from chainring.functions.measures import sum_where
from chainring.operators.cleaning import clean, is_valid_row, parse_columns
from chainring.operators.joins import union_all

# Table name -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "order_items": {"order_id": "orders", "product_id": "products"},
    "orders": {"customer_id": "customers", "store_id": "stores", "staff_id": "staffs"},
    "products": {"brand_id": "brands", "category_id": "categories"},
    "stocks": {"store_id": "stores", "product_id": "products"},
    "staffs": {"store_id": "stores", "manager_id": "staffs"},
}


def find_duplicate_keys(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``versions``) row counts."""
    first_key, *other_keys = map(col, entity.key)
    return (
        raw_df.dropna(subset=list(entity.key))
        .groupBy(*entity.columns)
        .count()
        .groupBy(*entity.key)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
        .select(
            lit(entity.raw_name).alias("table_name"),
            first_key.alias("key_1"),
            (other_keys[0] if other_keys else lit(None)).cast("bigint").alias("key_2"),
            "copies",
            "versions",
        )
    )


def _foreign_key_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Unpivot the foreign keys of the entity's clean rows, giving each a ``weight`` of 1."""
    foreign_keys = FOREIGN_KEYS[entity.name]
    reference_structs = [
        struct(
            lit(f"{entity.name}.{column}").alias("reference"),
            lit(target).alias("target"),
            col(column).alias("id"),
        )
        for column, target in foreign_keys.items()
    ]
    # A zero-weight row keeps an empty table's foreign keys in the result.
    placeholder = raw_df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("weight")
    )
    weighted_df = clean(raw_df, entity).select(*foreign_keys, lit(1).alias("weight"))
    weighted_df = weighted_df.unionByName(placeholder, allowMissingColumns=True)
    return weighted_df.select(inline(array(*reference_structs)), "weight")


def _primary_key_values(raw_df: DataFrame, entity: Entity) -> DataFrame:
    return parse_columns(raw_df, entity).select(
        lit(entity.name).alias("target"),
        col(*entity.key).alias("id"),
        is_valid_row(entity).alias("is_clean"),
    )


def count_orphans(read_raw: Callable[[Entity], DataFrame]) -> DataFrame:
    """For each foreign key, count clean rows with a null, matched, rejected or unknown reference.

    A rejected target exists in the raw table but was dropped by cleaning; an unknown target is
    missing from the raw table too. ``read_raw`` returns an entity's raw rows. References are
    pre-aggregated to counts per distinct value, and all foreign keys are checked in a single join.
    """
    parents = {
        target for columns in FOREIGN_KEYS.values() for target in columns.values()
    }
    references = union_all(
        _foreign_key_values(read_raw(e), e) for e in ENTITIES if e.name in FOREIGN_KEYS
    )
    parent_keys = union_all(
        _primary_key_values(read_raw(e), e) for e in ENTITIES if e.name in parents
    )
    distinct_parent_keys = parent_keys.groupBy("target", "id").agg(
        F.max("is_clean").alias("is_clean")
    )
    row_count = col("rows")
    has_value = col("id").isNotNull()
    is_clean = col("is_clean")
    return (
        references.groupBy("reference", "target", "id")
        .agg(F.sum("weight").alias("rows"))
        .join(distinct_parent_keys, ["target", "id"], "left")
        .groupBy("reference")
        .agg(
            sum_where(~has_value, row_count).alias("null_rows"),
            sum_where(is_clean, row_count).alias("matched_rows"),
            sum_where(~is_clean, row_count).alias("target_rejected_rows"),
            sum_where(has_value & is_clean.isNull(), row_count).alias(
                "target_unknown_rows"
            ),
        )
    )
