"""Data quality gate: validate each incoming file independently against a bad row threshold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from chainring.entities import IN_WORK, ORDERS, PLACED, REJECTED, Entity
from chainring.functions.measures import zero_if_null, safe_divide, sum_where
from chainring.operators.cleaning import is_valid_row, parse_columns
from chainring.operators.joins import skew_join

EMPTY, HELD, LOADED = "empty", "held", "loaded"


def _is_invalid_row(entity: Entity) -> Column:
    """Return whether a parsed row fails validation, exempting otherwise valid unshipped orders."""
    if entity.name != ORDERS.name:
        return ~is_valid_row(entity)
    other_required = tuple(name for name in entity.required if name != "shipped_date")
    is_unshipped = col("order_status").isin(PLACED, IN_WORK, REJECTED).eqNullSafe(True)
    is_otherwise_valid = is_valid_row(replace(entity, required=other_required))
    return ~is_valid_row(entity) & ~(is_unshipped & is_otherwise_valid)


def validate_files(
    files_df: DataFrame,
    raw_df: DataFrame,
    entity: Entity,
    reference_df: DataFrame | None,
    max_bad_row_ratio: float,
) -> DataFrame:
    """Return the row counts and validation status of each ``file_name`` in ``files_df``.

    ``raw_df`` holds the files' rows. ``reference_df`` has one column, named after the entity's
    foreign key. A valid row whose key is not among its values is an orphan. A file is quarantined
    if its ratio of invalid and orphan rows exceeds ``max_bad_row_ratio``. Otherwise all its valid
    rows are loaded, including orphans.
    """
    is_valid = is_valid_row(entity)
    join_keys = [] if reference_df is None else reference_df.columns
    counts_df = (
        parse_columns(raw_df, entity)
        .groupBy("file_name", *join_keys)
        .agg(
            count("*").alias("rows"),
            count_if(_is_invalid_row(entity)).alias("faulty"),
            count_if(is_valid).alias("kept"),
        )
    )
    is_orphan = lit(False)
    if reference_df is not None:
        lookup_df = reference_df.distinct().withColumn("is_known", lit(True))
        counts_df = skew_join(counts_df, lookup_df, join_keys, "left")
        is_orphan = col("is_known").isNull()
    bad_row_ratio = safe_divide(col("faulty_rows") + col("orphan_rows"), "data_rows")
    status = when(col("data_rows") == 0, EMPTY).when(
        bad_row_ratio > max_bad_row_ratio, HELD
    )
    return (
        counts_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy("file_name", lit(entity.name).alias("entity"))
        .agg(
            zero_if_null(F.sum("rows")).alias("data_rows"),
            zero_if_null(F.sum("faulty")).alias("faulty_rows"),
            sum_where(is_orphan, col("kept")).alias("orphan_rows"),
            F.sum("kept").alias("kept"),
        )
        .withColumn("verdict", status.otherwise(LOADED))
        .withColumn(
            "loaded_rows", when(col("verdict") == LOADED, col("kept")).otherwise(0)
        )
        .drop("kept")
    )
