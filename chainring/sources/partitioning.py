"""Partitioning strategies for stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    substring_index,
    translate,
    trunc,
)

from chainring.functions.measures import zero_if_null
from chainring.operators.joins import shuffle_partitions
from chainring.sources.folders import make_folder, numeric_partition_values


@dataclass(frozen=True)
class Partitioning:
    """A partition column and its value expression, which must be non-null and low-cardinality."""

    column: str
    value_for: Callable[[DataFrame], Column]

    def assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.value_for(df))

    def values_in(self, df: DataFrame) -> list:
        """Return the distinct partition values for ``df``."""
        return [row[0] for row in df.select(self.value_for(df)).distinct().collect()]


def by_day(partition_col: str, timestamp_col: str) -> Partitioning:
    """Partition by the day of ``timestamp_col``, which must be non-null."""
    return Partitioning(partition_col, lambda _: col(timestamp_col).cast("date"))


def by_week(timestamp_col: str) -> Partitioning:
    """Partition by the week of ``timestamp_col``, which must be non-null."""
    return Partitioning(
        "week", lambda _: trunc(col(timestamp_col).cast("date"), "week")
    )


def by_month(month_col: str) -> Partitioning:
    """Partition by ``month_col`` (yyyy/MM) as an integer such as 202407, or 0 for undated rows."""
    return Partitioning(
        "month_key", lambda _: zero_if_null(translate(month_col, "/", "").cast("int"))
    )


def by_year(month_col: str) -> Partitioning:
    """Partition by the year of ``month_col`` (yyyy/MM), or 0 for undated rows."""
    return Partitioning(
        "year", lambda _: zero_if_null(substring_index(month_col, "/", 1).cast("int"))
    )


def by_id_block(
    key: str, metadata_dir: str, block_size: int | None = None
) -> Partitioning:
    """Assign blocks of consecutive values of the non-null ``key`` to partitions round-robin.

    Changes cluster in recent IDs, so they touch few partitions, whereas hash partitioning would
    touch all of them. An ID's partition never depends on the other rows. Unless ``block_size`` is
    given, block size grows with the square root of the ID. The partition count is derived from the
    session's shuffle partitions. Both settings are persisted in ``metadata_dir`` on first use and
    reused afterwards.
    """

    def partition_expr(df: DataFrame) -> Column:
        def get_or_create_setting(name: str, default: int) -> int:
            stored_values = numeric_partition_values(
                df.sparkSession, metadata_dir, name
            )
            if not stored_values:
                make_folder(df.sparkSession, f"{metadata_dir}/{name}={default}")
            return stored_values[0] if stored_values else default

        # Use an odd count so that IDs spaced by a power of two still spread across all partitions.
        num_partitions = get_or_create_setting(
            "partitions", 2 * shuffle_partitions(df) + 1
        )
        size = get_or_create_setting("block_size", block_size or 0)
        block_index = call_function(
            "div", col(key), lit(size) if size else _adaptive_block_size(key)
        )
        return pmod(block_index, lit(num_partitions)).cast("int")

    return Partitioning("id_block", partition_expr)


def _adaptive_block_size(key: str) -> Column:
    """Return the block size: 16,384 for IDs up to 1M, doubling as IDs quadruple, capped at 16.8M."""
    exponent = floor(log2(F.abs(col(key).cast("double")) + 1) / 2) + 5
    return F.pow(2, least(greatest(exponent, lit(14)), lit(24))).cast("bigint")
