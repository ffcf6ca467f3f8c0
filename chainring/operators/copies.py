"""Represent exact duplicates as a single row and a count.

Adaptive query execution detects skew by byte size. Duplicates compress to almost nothing, so a
shuffle can send millions of them to one task undetected. Counting collapses them before a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from chainring.operators.joins import shuffle_partitions

COPIES = "copies"
_COPIES_PER_CHUNK = 256


def counted(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias(COPIES))


def _split_into_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    offset = explode(sequence(lit(0), col(COPIES) - 1, lit(chunk_size)))
    chunk_copies = least(col(COPIES) - col("done"), lit(chunk_size))
    return df.withColumn("done", offset).withColumn(COPIES, chunk_copies)


def explode_copies(
    df: DataFrame, partition_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Expand the output of ``counted`` back into duplicate rows.

    High-count rows are spread across all partitions; ``partition_fn`` distributes the rest.
    """
    is_skewed = col(COPIES) > _COPIES_PER_CHUNK
    chunks = _split_into_chunks(
        _split_into_chunks(df.filter(is_skewed), 1 << 24), _COPIES_PER_CHUNK
    )
    repartitioned = chunks.repartition(shuffle_partitions(df), *chunks.columns).drop(
        "done"
    )
    return _split_into_chunks(
        partition_fn(df.filter(~is_skewed)).union(repartitioned), 1
    ).drop(COPIES, "done")
