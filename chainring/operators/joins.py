"""Skew-aware joins that distribute hot keys across tasks."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Hot keys are detected from a 0.1% sample and must reach a minimum count in that sample.
_SAMPLE_FRACTION = 0.001
_MIN_SAMPLE_COUNT = 20
_MAX_SALTED_KEYS = 100
# Salts are hashed to tasks and can collide, so each covers only a quarter of an average task.
_SALTS_PER_TASK = 4
_HOT_KEYS_CACHE: deque[tuple[tuple, dict]] = deque(maxlen=64)


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equivalent of ``df.join(other, on, how)`` for join keys that may be skewed in ``df``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the
    join itself and no downstream step relies on that partitioning. An aggregation on the same key,
    before or after the join, silently disables the optimization. Null-safe equality gives the join
    its own partitioning, which keeps it enabled. Null keys still never match, and Spark can still
    broadcast a small side.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    aliases = {key: f"other_{key}" for key in ([on] if isinstance(on, str) else on)}
    for key in aliases:
        other = other.filter(col(key).isNotNull())
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Return the most frequent values of ``key`` with their estimated relative frequencies.

    This scans the column. The result is cached by query plan and input files.
    """
    keys_df = df.select(key).dropna()
    cache_key = keys_df.semanticHash(), hash(frozenset(keys_df.inputFiles()))
    if (frequencies := dict(_HOT_KEYS_CACHE.copy()).get(cache_key)) is None:
        counts_df = keys_df.sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
        frequent_df = counts_df.filter(col("count") >= _MIN_SAMPLE_COUNT)
        sample_counts = dict(
            frequent_df.orderBy(desc("count")).take(_MAX_SALTED_KEYS + 1)
        )
        total = sample_counts.pop(None, 0)
        frequencies = {value: count / total for value, count in sample_counts.items()}
        _HOT_KEYS_CACHE.append((cache_key, frequencies))
    return frequencies


def salted_join(
    df: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    hot: Mapping | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Run ``skew_join`` with salted hot keys, for source data that may be heavily duplicated.

    AQE detects skew by size in bytes, and duplicates compress to almost nothing. Rows with ``hot``
    keys are therefore salted with their input partition ID, and the matching rows in ``other`` are
    replicated for each salt. Salts are allocated in proportion to key frequency, totaling a few
    per task. The choice of hot keys affects task balance, never the result.

    ``spread_by``, a column that varies within a key, also splits rows within an input partition. A
    row number would do the same, but could assign different salts when a task is retried.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return skew_join(df, other, key, how)
    total_salts = _SALTS_PER_TASK * shuffle_partitions(df)
    salts_per_key = [
        when(col(key) == value, ceil(hot[value] * total_salts)) for value in hot
    ]
    num_salts = when(col(key).isin(*hot), coalesce(*salts_per_key)).otherwise(1)
    salt_offset = F.hash(spread_by).cast("long") if spread_by else 0
    return skew_join(
        df.withColumn("salt", pmod(spark_partition_id() + salt_offset, num_salts)),
        other.withColumn("salt", explode(sequence(lit(0), num_salts - 1))),
        [key, "salt"],
        how,
    ).drop("salt")


def lookup_join(
    df: DataFrame, other: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Variant of ``skew_join`` that salts every key, without detecting hot keys first.

    Rows are salted with a hash of ``spread_by``, a column that varies within a key. Lookup rows are
    replicated only for the salts that occur with their key, so rare keys add no overhead.
    ``df`` is scanned twice.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), shuffle_partitions(df)))
    lookup_df = skew_join(salted_df.select(key, "salt").distinct(), other, key)
    return salted_df.join(lookup_df, [key, "salt"], how).drop("salt")


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def min_per_key(df: DataFrame, key: str, *attributes: str) -> DataFrame:
    """Return one row per key with the minimum of each attribute, so joins cannot fan out."""
    return df.groupBy(key).agg(*[F.min(name).alias(name) for name in attributes])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
