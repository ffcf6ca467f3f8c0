"""SCD Type 2 history of each order's status, store and staff member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    struct,
    when,
)

from chainring.changes.feed import RECORD_ORDERING_COLUMNS, drop_null_order_ids
from chainring.changes.per_order import PerOrderTable
from chainring.operators.windows import SlicedWindow
from chainring.sources.scratch import materialize

TRACKED_COLUMNS = ("order_status", "store_id", "staff_id")

SCHEMA = """
    order_id bigint, version_no int, order_status int, store_id bigint, staff_id bigint,
    valid_from timestamp_ntz, valid_to timestamp_ntz, record_count bigint
"""


def status_periods(
    records: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Collapse each order's consecutive records with equal ``tracked`` values into one period.

    Each period is valid until the next one starts. The current period has a null ``valid_to``.
    """
    window = SlicedWindow(["order_id"], RECORD_ORDERING_COLUMNS)
    state = struct(*tracked)
    deduplicated = (
        drop_null_order_ids(records)
        .select("order_id", *RECORD_ORDERING_COLUMNS, *tracked)
        .distinct()
    )
    is_period_start = ~state.eqNullSafe(col("previous"))
    lagged = materialize(window.lag(window.slice(deduplicated), state))
    versioned = window.running_sum(lagged, is_period_start.cast("int"))
    # Also assign each period's first record to the previous period to supply its valid_to.
    version = col("running").cast("int")
    target_versions = when(is_period_start & (version > 1), array(version, version - 1))
    is_in_period = col("version_no") == version
    return (
        versioned.withColumn(
            "version_no", explode(target_versions.otherwise(array(version)))
        )
        .groupBy("order_id", "version_no")
        .agg(
            *[F.max(when(is_in_period, col(name))).alias(name) for name in tracked],
            F.min("updated_at").alias("valid_from"),
            F.max(when(~is_in_period, col("updated_at"))).alias("valid_to"),
            count_if(is_in_period).alias("record_count"),
        )
    )


class StatusHistory(PerOrderTable):
    """Persisted status periods. A late record may split a period and renumber later versions."""

    def __init__(self, spark: SparkSession, path: str, block_size: int | None = None):
        super().__init__(spark, path, SCHEMA, status_periods, block_size)


def compute_dwell_times(records: DataFrame) -> DataFrame:
    """Compute dwell hours for closed periods and count open periods, per store and status.

    A period closes when the order's status or store changes. Staff changes are ignored.
    """
    periods = status_periods(records, ("order_status", "store_id"))
    hours = (col("valid_to") - col("valid_from")).cast("decimal(20,6)").cast(
        "double"
    ) / 3600
    return periods.groupBy("store_id", "order_status").agg(
        count("valid_to").alias("ended_periods"),
        count_if(col("valid_to").isNull()).alias("open_periods"),
        avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )
