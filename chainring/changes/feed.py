"""Helpers for querying the change log. Each record holds an order's full state after a change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from chainring.entities import ORDERS

# Sort an order's records by event time, regardless of arrival order.
RECORD_ORDERING_COLUMNS = ("updated_at", "change_id")


def drop_null_order_ids(records: DataFrame) -> DataFrame:
    return records.filter(col("order_id").isNotNull())


def latest_record_struct(*columns: str) -> Column:
    """Build an aggregate that returns ``columns`` from each group's latest record as a struct."""
    return max_by(struct(*columns), struct(*RECORD_ORDERING_COLUMNS))


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the raw order columns and ``change_id`` from the latest record for each order."""
    state_columns = [name for name in ORDERS.columns if name != "order_id"]
    return (
        drop_null_order_ids(records)
        .groupBy("order_id")
        .agg(latest_record_struct(*state_columns, "change_id").alias("record"))
        .select("order_id", "record.*")
    )


def landed_before(cutoff: str) -> Column:
    return col("landed_at") < lit(cutoff).cast("timestamp_ntz")


def landed_by(cutoff: str) -> Column:
    return col("landed_at") <= lit(cutoff).cast("timestamp_ntz")


def split_by_landing_time(
    feed: DataFrame, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split the change log into batches at the given landing times, which must be ascending."""
    batches = []
    for boundary in boundaries:
        batches.append(feed.filter(landed_before(boundary)))
        feed = feed.filter(~landed_before(boundary))
    return [*batches, feed]
