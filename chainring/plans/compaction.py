"""Compact the bronze change log while preserving the current state of every order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from chainring.changes.feed import latest_record_struct
from chainring.plans.bronze import IncrementalTable
from chainring.sources.partitioning import Partitioning
from chainring.sources.tables import Table


def compact_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per order_id, or per change_id if it is null. Preserves columns."""
    fallback_key = when(col("order_id").isNull(), col("change_id"))
    latest_df = records.groupBy("order_id", fallback_key).agg(
        latest_record_struct(*records.columns).alias("record")
    )
    return latest_df.select("record.*")


def _count_rows_per_day(df: DataFrame, partitioning: Partitioning) -> dict[str, int]:
    return dict(df.groupBy(partitioning.value_for(df).cast("string")).count().collect())


def compact(log: IncrementalTable, cutoff: date) -> list[str]:
    """Compact the daily partitions before ``cutoff`` and return the days that were rewritten.

    A four-column scan finds the partitions with rows to drop. Only those, and partitions that still
    have per-run subdirectories, are rewritten, so a rerun modifies no files. Compacted rows are
    staged first, which lets the next compaction resume an interrupted one. The watermark is stored
    separately from the data, so later loads never re-ingest a dropped row.
    """
    table = log.days
    partitioning = log.days.partitioning
    staging = Table(log.spark, log.path, "in_compaction")
    pending_days = (
        set(_count_rows_per_day(staging.read(), partitioning))
        if staging.has_rows()
        else set()
    )
    eligible_days = {
        day for day in table.stored_partitions() if day < cutoff.isoformat()
    } | pending_days
    records = log.read_days(eligible_days)
    if pending_days:
        records = records.unionByName(staging.read())
    keys_df = records.select("order_id", "change_id", "updated_at", log.mark)
    counts_before = _count_rows_per_day(keys_df, partitioning)
    counts_after = _count_rows_per_day(compact_records(keys_df), partitioning)
    changed_days = {
        day for day in eligible_days if counts_before.get(day) != counts_after.get(day)
    }
    days_to_rewrite = sorted(
        changed_days | pending_days | set(filter(log.runs_in, eligible_days))
    )
    if days_to_rewrite:
        needs_rewrite = (
            partitioning.value_for(records).cast("string").isin(days_to_rewrite)
        )
        staging.overwrite(
            compact_records(records).filter(needs_rewrite), merge_schema=False
        )
        table.replace(days_to_rewrite, staging.read())
        staging.clear()
    return days_to_rewrite
