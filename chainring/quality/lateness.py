"""Audit of late-arriving records in the change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from chainring.operators.joins import skew_join


def audit_watermark_losses(feed: DataFrame, run_hour: int = 17) -> DataFrame:
    """Count the records a daily load would miss by watermarking on event time, not arrival time.

    Returns one row per run with its ``watermark``, the number of newly arrived records (``seen``),
    how many of those are at or before the watermark (``missed``), and the ``lookback_seconds``
    needed to capture them all.
    """
    until_midnight = timedelta(hours=24 - run_hour, microseconds=-1)
    run_date = (col("landed_at") + lit(until_midnight)).cast("date")
    arrivals = feed.select("change_id", "updated_at", run_date.alias("run_date"))
    # An unpartitioned window is safe here because its input has only one row per day.
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        arrivals.groupBy("run_date")
        .agg(F.max("updated_at").alias("newest"))
        .select("run_date", F.max("newest").over(prior_runs_window).alias("watermark"))
    )
    is_missed = col("updated_at") <= col("watermark")
    lag_seconds = (col("watermark") - col("updated_at")).cast("bigint")
    return (
        skew_join(arrivals.distinct(), watermarks, "run_date")
        .groupBy("run_date", "watermark")
        .agg(
            count("*").alias("seen"),
            count_if(is_missed).alias("missed"),
            F.max(when(is_missed, lag_seconds)).alias("lookback_seconds"),
        )
    )
