"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable, *args: Any
) -> Future:
    """Submit ``func`` to the pool under the caller's job group so that cancellation propagates."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def run_concurrently(spark: SparkSession, func: Callable, items: Collection) -> list:
    """Call ``func`` on each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [submit(pool, spark, func, item) for item in items]
    return [future.result() for future in futures]
