"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chainring.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chainring-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, shared_folder(spark), "chainring")


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted when the application exits."""
    return _create_temp_folder(spark).path


def _materialize_to_folder(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_and_observe(
    df: DataFrame, metric: Column, folder: TemporaryFolder
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized_df = _materialize_to_folder(
        df.observe(observation, metric.alias("measure")), folder
    )
    return materialized_df, observation.get["measure"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a cache, the table survives executor loss, and its size on disk tells Spark whether
    it is small enough to broadcast.
    """
    return _materialize_to_folder(df, _create_temp_folder(df.sparkSession))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the aggregate ``metric`` observed in the same pass."""
    return _materialize_and_observe(df, metric, _create_temp_folder(df.sparkSession))


class LoopCheckpoint:
    """Checkpoint for a DataFrame updated in a loop. Keeps at most two versions on disk."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def advance(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like ``materialize_with_metric``, then delete the previous version, making it unreadable."""
        folder = _create_temp_folder(df.sparkSession)
        result = _materialize_and_observe(df, metric, folder)
        if self._folder:
            self._folder.release()
        self._folder = folder
        return result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes, without waiting for garbage collection.

    A job that materializes its steps then needs only enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
