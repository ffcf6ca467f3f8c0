"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Limits micro-batch size, so that a large backlog is processed in checkpointed increments.
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files arriving in ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    Restarting a job with the same ``folder`` resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that sends the stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""


class MicroBatchJob(StreamJob):
    """A streaming job that updates its tables through ``foreachBatch``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a crash, the last batch is replayed with the same id."""
