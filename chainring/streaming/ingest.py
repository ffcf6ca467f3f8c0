"""Streaming ingestion into the raw and clean layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chainring.entities import FEED_SCHEMA, Entity
from chainring.operators.cleaning import clean
from chainring.sources.partitioning import by_day
from chainring.streaming.batch_log import BatchLog, log_deduplicated_records
from chainring.streaming.job import MicroBatchJob, StreamJob


class FeedIngest(MicroBatchJob):
    """Ingest a stream of raw change records, deduplicated and partitioned by ``landed_date``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = by_day("landed_date", "landed_at")
        self._records = BatchLog(spark, f"{folder}/rows", FEED_SCHEMA, self._days)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        log_deduplicated_records(self._records, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.assign(self._records.read())


class CleanIngest(StreamJob):
    """Clean an entity's raw stream and append it to a table, loading each file exactly once."""

    def __init__(self, spark: SparkSession, folder: str, entity: Entity):
        super().__init__(spark, folder)
        self._entity = entity
        self._path = f"{folder}/rows"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            clean(stream, self._entity)
            .writeStream.format("parquet")
            .option("path", self._path)
        )

    def read(self) -> DataFrame:
        empty_df = self.spark.createDataFrame([], self._entity.schema)
        return self.spark.read.schema(clean(empty_df, self._entity).schema).parquet(
            self._path
        )
