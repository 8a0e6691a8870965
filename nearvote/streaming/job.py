"""Base class for streaming jobs, providing checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nearvote.sources import files
from nearvote.sources.tables import Output


class StreamJob(ABC):
    """A streaming job that writes each micro-batch's results exactly once.

    After a restart, Spark replays the unfinished batch with the same rows and batch ID. Every table that
    a batch writes to tags its commit with that ID and ignores duplicate writes.
    """

    def __init__(self, output: Output):
        self.output = output

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Process one micro-batch, committing all writes under `tag`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a `trigger_interval` (e.g. "1 minute"), stop after the available input."""
        spark = self.output.spark
        checkpoint_dir = f"{self.output.path}/checkpoint"
        # A new checkpoint would restart batch IDs at 0, so new batches would be mistaken for retries.
        if not files.glob(spark, f"{checkpoint_dir}/metadata") and files.glob(
            spark, f"{self.output.path}/*/*-batch0"
        ):
            raise ValueError(
                f"{self.output.path} holds a stream's tables without its checkpoint; use a new folder"
            )
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch_df, batch_id: self.process(batch_df, f"batch{batch_id}")
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
