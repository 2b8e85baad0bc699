"""Base class and deduplication for streaming jobs.

No job sets a watermark: late and duplicate rows must be handled correctly regardless of delay.
Spark replays an unfinished batch with the same batch ID, and every table here is written by
batch ID, so a job can be stopped at any point and resume without losing or duplicating rows.
"""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwatch.sources.files import Materializer
from shelfwatch.sources.sinks import StreamLog, filter_new_rows


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`."""

    # Name of the input table that the job streams from.
    source: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        """Create the job, reading any additional inputs from `data_dir`."""
        return cls(spark, folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(self.process)
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data available since the last checkpoint, stop, and return the `result`."""
        self.writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class StreamDeduplicator:
    """Deduplicates a stream across batches by tracking the IDs seen so far.

    A streaming `dropDuplicates` without a watermark would hold every ID in the state store
    indefinitely and send all duplicates of a row to one task. Here duplicates are dropped before
    the shuffle, and IDs are stored in Parquet files that later batches mostly skip.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        self._id_column = id_column
        self._ids = StreamLog(spark, path, f"{id_column} bigint", id_column)

    def first_time(
        self, batch: DataFrame, batch_id: int, materializer: Materializer
    ) -> DataFrame:
        """Return the distinct rows not seen in any earlier batch, and record their IDs."""
        seen_ids = self._ids.read_before(batch_id)
        new_rows = materializer(
            filter_new_rows(batch.distinct(), seen_ids, self._id_column)
        )
        self._ids.append(new_rows.select(self._id_column), batch_id)
        return new_rows
