"""Base class for streaming jobs, with an output directory, a checkpoint and idempotent micro-batches.

After a restart, Spark replays the last micro-batch with the same batch ID. Each table commits a given batch name only
once, and a job writes last to the table it reads from, so the replay completes any partial work without double
counting.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from arcwalk.plans.scratch import MaterializedTable, materialize, scratch_scope


class StreamJob(ABC):
    """Maintains tables under ``folder`` from a stream. The checkpoint is stored in the same directory."""

    input_schema: str
    input_format = "parquet"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def watch(self, path: str, *, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a file stream that reads ``path`` recursively with this job's input schema."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.format(self.input_format).load(path)

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that triggers a micro-batch every ``interval``."""
        return self._writer(stream).trigger(processingTime=interval).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        """Apply one non-empty micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.prepare(stream).writeStream.foreachBatch(self._on_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch = materialize(batch_df, read_in=self.spark)
            if batch.rows:
                self.apply(batch, f"stream-{batch_id}")
