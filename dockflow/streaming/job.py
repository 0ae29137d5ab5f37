"""Base classes for streaming jobs that update stored tables with exactly-once semantics."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockflow.storage.scratch import scratch_job
from dockflow.storage.table import TableMetadata, StoredTable

# Any partition except the latest is compacted once it has more than this many folders.
MAX_APPENDED_FOLDERS = 8


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and its batch ID. After a failure, Spark retries with the same rows and ID."""

    rows: DataFrame
    number: int

    @property
    def stamp(self) -> TableMetadata:
        """The metadata to commit with every write from this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: StoredTable) -> bool:
        """Return whether this batch has not yet been committed to the table."""
        return table.notes().get("batch", -math.inf) < self.number

    def append(self, df: DataFrame, table: StoredTable) -> None:
        """Append ``df`` and compact the table, unless this batch is already committed to it."""
        if self.is_new_to(table):
            table.append(df, self.stamp)
            table.compact(MAX_APPENDED_FOLDERS)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running at an interval like "10 minutes".

        Restarting with the same folder resumes from the checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_job(self.spark, f"batch-{batch_id}"):
                self.process(MicroBatch(batch_df, batch_id))

        trigger = (
            {"availableNow": True}
            if trigger_interval is None
            else {"processingTime": trigger_interval}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the job, wait for it to terminate, and return its `result`."""
        self.start(stream_df, trigger_interval).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data yet. Create the tables with an empty batch whose ID precedes all real ones.
            self.process(
                MicroBatch(self.spark.createDataFrame([], stream_df.schema), -1)
            )
            return self.result()

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Apply a batch to each table that has not yet committed it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest batch."""
