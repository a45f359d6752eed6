"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from storelens.runtime.staging import workspace
from storelens.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A streaming query that keeps its checkpoint and its tables together under one folder.

    After a failure, Spark replays the last micro-batch with the same batch ID. Each table uses it as
    the load ID and skips loads that were already applied, which gives exactly-once semantics.
    """

    inputs = ("store_sales",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, ready for an optional `trigger` and then `start`. It resumes from its checkpoint."""
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.store(batch, f"batch-{batch_id}")
            )
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream for each of the job's `inputs`."""

    @abstractmethod
    def store(self, batch: DataFrame, load_id: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""


def upsert_batch(table: KeyedTable, batch: DataFrame, load_id: str) -> None:
    """Upsert the groups updated by a streaming aggregation.

    Spark only advances its state when a batch is evaluated, so the batch is staged once even on a replay.
    These batches run without adaptive query execution, so a direct upsert would write a file per task per month.
    """
    with workspace(table.spark, "updates") as materialize:
        table.upsert(materialize(batch, "batch"), load_id)
