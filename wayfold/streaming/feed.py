"""Streaming source for the upload feed and base classes for the jobs that consume it."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wayfold.functions.clock import LOCAL_OFFSET_S
from wayfold.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 64 * 2**30


def read_upload_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream uploads from the Parquet files in a directory or matching a glob pattern.

    Each micro-batch is limited to ``max_files`` files if given, otherwise to about 64 GiB.
    """
    rate_limit = {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    if max_files is not None:
        rate_limit = {"maxFilesPerTrigger": max_files}
    # By default Spark would skip files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS["gps_uploads"]).options(
        maxFileAge="36500d", **rate_limit
    )
    return reader.parquet(path)


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        self.spark = spark
        self.root = root
        self.offset_s = offset_s

    @abstractmethod
    def writer(self, uploads_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, uploads_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a Spark trigger, such as ``processingTime="5 minutes"``."""
        writer = self.writer(uploads_df).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, uploads_df: DataFrame) -> DataFrame:
        """Process all uploads received since the last run, then stop and return the result."""
        self.start(uploads_df, availableNow=True).awaitTermination()
        return self.result()


class ForeachBatchJob(StreamingJob):
    """A job that persists its state in tables, which scale beyond the streaming state store."""

    @abstractmethod
    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. The latest batch may be replayed after a restart."""

    def writer(self, uploads_df: DataFrame) -> DataStreamWriter:
        return uploads_df.writeStream.foreachBatch(self.apply_batch)
