"""Streaming jobs that append incoming points to a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wayfold.functions.clock import (
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    epoch_seconds,
    parse_seconds,
)
from wayfold.operators.points import normalize_points, shift_timezone
from wayfold.scale.scratch import cached
from wayfold.sources.stored import StoredTable, null_safe_filter_join
from wayfold.sources.tables import NUMERIC_FIELDS, POINT_FIELDS
from wayfold.streaming.feed import ForeachBatchJob, StreamingJob


class LocalPointsJob(StreamingJob):
    """Stores every upload in local time, with ``delay_s`` from event time to arrival time."""

    def writer(self, uploads_df: DataFrame) -> DataStreamWriter:
        delay_s = F.floor(epoch_seconds("received_at") - F.col("utc_s")).cast("bigint")
        localized_df = shift_timezone(normalize_points(uploads_df), self.offset_s)
        points_df = localized_df.select(
            "upload_id", *NUMERIC_FIELDS, "local_ts", delay_s.alias("delay_s")
        )
        # Spark's file sink logs committed batches, so a replay does not write duplicates.
        return points_df.writeStream.format("parquet").option(
            "path", f"{self.root}/points"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/points")


class DistinctPointsJob(ForeachBatchJob):
    """Stores deduplicated points, regardless of how late the duplicates arrive.

    Duplicates share the same user and day, so only the batch's user-days are checked.
    """

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        super().__init__(spark, root, offset_s)
        self._points = StoredTable(spark, f"{root}/points", filed_by="local_date")

    def result(self) -> DataFrame:
        return self._points.read().drop("local_date")

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        if self._points.last_batch_id() == batch_id:
            return
        local_date = date_from_epoch_seconds(
            parse_seconds("utc_date", "utc_time") + self.offset_s
        )
        distinct_df = (
            uploads_df.select(*POINT_FIELDS)
            .distinct()
            .withColumn("local_date", local_date)
        )
        with cached(distinct_df) as new_df:
            if self._points.exists():
                new_df = null_safe_filter_join(
                    new_df, self._points.read_days(new_df), list(POINT_FIELDS), "anti"
                )
            self._points.append(new_df, batch_id)
