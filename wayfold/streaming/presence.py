"""Streaming job that computes hourly point and distinct user counts for each place."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.clock import HOUR_S, date_from_epoch_seconds, from_epoch_seconds
from wayfold.operators.fixes import has_user_and_valid_position
from wayfold.operators.places import join_containing_places
from wayfold.operators.points import normalize_points
from wayfold.scale.scratch import cached
from wayfold.sources.stored import StoredTable
from wayfold.streaming.feed import ForeachBatchJob

_PLACE_HOUR_KEYS = ["place_id", "hour_utc"]


class PlacePresenceJob(ForeachBatchJob):
    """Maintains ``n_points`` and the exact ``n_users`` per place and UTC hour.

    An upload counts if it was received at most ``max_delay_s`` after its event time. This check is
    per row, so unlike a watermark it does not depend on processing order. Each batch's per-user
    counts are stored, and the affected place-hours are re-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        places: DataFrame,
        max_delay_s: int = HOUR_S,
    ) -> None:
        super().__init__(spark, root)
        self._places = places
        self._max_delay_s = max_delay_s
        self._sightings = StoredTable(spark, f"{root}/sightings", filed_by="local_date")
        self._hours = StoredTable(
            spark, f"{root}/place_hours", _PLACE_HOUR_KEYS, filed_by="hour_utc"
        )

    def result(self) -> DataFrame:
        return self._hours.read()

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        with cached(self._count_sightings(uploads_df)) as batch_counts_df:
            self._sightings.append(batch_counts_df, batch_id)
            hourly_counts_df = (
                self._sightings.read_days(batch_counts_df, _PLACE_HOUR_KEYS)
                .groupBy(_PLACE_HOUR_KEYS)
                .agg(
                    F.sum("count").alias("n_points"),
                    F.count_distinct("user_id").alias("n_users"),
                )
            )
            self._hours.upsert(hourly_counts_df)

    def _count_sightings(self, uploads_df: DataFrame) -> DataFrame:
        is_on_time = F.col("received_at") <= from_epoch_seconds(
            F.col("utc_s") + self._max_delay_s
        )
        hour_s = F.floor(F.col("utc_s") / HOUR_S) * HOUR_S
        points_df = normalize_points(uploads_df).filter(
            has_user_and_valid_position() & is_on_time
        )
        return (
            join_containing_places(points_df, self._places)
            .groupBy("place_id", "user_id", hour_s.alias("hour_s"))
            .count()
            .withColumn("hour_utc", from_epoch_seconds("hour_s"))
            .withColumn(
                "local_date", date_from_epoch_seconds(F.col("hour_s") + self.offset_s)
            )
            .drop("hour_s")
        )
