"""Streaming jobs whose results depend on point order, which late-arriving data can change.

They store the points and rerun the batch operators on only the user-days affected by each batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    epoch_seconds,
)
from wayfold.operators.fixes import FIX_COLUMNS, MAX_GAP_S, has_user_and_valid_position
from wayfold.operators.movement import TRACK_COLUMNS, daily_movement
from wayfold.operators.points import USER_DAY_KEYS, local_points
from wayfold.operators.trips import aggregate_partial_trips, merge_partial_trips
from wayfold.scale.scratch import cached
from wayfold.sources.stored import StoredTable, null_safe_filter_join
from wayfold.streaming.feed import ForeachBatchJob


class DailyMovement(ForeachBatchJob):
    """Maintains the segment count, distance and maximum speed of every user-day with a segment."""

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        super().__init__(spark, root, offset_s)
        self._points = StoredTable(spark, f"{root}/points", filed_by="local_date")
        self._days = StoredTable(
            spark, f"{root}/days", USER_DAY_KEYS, filed_by="local_date"
        )

    def result(self) -> DataFrame:
        return self._days.read()

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        """Store a batch and recompute the affected user-days. Retries are idempotent."""
        points_df = local_points(uploads_df, self.offset_s).select(TRACK_COLUMNS)
        self._points.append(points_df, batch_id)
        with (
            cached(points_df.select(USER_DAY_KEYS).distinct()) as affected_days_df,
            cached(
                daily_movement(self._points.read_days(affected_days_df))
            ) as movement_df,
        ):
            # A late point without a position can invalidate a day's only segment.
            self._days.upsert(
                movement_df,
                removed=null_safe_filter_join(
                    affected_days_df, movement_df, USER_DAY_KEYS, "anti"
                ),
            )


class Trips(ForeachBatchJob):
    """Maintains trips, extending and merging them as late-arriving points close gaps.

    Partial trips are recomputed for the affected days, and only trips overlapping those days are
    merged again. A trip is stored once per date it spans, so a lookup on any of them returns it.
    """

    _KEYS = [*USER_DAY_KEYS, "start_utc"]

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        super().__init__(spark, root, offset_s)
        self._points = StoredTable(spark, f"{root}/points", filed_by="local_date")
        self._pieces = StoredTable(
            spark, f"{root}/pieces", USER_DAY_KEYS, filed_by="local_date"
        )
        self._trips = StoredTable(
            spark, f"{root}/trips", self._KEYS, filed_by="local_date"
        )

    def result(self) -> DataFrame:
        is_start_date = F.col("local_date") == self._date("start_utc")
        return self._trips.read().filter(is_start_date).drop("local_date")

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        """Store a batch and recompute the affected trips. Retries are idempotent."""
        points_df = local_points(uploads_df, self.offset_s).select(FIX_COLUMNS)
        points_df = points_df.filter(
            has_user_and_valid_position() & F.col("utc_s").isNotNull()
        )
        self._points.append(points_df, batch_id)

        def get_user_days_within(before_s: int, after_s: int) -> DataFrame:
            boundary_dates = F.array(
                *(
                    date_from_epoch_seconds(F.col("local_s") + shift_s)
                    for shift_s in (-before_s, after_s)
                )
            )
            return points_df.select(
                "user_id", F.explode(boundary_dates).alias("local_date")
            ).distinct()

        # A point shortly before midnight also affects the next day's first partial trip.
        with cached(get_user_days_within(0, MAX_GAP_S)) as affected_days_df:
            self._cut_days(affected_days_df)
        with cached(get_user_days_within(MAX_GAP_S, MAX_GAP_S)) as merge_days_df:
            self._join_pieces(merge_days_df)

    def _cut_days(self, affected_days_df: DataFrame) -> None:
        dates_with_lookback = F.explode(
            F.array("local_date", F.date_sub("local_date", 1))
        )
        points_df = self._points.read_days(
            affected_days_df.withColumn("local_date", dates_with_lookback)
        )
        partials_df = aggregate_partial_trips(points_df).join(
            affected_days_df, USER_DAY_KEYS, "semi"
        )
        # Partial trips are more than 20 minutes apart, so a user-day collects at most 72.
        partial_trip = F.struct(
            *(name for name in partials_df.columns if name not in USER_DAY_KEYS)
        )
        self._pieces.upsert(
            partials_df.groupBy(USER_DAY_KEYS).agg(
                F.collect_list(partial_trip).alias("pieces")
            )
        )

    def _join_pieces(self, merge_days_df: DataFrame) -> None:
        if not self._trips.exists():
            self._trips.replace(self._filed_trips(self._pieces_on(merge_days_df)))
            return
        with cached(
            self._filed(
                self._trips.read_days(merge_days_df).drop("local_date").distinct()
            )
        ) as existing_df:
            # On the extra days these trips span, use only their partials: other trips could be truncated.
            extra_days_df = existing_df.join(
                merge_days_df, USER_DAY_KEYS, "anti"
            ).select(*USER_DAY_KEYS, "start_utc", "end_utc")
            in_trip = F.col("start_s").between(
                epoch_seconds("start_utc"), epoch_seconds("end_utc")
            )
            partials_df = self._pieces_on(merge_days_df)
            extra_partials_df = (
                self._pieces_on(extra_days_df)
                .join(extra_days_df, USER_DAY_KEYS)
                .filter(in_trip)
            )
            trips_df = self._filed_trips(
                partials_df.union(extra_partials_df.select(partials_df.columns))
            )
            self._trips.upsert(trips_df, removed=existing_df)

    def _pieces_on(self, days_df: DataFrame) -> DataFrame:
        return self._pieces.read_days(days_df).select(
            *USER_DAY_KEYS, F.inline("pieces")
        )

    def _filed_trips(self, partials_df: DataFrame) -> DataFrame:
        columns = "user_id", "start_utc", "end_utc", "n_fixes", "distance_km"
        return self._filed(merge_partial_trips(partials_df).select(*columns))

    def _filed(self, trips_df: DataFrame) -> DataFrame:
        dates = F.sequence(self._date("start_utc"), self._date("end_utc"))
        return trips_df.withColumn("local_date", F.explode(dates))

    def _date(self, timestamp_col: str) -> Column:
        return date_from_epoch_seconds(epoch_seconds(timestamp_col) + self.offset_s)
