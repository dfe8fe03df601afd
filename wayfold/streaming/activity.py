"""Streaming jobs that incrementally update activity counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.clock import LOCAL_OFFSET_S, week_start_date, week_index
from wayfold.operators.activity import ACTIVE_DAY_MIN_POINTS, BUSY_WEEK_POINT_THRESHOLD
from wayfold.operators.points import USER_DAY_KEYS, local_points
from wayfold.scale.scratch import cached
from wayfold.sources.stored import StoredTable, null_safe_filter_join
from wayfold.streaming.feed import ForeachBatchJob


class DailyActivity(ForeachBatchJob):
    """Maintains the point count, minimum latitude and altitude span per user-day.

    Each batch's counts, minimums and maximums are merged into the affected user-days.
    """

    _MERGES = {
        "n_points": F.sum,
        "min_latitude": F.min,
        "min_ft": F.min,
        "max_ft": F.max,
    }

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        super().__init__(spark, root, offset_s)
        self._days = StoredTable(
            spark, f"{root}/days", USER_DAY_KEYS, filed_by="local_date"
        )

    def result(self) -> DataFrame:
        is_active = (F.col("n_points") >= ACTIVE_DAY_MIN_POINTS) & F.col(
            "local_date"
        ).isNotNull()
        altitude_span = F.col("max_ft") - F.col("min_ft")
        return self._days.read().select(
            *USER_DAY_KEYS,
            "n_points",
            is_active.alias("active"),
            "min_latitude",
            altitude_span.alias("span_ft"),
        )

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the daily aggregates, skipping a replay of the latest batch."""
        if self._days.last_batch_id() == batch_id:
            return
        agg_inputs = F.lit(1), "latitude", "altitude_ft", "altitude_ft"
        points_df = local_points(uploads_df, self.offset_s).select(
            *USER_DAY_KEYS, *agg_inputs
        )
        batch_stats_df = self._merged(points_df.toDF(*USER_DAY_KEYS, *self._MERGES))
        if not self._days.exists():
            self._days.upsert(batch_stats_df, batch_id=batch_id)
            return
        with cached(batch_stats_df):
            merged_df = self._merged(
                batch_stats_df.unionByName(self._days.read_days(batch_stats_df))
            )
            self._days.upsert(merged_df, batch_id=batch_id)

    def _merged(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._MERGES.items()
        )
        return df.groupBy(USER_DAY_KEYS).agg(*agg_exprs)


class UserActivity(ForeachBatchJob):
    """Maintains the number of points, active days and busy weeks per user.

    Each batch's counts per *period* (day or week) are appended to a table. A period is counted only
    in the batch where it reaches its threshold, so only the affected periods are read.
    """

    _PERIOD = [*USER_DAY_KEYS, "week_index"]
    _TOTALS = ["n_points", "n_active_days", "n_busy_weeks"]

    def __init__(
        self, spark: SparkSession, root: str, offset_s: int = LOCAL_OFFSET_S
    ) -> None:
        super().__init__(spark, root, offset_s)
        self._counts = StoredTable(
            spark, f"{root}/period_counts", filed_by="local_date"
        )
        self._users = StoredTable(spark, f"{root}/users", ["user_id"])

    def result(self) -> DataFrame:
        return self._users.read()

    def apply_batch(self, uploads_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the user totals, skipping a replay of the latest batch."""
        if self._users.last_batch_id() == batch_id:
            return
        with cached(self._period_counts(uploads_df)) as batch_counts_df:
            self._counts.append(batch_counts_df, batch_id)
            users_df = self._gains(batch_counts_df)
            if self._users.exists():
                users_df = users_df.unionByName(
                    null_safe_filter_join(
                        self.result(), batch_counts_df, ["user_id"], "semi"
                    )
                )
            sum_exprs = (F.sum(name).alias(name) for name in self._TOTALS)
            self._users.upsert(
                users_df.groupBy("user_id").agg(*sum_exprs), batch_id=batch_id
            )

    def _period_counts(self, uploads_df: DataFrame) -> DataFrame:
        """Count points per user-day (null ``week_index``) and user-week (dated by its Monday)."""
        week = week_index("serial_day")
        periods = F.array_distinct(F.array(F.lit(None), week))
        points_df = local_points(uploads_df, self.offset_s).withColumn(
            "week_index", F.explode(periods)
        )
        is_day = F.col("week_index").isNull()
        period_start = F.when(is_day, F.col("local_date")).otherwise(
            week_start_date("week_index")
        )
        return (
            points_df.withColumn("local_date", period_start)
            .groupBy(self._PERIOD)
            .count()
        )

    def _gains(self, batch_counts_df: DataFrame) -> DataFrame:
        periods_df = (
            self._counts.read_days(batch_counts_df)
            .unionByName(
                batch_counts_df.withColumnRenamed("count", "added"),
                allowMissingColumns=True,
            )
            .groupBy(self._PERIOD)
            .agg(F.sum("count").alias("total"), F.sum("added").alias("added"))
        )
        is_day = F.col("week_index").isNull()
        threshold = F.when(is_day, ACTIVE_DAY_MIN_POINTS).otherwise(
            BUSY_WEEK_POINT_THRESHOLD + 1
        )
        crossed_threshold = (F.col("total") - F.col("added") < threshold) & (
            threshold <= F.col("total")
        )
        return periods_df.select(
            "user_id",
            F.when(is_day, F.col("added")).alias("n_points"),
            (crossed_threshold & is_day & F.isnotnull("local_date"))
            .cast("bigint")
            .alias("n_active_days"),
            (crossed_threshold & ~is_day).cast("bigint").alias("n_busy_weeks"),
        )
