"""Recording activity metrics by user and time. Rows without a position are included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import hour_from_epoch_seconds, week_index
from wayfold.operators.points import USER_DAY_KEYS

ACTIVE_DAY_MIN_POINTS = 5
BUSY_WEEK_POINT_THRESHOLD = 100


def daily_point_counts(points: DataFrame) -> DataFrame:
    """Return ``n_points`` per user and local date. Null keys form their own groups."""
    return points.groupBy(USER_DAY_KEYS).agg(F.count("*").alias("n_points"))


def count_active_days(
    days: DataFrame, min_points: int = ACTIVE_DAY_MIN_POINTS
) -> DataFrame:
    """Count each user's dates with ``n_points`` of at least ``min_points``, as ``n_days``.

    Users with no qualifying row are omitted. If the only one has a null date, the count is 0.
    """
    active_days = days.filter(F.col("n_points") >= min_points)
    return active_days.groupBy("user_id").agg(F.count("local_date").alias("n_days"))


def top_active_users(
    days: DataFrame, min_points: int = ACTIVE_DAY_MIN_POINTS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` users by active days, in rank order, breaking ties by lowest id."""
    return (
        count_active_days(days, min_points)
        .orderBy(F.desc("n_days"), "user_id")
        .limit(k)
    )


def count_weekly_points(points: DataFrame) -> DataFrame:
    """Return ``n_points`` per user and Monday-to-Sunday ``week_index``, based on ``serial_day``."""
    week = week_index("serial_day").alias("week_index")
    return points.groupBy("user_id", week).agg(F.count("*").alias("n_points"))


def busy_weeks(
    weeks: DataFrame, point_threshold: int = BUSY_WEEK_POINT_THRESHOLD
) -> DataFrame:
    """Count each user's weeks with ``n_points`` above ``point_threshold``, sorted by user."""
    qualifying_weeks = weeks.filter(F.col("n_points") > point_threshold)
    return (
        qualifying_weeks.groupBy("user_id")
        .agg(F.count("week_index").alias("n_weeks"))
        .orderBy("user_id")
    )


def active_day_streaks(
    days: DataFrame, min_points: int = ACTIVE_DAY_MIN_POINTS
) -> DataFrame:
    """Return each user's number of active-day streaks and longest streak (earliest on ties)."""
    active_days = days.filter(F.col("n_points") >= min_points).dropna(
        subset=USER_DAY_KEYS
    )
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_no = F.row_number().over(Window.partitionBy("user_id").orderBy("local_date"))
    streaks = (
        active_days.withColumn("streak", F.date_sub("local_date", row_no))
        .groupBy("user_id", "streak")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
    )
    longest = F.min_by(
        F.struct("first_date", "last_date", "n_days"),
        F.struct(-F.col("n_days"), "first_date"),
    )
    return (
        streaks.groupBy("user_id")
        .agg(F.count("*").alias("n_streaks"), longest.alias("longest"))
        .select("user_id", "n_streaks", "longest.*")
    )


def weekday_hour_activity(points: DataFrame) -> DataFrame:
    """Count points, users and user-days for all 168 hours of the local week, including zeros."""
    hour_of_week = F.weekday("local_date") * 24 + F.col("hour")
    counts = (
        points.groupBy(*USER_DAY_KEYS, hour_from_epoch_seconds("local_s").alias("hour"))
        .agg(F.count("*").alias("n_points"))
        .groupBy("user_id", hour_of_week.alias("hour_of_week"))
        .agg(F.sum("n_points").alias("n_points"), F.count("*").alias("n_user_days"))
        .filter(F.col("user_id").isNotNull())
    )
    all_hours = points.sparkSession.range(7 * 24, numPartitions=1).toDF("hour_of_week")
    return (
        counts.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour_of_week")
        .agg(
            F.zeroifnull(F.sum("n_points")).alias("n_points"),
            F.count("user_id").alias("n_users"),
            F.zeroifnull(F.sum("n_user_days")).alias("n_user_days"),
        )
        .filter(F.col("hour_of_week").isNotNull())
        .select(
            (F.col("hour_of_week") / 24 + 1).cast("int").alias("iso_weekday"),
            (F.col("hour_of_week") % 24).cast("int").alias("local_hour"),
            "n_points",
            "n_users",
            "n_user_days",
        )
    )
