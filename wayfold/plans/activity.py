"""Jobs that measure the volume and timing of user activity."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import activity
from wayfold.plans.common_sql import POINTS_CTE
from wayfold.plans.inputs import read_archive_points


def daily_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per user and local date."""
    return activity.daily_point_counts(read_archive_points(spark, data_dir))


DAILY_POINT_COUNTS_SQL = f"""
WITH {POINTS_CTE} SELECT user_id, local_date, count(*) AS n_points FROM points GROUP BY ALL
"""


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's days with five or more points."""
    return activity.count_active_days(daily_point_counts(spark, data_dir))


ACTIVE_DAYS_SQL = f"""
SELECT user_id, count(local_date) AS n_days
FROM ({DAILY_POINT_COUNTS_SQL}) WHERE n_points >= 5 GROUP BY ALL
"""


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by number of active days (days with five or more points)."""
    return activity.top_active_users(daily_point_counts(spark, data_dir))


TOP_ACTIVE_USERS_SQL = (
    f"{ACTIVE_DAYS_SQL} ORDER BY n_days DESC, user_id NULLS FIRST LIMIT 5"
)


def weekly_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per user and week (Monday to Sunday)."""
    return activity.count_weekly_points(read_archive_points(spark, data_dir))


WEEKLY_POINT_COUNTS_SQL = f"""
WITH {POINTS_CTE} SELECT user_id, week_index, count(*) AS n_points FROM points GROUP BY ALL
"""


def busy_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's weeks with more than 100 points."""
    return activity.busy_weeks(weekly_point_counts(spark, data_dir))


BUSY_WEEKS_SQL = f"""
SELECT user_id, count(week_index) AS n_weeks
FROM ({WEEKLY_POINT_COUNTS_SQL}) WHERE n_points > 100 GROUP BY ALL ORDER BY user_id NULLS FIRST
"""


def active_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's longest streak of consecutive active days."""
    return activity.active_day_streaks(daily_point_counts(spark, data_dir))


ACTIVE_DAY_STREAKS_SQL = f"""
WITH active AS (
    SELECT user_id, local_date,
           local_date - (rank() OVER (PARTITION BY user_id ORDER BY local_date))::INT AS streak
    FROM ({DAILY_POINT_COUNTS_SQL})
    WHERE n_points >= 5 AND user_id IS NOT NULL AND local_date IS NOT NULL
)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n_streaks,
       min(local_date) AS first_date, max(local_date) AS last_date, count(*) AS n_days
FROM active GROUP BY user_id, streak
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_days DESC, first_date) = 1
"""


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, users and user-days for every local weekday and hour."""
    return activity.weekday_hour_activity(read_archive_points(spark, data_dir))


WEEKDAY_HOUR_ACTIVITY_SQL = f"""
WITH {POINTS_CTE},
hours AS (
    SELECT (range // 24 + 1)::INT AS iso_weekday, (range % 24)::INT AS local_hour FROM range(168)
)
SELECT iso_weekday, local_hour, count(user_id) AS n_points, count(DISTINCT user_id) AS n_users,
       count(DISTINCT (user_id, local_date)) FILTER (user_id IS NOT NULL) AS n_user_days
FROM hours LEFT JOIN points ON isodow(local_ts) = iso_weekday AND hour(local_ts) = local_hour
GROUP BY ALL
"""
