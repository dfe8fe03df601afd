"""Streaming jobs that process all available ``gps_uploads`` data and return the persisted result.

The checkpoint and tables are written under ``store``. Reuse the same directory to process only new
data. If it is omitted, each run starts fresh in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfold.plans.common_sql import (
    VALID_POSITION_PREDICATE,
    UTC_TS,
    build_fixes_ctes,
    build_points_cte,
    build_segments_ctes,
)
from wayfold.plans.places import PLACE_RADIUS_JOIN
from wayfold.scale.scratch import new_scratch_path
from wayfold.sources.tables import read_table, table_path
from wayfold.streaming.activity import DailyActivity, UserActivity
from wayfold.streaming.feed import read_upload_stream
from wayfold.streaming.movement import DailyMovement, Trips
from wayfold.streaming.points import DistinctPointsJob, LocalPointsJob
from wayfold.streaming.presence import PlacePresenceJob


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    # A streaming source path cannot be a single file, but a glob matches a file or a directory.
    return read_upload_stream(spark, table_path(data_dir, "{gps_uploads}"))


def stream_local_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append each upload once, converted to UTC+8 and with its arrival delay in seconds."""
    job = LocalPointsJob(spark, store or new_scratch_path(spark, "local-points"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_LOCAL_POINTS_SQL = f"""
SELECT upload_id, user_id, latitude, longitude, all_zero, altitude_ft,
       serial_day + 8 / 24 AS serial_day, {UTC_TS} + INTERVAL 8 HOUR AS local_ts,
       date_diff('second', {UTC_TS}, date_trunc('second', received_at)) AS delay_s
FROM gps_uploads
"""


def stream_distinct_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append each distinct point once, dropping duplicates retransmitted by loggers."""
    job = DistinctPointsJob(spark, store or new_scratch_path(spark, "distinct-points"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_DISTINCT_POINTS_SQL = (
    "SELECT DISTINCT * EXCLUDE (upload_id, received_at) FROM gps_uploads"
)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each user-day's point count, minimum latitude and altitude span."""
    job = DailyActivity(spark, store or new_scratch_path(spark, "daily-activity"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_DAILY_ACTIVITY_SQL = f"""
WITH {build_segments_ctes("gps_uploads")}
SELECT user_id, local_date, n_points, n_points >= 5 AND local_date IS NOT NULL AS active,
       min_latitude, span_ft
FROM days
"""


def stream_user_activity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain per-user counts of points, active days and busy weeks."""
    job = UserActivity(spark, store or new_scratch_path(spark, "user-activity"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_USER_ACTIVITY_SQL = f"""
WITH {build_points_cte("gps_uploads")}
SELECT user_id, count(*) AS n_points,
       count(DISTINCT local_date) FILTER (in_day >= 5) AS n_active_days,
       count(DISTINCT week_index) FILTER (in_week > 100) AS n_busy_weeks
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, local_date) AS in_day,
             count(*) OVER (PARTITION BY user_id, week_index) AS in_week FROM points)
GROUP BY user_id
"""


def stream_daily_movement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each user-day's distance and maximum speed, handling late, out-of-order points."""
    job = DailyMovement(spark, store or new_scratch_path(spark, "daily-movement"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_DAILY_MOVEMENT_SQL = f"""
WITH {build_segments_ctes("gps_uploads")}
SELECT user_id, local_date, n_segments, distance_km, max_speed_kmh FROM days WHERE n_segments > 0
"""


def stream_trips(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the trips table, replacing trips that late-arriving points extend or merge."""
    job = Trips(spark, store or new_scratch_path(spark, "trips"))
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_TRIPS_SQL = f"""
WITH {build_fixes_ctes("gps_uploads")} SELECT user_id, start_utc, end_utc, n_fixes, distance_km FROM trips
"""


def stream_place_presence(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain hourly point and user counts per place, excluding uploads over an hour late."""
    places_df = read_table(spark, data_dir, "places")
    job = PlacePresenceJob(
        spark, store or new_scratch_path(spark, "place-presence"), places_df
    )
    return job.catch_up(_read_uploads(spark, data_dir))


STREAM_PLACE_PRESENCE_SQL = f"""
WITH {build_points_cte("gps_uploads")}
SELECT place_id, date_trunc('hour', ts) AS hour_utc, count(*) AS n_points,
       count(DISTINCT user_id) AS n_users
FROM (FROM points WHERE user_id IS NOT NULL AND {VALID_POSITION_PREDICATE}) f {PLACE_RADIUS_JOIN}
WHERE received_at <= ts + INTERVAL 1 HOUR
GROUP BY ALL
"""
