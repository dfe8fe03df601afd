"""Jobs for trip segmentation, trip metrics and track transformations."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import corridors, labels, reshaping, simplify
from wayfold.operators import trips as trip_operators
from wayfold.plans.common_sql import FIXES_CTES
from wayfold.plans.inputs import read_archive_points
from wayfold.sources.tables import read_table


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into trips at gaps over 20 minutes, with endpoints, duration and distance."""
    return trip_operators.trips(read_archive_points(spark, data_dir)).drop("moving_s")


TRIPS_SQL = f"WITH {FIXES_CTES} FROM trips"


def trip_motion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving and stopped seconds, stop count, max speed and sharp turn count per trip."""
    return trip_operators.trip_motion_profile(read_archive_points(spark, data_dir))


TRIP_MOTION_PROFILE_SQL = f"""
WITH {FIXES_CTES},
steps AS (
    SELECT *, step_kmh < 2 AS stopped, radians(prev_latitude) AS a, radians(latitude) AS b,
           radians(longitude - prev_longitude) AS east,
           cos(a) * sin(b) - sin(a) * cos(b) * cos(east) AS north,
           degrees(atan2(sin(east) * cos(b), north)) AS bearing
    FROM trip_fixes WHERE joined
)
SELECT s.user_id, min(s.prev_ts) AS start_utc,
       sum(if(s.stopped, 0, s.step_s))::BIGINT AS moving_s,
       sum(if(s.stopped, s.step_s, 0))::BIGINT AS stopped_s,
       count(*) FILTER (s.stopped AND p.stopped IS NOT TRUE) AS n_stops,
       max(s.step_kmh) AS max_speed_kmh,
       count(*) FILTER (s.step_km >= 0.01 AND p.step_km >= 0.01
                        AND 180 - abs(180 - abs(s.bearing - p.bearing)) > 30) AS n_turns
FROM steps s LEFT JOIN steps p ON p.user_id = s.user_id AND p.ts = s.prev_ts
GROUP BY s.user_id, s.run
"""


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth trips with a rolling median of five GPS fixes to reduce jitter and spikes."""
    return reshaping.smooth_tracks(read_archive_points(spark, data_dir))


SMOOTH_TRACKS_SQL = f"""
WITH {FIXES_CTES},
windows AS (
    SELECT *, least(2, fix_no - min(fix_no) OVER trip, max(fix_no) OVER trip - fix_no) AS k
    FROM trip_fixes WINDOW trip AS (PARTITION BY user_id, run)
)
SELECT own.user_id, own.ts AS utc_ts,
       quantile_disc(near.latitude, 0.5) AS latitude,
       quantile_disc(near.longitude, 0.5) AS longitude,
       quantile_disc(near.latitude, 0.5) <> own.latitude
           OR quantile_disc(near.longitude, 0.5) <> own.longitude AS changed
FROM (SELECT *, unnest(range(fix_no - k, fix_no + k + 1)) AS near_no FROM windows) own
JOIN fixes near ON near.user_id = own.user_id AND near.fix_no = own.near_no
GROUP BY own.user_id, own.ts, own.latitude, own.longitude
"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trips to one interpolated position per minute to align different loggers."""
    return reshaping.resample_tracks(read_archive_points(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""
WITH {FIXES_CTES},
minutes AS (
    SELECT *, unnest(range(date_trunc('minute', prev_ts) + to_minutes(1), ts, to_minutes(1)))
           AS minute_utc
    FROM fixes WHERE joined
),
between_fixes AS (
    SELECT *, date_diff('second', prev_ts, minute_utc) / step_s AS share,
           longitude - prev_longitude AS east,
           prev_longitude + if(abs(east) > 180, east - 360 * sign(east), east) * share AS unwrapped
    FROM minutes
)
SELECT user_id, ts AS minute_utc, latitude, longitude, false AS interpolated
FROM trip_fixes WHERE second(ts) = 0
UNION ALL
SELECT user_id, minute_utc, prev_latitude + (latitude - prev_latitude) * share,
       if(abs(unwrapped) > 180, unwrapped - 360 * sign(unwrapped), unwrapped), true
FROM between_fixes
"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify trips to the GPS fixes needed to stay within a 25-metre tolerance."""
    return simplify.simplify_tracks(read_archive_points(spark, data_dir))


def common_route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of a representative path for each route shared by five or more trips."""
    return corridors.find_route_corridors(read_archive_points(spark, data_dir))


def distance_by_travel_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance (km) and duration (s) by user and self-reported travel mode."""
    mode_labels = read_table(spark, data_dir, "mode_labels")
    return labels.distance_by_travel_mode(
        read_archive_points(spark, data_dir), mode_labels
    )


DISTANCE_BY_TRAVEL_MODE_SQL = f"""
WITH {FIXES_CTES},
steps AS (
    SELECT f.user_id, step_s, step_km, lower(trim(travel_mode, ' ')) AS travel_mode
    FROM fixes f
    LEFT JOIN mode_labels l ON l.user_id = f.user_id AND start_utc <= prev_ts AND ts <= end_utc
                           AND trim(travel_mode, ' ') <> ''
    WHERE joined
    QUALIFY row_number() OVER (PARTITION BY f.user_id, ts
                               ORDER BY start_utc DESC, label_id DESC) = 1
)
SELECT user_id, travel_mode, count(*) AS n_steps, sum(step_s)::BIGINT AS duration_s,
       sum(step_km) AS distance_km
FROM steps GROUP BY ALL
"""
