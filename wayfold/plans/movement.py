"""Jobs that compute distance and speed from the raw daily tracks."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.functions.geo import CURRENT_POSITION, PREVIOUS_POSITION
from wayfold.operators import movement
from wayfold.plans.common_sql import SEGMENTS_CTES, build_segments_ctes
from wayfold.plans.inputs import read_archive_points

# A common alternative Earth radius. Distances and speeds scale with it; dates are unaffected.
LARGER_RADIUS_KM = 6373

_SEGMENT_KEYS = ["user_id", "local_date", "segment_no"]


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive points per user and local date into segments, numbered in track order."""
    segments_df = movement.segments(
        read_archive_points(spark, data_dir).select(movement.TRACK_COLUMNS)
    )
    return segments_df.select(
        *_SEGMENT_KEYS,
        *CURRENT_POSITION,
        "serial_day",
        *PREVIOUS_POSITION,
        "prev_serial_day",
    )


SEGMENTS_SQL = f"""
WITH {SEGMENTS_CTES}
SELECT user_id, local_date, segment_no, latitude, longitude, serial_day,
       prev_latitude, prev_longitude, prev_serial_day
FROM segments
"""


def segment_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's great-circle distance in kilometres."""
    distances_df = movement.with_segment_distances(segments(spark, data_dir))
    return distances_df.select(*_SEGMENT_KEYS, *CURRENT_POSITION, "distance_km")


SEGMENT_DISTANCES_SQL = f"""
WITH {SEGMENTS_CTES}
SELECT user_id, local_date, segment_no, latitude, longitude, distance_km FROM segments
"""


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's elapsed hours and speed in km/h.

    The first segment of each day has a null elapsed time and a speed of 0.
    """
    speeds_df = movement.segment_speeds(
        movement.with_segment_distances(segments(spark, data_dir))
    )
    return speeds_df.select(*_SEGMENT_KEYS, "distance_km", "elapsed_hours", "speed_kmh")


SEGMENT_SPEEDS_SQL = f"""
WITH {SEGMENTS_CTES}
SELECT user_id, local_date, segment_no, distance_km,
       if(segment_no > 1, hours, NULL) AS elapsed_hours, speed_kmh
FROM segments
"""


def daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled in kilometres per user and local date."""
    return movement.daily_distance(read_archive_points(spark, data_dir))


DAILY_DISTANCE_SQL = f"""
WITH {SEGMENTS_CTES} SELECT user_id, local_date, distance_km FROM days WHERE n_segments > 0
"""


def furthest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date on which each user travelled the greatest distance."""
    return movement.furthest_day(daily_distance(spark, data_dir))


_FURTHEST_DAY_QUERY = """
SELECT user_id, first(local_date ORDER BY distance_km DESC, local_date NULLS FIRST) AS local_date
FROM days WHERE n_segments > 0 GROUP BY user_id ORDER BY user_id NULLS FIRST
"""
FURTHEST_DAY_SQL = f"WITH {SEGMENTS_CTES} {_FURTHEST_DAY_QUERY}"


def total_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total distance in kilometres across all users and days."""
    return movement.total_distance(daily_distance(spark, data_dir))


_TOTAL_DISTANCE_QUERY = "SELECT sum(distance_km) AS total_km FROM segments"
TOTAL_DISTANCE_SQL = f"WITH {SEGMENTS_CTES} {_TOTAL_DISTANCE_QUERY}"


def max_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum speed and its date, using speed 0 for each day's first segment."""
    return movement.max_speed(
        movement.daily_movement(read_archive_points(spark, data_dir))
    )


_MAX_SPEED_QUERY_TEMPLATE = """
SELECT user_id, local_date, {speed} AS speed_kmh FROM segments
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {speed} DESC, local_date NULLS FIRST) = 1
ORDER BY user_id NULLS FIRST
"""
MAX_SPEED_SQL = (
    f"WITH {SEGMENTS_CTES} {_MAX_SPEED_QUERY_TEMPLATE.format(speed='speed_kmh')}"
)


def max_speed_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum speed and its date, also measuring each day's first segment."""
    daily_df = movement.daily_movement(
        read_archive_points(spark, data_dir), first_segment="measured"
    )
    return movement.max_speed(daily_df)


MAX_SPEED_MEASURED_SQL = (
    f"WITH {SEGMENTS_CTES} {_MAX_SPEED_QUERY_TEMPLATE.format(speed='measured_kmh')}"
)


def _compute_daily_movement_r6373(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.daily_movement(
        read_archive_points(spark, data_dir), radius_km=LARGER_RADIUS_KM
    )


_R6373_WITH_CLAUSE = f"WITH {build_segments_ctes('gps_points', LARGER_RADIUS_KM)}"


def furthest_day_r6373(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each user's greatest daily distance, using an Earth radius of 6373 km."""
    return movement.furthest_day(_compute_daily_movement_r6373(spark, data_dir))


FURTHEST_DAY_R6373_SQL = f"{_R6373_WITH_CLAUSE} {_FURTHEST_DAY_QUERY}"


def total_distance_r6373(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total distance using an Earth radius of 6373 km."""
    return movement.total_distance(_compute_daily_movement_r6373(spark, data_dir))


TOTAL_DISTANCE_R6373_SQL = f"{_R6373_WITH_CLAUSE} {_TOTAL_DISTANCE_QUERY}"


def max_speed_r6373(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's maximum speed using an Earth radius of 6373 km."""
    return movement.max_speed(_compute_daily_movement_r6373(spark, data_dir))


MAX_SPEED_R6373_SQL = (
    f"{_R6373_WITH_CLAUSE} {_MAX_SPEED_QUERY_TEMPLATE.format(speed='speed_kmh')}"
)


def travel_report_r6373(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine furthest days, maximum speeds and total distance, using a 6373 km Earth radius."""
    return movement.build_travel_report(_compute_daily_movement_r6373(spark, data_dir))


TRAVEL_REPORT_R6373_SQL = f"""
SELECT far.user_id, far.local_date AS furthest_date, fast.local_date AS fastest_date, speed_kmh,
       ({TOTAL_DISTANCE_R6373_SQL}) AS total_km
FROM ({FURTHEST_DAY_R6373_SQL}) far
JOIN ({MAX_SPEED_R6373_SQL}) fast ON far.user_id IS NOT DISTINCT FROM fast.user_id
ORDER BY far.user_id NULLS FIRST
"""
