"""Jobs that compute users' coordinate extremes and altitude statistics."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import extremes
from wayfold.plans.common_sql import VALID_POSITION_PREDICATE, POINTS_CTE
from wayfold.plans.inputs import read_archive_points


def daily_min_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum latitude per user and local date."""
    return extremes.compute_daily_min_latitude(read_archive_points(spark, data_dir))


DAILY_MIN_LATITUDE_SQL = f"""
WITH {POINTS_CTE} SELECT user_id, local_date, min(latitude) AS min_latitude FROM points GROUP BY ALL
"""


def southernmost_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's minimum latitude and the date it was first reached."""
    return extremes.find_southernmost_per_user(daily_min_latitude(spark, data_dir))


SOUTHERNMOST_PER_USER_SQL = f"""
WITH {POINTS_CTE}
SELECT user_id, latitude AS min_latitude, local_date AS first_date
FROM points WHERE user_id IS NOT NULL AND latitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY latitude, local_date NULLS LAST) = 1
"""


def top_southernmost_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five users with the lowest latitudes and the date each was first reached."""
    return extremes.top_southernmost_users(daily_min_latitude(spark, data_dir))


TOP_SOUTHERNMOST_USERS_SQL = (
    f"{SOUTHERNMOST_PER_USER_SQL} ORDER BY min_latitude, user_id LIMIT 5"
)


def daily_altitude_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the altitude span (max minus min) in feet per user and local date."""
    return extremes.compute_daily_altitude_span(read_archive_points(spark, data_dir))


DAILY_ALTITUDE_SPAN_SQL = f"""
WITH {POINTS_CTE}
SELECT user_id, local_date, max(altitude_ft) - min(altitude_ft) AS span_ft FROM points GROUP BY ALL
"""


def top_altitude_span_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by maximum daily altitude span, in metres."""
    return extremes.top_altitude_span_users(daily_altitude_span(spark, data_dir))


TOP_ALTITUDE_SPAN_USERS_SQL = f"""
SELECT user_id, max(span_ft) * 0.3048 AS max_span_m FROM ({DAILY_ALTITUDE_SPAN_SQL})
GROUP BY ALL ORDER BY max_span_m DESC NULLS LAST, user_id NULLS FIRST LIMIT 5
"""


def user_compass_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's extreme coordinate per cardinal direction and the date first reached."""
    return extremes.user_compass_extremes(read_archive_points(spark, data_dir))


USER_COMPASS_EXTREMES_SQL = f"""
WITH {POINTS_CTE},
reaches AS (
    SELECT user_id, local_date, unnest(['south', 'north', 'west', 'east']) AS direction,
           unnest([latitude, latitude, longitude, longitude]) AS coordinate,
           unnest([1, -1, 1, -1]) AS sign
    FROM points WHERE user_id IS NOT NULL AND {VALID_POSITION_PREDICATE}
)
SELECT user_id, direction, coordinate, local_date AS first_date FROM reaches
QUALIFY row_number() OVER (PARTITION BY user_id, direction
                           ORDER BY sign * coordinate, local_date NULLS LAST) = 1
"""


def daily_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative ascent and descent in metres per user and local date."""
    return extremes.daily_climb(read_archive_points(spark, data_dir))


DAILY_CLIMB_SQL = f"""
WITH {POINTS_CTE},
rises AS (
    SELECT user_id, local_date, altitude_ft - lag(altitude_ft) OVER track AS rise
    FROM points
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND serial_day + altitude_ft IS NOT NULL
    WINDOW track AS (PARTITION BY user_id, local_date ORDER BY serial_day, altitude_ft)
)
SELECT user_id, local_date,
       sum(greatest(rise, 0)) * 0.3048 AS ascent_m, sum(greatest(-rise, 0)) * 0.3048 AS descent_m
FROM rises WHERE rise IS NOT NULL GROUP BY ALL
"""
