"""Jobs that aggregate movement by day and user, and track distance over time."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import movement, summaries
from wayfold.plans.common_sql import SEGMENTS_CTES
from wayfold.plans.inputs import read_archive_points


def _compute_travel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.daily_movement(read_archive_points(spark, data_dir))


_TRAVEL_DAYS_CTES = f"""{SEGMENTS_CTES},
travel_days AS (
    SELECT user_id, local_date, distance_km FROM days
    WHERE n_segments > 0 AND user_id IS NOT NULL AND local_date IS NOT NULL
)"""


def user_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point count, min latitude, altitude range, distance and max speed per user and day."""
    return summaries.user_day_summary(read_archive_points(spark, data_dir))


USER_DAY_SUMMARY_SQL = f"WITH {SEGMENTS_CTES} FROM days"


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts, extreme values, distance and max speed for each user."""
    return summaries.user_profile(read_archive_points(spark, data_dir))


USER_PROFILE_SQL = f"""
WITH {SEGMENTS_CTES},
busy AS (SELECT user_id, week_index FROM points GROUP BY ALL HAVING count(*) > 100)
SELECT user_id, sum(n_points)::BIGINT AS n_points,
       count(local_date) FILTER (n_points >= 5) AS n_active_days,
       (SELECT count(week_index) FROM busy
        WHERE busy.user_id IS NOT DISTINCT FROM days.user_id) AS n_busy_weeks,
       min(min_latitude) FILTER (user_id IS NOT NULL) AS min_latitude,
       first(local_date ORDER BY min_latitude, local_date NULLS LAST)
           FILTER (user_id IS NOT NULL AND min_latitude IS NOT NULL) AS southernmost_date,
       max(span_ft) * 0.3048 AS max_span_m,
       sum(distance_km) AS total_km, max(distance_km) AS furthest_km,
       first(local_date ORDER BY distance_km DESC, local_date NULLS FIRST)
           FILTER (n_segments > 0) AS furthest_date,
       max(max_speed_kmh) AS max_speed_kmh,
       first(local_date ORDER BY max_speed_kmh DESC, local_date NULLS FIRST)
           FILTER (n_segments > 0) AS fastest_date
FROM days GROUP BY user_id
"""


def distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance by user, year and month, with all subtotals and the grand total."""
    return summaries.distance_rollup(_compute_travel_days(spark, data_dir))


DISTANCE_ROLLUP_SQL = f"""
WITH {SEGMENTS_CTES}
SELECT grain, if(grain LIKE 'user%', user_id, NULL) AS user_id,
       if(grain NOT IN ('user', 'all'), year(local_date), NULL)::INT AS local_year,
       if(grain LIKE '%month', month(local_date), NULL)::INT AS local_month,
       count(*) AS n_segments, sum(distance_km) AS distance_km
FROM (SELECT *, unnest(['user_month', 'user_year', 'user', 'month', 'year', 'all']) AS grain
      FROM segments)
GROUP BY 1, 2, 3, 4
"""


def weekly_distance_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by distance for each week."""
    return summaries.weekly_distance_leaders(_compute_travel_days(spark, data_dir))


WEEKLY_DISTANCE_LEADERS_SQL = f"""
WITH {_TRAVEL_DAYS_CTES},
weeks AS (
    SELECT date_trunc('week', local_date)::DATE AS week_start, user_id,
           sum(distance_km ORDER BY local_date) AS distance_km, count(*) AS n_days
    FROM travel_days GROUP BY ALL
)
SELECT week_start,
       (rank() OVER (PARTITION BY week_start ORDER BY distance_km DESC, user_id))::INT AS rank_no,
       user_id, distance_km, n_days
FROM weeks QUALIFY rank_no <= 5
"""


def rolling_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day and 28-day distances in kilometres for each user and travel day."""
    return summaries.rolling_distance(_compute_travel_days(spark, data_dir))


ROLLING_DISTANCE_SQL = f"""
WITH {_TRAVEL_DAYS_CTES}
SELECT today.*,
       sum(past.distance_km) FILTER (today.local_date - past.local_date < 7) AS km_7d,
       sum(past.distance_km) AS km_28d
FROM travel_days today
JOIN travel_days past
  ON past.user_id = today.user_id AND today.local_date - past.local_date BETWEEN 0 AND 27
GROUP BY ALL
"""


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's daily distance outliers using the median absolute deviation."""
    return summaries.unusual_days(_compute_travel_days(spark, data_dir))


UNUSUAL_DAYS_SQL = f"""
WITH {_TRAVEL_DAYS_CTES},
norms AS (
    SELECT user_id, median(distance_km) AS median_km FROM travel_days
    GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, median(abs(distance_km - median_km)) OVER (PARTITION BY user_id) AS mad_km
FROM travel_days JOIN norms USING (user_id)
QUALIFY mad_km > 0 AND abs(distance_km - median_km) > 5 * mad_km
"""
