"""Data quality audit and cleaning jobs."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import fixes, quality
from wayfold.plans.common_sql import (
    FIXES_CTES,
    VALID_POSITION_PREDICATE,
    POINTS_CTE,
    km,
)
from wayfold.plans.inputs import read_archive_points
from wayfold.sources.tables import read_table


def point_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's duplicate, incomplete and invalid points."""
    return quality.point_quality_audit(read_table(spark, data_dir, "gps_points"))


POINT_QUALITY_AUDIT_SQL = f"""
WITH {POINTS_CTE}
SELECT user_id, count(*) AS n_points, count(*) - count(DISTINCT points) AS n_repeats,
       count(*) - count(ts) AS n_bad_time,
       count(*) - count(serial_day) AS n_no_serial,
       count(*) - count(altitude_ft) AS n_no_altitude,
       count(*) - count(latitude + longitude) AS n_no_position,
       count(latitude + longitude) FILTER (NOT {VALID_POSITION_PREDICATE}) AS n_out_of_range
FROM points GROUP BY user_id
"""


def clock_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days where the logger's serial day disagrees with its date and time fields."""
    return quality.detect_clock_mismatches(read_table(spark, data_dir, "gps_points"))


CLOCK_MISMATCHES_SQL = f"""
WITH {POINTS_CTE},
offsets AS (
    SELECT user_id, local_date,
           round(serial_day * 86400 - date_diff('second', TIMESTAMP '1899-12-30', local_ts)) AS off
    FROM points WHERE user_id IS NOT NULL
)
SELECT user_id, local_date, count(off) AS n_checked, count(nullif(off, 0)) AS n_mismatched,
       TRY_CAST(min(nullif(off, 0)) AS BIGINT) AS min_offset_s,
       TRY_CAST(max(nullif(off, 0)) AS BIGINT) AS max_offset_s
FROM offsets GROUP BY ALL HAVING n_mismatched > 0
"""


def clean_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate points to one valid position per user and second."""
    return fixes.clean_fixes(read_archive_points(spark, data_dir))


CLEAN_FIXES_SQL = f"""
WITH {POINTS_CTE}
SELECT user_id, ts AS utc_ts, latitude, longitude, altitude_ft,
       count(*) OVER (PARTITION BY user_id, ts) AS n_readings
FROM points WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {VALID_POSITION_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY user_id, ts
                           ORDER BY latitude, longitude, altitude_ft NULLS LAST) = 1
"""


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-fix position outliers, which cause implausible maximum speeds."""
    return quality.position_spikes(read_archive_points(spark, data_dir))


POSITION_SPIKES_SQL = f"""
WITH {FIXES_CTES}
SELECT a.user_id, a.ts AS utc_ts, a.latitude, a.longitude,
       a.step_kmh AS speed_in_kmh, b.step_kmh AS speed_out_kmh
FROM fixes a JOIN fixes b ON b.user_id = a.user_id AND b.prev_ts = a.ts
WHERE a.prev_date = b.local_date AND a.step_kmh > 1200 AND b.step_kmh > 1200
  AND {km("a.prev_", "b.")} * 3600 / (a.step_s + b.step_s) <= 1200
"""


def plausible_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's distance, furthest day and max speed, excluding steps over 1200 km/h."""
    return quality.summarize_plausible_movement(read_archive_points(spark, data_dir))


PLAUSIBLE_USER_RECORDS_SQL = f"""
WITH {FIXES_CTES},
steps AS (
    SELECT *, step_kmh <= 1200 AS kept,
           sum(step_km) FILTER (kept) OVER (PARTITION BY user_id, local_date) AS day_km
    FROM fixes WHERE prev_date = local_date
)
SELECT user_id, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
       sum(step_km) FILTER (kept) AS total_km, max(day_km) AS furthest_km,
       first(local_date ORDER BY day_km DESC, local_date) FILTER (kept) AS furthest_date,
       max(step_kmh) FILTER (kept) AS max_speed_kmh,
       first(local_date ORDER BY step_kmh DESC, local_date) FILTER (kept) AS fastest_date
FROM steps GROUP BY user_id
"""


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's sampling interval statistics and number of long intraday gaps."""
    return quality.sampling_intervals(read_archive_points(spark, data_dir))


SAMPLING_INTERVALS_SQL = f"""
WITH {POINTS_CTE},
intervals AS (
    SELECT user_id,
           date_diff('second', lag(ts) OVER (PARTITION BY user_id, local_date ORDER BY ts), ts) AS s
    FROM (SELECT DISTINCT user_id, local_date, ts FROM points WHERE user_id IS NOT NULL)
)
SELECT user_id, count(*) AS n_intervals, count(*) FILTER (s > 1200) AS n_gaps,
       quantile_disc(s, 0.5) AS median_s, quantile_disc(s, 0.95) AS p95_s, max(s) AS max_s
FROM intervals WHERE s IS NOT NULL GROUP BY ALL
"""


def midnight_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find steps that cross local midnight and prorate their distance between the two days.

    Daily distances do not include these steps.
    """
    return quality.midnight_crossings(read_archive_points(spark, data_dir))


MIDNIGHT_CROSSINGS_SQL = f"""
WITH {FIXES_CTES}
SELECT user_id, local_date, step_s AS elapsed_s, step_km AS distance_km,
       step_km * (1 - epoch(local_ts::TIME) / step_s) AS km_before,
       step_km * epoch(local_ts::TIME) / step_s AS km_after
FROM fixes WHERE joined AND prev_date <> local_date
"""
