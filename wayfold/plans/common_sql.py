"""CTEs for points, segments, fixes and trips, shared by the jobs' reference SQL queries."""

UTC_DATE = r"""
CASE WHEN regexp_full_match(left(utc_date, 10), '\d{4}-\d\d-\d\d') AND utc_date NOT LIKE '0000%'
     THEN TRY_CAST(left(utc_date, 10) AS DATE) END"""

UTC_TIME = r"""
CASE WHEN regexp_full_match(utc_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN utc_time::TIME END"""

UTC_TS = f"({UTC_DATE} + {UTC_TIME})"

VALID_POSITION_PREDICATE = (
    "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
)


def km(start: str, end: str, radius_km: int = 6371) -> str:
    """Build SQL for the haversine distance between positions prefixed ``start`` and ``end``."""
    haversine = f"""
        pow(sin((radians({end}latitude) - radians({start}latitude)) / 2), 2)
        + cos(radians({start}latitude)) * cos(radians({end}latitude))
        * pow(sin((radians({end}longitude) - radians({start}longitude)) / 2), 2)"""
    half_angle = f"atan2(sqrt(abs({haversine})), sqrt(greatest(1 - ({haversine}), 0)))"
    return f"(2 * {radius_km} * {half_angle})"


def build_points_cte(table: str) -> str:
    """Build the ``points`` CTE, which parses raw logger rows into typed points with local times."""
    return f"""
points AS (
    SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
                      if(isfinite(longitude), longitude, NULL) AS longitude,
                      if(isfinite(altitude_ft), altitude_ft, NULL) AS altitude_ft,
                      if(isfinite(serial_day), serial_day + 8 / 24, NULL) AS serial_day),
           {UTC_TS} AS ts,
           ts + INTERVAL 8 HOUR AS local_ts,
           local_ts::DATE AS local_date,
           TRY_CAST(trunc((serial_day + 8 / 24 - 2) / 7) AS BIGINT) AS week_index
    FROM {table}
)"""


def build_segments_ctes(table: str, radius_km: int = 6371) -> str:
    """Build the ``points``, ``segments`` (distance and speed) and ``days`` (daily summary) CTEs."""
    return f"""{build_points_cte(table)},
pairs AS (
    SELECT user_id, local_date, latitude, longitude, serial_day,
           row_number() OVER track AS point_no,
           lag(latitude) OVER track AS prev_latitude,
           lag(longitude) OVER track AS prev_longitude,
           lag(serial_day) OVER track AS prev_serial_day
    FROM points
    WINDOW track AS (PARTITION BY user_id, local_date
                     ORDER BY serial_day NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST)
),
segments AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, local_date ORDER BY point_no) AS segment_no,
           {km("prev_", "", radius_km)} AS distance_km,
           24 * (serial_day - prev_serial_day) AS hours,
           coalesce(distance_km / nullif(hours, 0), 0) AS measured_kmh,
           if(segment_no = 1, 0, measured_kmh) AS speed_kmh
    FROM pairs
    WHERE latitude + longitude + prev_latitude + prev_longitude IS NOT NULL
),
days AS (
    SELECT user_id, local_date, count(*) - count(segment_no) AS n_points,
           min(latitude) AS min_latitude, max(altitude_ft) - min(altitude_ft) AS span_ft,
           count(segment_no) AS n_segments, sum(distance_km ORDER BY segment_no) AS distance_km,
           max(speed_kmh) AS max_speed_kmh
    FROM (FROM points UNION ALL BY NAME FROM segments)
    GROUP BY user_id, local_date
)"""


def build_fixes_ctes(table: str) -> str:
    """Build the ``points``, ``fixes`` (with step metrics), ``trip_fixes`` and ``trips`` CTEs."""
    return f"""{build_points_cte(table)},
readings AS (
    FROM points
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND {VALID_POSITION_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY latitude, longitude) = 1
),
fixes AS (
    SELECT user_id, ts, local_ts, local_date, latitude, longitude,
           row_number() OVER track AS fix_no,
           lag(ts) OVER track AS prev_ts,
           lag(local_date) OVER track AS prev_date,
           lag(latitude) OVER track AS prev_latitude,
           lag(longitude) OVER track AS prev_longitude,
           date_diff('second', prev_ts, ts) AS step_s,
           {km("prev_", "")} AS step_km,
           step_km * 3600 / step_s AS step_kmh,
           coalesce(step_s <= 1200, false) AS joined
    FROM readings
    WINDOW track AS (PARTITION BY user_id ORDER BY ts)
),
trip_fixes AS (
    FROM (SELECT *, count_if(NOT joined) OVER (PARTITION BY user_id ORDER BY ts) AS run FROM fixes)
    QUALIFY count(*) OVER (PARTITION BY user_id, run) > 1
),
trips AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY run) AS trip_no,
           min(ts) AS start_utc, max(ts) AS end_utc,
           arg_min(latitude, ts) AS start_latitude, arg_min(longitude, ts) AS start_longitude,
           arg_max(latitude, ts) AS end_latitude, arg_max(longitude, ts) AS end_longitude,
           date_diff('second', start_utc, end_utc) AS duration_s, count(*) AS n_fixes,
           sum(step_km) FILTER (joined) AS distance_km,
           distance_km * 3600 / duration_s AS mean_speed_kmh
    FROM trip_fixes
    GROUP BY user_id, run
)"""


POINTS_CTE = build_points_cte("gps_points")
SEGMENTS_CTES = build_segments_ctes("gps_points")
FIXES_CTES = build_fixes_ctes("gps_points")
