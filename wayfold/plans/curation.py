"""Jobs that detect and correct bad data in the archive and the imported files."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.loads import curated
from wayfold.operators import altitudes, curation
from wayfold.operators.points import local_points
from wayfold.plans.common_sql import (
    FIXES_CTES,
    VALID_POSITION_PREDICATE,
    build_fixes_ctes,
    km,
    build_segments_ctes,
)
from wayfold.plans.inputs import read_archive_points
from wayfold.scale.scratch import new_scratch_path
from wayfold.sources.tables import read_table


def _read_points_and_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    imports_df = read_table(spark, data_dir, "gps_imports")
    return read_table(spark, data_dir, "gps_points").unionByName(imports_df)


_POINTS_AND_IMPORTS_SUBQUERY = "(FROM gps_points UNION ALL FROM gps_imports)"


def copied_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days that exactly duplicate another user's and are double-counted in all totals."""
    return curation.find_duplicate_user_days(
        local_points(_read_points_and_imports(spark, data_dir))
    )


_DUPLICATE_DAYS_CTES = """
tracks AS (
    SELECT user_id, local_date, list((ts, latitude + 0, longitude + 0) ORDER BY ts) AS track,
           count(*) AS n_fixes,
           coalesce(sum(step_km) FILTER (prev_date = local_date), 0) AS distance_km
    FROM fixes GROUP BY ALL
),
copied AS (
    SELECT user_id, local_date, min(user_id) OVER alike AS first_user_id,
           count(*) OVER alike AS n_users, n_fixes, distance_km
    FROM tracks WINDOW alike AS (PARTITION BY track) QUALIFY n_users > 1
)"""

COPIED_USER_DAYS_SQL = f"WITH {build_fixes_ctes(_POINTS_AND_IMPORTS_SUBQUERY)}, {_DUPLICATE_DAYS_CTES} FROM copied"


def false_first_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cold-start outliers: positions reported before the logger had a satellite lock."""
    return curation.detect_cold_start_outliers(
        local_points(_read_points_and_imports(spark, data_dir))
    )


_COLD_START_OUTLIERS_CTES = f"""
cut AS (
    SELECT *, max(ts) FILTER (NOT joined) OVER track AS opened,
           max(ts) FILTER (NOT joined OR step_kmh > 1200) OVER track AS stretch
    FROM fixes WINDOW track AS (PARTITION BY user_id ORDER BY ts)
),
anchors AS (
    SELECT user_id, opened, stretch AS anchor_utc,
           arg_min(latitude, ts) AS anchor_latitude, arg_min(longitude, ts) AS anchor_longitude
    FROM cut WHERE stretch <= opened + INTERVAL 300 SECOND
    GROUP BY user_id, opened, stretch
    QUALIFY rank() OVER (PARTITION BY user_id, opened ORDER BY count(*) DESC, stretch DESC) = 1
),
false_first AS (
    SELECT user_id, ts AS utc_ts, latitude, longitude, anchor_utc,
           {km("", "anchor_")} AS distance_km
    FROM cut JOIN anchors USING (user_id, opened) WHERE ts < anchor_utc
    QUALIFY bool_and(distance_km * 3600 / date_diff('second', ts, anchor_utc) > 1200)
            OVER (PARTITION BY user_id, opened ORDER BY ts)
)"""

FALSE_FIRST_FIXES_SQL = f"WITH {build_fixes_ctes(_POINTS_AND_IMPORTS_SUBQUERY)}, {_COLD_START_OUTLIERS_CTES} FROM false_first"


def curate_archive(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write valid points, quarantine the rest, and report each user's raw and cleaned distance."""
    store_path = store or new_scratch_path(spark, "curated")
    return curated.curate_archive(_read_points_and_imports(spark, data_dir), store_path)


CURATE_ARCHIVE_SQL = f"""
WITH {build_fixes_ctes(_POINTS_AND_IMPORTS_SUBQUERY)}, {_DUPLICATE_DAYS_CTES}, {_COLD_START_OUTLIERS_CTES},
marked AS (
    SELECT user_id, local_date, ts, latitude, longitude,
           CASE WHEN (user_id, local_date) IN
                     (SELECT (user_id, local_date) FROM copied WHERE user_id > first_user_id)
                THEN 'copied'
                WHEN (user_id, ts) IN (SELECT (user_id, utc_ts) FROM false_first)
                THEN 'false_first' END AS outcome
    FROM fixes
),
flanked AS (
    SELECT *, lag(ts) OVER track AS prev_ts, lead(ts) OVER track AS next_ts,
           lag(latitude) OVER track AS prev_latitude, lag(longitude) OVER track AS prev_longitude,
           lead(latitude) OVER track AS next_latitude, lead(longitude) OVER track AS next_longitude
    FROM marked WINDOW track AS (PARTITION BY user_id, local_date, outcome ORDER BY ts)
),
judged AS (
    SELECT user_id, local_date, ts, latitude, longitude, coalesce(outcome, if(
               {km("prev_", "")} * 3600 / date_diff('second', prev_ts, ts) > 1200
               AND {km("", "next_")} * 3600 / date_diff('second', ts, next_ts) > 1200
               AND {km("prev_", "next_")} * 3600 / date_diff('second', prev_ts, next_ts) <= 1200,
               'spike', 'kept')) AS outcome
    FROM flanked
),
by_fixes AS (
    SELECT user_id, count(*) AS n_fixes, histogram(outcome) AS n,
           sum({km("prev_", "")}) FILTER (outcome = 'kept') AS km
    FROM (SELECT *, lag(latitude) OVER track AS prev_latitude,
                 lag(longitude) OVER track AS prev_longitude
          FROM judged WINDOW track AS (PARTITION BY user_id, local_date, outcome ORDER BY ts))
    GROUP BY user_id
),
by_rows AS (
    SELECT user_id, count(*) AS n_rows,
           count(ts) FILTER (user_id IS NOT NULL AND {VALID_POSITION_PREDICATE}) AS n_usable
    FROM points GROUP BY user_id
),
uncleaned AS (
    WITH {build_segments_ctes(_POINTS_AND_IMPORTS_SUBQUERY)}
    SELECT user_id AS owner, sum(distance_km) AS km FROM days GROUP BY 1
)
SELECT user_id, n_rows - n_usable AS n_unusable, n_usable - coalesce(n_fixes, 0) AS n_repeated,
       coalesce(n['copied'], 0)::BIGINT AS n_copied,
       coalesce(n['false_first'], 0)::BIGINT AS n_false_first,
       coalesce(n['spike'], 0)::BIGINT AS n_spike, coalesce(n['kept'], 0)::BIGINT AS n_kept,
       coalesce(uncleaned.km, 0) AS raw_km, coalesce(by_fixes.km, 0) AS clean_km
FROM by_rows LEFT JOIN by_fixes USING (user_id) JOIN uncleaned ON owner IS NOT DISTINCT FROM user_id
"""


def repair_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fixes with altitude outliers replaced and missing altitudes imputed."""
    return altitudes.repair_altitudes(read_archive_points(spark, data_dir))


REPAIR_ALTITUDES_SQL = f"""
WITH {FIXES_CTES},
heights AS (
    SELECT user_id, ts, min(altitude_ft) AS feet,
           count_if(NOT joined) OVER (PARTITION BY user_id ORDER BY ts) AS run
    FROM fixes JOIN points USING (user_id, ts, latitude, longitude) GROUP BY user_id, ts, joined
),
candidates AS (
    SELECT user_id, ts,
           CASE least(2, row_number() OVER track - 1,
                      count(*) OVER (PARTITION BY user_id, run) - row_number() OVER track)
                WHEN 0 THEN feet
                WHEN 1 THEN median(feet) OVER (track ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
                ELSE median(feet) OVER (track ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) END AS usual
    FROM heights WHERE feet BETWEEN -1500 AND 60000
    WINDOW track AS (PARTITION BY user_id, run ORDER BY ts)
),
flanked AS (
    SELECT *, abs(feet - usual) <= 3000 AS good,
           max(struct_pack(ts, feet)) FILTER (good) OVER (recording ORDER BY ts) AS a,
           min(struct_pack(ts, feet)) FILTER (good) OVER (recording ORDER BY ts DESC) AS b
    FROM heights LEFT JOIN candidates USING (user_id, ts)
    WINDOW recording AS (PARTITION BY user_id, run)
)
SELECT user_id, ts AS utc_ts,
       coalesce(a.feet + (b.feet - a.feet) * epoch(ts - a.ts) / nullif(epoch(b.ts - a.ts), 0),
                a.feet, b.feet) AS altitude_ft,
       CASE WHEN good THEN 'good' WHEN feet IS NULL THEN 'missing' ELSE 'rejected' END AS status
FROM flanked
"""
