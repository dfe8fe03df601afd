"""Jobs that build persisted tables.

Tables are written under ``store``. Reuse the same directory to resume an interrupted job or load
new input incrementally. If it is omitted, each run starts fresh in the shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfold.loads import export, geojson
from wayfold.loads.csv_load import CsvLoad
from wayfold.loads.point_store import DailySummaryStore, PointStore
from wayfold.plans.common_sql import (
    VALID_POSITION_PREDICATE,
    POINTS_CTE,
    UTC_TS,
    build_segments_ctes,
)
from wayfold.plans.inputs import read_archive_points
from wayfold.scale.scratch import new_scratch_path
from wayfold.sources.tables import read_table


def load_csv_with_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load valid CSV lines as points, quarantine invalid ones, and count lines by outcome."""
    loader = CsvLoad(spark, store or new_scratch_path(spark, "csv-load"))
    return loader.load(read_table(spark, data_dir, "gps_csv_lines"))


# Defines the "parsed" CTE: one row per CSV line, with typed fields and format validation flags.
PARSED_LINES_CTES = r"""
split AS (
    SELECT *, regexp_extract_all(',' || raw_line, ',((?:"[^"]*"|[^,])*)', 1) AS fields,
           [nullif(trim(field, ' "'), '') FOR field IN fields] AS texts,
           [if(regexp_full_match(t, '[+-]?\d+'), t, NULL) FOR t IN texts] AS integers,
           [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(t AS DOUBLE)), t::DOUBLE, NULL) FOR t IN texts] AS reals,
           len(fields) = 8
               AND list_bool_and([f SIMILAR TO ' *"[^"]*" *|[^"]*' FOR f IN fields]) AS tidy,
           tidy AND lower(texts::VARCHAR)
               = '[userid, latitude, longitude, allzero, altitude, timestamp, date, time]'
               AS is_header
    FROM gps_csv_lines
),
parsed AS (
    SELECT file_id, TRY_CAST(integers[1] AS BIGINT) AS user_id, reals[2] AS latitude,
           reals[3] AS longitude, TRY_CAST(integers[4] AS INT) AS all_zero, reals[5] AS altitude_ft,
           reals[6] AS serial_day, texts[7] AS utc_date, texts[8] AS utc_time, tidy,
           first(is_header) OVER (PARTITION BY file_id ORDER BY line_no) AS accepted,
           is_header OR trim(raw_line, ' ') = '' AS skipped
    FROM split
)"""

LOAD_CSV_WITH_QUARANTINE_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id,
       CASE WHEN NOT accepted THEN 'bad_header'
            WHEN skipped THEN 'skipped'
            WHEN NOT tidy THEN 'malformed'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN {VALID_POSITION_PREDICATE} IS NOT TRUE THEN 'bad_position'
            WHEN serial_day IS NULL OR {UTC_TS} IS NULL THEN 'bad_time'
            ELSE 'loaded' END AS outcome,
       count(*) AS n_lines
FROM parsed GROUP BY ALL
"""


def export_local_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the archive in UTC+8, partitioned by month, and return per-partition statistics."""
    archive_df = read_table(spark, data_dir, "gps_points")
    return export.export_local_points(
        archive_df, store or new_scratch_path(spark, "local-points")
    )


EXPORT_LOCAL_POINTS_SQL = f"""
WITH {POINTS_CTE}
SELECT strftime(local_ts, '%Y-%m') AS local_month, count(*) AS n_points,
       count(DISTINCT user_id) AS n_users, min(local_ts) AS first_local, max(local_ts) AS last_local
FROM points GROUP BY ALL
"""


def export_trips_geojson(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Export trips as newline-delimited GeoJSON and return a summary of each written feature."""
    store_path = store or new_scratch_path(spark, "trip-features")
    return geojson.export_trips_geojson(
        read_archive_points(spark, data_dir), store_path
    )


def upsert_uploaded_points(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the archive, upsert the uploads into it, and return one point per user and second."""
    point_store = PointStore(spark, store or new_scratch_path(spark, "point-store"))
    point_store.build(read_table(spark, data_dir, "gps_points"))
    point_store.merge(read_table(spark, data_dir, "gps_uploads"))
    return point_store.read()


_MERGED_CTE = f"""
merged AS (
    SELECT *, CASE WHEN count(upload_id) OVER point = 0 THEN 'kept'
                   WHEN count(upload_id) OVER point = count(*) OVER point THEN 'inserted'
                   ELSE 'replaced' END AS origin
    FROM (SELECT *, {UTC_TS} AS utc_ts FROM (FROM gps_points UNION ALL BY NAME FROM gps_uploads))
    WHERE user_id IS NOT NULL AND utc_ts IS NOT NULL
    WINDOW point AS (PARTITION BY user_id, utc_ts)
    QUALIFY row_number() OVER (point ORDER BY received_at DESC NULLS LAST, upload_id DESC,
                               latitude, longitude, altitude_ft, serial_day, all_zero) = 1
)"""

UPSERT_UPLOADED_POINTS_SQL = f"""
WITH {_MERGED_CTE}
SELECT user_id, utc_ts, latitude, longitude, all_zero, altitude_ft, serial_day, origin FROM merged
"""


def refresh_user_day_summary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the archive's daily summary, then recompute only the user-days affected by uploads."""
    summary_store = DailySummaryStore(
        spark, store or new_scratch_path(spark, "daily-summary")
    )
    summary_store.build(read_table(spark, data_dir, "gps_points"))
    summary_store.refresh(read_table(spark, data_dir, "gps_uploads"))
    return summary_store.read()


REFRESH_USER_DAY_SUMMARY_SQL = f"""
WITH {_MERGED_CTE}, {build_segments_ctes("merged")}
SELECT * EXCLUDE (n_segments)
FROM days
JOIN (SELECT user_id, local_date, bool_or(origin <> 'kept') AS refreshed FROM points GROUP BY ALL)
USING (user_id, local_date)
"""
