"""Jobs that apply row-level preprocessing to points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.clock import format_time
from wayfold.operators import points
from wayfold.plans.common_sql import UTC_TS
from wayfold.sources.tables import NUMERIC_FIELDS, read_table


def normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each point's date and time strings into a UTC timestamp, or null if invalid."""
    return points.normalize_points(read_table(spark, data_dir, "gps_points")).drop(
        "utc_s"
    )


NORMALIZE_POINTS_SQL = (
    f"SELECT * EXCLUDE (utc_date, utc_time), {UTC_TS} AS ts FROM gps_points"
)


def shift_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert points to UTC+8 in the logger's format: a serial day plus date and time strings."""
    raw_df = read_table(spark, data_dir, "gps_points")
    shifted_df = points.shift_timezone(points.normalize_points(raw_df))
    return shifted_df.select(
        *NUMERIC_FIELDS,
        F.col("local_date").cast("string"),
        format_time("local_ts").alias("local_time"),
    )


SHIFT_TIMEZONE_SQL = f"""
SELECT user_id, latitude, longitude, all_zero, altitude_ft, serial_day + 8 / 24 AS serial_day,
       strftime({UTC_TS} + INTERVAL 8 HOUR, '%Y-%m-%d') AS local_date,
       strftime({UTC_TS} + INTERVAL 8 HOUR, '%H:%M:%S') AS local_time
FROM gps_points
"""
