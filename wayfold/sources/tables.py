"""Input tables and their schemas. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

# The eight fields recorded by a GPS logger, in source order.
POINT_FIELDS = {
    "user_id": "bigint",
    "latitude": "double",
    "longitude": "double",
    "all_zero": "int",
    "altitude_ft": "double",
    "serial_day": "double",
    "utc_date": "string",
    "utc_time": "string",
}
NUMERIC_FIELDS = [
    name for name, data_type in POINT_FIELDS.items() if data_type != "string"
]
MEASUREMENT_FIELDS = [
    name for name, data_type in POINT_FIELDS.items() if data_type == "double"
]
POINT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POINT_FIELDS.items()
)

SCHEMAS = {
    "gps_points": POINT_SCHEMA,
    "gps_imports": POINT_SCHEMA,
    "gps_uploads": f"upload_id bigint, received_at timestamp_ntz, {POINT_SCHEMA}",
    "gps_csv_lines": "file_id bigint, line_no bigint, raw_line string",
    "mode_labels": (
        "label_id bigint, user_id bigint, start_utc timestamp_ntz, end_utc timestamp_ntz, "
        "travel_mode string"
    ),
    "places": (
        "place_id bigint, place_name string, latitude double, longitude double, radius_m double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
