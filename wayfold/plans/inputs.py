"""Input reader shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.points import local_points
from wayfold.sources.tables import read_table


def read_archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``gps_points`` as typed points in local time (UTC+8)."""
    return local_points(read_table(spark, data_dir, "gps_points"))
