"""Approximate aggregation jobs that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from wayfold.operators import sketches
from wayfold.plans import movement
from wayfold.plans.inputs import read_archive_points


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's median, p95 and p99 speed, which are robust to a single outlier."""
    return sketches.approx_speed_quantiles(movement.segment_speeds(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, user-day and grid cell counts per month, per year and overall."""
    return sketches.approx_coverage(read_archive_points(spark, data_dir))


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells (about 100 metres wide) that contain at least 0.1% of all points."""
    return sketches.approx_busiest_cells(read_archive_points(spark, data_dir))
