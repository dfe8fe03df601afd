"""Build the seven standard trajectory report sections from a directory of logger CSV files."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.functions.clock import LOCAL_OFFSET_S, from_epoch_seconds
from wayfold.functions.geo import EARTH_RADIUS_KM
from wayfold.operators import activity, extremes, movement
from wayfold.operators.points import (
    nullify_non_finite,
    normalize_points,
    shift_timezone,
)
from wayfold.operators.summaries import user_day_summary
from wayfold.scale.ordering import with_row_number
from wayfold.scale.scratch import materialize
from wayfold.sources.logger_csv import read_points_csv

# Maps each section to its (measure column, date column, sort sign) in the combined table. Sign 1
# sorts by the measure ascending, -1 by the measure descending, and 0 by user ID.
_REPORT_SECTIONS = {
    "top_active_users": ("n_days", None, -1),
    "busy_weeks": ("n_weeks", None, 0),
    "top_southernmost_users": ("min_latitude", "first_date", 1),
    "top_altitude_span_users": ("max_span_m", None, -1),
    "furthest_day": (None, "local_date", 0),
    "total_distance": ("total_km", None, 0),
    "max_speed": ("speed_kmh", "local_date", 0),
}


@dataclass(frozen=True)
class TrajectoryReport:
    """The results of :func:`trajectory_report`."""

    points: DataFrame
    """All points, converted to local time."""

    refused_files: DataFrame
    """Files rejected because of an invalid header."""

    answers: dict[str, DataFrame]
    """The seven result DataFrames, keyed by section name, each with its own sort order."""

    def as_table(self) -> DataFrame:
        """Union all results as ``section``, ``row_no``, ``user_id``, ``local_date``, ``measure``.

        An additional ``shift_timezone`` section contains the point count.
        """
        sections = [
            _build_section(name, df, *_REPORT_SECTIONS[name])
            for name, df in self.answers.items()
        ]
        sections.append(
            _build_section(
                "shift_timezone", self.points.groupBy().count(), "count", None, 0
            )
        )
        combined_df = reduce(DataFrame.unionByName, sections)
        numbered_df = with_row_number(
            combined_df, ["rank", "user_id"], "row_no", keys=["section"]
        )
        return numbered_df.select(
            "section", "row_no", "user_id", "local_date", "measure"
        )


def _build_section(
    name: str,
    df: DataFrame,
    measure_col: str | None,
    date_col: str | None,
    sort_sign: int,
) -> DataFrame:
    def col_or_null(col_name: str | None, data_type: str) -> Column:
        return (F.col(col_name) if col_name in df.columns else F.lit(None)).cast(
            data_type
        )

    sort_key = (
        col_or_null(measure_col, "double") * sort_sign if sort_sign else F.lit(0.0)
    )
    return df.select(
        F.lit(name).alias("section"),
        col_or_null("user_id", "bigint").alias("user_id"),
        col_or_null(date_col, "date").alias("local_date"),
        col_or_null(measure_col, "double").alias("measure"),
        F.coalesce(sort_key, F.lit(math.inf)).alias("rank"),
    )


def trajectory_report(
    spark: SparkSession,
    csv_folder: str,
    offset_s: int = LOCAL_OFFSET_S,
    radius_km: float = EARTH_RADIUS_KM,
) -> TrajectoryReport:
    """Read logger files, convert them to local time, and report activity, extremes and movement.

    The files are parsed once. The points are aggregated in a single shuffle into a daily summary
    that is reused by six of the seven sections.
    """
    read_result = read_points_csv(spark, csv_folder)
    parsed_df = normalize_points(nullify_non_finite(read_result.points)).drop(
        "file_id", "ts"
    )
    parsed_df = materialize(parsed_df, "report-points").withColumn(
        "ts", from_epoch_seconds("utc_s")
    )
    points_df = shift_timezone(parsed_df, offset_s)
    daily_df = materialize(user_day_summary(points_df, radius_km), "report-days")
    results = {
        "top_active_users": activity.top_active_users(daily_df),
        "busy_weeks": activity.busy_weeks(activity.count_weekly_points(points_df)),
        "top_southernmost_users": extremes.top_southernmost_users(daily_df),
        "top_altitude_span_users": extremes.top_altitude_span_users(daily_df),
        "furthest_day": movement.furthest_day(daily_df),
        "total_distance": movement.total_distance(daily_df),
        "max_speed": movement.max_speed(daily_df),
    }
    return TrajectoryReport(points_df, read_result.refused_files, results)
