"""Distance and speed along raw daily tracks.

A *segment* connects two consecutive points of one user on one local date, in serial-day order. The
input is not cleaned: duplicates, spikes and long gaps are all included. Movement across local
midnight is not attributed to any day. See :mod:`wayfold.operators.quality` for cleaned equivalents.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.columns import date_of_max
from wayfold.functions.geo import (
    EARTH_RADIUS_KM,
    CURRENT_POSITION,
    PREVIOUS_POSITION,
    haversine_km,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.ordering import with_previous_row
from wayfold.scale.scratch import materialize

FirstSegment = Literal["zero", "measured"]

TIE_BREAKERS = ("latitude", "longitude")
# Point columns required to build segments. Other columns pass through.
TRACK_COLUMNS = [*USER_DAY_KEYS, "serial_day", *CURRENT_POSITION]


def pair_consecutive_points(
    points: DataFrame, tie_breakers: Sequence[str] = TIE_BREAKERS, bounded: bool = False
) -> DataFrame:
    """Add the previous point's position and serial day to each point within a user-day.

    ``paired`` flags segments, the rows with non-null coordinates at both ends, and ``segment_no``
    numbers them. ``tie_breakers`` order points with the same serial day. Set ``bounded`` to skip
    the scan for oversized days when every day is known to fit in one task.
    """
    has_position = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    has_prev_position = (
        F.col("prev_latitude").isNotNull() & F.col("prev_longitude").isNotNull()
    )
    pairs = with_previous_row(
        points,
        keys=USER_DAY_KEYS,
        order=["serial_day", *tie_breakers],
        carry=["latitude", "longitude", "serial_day"],
        keep=has_position & has_prev_position,
        bounded=bounded,
    )
    return pairs.withColumnRenamed("pair_no", "segment_no")


def segments(
    points: DataFrame, tie_breakers: Sequence[str] = TIE_BREAKERS, bounded: bool = False
) -> DataFrame:
    """Return one row per segment. A missing position splits the track; no segment spans it."""
    return (
        pair_consecutive_points(points, tie_breakers, bounded)
        .filter("paired")
        .drop("paired")
    )


def with_segment_distances(
    pairs: DataFrame, radius_km: float = EARTH_RADIUS_KM
) -> DataFrame:
    """Add each segment's great-circle ``distance_km``. Altitude is ignored."""
    return pairs.withColumn(
        "distance_km", haversine_km(PREVIOUS_POSITION, CURRENT_POSITION, radius_km)
    )


def segment_speeds(
    distances: DataFrame, first_segment: FirstSegment = "zero"
) -> DataFrame:
    """Add ``elapsed_hours`` and ``speed_kmh``. Speed is 0 if the elapsed time is zero or null.

    By default the first segment of each day has a null elapsed time and therefore speed 0;
    ``first_segment="measured"`` treats it like any other segment.
    """
    if first_segment not in ("zero", "measured"):
        raise ValueError(
            f"first_segment must be 'zero' or 'measured', not {first_segment!r}"
        )
    elapsed = (F.col("serial_day") - F.col("prev_serial_day")) * 24
    if first_segment == "zero":
        elapsed = F.when(F.col("segment_no") > 1, elapsed)
    speed = F.coalesce(F.try_divide("distance_km", "elapsed_hours"), F.lit(0.0))
    return distances.withColumn("elapsed_hours", elapsed).withColumn("speed_kmh", speed)


def movement_aggregates() -> list[Column]:
    """Return segment count, total distance and maximum speed aggregates for rows with a distance."""
    has_distance = F.col("distance_km").isNotNull()
    return [
        F.count("distance_km").alias("n_segments"),
        F.sum("distance_km").alias("distance_km"),
        F.max(F.when(has_distance, F.col("speed_kmh"))).alias("max_speed_kmh"),
    ]


def daily_movement(
    points: DataFrame,
    radius_km: float = EARTH_RADIUS_KM,
    first_segment: FirstSegment = "zero",
    bounded: bool = False,
) -> DataFrame:
    """Return ``n_segments``, ``distance_km`` and ``max_speed_kmh`` per user-day with a segment."""
    pairs = segments(points.select(TRACK_COLUMNS), bounded=bounded)
    distances = with_segment_distances(pairs, radius_km)
    return (
        segment_speeds(distances, first_segment)
        .groupBy(USER_DAY_KEYS)
        .agg(*movement_aggregates())
    )


def daily_distance(points: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Return ``distance_km`` for each user-day with at least one segment."""
    return daily_movement(points, radius_km).select(*USER_DAY_KEYS, "distance_km")


def furthest_day(daily_stats: DataFrame) -> DataFrame:
    """Return the date of each user's maximum ``distance_km`` (earliest on ties), sorted by user."""
    return (
        daily_stats.filter(F.col("distance_km").isNotNull())
        .groupBy("user_id")
        .agg(date_of_max("distance_km").alias("local_date"))
        .orderBy("user_id")
    )


def total_distance(daily_stats: DataFrame) -> DataFrame:
    """Return one row with ``total_km`` across all users and days, null if there are no segments."""
    return daily_stats.agg(F.sum("distance_km").alias("total_km"))


def max_speed(daily_stats: DataFrame) -> DataFrame:
    """Return each user's maximum speed and its date (earliest on ties), sorted by user."""
    return (
        daily_stats.filter(F.col("max_speed_kmh").isNotNull())
        .groupBy("user_id")
        .agg(
            date_of_max("max_speed_kmh").alias("local_date"),
            F.max("max_speed_kmh").alias("speed_kmh"),
        )
        .orderBy("user_id")
    )


def travel_records() -> list[Column]:
    """Return aggregates for a user's total distance and peak daily distance and speed, with dates."""
    return [
        F.sum("distance_km").alias("total_km"),
        F.max("distance_km").alias("furthest_km"),
        date_of_max("distance_km").alias("furthest_date"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        date_of_max("max_speed_kmh").alias("fastest_date"),
    ]


def build_travel_report(daily_stats: DataFrame) -> DataFrame:
    """Report furthest day, top speed and the all-user total per user with a distance, sorted by user."""
    days_with_distance = daily_stats.filter(F.col("distance_km").isNotNull())
    user_stats = materialize(
        days_with_distance.groupBy("user_id").agg(*travel_records()), "travel-records"
    )
    return user_stats.select(
        "user_id",
        "furthest_date",
        "fastest_date",
        F.col("max_speed_kmh").alias("speed_kmh"),
        user_stats.agg(F.sum("total_km")).scalar().alias("total_km"),
    ).orderBy("user_id")
