"""Smooth trips to reduce GPS jitter, or resample them at a fixed interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import CURRENT_POSITION, interpolate_position
from wayfold.operators.fixes import (
    MAX_GAP_S,
    track_window,
    build_daily_tracks,
    drop_context_fixes,
)
from wayfold.operators.trips import trip_fixes


def smooth_tracks(
    points: DataFrame, neighbours: int = 2, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Apply a rolling median to trip coordinates, using ``neighbours`` fixes on each side.

    The window shrinks near trip boundaries to stay centred, so trip endpoints are unchanged.
    """
    context_s = neighbours * max_gap_s
    offsets = range(-neighbours, neighbours + 1)

    def column_name_at(name: str, offset: int) -> str:
        return f"{name}_{offset + neighbours}" if offset else name

    def is_same_trip(offset: int) -> Column:
        """Return whether the fixes at ``offset`` and ``offset + 1`` belong to the same trip."""
        gap = F.col(column_name_at("utc_s", offset + 1)) - F.col(
            column_name_at("utc_s", offset)
        )
        return F.coalesce(gap <= max_gap_s, F.lit(False))

    def rolling_median(name: str) -> Column:
        half_width = F.col("k")
        values = F.array(*(column_name_at(name, offset) for offset in offsets))
        return F.sort_array(
            F.slice(values, neighbours + 1 - half_width, 2 * half_width + 1)
        )[half_width]

    neighbour_columns = {
        column_name_at(name, offset): F.lead(name, offset).over(track_window())
        for name in ("utc_s", *CURRENT_POSITION)
        for offset in offsets
        if offset
    }
    boundary_offsets = (
        F.when(~(is_same_trip(-k - 1) & is_same_trip(k)), k) for k in range(neighbours)
    )
    return (
        drop_context_fixes(
            build_daily_tracks(points, context_s, context_s).withColumns(
                neighbour_columns
            )
        )
        .filter(is_same_trip(-1) | is_same_trip(0))
        .withColumn("k", F.coalesce(*boundary_offsets, F.lit(neighbours)))
        .withColumn(
            "smooth",
            F.struct(*(rolling_median(name).alias(name) for name in CURRENT_POSITION)),
        )
        .select(
            "user_id",
            from_epoch_seconds("utc_s").alias("utc_ts"),
            "smooth.*",
            (F.col("smooth") != F.struct(*CURRENT_POSITION)).alias("changed"),
        )
    )


def resample_tracks(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Resample each trip to whole UTC minutes, interpolating linearly between fixes."""
    utc_s = F.col("utc_s")
    elapsed = F.col("elapsed_s")
    # Each fix generates the minutes after the previous fix, up to and including its own timestamp.
    first_minute = F.floor((utc_s - F.coalesce(elapsed, F.lit(1))) / 60) + 1
    last_minute = F.floor(utc_s / 60)
    samples = (
        trip_fixes(points, max_gap_s)
        .filter(first_minute <= last_minute)
        .withColumn("minute", F.explode(F.sequence(first_minute, last_minute)))
    )

    minute_s = F.col("minute") * 60
    is_interpolated = minute_s != utc_s
    interpolated_position = dict(
        zip(
            CURRENT_POSITION,
            interpolate_position((minute_s - (utc_s - elapsed)) / elapsed),
        )
    )
    return samples.select(
        "user_id",
        from_epoch_seconds(minute_s).alias("minute_utc"),
        *(
            F.when(is_interpolated, interpolated_position[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in CURRENT_POSITION
        ),
        is_interpolated.alias("interpolated"),
    )
