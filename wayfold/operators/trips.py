"""Sessionization of fixes into trips.

A trip is a maximal run of two or more of a user's fixes without a long gap. It may cross midnight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import (
    CURRENT_POSITION,
    PREVIOUS_POSITION,
    bearing_deg,
    position,
    wrap_degrees,
)
from wayfold.operators.fixes import (
    MAX_GAP_S,
    track_window,
    build_daily_tracks,
    compute_fix_steps,
    drop_context_fixes,
    speed_kmh,
    with_steps,
)
from wayfold.operators.runs import merge_partial_runs, aggregate_partial_runs

TRIP_START_COLUMNS = position("start_")
TRIP_END_COLUMNS = position("end_")

# Steps below this speed are treated as stationary.
MIN_MOVING_KMH = 2.0


def is_trip_start() -> Column:
    """Return whether a fix has no incoming step, meaning it starts a trip or is isolated."""
    return F.col("elapsed_s").isNull()


def trip_fixes(
    points: DataFrame, max_gap_s: int = MAX_GAP_S, n_tasks: int | None = None
) -> DataFrame:
    """Return the fixes that belong to a trip, each with its incoming step."""
    fixes = with_steps(
        build_daily_tracks(points, max_gap_s, max_gap_s, n_tasks=n_tasks), max_gap_s
    )
    has_next_step = F.lead("utc_s").over(track_window()) - F.col("utc_s") <= max_gap_s
    flagged_fixes = fixes.withColumn("in_trip", ~is_trip_start() | has_next_step)
    return drop_context_fixes(flagged_fixes).filter("in_trip").drop("in_trip")


def _sum_seconds_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("elapsed_s")).otherwise(0))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def aggregate_partial_trips(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Compute partial trip aggregates per user-day, as input to :func:`merge_partial_trips`."""
    return aggregate_partial_runs(
        compute_fix_steps(points, max_gap_s),
        is_trip_start(),
        *(F.min_by(name, "utc_s").alias(f"start_{name}") for name in CURRENT_POSITION),
        *(F.max_by(name, "utc_s").alias(f"end_{name}") for name in CURRENT_POSITION),
        *_sum_columns("distance_km"),
        _sum_seconds_where(F.col("speed_kmh") >= MIN_MOVING_KMH).alias("moving_s"),
    )


def merge_partial_trips(partial_trips: DataFrame) -> DataFrame:
    """Merge all of a user's daily partial aggregates into trips, numbered from 1 in time order."""
    runs = merge_partial_runs(
        partial_trips,
        *(
            F.min_by(f"start_{name}", "start_s").alias(f"start_{name}")
            for name in CURRENT_POSITION
        ),
        *(
            F.max_by(f"end_{name}", "start_s").alias(f"end_{name}")
            for name in CURRENT_POSITION
        ),
        *_sum_columns("distance_km", "moving_s"),
    )
    trip_no = F.row_number().over(Window.partitionBy("user_id").orderBy("start_s"))
    duration = F.col("end_s") - F.col("start_s")
    return runs.filter(F.col("n_fixes") > 1).select(
        "user_id",
        trip_no.cast("bigint").alias("trip_no"),
        from_epoch_seconds("start_s").alias("start_utc"),
        from_epoch_seconds("end_s").alias("end_utc"),
        "start_latitude",
        "start_longitude",
        "end_latitude",
        "end_longitude",
        duration.alias("duration_s"),
        "n_fixes",
        "distance_km",
        speed_kmh(F.col("distance_km"), duration).alias("mean_speed_kmh"),
        "moving_s",
    )


def trips(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return one row per trip with its endpoints, duration, path length and moving time."""
    return merge_partial_trips(aggregate_partial_trips(points, max_gap_s))


def trip_motion_profile(
    points: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    moving_kmh: float = MIN_MOVING_KMH,
    turn_deg: float = 30.0,
    min_turn_step_m: float = 10.0,
) -> DataFrame:
    """Compute moving and stopped time, stop count, maximum speed and turn count per trip.

    A turn is a change of bearing above ``turn_deg`` between adjacent steps. Steps shorter than
    ``min_turn_step_m`` have a null bearing, because GPS jitter would dominate it.
    """
    # A day's first step is compared with the previous step, which needs a lookback of two fixes.
    steps = with_steps(
        build_daily_tracks(points, lookback_s=2 * max_gap_s), max_gap_s
    ).withColumns(
        {
            "stopped": F.col("speed_kmh") < moving_kmh,
            "bearing": F.when(
                F.col("distance_km") * 1000 >= min_turn_step_m,
                bearing_deg(PREVIOUS_POSITION, CURRENT_POSITION),
            ),
        }
    )
    is_stopped = F.col("stopped")
    transitions = steps.withColumns(
        {
            "halts": is_stopped
            & ~F.lag(is_stopped).over(track_window()).eqNullSafe(True),
            "turn": F.col("bearing") - F.lag("bearing").over(track_window()),
        }
    )
    partial_runs = aggregate_partial_runs(
        drop_context_fixes(transitions),
        is_trip_start(),
        _sum_seconds_where(~is_stopped).alias("moving_s"),
        _sum_seconds_where(is_stopped).alias("stopped_s"),
        F.count_if("halts").alias("n_stops"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.count_if(F.abs(wrap_degrees(F.col("turn"))) > turn_deg).alias("n_turns"),
    )
    runs = merge_partial_runs(
        partial_runs,
        *_sum_columns("moving_s", "stopped_s", "n_stops", "n_turns"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
    )
    return runs.filter(F.col("n_fixes") > 1).select(
        "user_id",
        from_epoch_seconds("start_s").alias("start_utc"),
        "moving_s",
        "stopped_s",
        "n_stops",
        "max_speed_kmh",
        "n_turns",
    )
