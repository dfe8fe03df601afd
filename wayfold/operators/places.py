"""Spatial joins of positions to named places: equi-join on grid cubes, then check exact distance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.columns import finite
from wayfold.functions.geo import (
    EARTH_RADIUS_M,
    CURRENT_POSITION,
    PREVIOUS_POSITION,
    haversine_m,
    is_valid_position,
    position,
)
from wayfold.operators.fixes import (
    MAX_GAP_S,
    track_window,
    build_daily_tracks,
    compute_fix_steps,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.runs import merge_partial_runs, aggregate_partial_runs
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small

_CENTRE_COLUMNS = position("centre_")

# Geofences are indexed by cubes of 1 km, 4 km, 16 km and so on; nine grid levels cover the globe.
_SMALLEST_SIDE_M = 1000
_SIDE_FACTOR = 4


def _get_place_centres(places: DataFrame) -> DataFrame:
    valid_places = places.filter(is_valid_position()).withColumn(
        "centre", grid.to_cartesian()
    )
    return valid_places.withColumnsRenamed(dict(zip(CURRENT_POSITION, _CENTRE_COLUMNS)))


def _find_candidate_places(
    places: DataFrame, side_m: float, within_m: float
) -> DataFrame:
    """Return the nearest-place candidates for each ``cube`` on the Earth's surface.

    Every position is within half a diagonal of its cube's centre. A place whose distance from that
    centre exceeds the minimum by more than a full diagonal can never be nearest, so it is pruned.
    """
    half_diagonal_m = side_m * math.sqrt(3) / 2 + grid.TOLERANCE_M
    centres = (
        _get_place_centres(places)
        .groupBy(*_CENTRE_COLUMNS, "centre")
        .agg(F.min("place_id").alias("place_id"))
    )
    cube_centre = grid.cube_centre("cube", side_m)
    distance = F.col("from_middle_m")
    nearby_places = (
        grid.explode_nearby_cubes(centres, "centre", side_m, within_m)
        .filter(F.abs(grid.height_m(cube_centre)) <= half_diagonal_m)
        .withColumn("from_middle_m", grid.euclidean_distance_m(cube_centre, "centre"))
    )
    min_distances = nearby_places.groupBy("cube").agg(F.min(distance).alias("best_m"))
    threshold_m = (
        F.least(F.col("best_m") + half_diagonal_m, F.lit(within_m)) + half_diagonal_m
    )
    candidates = nearby_places.join(min_distances, "cube").filter(
        distance <= threshold_m
    )
    return materialize(candidates.select("cube", *centres.columns), "place-index")


def nearest_place(
    points: DataFrame, places: DataFrame, within_m: float = 1000.0
) -> DataFrame:
    """Return each fix with the nearest place centre within ``within_m``, if any (lowest ID on ties)."""
    side_m = within_m / 3
    index = broadcast_if_small(_find_candidate_places(places, side_m, within_m))
    fixes = build_daily_tracks(points).withColumn("point", grid.to_cartesian())
    fixes = fixes.withColumn("own_cube", grid.cube("point", side_m))
    join_condition = (F.col("own_cube") == F.col("cube")) & grid.may_be_within_distance(
        "point", "centre", within_m
    )
    match = F.when(F.col("distance_m") <= within_m, F.struct("distance_m", "place_id"))
    return (
        fixes.join(index, join_condition, "left")
        .withColumn("distance_m", haversine_m(CURRENT_POSITION, _CENTRE_COLUMNS))
        .groupBy(*USER_DAY_KEYS, "utc_s")
        .agg(F.min(match).alias("nearest"))
        .select("user_id", from_epoch_seconds("utc_s").alias("utc_ts"), "nearest.*")
        .join(places.select("place_id", "place_name"), "place_id", "left")
        .select("user_id", "utc_ts", "place_id", "place_name", "distance_m")
    )


def join_containing_places(df: DataFrame, places: DataFrame) -> DataFrame:
    """Join each row to every place whose circular geofence contains it. ``df`` may be streaming.

    Each geofence is indexed at the finest grid level with cubes as wide as its diameter, so large
    geofences need no more entries than small ones. Each row looks up its cube at every level in use.
    """
    capped_radius = F.least("radius_m", F.lit(2 * EARTH_RADIUS_M))
    grid_level = F.ceil(
        F.log(
            float(_SIDE_FACTOR),
            F.greatest(2 * capped_radius / _SMALLEST_SIDE_M, F.lit(1)),
        )
    )
    side_length = (
        (_SMALLEST_SIDE_M * F.pow(F.lit(_SIDE_FACTOR), grid_level))
        .cast("int")
        .alias("side_m")
    )
    geofences = _get_place_centres(places).filter(finite("radius_m") > 0)
    geofences = geofences.select(
        "place_id", *_CENTRE_COLUMNS, "centre", "radius_m", side_length
    )
    index = grid.explode_nearby_cubes(
        geofences, "centre", F.col("side_m"), capped_radius
    )

    side_lengths = geofences.agg(F.collect_set("side_m")).first()[0] or [
        _SMALLEST_SIDE_M
    ]
    lookup_keys = [
        F.struct(
            F.lit(side_m).alias("side_m"), grid.cube("point", side_m).alias("cube")
        )
        for side_m in sorted(side_lengths)
    ]
    radius = F.col("radius_m")
    return (
        df.withColumn("point", grid.to_cartesian())
        .select("*", F.inline(F.array(*lookup_keys)))
        .join(broadcast_if_small(index), ["side_m", "cube"])
        .filter(
            grid.may_be_within_distance("point", "centre", radius)
            & (haversine_m(CURRENT_POSITION, _CENTRE_COLUMNS) <= radius)
        )
        .drop("side_m", "cube", "point", "centre")
    )


def place_visits(
    points: DataFrame, places: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return visits: maximal runs of a user's consecutive fixes in one place, split at long gaps."""
    is_last_of_day = F.lead("utc_s").over(track_window()).isNull()
    place_fixes = join_containing_places(
        compute_fix_steps(points, max_gap_s).withColumn("ends_day", is_last_of_day),
        places,
    )
    is_visit_start = F.coalesce(
        haversine_m(PREVIOUS_POSITION, _CENTRE_COLUMNS) > F.col("radius_m"), F.lit(True)
    )
    partial_runs = aggregate_partial_runs(
        place_fixes,
        is_visit_start,
        F.max("ends_day").alias("ends_day"),
        keys=["place_id"],
    )

    # GPS jitter at a geofence boundary can produce many visits. Those that cannot cross midnight
    # stay partitioned by day; at most two partial runs per day are grouped with other days.
    is_complete = F.col("opened_s").isNotNull() & ~F.col("ends_day")
    partial_runs = partial_runs.withColumn(
        "own_day", F.when(is_complete, F.col("local_date"))
    )
    return merge_partial_runs(partial_runs, keys=["place_id", "own_day"]).select(
        "user_id",
        "place_id",
        from_epoch_seconds("start_s").alias("enter_utc"),
        from_epoch_seconds("end_s").alias("exit_utc"),
        "n_fixes",
    )
