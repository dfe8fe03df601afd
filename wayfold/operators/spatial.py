"""Spatial aggregations: grid heatmaps, origin-destination flows, PageRank and radius of gyration."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.geo import (
    CURRENT_POSITION,
    haversine_km,
    position,
    to_unit_vector,
    vector_to_position,
)
from wayfold.operators.fixes import build_daily_tracks
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.trips import TRIP_END_COLUMNS, TRIP_START_COLUMNS
from wayfold.scale.graphs import page_rank
from wayfold.scale.skew import compute_num_partitions

# Side length, in cells, of the square tiles used for PageRank; large enough to cover a whole town.
_TILE_SIDE = 256


def grid_heatmap(
    points: DataFrame, levels: Sequence[int] = (1, 10, 100, 1000)
) -> DataFrame:
    """Compute exact ``n_fixes``, ``n_users`` and ``n_user_days`` per grid cell and zoom level.

    Distinct counts use multi-stage aggregation, so no task collects all users of a hot cell.
    Each task holds its fixes' cells at every level, so the task count scales with the point count.
    """
    cell_keys = ["cells_per_degree", "cell_row", "cell_col"]
    cell_structs = [
        F.struct(F.lit(level).alias(cell_keys[0]), *grid.cell(level))
        for level in levels
    ]
    return (
        build_daily_tracks(points, n_tasks=compute_num_partitions(points))
        .select(*USER_DAY_KEYS, F.inline(F.array(*cell_structs)))
        .groupBy(*cell_keys, *USER_DAY_KEYS)
        .agg(F.count("*").alias("n_fixes"))
        .groupBy(*cell_keys, "user_id")
        .agg(F.sum("n_fixes").alias("n_fixes"), F.count("*").alias("n_user_days"))
        .groupBy(cell_keys)
        .agg(
            F.sum("n_fixes").alias("n_fixes"),
            F.count("*").alias("n_users"),
            F.sum("n_user_days").alias("n_user_days"),
        )
    )


def origin_destination_flows(
    trips: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Compute trip and user counts, mean distance and mean duration per origin-destination pair."""
    origin = grid.cell(cells_per_degree, TRIP_START_COLUMNS, "from_")
    destination = grid.cell(cells_per_degree, TRIP_END_COLUMNS, "to_")
    return trips.groupBy(*origin, *destination).agg(
        F.count("*").alias("n_trips"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("distance_km").alias("mean_km"),
        F.avg("duration_s").alias("mean_duration_s"),
    )


def compute_cell_page_rank(
    trips: DataFrame, cells_per_degree: int = 100, damping: float = 0.85
) -> DataFrame:
    """Compute each grid cell's PageRank ``score``, using inter-cell trip counts as edge weights."""
    edges = (
        trips.select(
            grid.encode_z_order_cell_id(cells_per_degree, TRIP_START_COLUMNS).alias(
                "src"
            ),
            grid.encode_z_order_cell_id(cells_per_degree, TRIP_END_COLUMNS).alias(
                "dst"
            ),
        )
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    cell_columns = grid.decode_z_order_cell_id(cells_per_degree, F.col("node"))
    return page_rank(edges, _TILE_SIDE**2, damping).select(
        *cell_columns, "n_in", "n_out", "score"
    )


def radius_of_gyration(points: DataFrame) -> DataFrame:
    """Compute the root mean square and maximum distance of each user's fixes from their centroid.

    The centroid lies in the direction of the mean unit vector. If the vectors cancel out, it is
    undefined and both distances are null. Distances under a metre are reported as 0.
    """
    fixes = build_daily_tracks(points)
    daily_sums = fixes.groupBy(USER_DAY_KEYS).agg(
        F.count("*").alias("n"),
        *(F.sum(component).alias(axis) for axis, component in to_unit_vector().items()),
    )
    user_window = Window.partitionBy("user_id")
    mean_vector = {
        axis: F.sum(axis).over(user_window) / F.sum("n").over(user_window)
        for axis in grid.AXES
    }
    x, y, z = map(F.col, grid.AXES)
    latitude, longitude = vector_to_position(x, y, z)
    # Replicate the centroid per day so that the join does not repartition the fixes by user.
    centroids = daily_sums.withColumns(mean_vector).select(
        *USER_DAY_KEYS,
        F.when(F.sqrt(x * x + y * y + z * z) >= 1e-9, latitude).alias(
            "centre_latitude"
        ),
        longitude.alias("centre_longitude"),
    )

    def snap_to_zero(distance_km: Column) -> Column:
        return F.when(distance_km < 0.001, 0.0).otherwise(distance_km)

    return (
        fixes.join(centroids.hint("merge"), USER_DAY_KEYS)
        .withColumn("km", haversine_km(position("centre_"), CURRENT_POSITION))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_fixes"),
            snap_to_zero(F.sqrt(F.avg(F.col("km") ** 2))).alias("radius_km"),
            snap_to_zero(F.max("km")).alias("max_km"),
        )
    )
