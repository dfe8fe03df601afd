"""Find routes shared by many trips, each represented by the path of its most typical trip.

A trip is summarised by a MinHash signature of the grid cells it crosses, regardless of direction.
Locality-sensitive hashing (LSH) puts trips with a matching signature band in the same bucket.
Instead of pairwise comparison, each trip is compared with the bucket's most *popular* trip, the one
with the largest sum of bucket sizes, so the cost stays linear however many trips share a route.
The clustering is heuristic and may miss trips that only marginally match a route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.geo import CURRENT_POSITION, interpolate_position
from wayfold.operators.fixes import (
    MAX_GAP_S,
    track_window,
    build_daily_tracks,
    drop_context_fixes,
    with_steps,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.quality import MAX_PLAUSIBLE_KMH
from wayfold.operators.runs import with_run_start_fix
from wayfold.operators.simplify import METRES_PER_DEGREE, simplify_runs
from wayfold.operators.trips import is_trip_start
from wayfold.scale.ordering import with_row_number
from wayfold.scale.scratch import materialize, materialize_bucketed
from wayfold.scale.skew import lookup_join, compute_num_partitions

_LSH_BANDS = 16
_HASHES_PER_BAND = 3

_TRIP_KEYS = ["user_id", "start_s"]


def find_route_corridors(
    points: DataFrame,
    min_trips: int = 5,
    min_overlap: float = 0.6,
    min_cells: int = 6,
    cells_per_degree: int = 400,
    tolerance_m: float = 50.0,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Return one row per path point, keyed by ``corridor_no`` (busiest first) and ``point_no``.

    A corridor has at least ``min_trips`` trips (``n_trips``, by ``n_users``). Each crosses at least
    ``min_cells`` cells and has an estimated Jaccard similarity of at least ``min_overlap`` with the
    representative trip. The path excludes position spikes and is simplified to ``tolerance_m``.
    """
    fixes = _prepare_route_fixes(points, max_gap_s)
    signatures = materialize(
        _compute_trip_signatures(fixes, cells_per_degree, min_cells), "trip-signatures"
    )
    corridors = (
        _assign_cluster_leaders(signatures.select("trip", "signature"), min_overlap)
        .groupBy("leader.user_id", "leader.start_s")
        .agg(
            F.count("*").alias("n_trips"),
            F.count_distinct("trip.user_id").alias("n_users"),
        )
        .filter(F.col("n_trips") >= min_trips)
        .withColumn("rank", -F.col("n_trips"))
    )
    corridors = materialize(
        with_row_number(corridors, ["rank", *_TRIP_KEYS], "corridor_no"), "corridors"
    )
    leader_trips = signatures.select("trip.*", "dates").join(
        corridors, _TRIP_KEYS, "semi"
    )
    paths = simplify_runs(_get_fixes_for_trips(leader_trips, fixes), tolerance_m).join(
        corridors, _TRIP_KEYS
    )
    numbered = with_row_number(paths, ["utc_s"], "point_no", keys=["corridor_no"])
    return numbered.select(
        "corridor_no", "n_trips", "n_users", "point_no", *CURRENT_POSITION
    )


def _prepare_route_fixes(points: DataFrame, max_gap_s: int) -> DataFrame:
    """Return fixes with their step metrics and trip ``start_s``, excluding position spikes.

    Only times and positions are materialized, bucketed by user-day. The other columns are derived
    without shuffling the fixes again.
    """
    n_partitions = compute_num_partitions(points)
    tracks = build_daily_tracks(
        points, lookback_s=max_gap_s, n_tasks=n_partitions
    ).drop("local_s")
    tracks = materialize_bucketed(
        tracks, "route-fixes", n_partitions, USER_DAY_KEYS, ["utc_s"]
    )
    fixes = with_run_start_fix(
        drop_context_fixes(with_steps(tracks, max_gap_s)),
        is_trip_start(),
        *CURRENT_POSITION
    )
    # A fix is a spike if both its incoming and outgoing speeds are implausible.
    slower_kmh = F.least("speed_kmh", F.lead("speed_kmh").over(track_window()))
    fixes = fixes.withColumns(
        {"slower_kmh": slower_kmh, "start_s": F.col("opening.utc_s")}
    )
    return fixes.filter(F.col("slower_kmh") <= MAX_PLAUSIBLE_KMH).drop("slower_kmh")


def _get_fixes_for_trips(trips: DataFrame, fixes: DataFrame) -> DataFrame:
    """Return the fixes of ``trips``, joining on user and ``dates`` to avoid shuffling the rest."""
    days = trips.withColumn("local_date", F.explode("dates")).groupBy(USER_DAY_KEYS)
    trip_starts = days.agg(F.collect_list("start_s").alias("starts"))
    in_selected_trip = F.array_contains("starts", F.col("start_s"))
    return (
        lookup_join(fixes, trip_starts, USER_DAY_KEYS)
        .filter(in_selected_trip)
        .drop("starts")
    )


def _compute_trip_signatures(
    fixes: DataFrame, cells_per_degree: int, min_cells: int
) -> DataFrame:
    """Return each ``trip`` with its MinHash ``signature`` and local ``dates``.

    Steps with a plausible speed are interpolated to compensate for different sampling rates. A fix
    without a plausible incoming step contributes only its own cell.
    """
    is_plausible_step = F.col("speed_kmh") <= MAX_PLAUSIBLE_KMH
    half_cell_km = METRES_PER_DEGREE / cells_per_degree / 2000
    n_samples = F.when(
        is_plausible_step, F.floor(F.col("distance_km") / half_cell_km) + 1
    ).otherwise(1)
    interpolated_cell = grid.encode_cell_id(
        cells_per_degree, interpolate_position(F.col("part") / n_samples)
    )
    cell_id = F.when(is_plausible_step, interpolated_cell).otherwise(
        grid.encode_cell_id(cells_per_degree)
    )
    min_hashes = (
        F.min(F.xxhash64("cell", F.lit(seed)))
        for seed in range(_LSH_BANDS * _HASHES_PER_BAND)
    )
    dates = F.sequence(F.min("local_date"), F.max("local_date")).alias("dates")
    return (
        fixes.withColumn("part", F.explode(F.sequence(F.lit(1), n_samples)))
        .select(*USER_DAY_KEYS, "start_s", cell_id.alias("cell"))
        .distinct()
        .groupBy(_TRIP_KEYS)
        .agg(
            F.count("*").alias("n_cells"),
            F.array(*min_hashes).alias("signature"),
            dates,
        )
        .filter(F.col("n_cells") >= min_cells)
        .select(F.struct(*_TRIP_KEYS).alias("trip"), "signature", "dates")
    )


def _assign_cluster_leaders(signatures: DataFrame, min_overlap: float) -> DataFrame:
    """Assign each ``trip`` to the most popular similar ``leader`` that is its own top candidate."""

    def hash_band(band_index: int) -> Column:
        return F.xxhash64(
            F.slice("signature", band_index * _HASHES_PER_BAND + 1, _HASHES_PER_BAND)
        )

    band_hashes = F.array(*map(hash_band, range(_LSH_BANDS)))
    buckets = signatures.select("trip", F.explode(band_hashes).alias("bucket"))
    popularity = (
        lookup_join(buckets, buckets.groupBy("bucket").count(), ["bucket"])
        .groupBy("trip")
        .agg(
            F.sum("count").alias("popularity"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    bucket_leaders = (
        popularity.withColumn("bucket", F.explode("buckets"))
        .groupBy("bucket")
        .agg(F.max(F.struct("popularity", F.col("trip").alias("leader"))).alias("head"))
    )
    hash_matches = F.zip_with("signature", "leader_signature", lambda x, y: x == y)
    similarity = F.size(F.array_remove(hash_matches, False)) / F.size("signature")
    pairs = (
        lookup_join(buckets, bucket_leaders, ["bucket"])
        .select("trip", "head.*")
        .distinct()
    )
    leader_signatures = signatures.toDF("leader", "leader_signature")
    candidates = lookup_join(
        pairs.join(signatures, "trip"), leader_signatures, ["leader"]
    )
    candidates = candidates.filter(similarity >= min_overlap).select(
        "trip", "leader", "popularity"
    )
    candidates = materialize(candidates, "route-offers")

    best_leader = F.max_by("leader", F.struct("popularity", "leader")).alias("leader")
    leaders = (
        candidates.groupBy("trip")
        .agg(best_leader)
        .filter(F.col("trip") == F.col("leader"))
    )
    return (
        lookup_join(candidates, leaders.select("leader"), ["leader"])
        .groupBy("trip")
        .agg(best_leader)
    )
