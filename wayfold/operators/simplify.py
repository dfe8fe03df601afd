"""Douglas-Peucker simplification of trips.

A *span* is the part of a trip between two retained fixes, inclusive. Spans that fit in a single
task are simplified with NumPy. Continuous logging can produce oversized spans; Spark repeatedly
splits those at their farthest fix, using the same rule, until they fit.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import CURRENT_POSITION, wrap_degrees
from wayfold.operators.fixes import MAX_GAP_S, compute_fix_steps
from wayfold.operators.runs import with_run_start_fix
from wayfold.operators.trips import is_trip_start
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small, split_oversized_groups

METRES_PER_DEGREE = 111_195
# Offsets within this tolerance of the maximum are ties, resolved by taking the earliest fix.
TIE_TOLERANCE_M = 1e-6

_SPAN_KEYS = ["user_id", "start_s", "span_s"]
_SIMPLIFIED_SCHEMA = (
    "user_id bigint, start_s bigint, utc_s bigint, latitude double, longitude double"
)


def simplify_tracks(
    points: DataFrame, tolerance_m: float = 25.0, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Simplify each trip to within ``tolerance_m``; return retained fixes with its ``start_utc``."""
    fixes = with_run_start_fix(
        compute_fix_steps(points, max_gap_s), is_trip_start(), *CURRENT_POSITION
    )
    return simplify_runs(fixes, tolerance_m).select(
        "user_id",
        from_epoch_seconds("utc_s").alias("utc_ts"),
        from_epoch_seconds("start_s").alias("start_utc"),
        *CURRENT_POSITION,
    )


def simplify_runs(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Simplify runs, given each run's first fix in ``opening``. Single-fix runs are dropped."""
    delta_lon = wrap_degrees(F.col("longitude") - F.col("opening.longitude"))
    delta_lat = F.col("latitude") - F.col("opening.latitude")
    pending = fixes.select(
        "user_id",
        F.col("opening.utc_s").alias("start_s"),
        F.col("opening.utc_s").alias("span_s"),
        "utc_s",
        *CURRENT_POSITION,
        (METRES_PER_DEGREE * delta_lon * F.cos(F.radians("opening.latitude"))).alias(
            "x"
        ),
        (METRES_PER_DEGREE * delta_lat).alias("y"),
    )
    bounded_dfs = []
    while pending is not None:
        bounded, oversized = split_oversized_groups(
            materialize(pending, "trip-spans"), _SPAN_KEYS
        )
        bounded_dfs.append(bounded)
        pending = None if oversized is None else _split_spans(oversized, tolerance_m)

    return (
        reduce(DataFrame.unionByName, bounded_dfs)
        .groupBy(_SPAN_KEYS)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("utc_s", *CURRENT_POSITION, "x", "y"))
            ).alias("fixes")
        )
        .filter(F.size("fixes") > 1)
        .mapInArrow(
            partial(_simplify_span_batches, tolerance_m=tolerance_m), _SIMPLIFIED_SCHEMA
        )
    )


def _split_spans(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Split each span at its farthest fix, or keep only its endpoints if within tolerance."""

    def with_span_aggregates(df: DataFrame, *aggregates: Column) -> DataFrame:
        span_stats = materialize(df.groupBy(_SPAN_KEYS).agg(*aggregates), "span-values")
        return df.join(broadcast_if_small(span_stats), _SPAN_KEYS)

    utc_s = F.col("utc_s")
    offset = F.col("offset")
    max_offset = F.col("largest")
    fix = F.struct("utc_s", "x", "y")
    x, y = (F.col(axis) - F.col("first")[axis] for axis in "xy")
    dx, dy = (F.col("last")[axis] - F.col("first")[axis] for axis in "xy")
    projection = F.try_divide(x * dx + y * dy, dx * dx + dy * dy)
    clamped_projection = F.least(F.greatest(projection, F.lit(0)), F.lit(1))

    df = with_span_aggregates(
        fixes, F.min(fix).alias("first"), F.max(fix).alias("last")
    )
    df = df.withColumn(
        "offset", F.hypot(x - clamped_projection * dx, y - clamped_projection * dy)
    )
    df = with_span_aggregates(df, F.max(offset).alias("largest"))
    is_split_candidate = (max_offset > tolerance_m) & (
        offset >= max_offset - TIE_TOLERANCE_M
    )
    df = with_span_aggregates(
        df, F.min(F.when(is_split_candidate, utc_s)).alias("cut_s")
    )

    split_s = F.col("cut_s")
    is_endpoint = utc_s.isin(F.col("first.utc_s"), F.col("last.utc_s"))
    left_span_key = F.when(F.coalesce(utc_s <= split_s, is_endpoint), F.col("span_s"))
    right_span_key = F.when(utc_s >= split_s, split_s)
    new_span_key = F.explode(F.array_compact(F.array(left_span_key, right_span_key)))
    return df.withColumn("span_s", new_span_key).select(fixes.columns)


def _simplify_span_batches(
    batches: Iterator[pa.RecordBatch], tolerance_m: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fixes = batch["fixes"].flatten()
        sizes = batch["fixes"].value_lengths().to_numpy()
        last = np.cumsum(sizes) - 1
        first = last - sizes + 1
        coords = fixes.field("x").to_numpy() + 1j * fixes.field("y").to_numpy()
        keep_mask = _douglas_peucker_mask(
            coords, np.repeat(first, sizes), np.repeat(last, sizes), tolerance_m
        )
        # Adjacent spans share an endpoint; emit it only from the earlier span to avoid duplicates.
        keep_mask[last] = True
        keep_mask[first] = batch["span_s"].to_numpy() == batch["start_s"].to_numpy()

        result = batch.select(["user_id", "start_s"])
        result = result.take(np.repeat(np.arange(len(sizes)), sizes)[keep_mask])
        for name in ("utc_s", "latitude", "longitude"):
            result = result.append_column(name, fixes.field(name).filter(keep_mask))
        yield result


def _douglas_peucker_mask(
    coords: np.ndarray, left: np.ndarray, right: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of interior points to keep, vectorized across spans at each recursion level.

    ``coords`` holds the points as complex numbers; ``left`` and ``right`` index the endpoints of
    each point's span.
    """
    keep_mask = np.zeros(len(coords), dtype=bool)
    index = np.arange(len(coords))
    pending = (left < index) & (index < right)
    while pending.any():
        index = index[pending]
        left = left[pending]
        right = right[pending]
        point = coords[index] - coords[left]
        chord = coords[right] - coords[left]
        projection = np.divide(
            point, chord, out=np.zeros_like(point), where=chord != 0
        ).real
        offset = np.abs(point - projection.clip(0, 1) * chord)

        is_span_start = np.diff(left, prepend=-1) != 0
        span_starts = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_offset = np.maximum.reduceat(offset, span_starts)[span_ids]
        candidates = np.where(
            offset >= max_offset - TIE_TOLERANCE_M, index, len(coords)
        )
        split = np.minimum.reduceat(candidates, span_starts)[span_ids]

        keep_mask[split[max_offset > tolerance]] = True
        pending = (max_offset > tolerance) & (index != split)
        left = np.where(index > split, split, left)
        right = np.where(index < split, split, right)
    return keep_mask
