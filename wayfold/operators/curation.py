"""Detect spurious fixes that look valid: days duplicated across users and cold-start outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import from_epoch_seconds
from wayfold.functions.geo import CURRENT_POSITION, haversine_km, position
from wayfold.operators.fixes import (
    MAX_GAP_S,
    build_daily_tracks,
    compute_fix_steps,
    speed_kmh,
    with_steps,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.quality import MAX_PLAUSIBLE_KMH
from wayfold.operators.runs import merge_partial_runs, aggregate_partial_runs
from wayfold.operators.trips import is_trip_start
from wayfold.scale.ordering import cumulative_frame
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import lookup_join

# Time allowed for a receiver to acquire a satellite lock after power-on.
WARM_UP_S = 300


def find_duplicate_user_days(points: DataFrame, bucketed: bool = False) -> DataFrame:
    """Return user-days whose fixes match another user's in every timestamp and position.

    Each row has its duplicate group's lowest user id and size, and its own fix count and distance.
    Days are grouped by a 128-bit digest of their fixes to avoid pairwise comparisons.
    """
    # Adding zero normalises -0.0 to 0.0.
    hash_columns = [F.col("utc_s"), *(F.col(name) + 0.0 for name in CURRENT_POSITION)]
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), *hash_columns)) for seed in range(2))
    )
    days = (
        with_steps(build_daily_tracks(points, bucketed=bucketed))
        .groupBy(USER_DAY_KEYS)
        .agg(
            digest.alias("digest"),
            F.count("*").alias("n_fixes"),
            F.zeroifnull(F.sum("distance_km")).alias("distance_km"),
        )
    )
    days = materialize(days, "day-digests")
    groups = days.groupBy("digest").agg(
        F.min("user_id").alias("first_user_id"), F.count("*").alias("n_users")
    )
    duplicates = lookup_join(days, groups.filter("n_users > 1"), ["digest"])
    return duplicates.select(
        *USER_DAY_KEYS, "first_user_id", "n_users", "n_fixes", "distance_km"
    )


def detect_cold_start_outliers(
    points: DataFrame,
    max_kmh: float = MAX_PLAUSIBLE_KMH,
    warm_up_s: int = WARM_UP_S,
    max_gap_s: int = MAX_GAP_S,
    bucketed: bool = False,
) -> DataFrame:
    """Return each recording's leading fixes that are implausibly far from its true start.

    A recording is a sequence of fixes with no long gap. Steps above ``max_kmh`` split it into
    segments. Of those starting within ``warm_up_s``, which must be under a day, the one with the
    most fixes (latest on ties) is trusted, and its first fix is the *anchor*. An earlier fix is an
    outlier if neither it nor any preceding fix could reach the anchor in time at ``max_kmh``.
    """
    steps = compute_fix_steps(points, max_gap_s, bucketed=bucketed)
    first_fix = F.struct(
        "local_date", *CURRENT_POSITION, is_trip_start().alias("opens")
    )
    partial_runs = aggregate_partial_runs(
        steps,
        is_trip_start() | (F.col("speed_kmh") > max_kmh),
        F.min_by(first_fix, "utc_s").alias("first"),
    )
    user_window = cumulative_frame(Window.partitionBy("user_id").orderBy("start_s"))
    recording_start_s = F.max(F.when(F.col("first.opens"), F.col("start_s")))
    anchors = (
        merge_partial_runs(partial_runs, F.min_by("first", "start_s").alias("first"))
        .withColumn("opened_s", recording_start_s.over(user_window))
        .filter(F.col("start_s") <= F.col("opened_s") + warm_up_s)
        .groupBy("user_id", "opened_s")
        .agg(F.max(F.struct("n_fixes", "start_s", "first.*")).alias("anchor"))
        .filter("anchor.start_s > opened_s")
    )
    candidate_dates = F.explode(
        F.array("anchor.local_date", F.date_sub("anchor.local_date", 1))
    )
    anchor_s = F.col("anchor.start_s")
    exceeds_max_speed = (
        speed_kmh(F.col("distance_km"), anchor_s - F.col("utc_s")) > max_kmh
    )
    recording_window = cumulative_frame(
        Window.partitionBy("user_id", "opened_s").orderBy("utc_s")
    )
    return (
        steps.join(anchors.withColumn("local_date", candidate_dates), USER_DAY_KEYS)
        .filter(F.col("utc_s").between(F.col("opened_s"), anchor_s - 1))
        .withColumn("distance_km", haversine_km(CURRENT_POSITION, position("anchor.")))
        .withColumn("is_false", F.every(exceeds_max_speed).over(recording_window))
        .filter("is_false")
        .select(
            "user_id",
            from_epoch_seconds("utc_s").alias("utc_ts"),
            *CURRENT_POSITION,
            from_epoch_seconds(anchor_s).alias("anchor_utc"),
            "distance_km",
        )
    )
