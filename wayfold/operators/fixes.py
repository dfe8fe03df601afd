"""GPS fix cleaning, the basis for trips, stays and all spatial jobs.

A *fix* is a user's valid position, deduplicated to one per second by keeping the reading with the
lowest latitude, then longitude. A user-day has at most 86,400 fixes, so it is a safe partition key
however much one user records. Analyses that cross midnight stay partitioned by user-day and copy
the few fixes they need from adjacent days as *context fixes*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wayfold.functions.clock import HOUR_S, to_epoch_day, from_epoch_seconds
from wayfold.functions.geo import (
    CURRENT_POSITION,
    PREVIOUS_POSITION,
    haversine_km,
    is_valid_position,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.skew import split_oversized_groups

# A longer gap between fixes ends a trip or a visit.
MAX_GAP_S = 1200

_FIX_KEYS = ["utc_s", "local_s", *USER_DAY_KEYS]
# Point columns required to build fixes.
FIX_COLUMNS = [*_FIX_KEYS, *CURRENT_POSITION]


def has_user_and_valid_position() -> Column:
    """Return whether a point has a non-null user ID and valid coordinates."""
    return F.col("user_id").isNotNull() & is_valid_position()


def track_window(*keys: str) -> WindowSpec:
    """Return a time-ordered window partitioned by user-day and any additional ``keys``."""
    return Window.partitionBy(*USER_DAY_KEYS, *keys).orderBy("utc_s")


def clean_fixes(points: DataFrame) -> DataFrame:
    """Deduplicate valid points to one fix per user and second, with altitude and ``n_readings``."""
    reading = F.struct("latitude", "longitude", F.isnull("altitude_ft"), "altitude_ft")
    return (
        points.filter(has_user_and_valid_position() & F.col("utc_s").isNotNull())
        .groupBy("utc_s", "user_id")
        .agg(F.min(reading).alias("fix"), F.count("*").alias("n_readings"))
        .select(
            "user_id",
            from_epoch_seconds("utc_s").alias("utc_ts"),
            "fix.latitude",
            "fix.longitude",
            "fix.altitude_ft",
            "n_readings",
        )
    )


def prepare_valid_points(
    points: DataFrame, carry: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Filter to valid points, reducing oversized days to one point per second before any shuffle.

    Set ``bounded`` to skip the size scan when days are known to be small, e.g. already deduplicated.
    """
    points = points.select(*FIX_COLUMNS, *carry)
    regular, oversized = (
        (points, None) if bounded else split_oversized_groups(points, USER_DAY_KEYS)
    )
    if oversized is None:
        return regular.filter(has_user_and_valid_position())
    nulls_last = (sort_key for name in carry for sort_key in (F.isnull(name), name))
    min_reading = F.min(F.struct(*CURRENT_POSITION, *nulls_last)).alias("fix")
    deduplicated = (
        oversized.filter(has_user_and_valid_position())
        .groupBy(_FIX_KEYS)
        .agg(min_reading)
        .select(*_FIX_KEYS, "fix.*")
    )
    return regular.filter(has_user_and_valid_position()).unionByName(
        deduplicated.select(regular.columns)
    )


def build_daily_tracks(
    points: DataFrame,
    lookback_s: int = 0,
    lookahead_s: int = 0,
    carry: Sequence[str] = (),
    n_tasks: int | None = None,
    bucketed: bool = False,
    bounded: bool = False,
) -> DataFrame:
    """Return time-ordered fixes partitioned by user-day, with ``utc_s`` and ``local_s`` in seconds.

    Windows, aggregations and joins on the user-day need no further shuffle. Each day also includes
    context fixes up to ``lookback_s`` before it and ``lookahead_s`` after it, flagged ``borrowed``.
    The ``carry`` columns are retained and break ties between readings at the same position
    (ascending, nulls last). ``n_tasks`` sets the number of partitions; by default Spark chooses.
    Input ``bucketed`` by user-day is not shuffled unless context fixes are needed. Each of its days
    is already in a single task, so it is treated as ``bounded``; see :func:`prepare_valid_points`.
    """
    local_s = F.col("local_s")
    target_days = F.sequence(
        to_epoch_day(local_s - lookahead_s), to_epoch_day(local_s + lookback_s)
    )
    # Spark only recognises bucketing on the stored date column. Otherwise prefer the derived date:
    # it is non-nullable, so joins add no null filters that would prevent exchange reuse.
    use_buckets = bucketed and not (lookback_s or lookahead_s)
    date = F.col("local_date") if use_buckets else F.date_from_unix_date("day")
    daily_points = (
        prepare_valid_points(points, carry, bounded or bucketed)
        .withColumn("day", F.explode(target_days))
        .select(
            "user_id",
            date.alias("local_date"),
            "utc_s",
            "local_s",
            *CURRENT_POSITION,
            *carry,
            (F.col("day") != to_epoch_day(local_s)).alias("borrowed"),
        )
    )
    if n_tasks is not None:
        daily_points = daily_points.repartition(n_tasks, *USER_DAY_KEYS)
    dedup_window = Window.partitionBy(USER_DAY_KEYS).orderBy(
        "utc_s", *CURRENT_POSITION, *map(F.asc_nulls_last, carry)
    )
    return (
        daily_points.withColumn(
            "surplus", F.lag("utc_s").over(dedup_window).eqNullSafe(F.col("utc_s"))
        )
        .filter(~F.col("surplus"))
        .drop("surplus")
    )


def drop_context_fixes(tracks: DataFrame) -> DataFrame:
    """Drop the context fixes copied from adjacent days."""
    return tracks.filter(~F.col("borrowed")).drop("borrowed")


def with_steps(tracks: DataFrame, max_gap_s: int | None = None) -> DataFrame:
    """Add columns for each *step*, the movement from the previous fix to the current one.

    The columns ``prev_latitude``, ``prev_longitude``, ``elapsed_s``, ``distance_km`` and
    ``speed_kmh`` are null if there is no previous fix within ``max_gap_s``.
    """
    elapsed = F.col("utc_s") - F.lag("utc_s").over(track_window())
    step_columns = {
        f"prev_{name}": F.lag(name).over(track_window()) for name in CURRENT_POSITION
    }
    step_columns["elapsed_s"] = elapsed
    tracks = tracks.withColumns(step_columns)
    if max_gap_s is not None:
        within_max_gap = F.col("elapsed_s") <= max_gap_s
        tracks = tracks.withColumns(
            {name: F.when(within_max_gap, F.col(name)) for name in step_columns}
        )
    with_distance = tracks.withColumn(
        "distance_km", haversine_km(PREVIOUS_POSITION, CURRENT_POSITION)
    )
    return with_distance.withColumn(
        "speed_kmh", speed_kmh(F.col("distance_km"), F.col("elapsed_s"))
    )


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the speed in km/h, or null if the elapsed time is zero."""
    return F.try_divide(distance_km * HOUR_S, seconds)


def compute_fix_steps(
    points: DataFrame,
    max_gap_s: int = MAX_GAP_S,
    carry: Sequence[str] = (),
    n_tasks: int | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Return one row per fix with the step from the previous fix, including across midnight."""
    tracks = build_daily_tracks(
        points, max_gap_s, carry=carry, n_tasks=n_tasks, bucketed=bucketed
    )
    return drop_context_fixes(with_steps(tracks, max_gap_s))
