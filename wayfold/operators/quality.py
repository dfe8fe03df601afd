"""Data quality checks, and movement metrics that exclude implausible steps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    DAY_S,
    LOCAL_OFFSET_S,
    SERIAL_OF_UNIX_EPOCH,
    from_epoch_seconds,
    parse_seconds,
)
from wayfold.functions.columns import finite
from wayfold.functions.geo import (
    CURRENT_POSITION,
    PREVIOUS_POSITION,
    haversine_km,
    is_valid_position,
    position,
)
from wayfold.operators.fixes import (
    FIX_COLUMNS,
    MAX_GAP_S,
    track_window,
    build_daily_tracks,
    compute_fix_steps,
    speed_kmh,
    with_steps,
)
from wayfold.operators.movement import travel_records
from wayfold.operators.points import USER_DAY_KEYS, nullify_non_finite, local_points
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import split_oversized_groups
from wayfold.sources.tables import POINT_FIELDS

# Set above the ground speed of an airliner with a tailwind.
MAX_PLAUSIBLE_KMH = 1200.0


def point_quality_audit(raw: DataFrame) -> DataFrame:
    """Count duplicate rows and rows with missing or invalid values per user."""
    row_count = F.col("count")
    is_position_missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    checks = {
        "n_bad_time": parse_seconds("utc_date", "utc_time").isNull(),
        "n_no_serial": F.col("serial_day").isNull(),
        "n_no_altitude": F.col("altitude_ft").isNull(),
        "n_no_position": is_position_missing,
        "n_out_of_range": ~is_position_missing & ~is_valid_position(),
    }
    distinct_rows = nullify_non_finite(raw).groupBy(*POINT_FIELDS).count()
    return distinct_rows.groupBy("user_id").agg(
        F.sum(row_count).alias("n_points"),
        F.sum(row_count - 1).alias("n_repeats"),
        *(
            F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
    )


def detect_clock_mismatches(
    raw: DataFrame, offset_s: int = LOCAL_OFFSET_S
) -> DataFrame:
    """Return user-days where the serial day and parsed timestamp differ, with offsets in seconds."""
    # Compare in UTC: rounding error from adding a third of a day could cross the 0.5 s threshold.
    serial_s = (finite("serial_day") - SERIAL_OF_UNIX_EPOCH) * DAY_S
    mismatch = F.when(F.abs("offset") >= 0.5, F.col("offset"))
    return (
        local_points(raw.withColumn("serial_s", serial_s), offset_s)
        .withColumn("offset", F.col("serial_s") - F.col("utc_s"))
        .groupBy(USER_DAY_KEYS)
        .agg(
            F.count("offset").alias("n_checked"),
            F.count(mismatch).alias("n_mismatched"),
            F.round(F.min(mismatch)).try_cast("bigint").alias("min_offset_s"),
            F.round(F.max(mismatch)).try_cast("bigint").alias("max_offset_s"),
        )
        .filter(F.col("user_id").isNotNull() & (F.col("n_mismatched") > 0))
    )


def sampling_intervals(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return exact quantiles of non-zero intraday sampling intervals and long gap counts per user."""
    timestamps = points.select(*USER_DAY_KEYS, "utc_s").filter(
        F.col("user_id").isNotNull()
    )
    timestamps, oversized = split_oversized_groups(timestamps, USER_DAY_KEYS)
    if oversized is not None:
        timestamps = timestamps.unionByName(oversized.distinct())

    # An interval is shorter than a day, so a user's histogram has fewer than 86,400 rows.
    seconds, count = F.col("seconds"), F.col("count")
    user_window = Window.partitionBy("user_id")
    histogram = (
        timestamps.withColumn(
            "seconds", F.col("utc_s") - F.lag("utc_s").over(track_window())
        )
        .filter(seconds > 0)
        .groupBy("user_id", "seconds")
        .count()
        .withColumn("up_to", F.sum(count).over(user_window.orderBy("seconds")))
        .withColumn("total", F.sum(count).over(user_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, seconds))

    return histogram.groupBy("user_id").agg(
        F.sum(count).alias("n_intervals"),
        F.sum(F.when(seconds > max_gap_s, count).otherwise(0)).alias("n_gaps"),
        percentile(50).alias("median_s"),
        percentile(95).alias("p95_s"),
        F.max(seconds).alias("max_s"),
    )


def position_spikes(
    points: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH, bucketed: bool = False
) -> DataFrame:
    """Return fixes with implausible inbound and outbound speeds but a plausible speed if skipped."""
    lead_columns = {
        f"next_{name}": F.lead(name).over(track_window())
        for name in ("utc_s", *CURRENT_POSITION)
    }
    next_position = position("next_")
    elapsed_out_s = F.col("next_utc_s") - F.col("utc_s")
    speed_out = speed_kmh(haversine_km(CURRENT_POSITION, next_position), elapsed_out_s)
    speed_prev_to_next = speed_kmh(
        haversine_km(PREVIOUS_POSITION, next_position),
        F.col("elapsed_s") + elapsed_out_s,
    )
    return (
        with_steps(
            build_daily_tracks(points, bucketed=bucketed).withColumns(lead_columns)
        )
        .filter(
            (F.col("speed_kmh") > max_kmh)
            & (speed_out > max_kmh)
            & (speed_prev_to_next <= max_kmh)
        )
        .select(
            "user_id",
            from_epoch_seconds("utc_s").alias("utc_ts"),
            *CURRENT_POSITION,
            F.col("speed_kmh").alias("speed_in_kmh"),
            speed_out.alias("speed_out_kmh"),
        )
    )


def summarize_plausible_movement(
    points: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH
) -> DataFrame:
    """Return each user's distance, furthest day and top speed, excluding steps above ``max_kmh``."""
    is_plausible = F.col("speed_kmh") <= max_kmh
    daily_stats = (
        with_steps(build_daily_tracks(points))
        .filter(F.col("elapsed_s").isNotNull())
        .groupBy(USER_DAY_KEYS)
        .agg(
            F.count_if(is_plausible).alias("n_kept"),
            F.count_if(~is_plausible).alias("n_dropped"),
            F.sum(F.when(is_plausible, F.col("distance_km"))).alias("distance_km"),
            F.max(F.when(is_plausible, F.col("speed_kmh"))).alias("max_speed_kmh"),
        )
    )
    return daily_stats.groupBy("user_id").agg(
        F.sum("n_kept").alias("n_kept"),
        F.sum("n_dropped").alias("n_dropped"),
        *travel_records(),
    )


def midnight_crossings(points: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return steps across local midnight, which daily totals omit, with distance prorated by time."""
    is_near_midnight = F.pmod(F.col("local_s") + max_gap_s, DAY_S) <= 2 * max_gap_s
    midnight_points = materialize(
        points.filter(is_near_midnight).select(FIX_COLUMNS), "midnight-points"
    )
    elapsed = F.col("elapsed_s")
    distance = F.col("distance_km")
    since_midnight_s = F.pmod("local_s", DAY_S)
    return (
        compute_fix_steps(midnight_points, max_gap_s)
        .filter(since_midnight_s < elapsed)
        .select(
            *USER_DAY_KEYS,
            elapsed,
            distance,
            (distance * (elapsed - since_midnight_s) / elapsed).alias("km_before"),
            (distance * since_midnight_s / elapsed).alias("km_after"),
        )
    )
