"""Per-day and per-user summaries, and daily distance trends.

Windows here are partitioned by user but run over one row per day, so partition size is bounded by
the number of days, regardless of how many points a user has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import week_index, week_start
from wayfold.functions.columns import first_date_of_min, stable_sum
from wayfold.functions.geo import EARTH_RADIUS_KM, METRES_PER_FOOT
from wayfold.operators import activity, extremes, movement
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.ordering import cumulative_frame

_ROLLUP_COLUMNS = ["user_id", "local_year", "local_month"]
_ROLLUP_GRAINS = {
    "user_month": ["user_id", "local_year", "local_month"],
    "user_year": ["user_id", "local_year"],
    "user": ["user_id"],
    "month": ["local_year", "local_month"],
    "year": ["local_year"],
    "all": [],
}


def _with_speeds(
    points: DataFrame, radius_km: float, bounded: bool = False
) -> DataFrame:
    tracks = points.select(*movement.TRACK_COLUMNS, "altitude_ft")
    pairs = movement.pair_consecutive_points(tracks, bounded=bounded)
    return movement.segment_speeds(movement.with_segment_distances(pairs, radius_km))


def user_day_summary(
    points: DataFrame, radius_km: float = EARTH_RADIUS_KM, bounded: bool = False
) -> DataFrame:
    """Compute point count, minimum latitude, altitude range, distance and max speed per user-day.

    One shuffle of the points yields every column needed for the per-user metrics. Set ``bounded``
    to skip the group size scan when user-days are known to be bounded in size.
    """
    return (
        _with_speeds(points, radius_km, bounded)
        .groupBy(USER_DAY_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            extremes.min_latitude(),
            extremes.altitude_span(),
            *movement.movement_aggregates(),
        )
    )


def user_profile(points: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Compute all per-user metrics, one row per user, in a single pass over the points."""
    latitude = F.when(F.col("user_id").isNotNull(), F.col("min_latitude"))
    is_active_day = (F.col("n_points") >= activity.ACTIVE_DAY_MIN_POINTS) & F.col(
        "local_date"
    ).isNotNull()
    return (
        _summarize_days_with_busy_weeks(points, radius_km)
        .groupBy("user_id")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count_if(is_active_day).alias("n_active_days"),
            F.sum("n_busy_weeks").alias("n_busy_weeks"),
            F.min(latitude).alias("min_latitude"),
            first_date_of_min(latitude).alias("southernmost_date"),
            (F.max("span_ft") * METRES_PER_FOOT).alias("max_span_m"),
            *movement.travel_records(),
        )
    )


def _summarize_days_with_busy_weeks(points: DataFrame, radius_km: float) -> DataFrame:
    """Summarize each user-day, counting the weeks that crossed the busy threshold on that day.

    Days and weeks derive from different time columns, so points are first aggregated by both.
    """
    partial_aggregates = (
        _with_speeds(points, radius_km)
        .groupBy(*USER_DAY_KEYS, week_index("serial_day").alias("week_index"))
        .agg(
            F.count("*").alias("n_points"),
            extremes.min_latitude(),
            F.min("altitude_ft").alias("min_ft"),
            F.max("altitude_ft").alias("max_ft"),
            *movement.movement_aggregates(),
        )
    )
    week_window = cumulative_frame(
        Window.partitionBy("user_id", "week_index").orderBy("local_date")
    )
    excess_points = (
        F.sum("n_points").over(week_window) - activity.BUSY_WEEK_POINT_THRESHOLD
    )
    return (
        partial_aggregates.repartition("user_id")
        .withColumn(
            "busy_week",
            F.when(excess_points.between(1, F.col("n_points")), F.col("week_index")),
        )
        .groupBy(USER_DAY_KEYS)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("busy_week").alias("n_busy_weeks"),
            F.min("min_latitude").alias("min_latitude"),
            (F.max("max_ft") - F.min("min_ft")).alias("span_ft"),
            F.sum("distance_km").alias("distance_km"),
            F.max("max_speed_kmh").alias("max_speed_kmh"),
        )
    )


def distance_rollup(days: DataFrame) -> DataFrame:
    """Roll up ``n_segments`` and ``distance_km`` by user, year and month, labelled by ``grain``."""
    monthly_totals = (
        days.filter(F.col("n_segments") > 0)
        .groupBy(
            "user_id",
            F.year("local_date").alias("local_year"),
            F.month("local_date").alias("local_month"),
        )
        .agg(
            F.sum("n_segments").alias("n_segments"),
            F.sum("distance_km").alias("distance_km"),
        )
    )

    def is_grain(columns: list[str]) -> Column:
        bits = "".join("0" if name in columns else "1" for name in _ROLLUP_COLUMNS)
        return F.grouping_id() == int(bits, 2)

    grain = F.coalesce(
        *(F.when(is_grain(keys), name) for name, keys in _ROLLUP_GRAINS.items())
    )
    return (
        monthly_totals.groupingSets(list(_ROLLUP_GRAINS.values()), *_ROLLUP_COLUMNS)
        .agg(
            grain.alias("grain"),
            F.sum("n_segments").alias("n_segments"),
            F.sum("distance_km").alias("distance_km"),
        )
        .select("grain", *_ROLLUP_COLUMNS, "n_segments", "distance_km")
    )


def _select_travel_days(days: DataFrame) -> DataFrame:
    return days.select(*USER_DAY_KEYS, "distance_km").dropna()


def weekly_distance_leaders(days: DataFrame, k: int = 5) -> DataFrame:
    """Return each week's top ``k`` users by ``distance_km``, breaking ties by lowest user ID."""
    weekly_totals = (
        _select_travel_days(days)
        .groupBy(week_start("local_date").alias("week_start"), "user_id")
        .agg(
            stable_sum("distance_km").alias("distance_km"), F.count("*").alias("n_days")
        )
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("distance_km"), "user_id"
    )
    # Spark applies a rank filter before the shuffle too, so no task receives a whole week.
    return weekly_totals.select(
        "week_start",
        F.row_number().over(rank_window).alias("rank_no"),
        "user_id",
        "distance_km",
        "n_days",
    ).filter(F.col("rank_no") <= k)


def rolling_distance(
    days: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return daily ``distance_km`` with a rolling sum ``km_<n>d`` for each window size in days."""
    date_window = Window.partitionBy("user_id").orderBy("day")
    rolling_sums = {
        f"km_{n_days}d": F.sum("distance_km").over(
            date_window.rangeBetween(1 - n_days, 0)
        )
        for n_days in window_sizes
    }
    indexed_days = _select_travel_days(days).withColumn(
        "day", F.unix_date("local_date")
    )
    return indexed_days.withColumns(rolling_sums).drop("day")


def unusual_days(
    days: DataFrame, min_days: int = 7, mad_threshold: float = 5.0
) -> DataFrame:
    """Detect outliers in daily ``distance_km`` using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the user's median. Users with fewer than
    ``min_days`` days, or with a MAD of 0, have no usable baseline and are excluded.
    """
    user_window = Window.partitionBy("user_id")
    deviation = F.abs(F.col("distance_km") - F.col("median_km"))
    return (
        _select_travel_days(days)
        .withColumns(
            {
                "n_days": F.count("*").over(user_window),
                "median_km": F.median("distance_km").over(user_window),
            }
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("mad_km", F.median(deviation).over(user_window))
        .filter((F.col("mad_km") > 0) & (deviation > F.col("mad_km") * mad_threshold))
        .drop("n_days")
    )
