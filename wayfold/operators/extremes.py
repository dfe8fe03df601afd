"""Per-user latitude and longitude extremes and altitude metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.columns import first_date_of_min
from wayfold.functions.geo import METRES_PER_FOOT, is_valid_position
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.ordering import with_previous_row

# The coordinate of each compass direction, and the sign that turns its extreme into a minimum.
_DIRECTIONS = {
    "south": ("latitude", 1),
    "north": ("latitude", -1),
    "west": ("longitude", 1),
    "east": ("longitude", -1),
}


def min_latitude() -> Column:
    """Return an aggregate expression for the southernmost latitude."""
    return F.min("latitude").alias("min_latitude")


def altitude_span() -> Column:
    """Return an aggregate expression for the maximum minus the minimum altitude, in feet."""
    return (F.max("altitude_ft") - F.min("altitude_ft")).alias("span_ft")


def compute_daily_min_latitude(points: DataFrame) -> DataFrame:
    """Return ``min_latitude`` per user and local date, without filtering implausible values."""
    return points.groupBy(USER_DAY_KEYS).agg(min_latitude())


def find_southernmost_per_user(days: DataFrame) -> DataFrame:
    """Return each non-null user's lowest ``min_latitude`` and the ``first_date`` it was reached."""
    return (
        days.dropna(subset=["user_id", "min_latitude"])
        .groupBy("user_id")
        .agg(
            F.min("min_latitude").alias("min_latitude"),
            first_date_of_min("min_latitude").alias("first_date"),
        )
    )


def top_southernmost_users(days: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` southernmost users, in rank order, breaking ties by lowest id."""
    return find_southernmost_per_user(days).orderBy("min_latitude", "user_id").limit(k)


def compute_daily_altitude_span(points: DataFrame) -> DataFrame:
    """Return ``span_ft`` per user and local date, without filtering spikes."""
    return points.groupBy(USER_DAY_KEYS).agg(altitude_span())


def top_altitude_span_users(days: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` users by largest daily altitude span in metres, in rank order."""
    spans = days.groupBy("user_id").agg(
        (F.max("span_ft") * METRES_PER_FOOT).alias("max_span_m")
    )
    return spans.orderBy(F.desc("max_span_m"), "user_id").limit(k)


def user_compass_extremes(points: DataFrame) -> DataFrame:
    """Return the furthest valid ``coordinate`` and its ``first_date`` per user and direction."""
    valid_points = points.filter(F.col("user_id").isNotNull() & is_valid_position())
    daily = valid_points.groupBy(USER_DAY_KEYS).agg(
        *(
            F.min(F.col(name) * sign).alias(direction)
            for direction, (name, sign) in _DIRECTIONS.items()
        )
    )
    extremes = [
        F.struct(
            F.lit(direction).alias("direction"),
            (F.min(direction) * sign).alias("coordinate"),
            first_date_of_min(direction).alias("first_date"),
        )
        for direction, (_, sign) in _DIRECTIONS.items()
    ]
    users = daily.groupBy("user_id").agg(F.array(*extremes).alias("extremes"))
    return users.select("user_id", F.inline("extremes"))


def daily_climb(points: DataFrame) -> DataFrame:
    """Return unsmoothed ascent and descent in metres per user-day with at least two altitudes."""
    order_columns = ["serial_day", "altitude_ft"]
    altitudes = points.select(*USER_DAY_KEYS, *order_columns).dropna(
        subset=["user_id", *order_columns]
    )
    pairs = with_previous_row(
        altitudes,
        keys=USER_DAY_KEYS,
        order=order_columns,
        carry=["altitude_ft"],
        keep=F.col("prev_altitude_ft").isNotNull() & F.col("local_date").isNotNull(),
    )
    delta_ft = F.col("altitude_ft") - F.col("prev_altitude_ft")

    def sum_positive_metres(feet: Column) -> Column:
        return F.sum(F.when(feet > 0, feet).otherwise(0.0)) * METRES_PER_FOOT

    return (
        pairs.filter("paired")
        .groupBy(USER_DAY_KEYS)
        .agg(
            sum_positive_metres(delta_ft).alias("ascent_m"),
            sum_positive_metres(-delta_ft).alias("descent_m"),
        )
    )
