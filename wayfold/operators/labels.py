"""Join user-reported travel mode labels to tracks.

A label is a time interval of any length. Labels are split into daily intervals so they can be
equi-joined to fixes on the user-day. Identical intervals are deduplicated before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import DAY_S, LOCAL_OFFSET_S, to_epoch_day, epoch_seconds
from wayfold.operators.fixes import MAX_GAP_S, compute_fix_steps
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import find_hot_keys, compute_num_partitions, tiled_join

LABEL_INTERVAL_COLUMNS = [*USER_DAY_KEYS, "from_s", "to_s"]

# Labels spanning more days than this are expanded only to the days on which the user has points.
_MAX_LISTED_DAYS = 100


def normalized_travel_mode() -> Column:
    """Return the free-text ``travel_mode`` trimmed and lowercased, or null if it is blank."""
    return F.nullif(F.lower(F.trim("travel_mode")), F.lit(""))


def split_labels_by_day(
    labels: DataFrame,
    points: DataFrame,
    offset_s: int = LOCAL_OFFSET_S,
    lookback_s: int = 0,
) -> DataFrame:
    """Return one row per label and ``local_date``, covering epoch seconds ``from_s`` to ``to_s``.

    ``offset_s`` must match the offset applied to ``points``. Each interval extends up to
    ``lookback_s`` into the previous day to cover steps that cross midnight.
    """
    first_day, last_day = (
        to_epoch_day(F.col(bound) + offset_s) for bound in ("from_s", "to_s")
    )
    intervals = labels.withColumns(
        {
            "from_s": F.ceil(epoch_seconds("start_utc")).cast("bigint"),
            "to_s": F.floor(epoch_seconds("end_utc")).cast("bigint"),
        }
    ).filter(F.col("user_id").isNotNull() & (F.col("from_s") <= F.col("to_s")))

    is_long_label = last_day - first_day >= _MAX_LISTED_DAYS
    label_days = intervals.filter(~is_long_label).withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    )
    if not intervals.filter(is_long_label).isEmpty():
        active_days = points.select(
            "user_id", F.unix_date("local_date").alias("day")
        ).distinct()
        active_days = materialize(
            active_days.withColumn("period", _day_bucket(F.col("day"))), "days"
        )
        min_period, max_period = active_days.agg(
            F.min("period"), F.max("period")
        ).first()
        periods = F.sequence(
            F.greatest(_day_bucket(first_day), F.lit(min_period)),
            F.least(
                _day_bucket(last_day),
                F.greatest(_day_bucket(first_day), F.lit(max_period)),
            ),
        )
        matched = intervals.filter(is_long_label).withColumn(
            "period", F.explode(periods)
        )
        matched = matched.join(active_days, ["user_id", "period"]).drop("period")
        label_days = label_days.unionByName(
            matched.filter(F.col("day").between(first_day, last_day))
        )

    day_start_s = F.col("day").cast("bigint") * DAY_S - offset_s
    return label_days.withColumns(
        {
            "local_date": F.date_from_unix_date("day"),
            "from_s": F.greatest("from_s", day_start_s - lookback_s),
            "to_s": F.least("to_s", day_start_s + DAY_S - 1),
        }
    ).drop("day")


def _day_bucket(day: Column) -> Column:
    """Return an epoch day's 30-day bucket, used to spread a user's long labels across tasks."""
    return F.floor(day / 30)


def label_covers_step() -> Column:
    """Return whether a label interval contains both endpoints of a step."""
    step_start_s = F.col("utc_s") - F.col("elapsed_s")
    return (step_start_s >= F.col("from_s")) & (F.col("utc_s") <= F.col("to_s"))


def distance_by_travel_mode(
    points: DataFrame,
    labels: DataFrame,
    offset_s: int = LOCAL_OFFSET_S,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Aggregate step count, duration and distance per user and travel mode (null if unlabelled).

    If several labels cover a step, use the one with the latest start, then the highest ID.
    """
    valid_labels = labels.withColumn("travel_mode", normalized_travel_mode()).dropna(
        subset="travel_mode"
    )
    intervals = split_labels_by_day(
        valid_labels, points, offset_s, lookback_s=max_gap_s
    )
    latest_label = F.max(F.struct("start_utc", "label_id", "travel_mode"))
    intervals = intervals.groupBy(LABEL_INTERVAL_COLUMNS).agg(
        latest_label.alias("label")
    )

    step_keys = [*USER_DAY_KEYS, "utc_s"]
    # Keep partitions small because each task sorts, joins and aggregates at the same time.
    steps = compute_fix_steps(points, max_gap_s, n_tasks=compute_num_partitions(points))
    steps = steps.filter(F.col("elapsed_s").isNotNull()).select(
        *step_keys, "elapsed_s", "distance_km"
    )
    return (
        tiled_join(
            steps,
            intervals,
            USER_DAY_KEYS,
            find_hot_keys(intervals, USER_DAY_KEYS),
            "left",
        )
        .groupBy(step_keys)
        .agg(
            F.max(F.when(label_covers_step(), F.col("label")))["travel_mode"].alias(
                "travel_mode"
            ),
            F.any_value("elapsed_s").alias("elapsed_s"),
            F.any_value("distance_km").alias("distance_km"),
        )
        .groupBy("user_id", "travel_mode")
        .agg(
            F.count("*").alias("n_steps"),
            F.sum("elapsed_s").alias("duration_s"),
            F.sum("distance_km").alias("distance_km"),
        )
    )
