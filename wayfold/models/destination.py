"""Predict a trip's destination at departure from the user's own trip history.

Trips are matched to earlier ones in several *contexts*, from "same user, origin and time of day"
down to "same user". Each context votes for its most frequent destination, weighted by how
consistently its trips ended there.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import (
    LOCAL_OFFSET_S,
    epoch_seconds,
    hour_from_epoch_seconds,
)
from wayfold.functions.columns import stable_sum
from wayfold.operators.trips import TRIP_END_COLUMNS, TRIP_START_COLUMNS
from wayfold.scale.scratch import materialize

# Features known at departure. Each context lists the features to match on and its vote weight.
_FEATURE_COLUMNS = ("origin", "day_part")
_CONTEXTS = (
    (("origin", "day_part"), 1.0),
    (("origin",), 1.0),
    ((), 0.5),
)
_TRIP_KEY = ["user_id", "start_utc"]


def split_trip_history(
    trips: DataFrame, cells_per_degree: int = 100, offset_s: int = LOCAL_OFFSET_S
) -> DataFrame:
    """Build trip features and flag each user's latest 20% of trips (rounded down) as ``held_out``."""
    n_trips = F.count("*").over(Window.partitionBy("user_id"))
    history = trips.select(
        *_TRIP_KEY,
        (F.col("trip_no") > n_trips - F.floor(n_trips / 5)).alias("held_out"),
        grid.encode_cell_id(cells_per_degree, TRIP_START_COLUMNS).alias("origin"),
        F.floor(
            hour_from_epoch_seconds(epoch_seconds("start_utc") + offset_s) / 6
        ).alias("day_part"),
        F.struct(*grid.cell(cells_per_degree, TRIP_END_COLUMNS, prefix="")).alias(
            "destination"
        ),
    )
    return materialize(history, "trip-history")


def _explode_contexts(trips: DataFrame) -> DataFrame:
    def build_context(features: tuple[str, ...], weight: float) -> Column:
        values = (
            F.when(F.lit(name in features), F.col(name)).alias(name)
            for name in _FEATURE_COLUMNS
        )
        return F.struct(*values, F.lit(weight).alias("weight"))

    return trips.withColumn(
        "context", F.explode(F.array(*(build_context(*spec) for spec in _CONTEXTS)))
    )


def _most_frequent_destinations(trips: DataFrame, *keys: str) -> DataFrame:
    """Return each group's most frequent destination as ``guess``, with its smoothed trip ``share``."""
    count = F.col("count")
    return (
        trips.groupBy(*keys, "destination")
        .count()
        .groupBy(*keys)
        .agg(
            F.min_by("destination", F.struct(-count, "destination")).alias("guess"),
            (F.max(count) / (F.sum(count) + 1)).alias("share"),
        )
    )


def predict_destinations(history: DataFrame) -> DataFrame:
    """Return the true and predicted destination cells for each held-out trip."""
    keys = ["user_id", "context"]
    top_destinations = _most_frequent_destinations(
        _explode_contexts(history.filter(~F.col("held_out"))), *keys
    )
    return (
        _explode_contexts(history.filter("held_out"))
        .join(top_destinations, keys)
        .groupBy(*_TRIP_KEY, "destination", "guess")
        .agg(stable_sum(F.col("share") * F.col("context.weight")).alias("votes"))
        .groupBy(*_TRIP_KEY, "destination")
        .agg(F.min_by("guess", F.struct(-F.col("votes"), "guess")).alias("guess"))
        .select(*_TRIP_KEY, "destination.*", "guess.*")
        .toDF(*_TRIP_KEY, "true_row", "true_col", "predicted_row", "predicted_col")
    )


def destination_hit_rate(history: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row comparing ``hit_rate`` with a per-user most-frequent-destination baseline."""

    def compute_hit_rate(row: str, col: str) -> Column:
        is_correct = (F.col("true_row") == F.col(row)) & (
            F.col("true_col") == F.col(col)
        )
        return F.avg(is_correct.cast("int"))

    baseline = _most_frequent_destinations(
        history.filter(~F.col("held_out")), "user_id"
    )
    return predictions.join(baseline, "user_id").agg(
        F.count("*").alias("n_held_out"),
        compute_hit_rate("predicted_row", "predicted_col").alias("hit_rate"),
        compute_hit_rate("guess.row", "guess.col").alias("baseline_hit_rate"),
    )
