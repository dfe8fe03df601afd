"""Predict a trip's moving time in seconds from its user, endpoints and start time.

The model is additive in log duration. The baseline is the global median plus the flight time for
the distance. Each stage, from general to user-specific, adds one effect: the median residual of the
earlier stages among similar trips, shrunk for small groups. Medians suit the absolute error metric.
Effects are stored as DataFrames, so the model never has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import HOUR_S
from wayfold.functions.geo import haversine_km
from wayfold.models.holdout import HOLD_OUT_FROM, is_held_out
from wayfold.operators.trips import TRIP_END_COLUMNS, TRIP_START_COLUMNS
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import broadcast_if_small

# Per stage: the grouping keys, and the group size at which shrinkage halves the effect.
_STAGES = (
    (["length_band"], 1),
    (["user_id", "length_class"], 2),
    (["user_id", "route", "day_part"], 2),
)
# Added before the log transform so that trips with zero moving time do not dominate.
_MIN_DURATION_S = 60
_FLIGHT_KMH = 800
_LOCAL_KM = 100


def _training_median(value: Column) -> Column:
    return F.percentile_approx(F.when(~F.col("held_out"), value), 0.5)


def _build_features(trips: DataFrame, hold_out_from: str) -> DataFrame:
    """Build the model features for each trip. ``km`` is null if the endpoints are unreliable.

    A logger without a satellite lock reports a stale position or (0, 0), which inflates the trip
    distance. Long distances are kept only if the start region has local trips in the training set.
    """
    endpoint_cells = [
        grid.encode_cell_id(100, endpoint)
        for endpoint in (TRIP_START_COLUMNS, TRIP_END_COLUMNS)
    ]
    ends_at_null_island = (F.col("end_latitude") == 0) & (F.col("end_longitude") == 0)
    features = trips.select(
        "user_id",
        "start_utc",
        "moving_s",
        is_held_out(hold_out_from).alias("held_out"),
        F.when(
            ~ends_at_null_island, haversine_km(TRIP_START_COLUMNS, TRIP_END_COLUMNS)
        ).alias("km"),
        grid.encode_cell_id(1, TRIP_START_COLUMNS).alias("region"),
        F.xxhash64(F.least(*endpoint_cells), F.greatest(*endpoint_cells)).alias(
            "route"
        ),
        F.floor(F.hour("start_utc") / 8).alias("day_part"),
    )
    features = materialize(features, "trip-features")

    is_local = F.col("km") <= _LOCAL_KM
    local_trip_counts = (
        features.filter(~F.col("held_out") & is_local).groupBy("region").count()
    )
    log_distance = F.coalesce(F.log1p(5 * F.col("km")), F.lit(-1))
    return (
        features.join(broadcast_if_small(local_trip_counts), "region", "left")
        .withColumn("km", F.when(is_local | F.col("count").isNotNull(), F.col("km")))
        .withColumns(
            {
                "length_band": F.floor(3 * log_distance),
                "length_class": F.floor(log_distance),
            }
        )
    )


def predict_travel_times(
    trips: DataFrame, hold_out_from: str = HOLD_OUT_FROM
) -> DataFrame:
    """Return ``moving_s`` and ``predicted_s`` per trip, training on trips before the holdout."""
    features = _build_features(trips, hold_out_from)
    median_s = F.lit(features.agg(_training_median(F.col("moving_s"))).first()[0])
    flight_s = F.zeroifnull("km") * HOUR_S / _FLIGHT_KMH
    features = features.withColumn(
        "estimate", F.log(median_s + flight_s + _MIN_DURATION_S)
    )

    target = F.log(F.col("moving_s") + _MIN_DURATION_S)
    estimate = F.col("estimate")
    for keys, shrinkage in _STAGES:
        effect = (
            _training_median(target - estimate)
            * F.count("*")
            / (F.count("*") + shrinkage)
        )
        effects = (
            features.filter(~F.col("held_out"))
            .groupBy(keys)
            .agg(effect.alias("effect"))
        )
        features = features.join(
            materialize(effects, "travel-time-effects"), keys, "left"
        )
        features = features.withColumn(
            "estimate", estimate + F.zeroifnull("effect")
        ).drop("effect")

    seconds = F.exp(estimate) - _MIN_DURATION_S
    predicted = F.when(seconds < 0, 0.0).otherwise(seconds).alias("predicted_s")
    return features.select("user_id", "start_utc", "moving_s", "held_out", predicted)


def evaluate_travel_time_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout MAE of the model and of a training-median baseline."""
    actual = F.col("moving_s")
    median = predictions.agg(_training_median(actual)).scalar()
    return (
        predictions.filter("held_out")
        .withColumn("median_s", median)
        .agg(
            F.count("*").alias("n_held_out"),
            F.avg(F.abs(actual - F.col("predicted_s"))).alias("error_s"),
            F.avg(F.abs(actual - F.col("median_s"))).alias("baseline_error_s"),
        )
    )
