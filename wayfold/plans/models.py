"""Model training and inference jobs. Predictive jobs log their score on held-out data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wayfold.models import destination, mobility_types, travel_mode, travel_time
from wayfold.operators.movement import daily_movement
from wayfold.operators.trips import trips
from wayfold.plans.inputs import read_archive_points
from wayfold.scale.scratch import materialize
from wayfold.sources.tables import read_table

logger = logging.getLogger(__name__)


def _log_score(model_name: str, metrics_df: DataFrame) -> None:
    """Log the score at INFO, falling back to WARNING so it shows when logging is unconfigured."""
    level = logging.INFO if logger.isEnabledFor(logging.INFO) else logging.WARNING
    logger.log(
        level,
        "Held-out score of the %s model: %s",
        model_name,
        metrics_df.first().asDict(),
    )


def travel_mode_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each labelled span's travel mode from motion features, training on earlier spans."""
    labels_df = read_table(spark, data_dir, "mode_labels")
    predictions_df = travel_mode.classify_spans(
        read_archive_points(spark, data_dir), labels_df
    )
    _log_score("travel mode", travel_mode.span_accuracy(predictions_df))
    return predictions_df


def split_trips_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every trip, labelled or not, into legs by inferred travel mode."""
    labels_df = read_table(spark, data_dir, "mode_labels")
    return travel_mode.split_trips_by_mode(
        read_archive_points(spark, data_dir), labels_df
    )


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each trip's moving time in seconds from its user, endpoints and start time."""
    predictions_df = travel_time.predict_travel_times(
        trips(read_archive_points(spark, data_dir))
    )
    _log_score(
        "travel time", travel_time.evaluate_travel_time_predictions(predictions_df)
    )
    return predictions_df


def next_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destinations of each user's latest trips at departure, based on earlier trips."""
    history = destination.split_trip_history(
        trips(read_archive_points(spark, data_dir))
    )
    predictions_df = materialize(
        destination.predict_destinations(history), "destinations"
    )
    _log_score("destination", destination.destination_hit_rate(history, predictions_df))
    return predictions_df


def user_mobility_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five clusters by travel day count, typical distance and typical max speed."""
    return mobility_types.user_mobility_clusters(
        daily_movement(read_archive_points(spark, data_dir))
    )
