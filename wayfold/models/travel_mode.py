"""Classify travel mode from motion features, per labelled span and per minute of every trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    HOUR_S,
    LOCAL_OFFSET_S,
    from_epoch_seconds,
    seconds_between,
)
from wayfold.models.holdout import HOLD_OUT_FROM, is_held_out
from wayfold.models.motion import (
    MAX_TRAINING_ROWS,
    TALLIES,
    ModeClassifier,
    commonest_mode,
    motion_features,
    step_tallies,
)
from wayfold.operators.fixes import MAX_GAP_S, track_window, compute_fix_steps
from wayfold.operators.labels import (
    LABEL_INTERVAL_COLUMNS,
    label_covers_step,
    normalized_travel_mode,
    split_labels_by_day,
)
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.operators.runs import with_run_start_fix
from wayfold.operators.trips import is_trip_start, trip_fixes
from wayfold.scale.ordering import with_previous_row
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import (
    find_hot_keys,
    lookup_join,
    compute_num_partitions,
    tiled_join,
)

# Feature windows span this many seconds on each side of a minute. Gaps between trips are longer.
_CONTEXT_WINDOWS_S = (60, 240)


def classify_spans(
    points: DataFrame,
    labels: DataFrame,
    hold_out_from: str = HOLD_OUT_FROM,
    min_fixes: int = 5,
    offset_s: int = LOCAL_OFFSET_S,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``true_mode`` and ``predicted_mode`` for each label with at least ``min_fixes`` fixes.

    The model is trained on labels starting before ``hold_out_from``, using only features of the
    fixes. Training sets larger than ``max_training_rows`` are downsampled, retaining every mode.
    """
    spans = (
        _compute_span_features(points, labels, offset_s)
        .filter(F.col("n_fixes") >= min_fixes)
        .join(labels, "label_id")
        .select(
            "label_id",
            "n_fixes",
            normalized_travel_mode().alias("true_mode"),
            is_held_out(hold_out_from).alias("held_out"),
            "features",
        )
    )
    spans = materialize(spans, "label-motion")
    examples = spans.filter(
        ~F.col("held_out") & F.col("true_mode").isNotNull()
    ).withColumns(
        {"example": F.col("label_id"), "mode": F.col("true_mode"), "weight": F.lit(1.0)}
    )
    return (
        ModeClassifier.fit(examples, max_training_rows).predict(spans).drop("features")
    )


def span_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the held-out ``accuracy`` with a majority-class baseline."""
    labelled = predictions.filter(F.col("true_mode").isNotNull())
    training = labelled.filter(~F.col("held_out")).withColumnRenamed(
        "true_mode", "mode"
    )

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg((F.col("true_mode") == prediction).cast("int"))

    return labelled.filter("held_out").agg(
        F.count("*").alias("n_held_out"),
        compute_accuracy(F.col("predicted_mode")).alias("accuracy"),
        compute_accuracy(F.lit(commonest_mode(training))).alias("baseline_accuracy"),
    )


def _compute_span_features(
    points: DataFrame, labels: DataFrame, offset_s: int
) -> DataFrame:
    """Compute ``n_fixes`` and ``features`` per ``label_id``, aggregating shared intervals only once."""
    intervals = split_labels_by_day(
        labels, points, offset_s, lookback_s=MAX_GAP_S
    ).select("label_id", *LABEL_INTERVAL_COLUMNS)
    unique_intervals = intervals.select(LABEL_INTERVAL_COLUMNS).distinct()
    interval_metrics = (
        tiled_join(
            compute_fix_steps(points),
            unique_intervals,
            USER_DAY_KEYS,
            find_hot_keys(unique_intervals, USER_DAY_KEYS),
        )
        .filter(F.col("utc_s").between(F.col("from_s"), F.col("to_s")))
        .withColumn("elapsed_s", F.when(label_covers_step(), F.col("elapsed_s")))
        .groupBy(LABEL_INTERVAL_COLUMNS)
        .agg(F.count("*").alias("n_fixes"), *_sum_step_metrics())
    )
    return (
        lookup_join(intervals, interval_metrics, LABEL_INTERVAL_COLUMNS)
        .groupBy("label_id")
        .agg(
            F.sum("n_fixes").alias("n_fixes"), motion_features(F.sum).alias("features")
        )
    )


def _sum_step_metrics() -> list[Column]:
    return [F.sum(metric).alias(name) for name, metric in step_tallies().items()]


def split_trips_by_mode(
    points: DataFrame,
    labels: DataFrame,
    hold_out_from: str = HOLD_OUT_FROM,
    offset_s: int = LOCAL_OFFSET_S,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each trip fix with its ``predicted_mode`` and a ``leg_no`` incremented on mode changes.

    The model is trained on the minutes covered by labels starting before ``hold_out_from``.
    Training sets larger than ``max_training_rows`` are downsampled, retaining every mode.
    """
    minutes = materialize(_aggregate_trip_minutes(points), "trip-minutes")
    training = labels.withColumn("mode", normalized_travel_mode()).dropna(subset="mode")
    training = training.filter(~is_held_out(hold_out_from))
    examples = _build_training_examples(
        minutes, split_labels_by_day(training, points, offset_s)
    )
    model = ModeClassifier.fit(examples, max_training_rows)
    if not model.modes and (fallback := commonest_mode(training)):
        model = ModeClassifier([fallback])

    legs = with_previous_row(
        _smooth_predicted_modes(model.predict(minutes).drop("features")),
        keys=["user_id", "trip_s"],
        order=["utc_s"],
        carry=["predicted_mode"],
        keep=~F.col("prev_predicted_mode").eqNullSafe(F.col("predicted_mode")),
    )
    seconds = F.filter(
        F.sequence(F.lit(0), F.lit(59)), lambda s: F.bit_get("seconds", s) == 1
    )
    return legs.withColumn("second", F.explode(seconds)).select(
        "user_id",
        from_epoch_seconds(F.col("utc_s") + F.col("second")).alias("utc_ts"),
        F.greatest("pair_no", F.lit(1)).alias("leg_no"),
        "predicted_mode",
    )


def _aggregate_trip_minutes(points: DataFrame) -> DataFrame:
    """Return one row per trip minute, starting at ``utc_s``. ``seconds`` is a bitmask of fix times."""
    second = F.pmod("local_s", 60).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), second)
    minutes = (
        trip_fixes(points, n_tasks=compute_num_partitions(points))
        .groupBy(*USER_DAY_KEYS, (F.col("utc_s") - second).alias("utc_s"))
        .agg(
            F.bit_or(bit).alias("seconds"),
            F.max(is_trip_start()).alias("opens"),
            *_sum_step_metrics(),
        )
    )
    minutes = with_run_start_fix(minutes, F.col("opens")).withColumns(
        {
            f"{metric}_{radius_s}": F.sum(metric).over(
                track_window().rangeBetween(-radius_s, radius_s)
            )
            for radius_s in _CONTEXT_WINDOWS_S
            for metric in TALLIES
        }
    )

    def build_window_features(radius_s: int) -> Column:
        return motion_features(lambda metric: F.col(f"{metric}_{radius_s}"))

    return minutes.select(
        *USER_DAY_KEYS,
        F.col("opening.utc_s").alias("trip_s"),
        "utc_s",
        "seconds",
        F.concat(*map(build_window_features, _CONTEXT_WINDOWS_S)).alias("features"),
    )


def _build_training_examples(minutes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build training examples by joining each minute to the latest label covering its midpoint."""
    # Downweight long labels so one left open for days has no more total weight than a one-hour label.
    hours = seconds_between("start_utc", "end_utc").cast("double") / HOUR_S
    weight = (1 / F.greatest(hours, F.lit(1.0))).alias("weight")
    latest_label = F.max(F.struct("start_utc", "label_id", "mode", weight))
    intervals = intervals.groupBy(LABEL_INTERVAL_COLUMNS).agg(
        latest_label.alias("label")
    )
    return (
        tiled_join(
            minutes, intervals, USER_DAY_KEYS, find_hot_keys(intervals, USER_DAY_KEYS)
        )
        .filter((F.col("utc_s") + 30).between(F.col("from_s"), F.col("to_s")))
        .groupBy("utc_s", "user_id")
        .agg(F.max("label").alias("label"), F.any_value("features").alias("features"))
        .select(F.struct("utc_s", "user_id").alias("example"), "features", "label.*")
    )


def _smooth_predicted_modes(minutes: DataFrame) -> DataFrame:
    """Replace a minute's predicted mode with that of its two neighbours when they agree."""
    prev_mode, next_mode = (
        F.lead("predicted_mode", offset).over(track_window("trip_s"))
        for offset in (-1, 1)
    )
    smoothed_mode = F.when(prev_mode == next_mode, prev_mode).otherwise(
        F.col("predicted_mode")
    )
    return minutes.withColumn("predicted_mode", smoothed_mode)
