"""Check that models cover the expected rows, beat their baselines and avoid holdout leakage."""

import math
from collections import Counter
from datetime import datetime
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    NOON,
    after,
    assert_rows,
    frame,
    point,
    make_points_df,
    collect_tuples,
    run_sql,
)
from wayfold.models import destination, travel_mode, travel_time
from wayfold.models.holdout import HOLD_OUT_FROM, is_held_out
from wayfold.models.mobility_types import user_mobility_clusters
from wayfold.operators.movement import daily_movement
from wayfold.operators.trips import trips
from wayfold.plans import models
from wayfold.plans.common_sql import SEGMENTS_CTES
from wayfold.plans.inputs import read_archive_points
from wayfold.sources.tables import read_table

CUTOFF = datetime.fromisoformat(HOLD_OUT_FROM)
LABELS_SQL = f"""(SELECT *, nullif(lower(trim(travel_mode, ' ')), '') AS mode,
              start_utc >= '{HOLD_OUT_FROM}' AS held_out FROM mode_labels)"""


def test_classifier_covers_every_label_with_at_least_five_fixes(spark, data_dir):
    expected = brute_force.table(
        data_dir,
        f"""SELECT label_id, count(*) AS n, mode, held_out FROM {LABELS_SQL} JOIN fixes USING (user_id)
            WHERE ts BETWEEN start_utc AND end_utc GROUP BY ALL HAVING n >= 5""",
    )
    actual = collect_tuples(models.travel_mode_classifier(spark, data_dir))
    assert_rows([row[:4] for row in actual], [row.values() for row in expected])
    training_modes = {row["mode"] for row in expected if not row["held_out"]} - {None}
    assert {row[4] for row in actual} <= training_modes


def test_classifier_beats_baseline_without_label_leakage(spark, sample_dir):
    points_df = read_archive_points(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "mode_labels")
    predictions_df = travel_mode.classify_spans(points_df, labels_df)
    holdout_rows = [
        row for row in predictions_df.collect() if row.held_out and row.true_mode
    ]
    metrics = travel_mode.span_accuracy(predictions_df).first()
    is_correct = [row.true_mode == row.predicted_mode for row in holdout_rows]
    assert metrics.accuracy == pytest.approx(mean(is_correct))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.3

    perturbed_mode = F.when(is_held_out(HOLD_OUT_FROM), "boat").otherwise(
        F.col("travel_mode")
    )
    perturbed_predictions_df = travel_mode.classify_spans(
        points_df, labels_df.withColumn("travel_mode", perturbed_mode)
    )
    assert_rows(
        perturbed_predictions_df.drop("true_mode"), predictions_df.drop("true_mode")
    )


@pytest.mark.parametrize("mode", [None, "walk"])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, mode):
    points_df = make_points_df(
        spark, [point(1, after(NOON, 40 * n), 0, n / 1000) for n in range(6)]
    )
    label = {
        "label_id": 1,
        "user_id": 1,
        "start_utc": NOON,
        "end_utc": after(NOON, 160),
    }
    labels_df = frame(spark, "mode_labels", [label | {"travel_mode": mode}])
    assert_rows(
        travel_mode.classify_spans(points_df, labels_df), [(1, 5, mode, False, mode)]
    )
    other_user_labels_df = labels_df.withColumn("user_id", F.lit(2))
    legs_df = travel_mode.split_trips_by_mode(points_df, other_user_labels_df)
    assert_rows(legs_df, [(1, after(NOON, 40 * n), 1, mode) for n in range(6)])


def test_classifier_predicts_known_mode_when_classes_have_identical_features(spark):
    points_df = make_points_df(spark, [point(1, after(NOON, 60 * n)) for n in range(6)])
    span = {"user_id": 1, "start_utc": NOON, "end_utc": after(NOON, 300)}
    rows = [
        span | {"label_id": n, "travel_mode": mode}
        for n, mode in enumerate(["bus", "car"])
    ]
    predictions = travel_mode.classify_spans(
        points_df, frame(spark, "mode_labels", rows)
    ).collect()
    assert [row.predicted_mode for row in predictions] in (["bus"] * 2, ["car"] * 2)


def check_legs_and_get_modes(spark, data_dir):
    """Assert that leg numbers increment exactly on mode changes and return each trip fix's mode."""
    rows = collect_tuples(models.split_trips_by_mode(spark, data_dir))
    legs_by_fix = {row[:2]: row[2:] for row in rows}
    fixes = brute_force.table(data_dir, "FROM trip_fixes ORDER BY ts")
    assert len(rows) == len(legs_by_fix) == len(fixes)
    for trip in brute_force.group_rows_by(
        fixes, lambda fix: (fix["user_id"], fix["run"])
    ).values():
        n_legs, previous_mode = 0, None
        for leg_no, mode in (legs_by_fix[fix["user_id"], fix["ts"]] for fix in trip):
            n_legs = n_legs + (mode != previous_mode)
            previous_mode = mode
            assert leg_no == n_legs
    return {fix_key: mode for fix_key, (_, mode) in legs_by_fix.items()}


def test_legs_are_numbered_across_midnight(spark, awkward_dir):
    assert set(check_legs_and_get_modes(spark, awkward_dir).values()) <= {
        "walk",
        "bus",
        "car",
        "car\t",
    }


def test_leg_mode_accuracy_beats_majority_class_baseline(spark, sample_dir):
    predicted_modes = check_legs_and_get_modes(spark, sample_dir)
    holdout_fixes = brute_force.table(
        sample_dir,
        f"""SELECT user_id, ts, min(mode) AS mode FROM {LABELS_SQL} JOIN trip_fixes USING (user_id)
            WHERE ts BETWEEN start_utc AND end_utc AND mode IS NOT NULL
            GROUP BY ALL HAVING count(*) = 1 AND bool_and(held_out)""",
    )
    accuracy = mean(
        predicted_modes[fix["user_id"], fix["ts"]] == fix["mode"]
        for fix in holdout_fixes
    )
    baseline_accuracy = max(
        Counter(fix["mode"] for fix in holdout_fixes).values()
    ) / len(holdout_fixes)
    assert len(holdout_fixes) > 1000 and accuracy >= baseline_accuracy + 0.15


def test_travel_time_has_a_finite_prediction_for_every_trip(spark, data_dir):
    expected = brute_force.table(
        data_dir,
        f"""SELECT user_id, min(ts) AS start_utc,
                   sum(if(joined AND step_kmh >= 2, step_s, 0))::BIGINT, start_utc >= '{CUTOFF}'
            FROM trip_fixes GROUP BY user_id, run""",
    )
    actual = collect_tuples(models.travel_time_model(spark, data_dir))
    assert_rows([row[:4] for row in actual], [row.values() for row in expected])
    assert all(0 <= row[4] < math.inf for row in actual)


def test_travel_time_beats_median_baseline_without_target_leakage(spark, sample_dir):
    trips_df = trips(read_archive_points(spark, sample_dir))
    predictions_df = travel_time.predict_travel_times(trips_df)
    rows = predictions_df.collect()
    training_median_s = median(row.moving_s for row in rows if not row.held_out)
    mae = mean(abs(row.moving_s - row.predicted_s) for row in rows if row.held_out)
    assert mae <= 0.95 * mean(
        abs(row.moving_s - training_median_s) for row in rows if row.held_out
    )
    assert travel_time.evaluate_travel_time_predictions(
        predictions_df
    ).first().error_s == pytest.approx(mae)

    perturbed_moving_s = F.when(is_held_out(HOLD_OUT_FROM), 0).otherwise(
        F.col("moving_s")
    )
    perturbed_predictions_df = travel_time.predict_travel_times(
        trips_df.withColumn("moving_s", perturbed_moving_s)
    )
    assert_rows(
        perturbed_predictions_df.drop("moving_s"), predictions_df.drop("moving_s")
    )


def test_travel_time_prediction_is_null_without_training_trips(spark):
    holdout_trips_df = trips(
        make_points_df(spark, [point(1, after(CUTOFF, s)) for s in (0, 9)])
    )
    assert_rows(
        travel_time.predict_travel_times(holdout_trips_df), [(1, CUTOFF, 0, True, None)]
    )


def test_destination_model_holds_out_latest_20_percent_of_trips_per_user(
    spark, data_dir
):
    all_trips = brute_force.table(
        data_dir,
        """SELECT user_id, start_utc, floor(end_latitude * 100)::BIGINT AS cell_row,
                  floor(end_longitude * 100)::BIGINT AS cell_col FROM trips ORDER BY start_utc""",
    )
    expected, training_destinations = [], {}
    for user_id, user_trips in brute_force.group_rows_by(
        all_trips, lambda trip: trip["user_id"]
    ).items():
        n_training = len(user_trips) - len(user_trips) // 5
        expected += [trip.values() for trip in user_trips[n_training:]]
        training_destinations[user_id] = Counter(
            sorted(
                (trip["cell_row"], trip["cell_col"]) for trip in user_trips[:n_training]
            )
        )

    actual = collect_tuples(models.next_destination_model(spark, data_dir))
    assert_rows([row[:4] for row in actual], expected)
    assert all(row[4:] in training_destinations[row[0]] for row in actual)
    baseline_hit_rate = mean(
        row[2:4] == training_destinations[row[0]].most_common(1)[0][0] for row in actual
    )
    assert mean(row[2:4] == row[4:] for row in actual) >= baseline_hit_rate - 0.05


def test_destination_model_beats_baseline_on_large_holdout_set(spark, test_data):
    history_df = destination.split_trip_history(
        trips(read_archive_points(spark, str(test_data / "sf0.1")))
    )
    metrics_df = destination.destination_hit_rate(
        history_df, destination.predict_destinations(history_df)
    )
    n_held_out, hit_rate, baseline_hit_rate = metrics_df.first()
    assert n_held_out >= 1000 and hit_rate > baseline_hit_rate


def test_commuter_destination_is_predicted_from_origin(spark):
    rows = [
        point(1, after(NOON, 86_400 * n + s), (n + s) % 2)
        for n in range(20)
        for s in (0, 1)
    ]
    history_df = destination.split_trip_history(trips(make_points_df(spark, rows)))
    metrics_df = destination.destination_hit_rate(
        history_df, destination.predict_destinations(history_df)
    )
    assert_rows(metrics_df, [(4, 1.0, 0.5)])


def test_mobility_clusters_have_low_within_cluster_variance(spark, sample_dir):
    query = """SELECT user_id, count(*), median(distance_km), median(max_speed_kmh) FROM days
               WHERE user_id IS NOT NULL AND local_date IS NOT NULL AND n_segments > 0
               GROUP BY ALL"""
    actual = collect_tuples(models.user_mobility_clusters(spark, sample_dir))
    assert_rows(
        [row[:4] for row in actual],
        run_sql(sample_dir, f"WITH {SEGMENTS_CTES} {query}"),
    )

    features, cluster_ids = np.log1p([row[1:4] for row in actual]), np.array(
        [row[4] for row in actual]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) + 1 == cluster_ids) >= 0.95
    assert (
        squared_distances[np.arange(len(actual)), cluster_ids - 1].sum()
        <= np.square(features).sum() / 2
    )


@pytest.mark.parametrize(
    ("degrees", "expected"), [([1, 1, 1], [1, 1, 1]), ([9, 1, 9], [2, 1, 2])]
)
def test_users_with_identical_features_share_a_cluster(spark, degrees, expected):
    rows = [
        point(user_id, after(NOON, s), 0, s * longitude)
        for user_id, longitude in enumerate(degrees)
        for s in (0, 1)
    ]
    clusters_df = user_mobility_clusters(daily_movement(make_points_df(spark, rows)))
    assert_rows(clusters_df.select("user_id", "cluster_no"), enumerate(expected))
