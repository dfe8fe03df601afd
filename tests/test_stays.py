"""Check stay detection and DBSCAN clustering against brute-force reference implementations."""

import random

import pytest

from tests import brute_force
from tests.support import (
    METRES_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    point,
    setting,
    write_tables,
)
from wayfold.operators.density import cluster_by_density
from wayfold.plans import places
from wayfold.scale.skew import MAX_GROUP_ROWS_SETTING


def test_stay_points_match_brute_force(spark, data_dir):
    assert_rows(places.stay_points(spark, data_dir), brute_force.detect_stays(data_dir))


def test_stays_use_inclusive_thresholds_and_end_at_midnight(spark, tmp_path):
    rows = [point(1, NOON), point(1, after(NOON, 1200), 199.9 / METRES_PER_DEGREE)]
    rows += [point(2, NOON), point(2, after(NOON, 1200), 200.1 / METRES_PER_DEGREE)]
    rows += [point(3, NOON), point(3, after(NOON, 1199))]
    rows += [point(4, after(MIDNIGHT, offset_s)) for offset_s in (-1000, -1, 0, 1000)]
    stays_df = places.stay_points(spark, write_tables(tmp_path, gps_points=rows))
    assert_rows(stays_df, [(1, NOON, after(NOON, 1200), 0.0, 0.0, 2)])


def test_stay_detection_on_dense_drifting_track_with_spikes(spark, tmp_path):
    rng, northing_m, rows = random.Random(1), 0.0, []
    for offset_s in range(0, 40_000, 10):
        northing_m += rng.gauss(0, 12)
        spike_m = rng.choices([0, 220, 5000], [400, 3, 1])[0]
        rows.append(
            point(1, after(NOON, offset_s), (northing_m + spike_m) / METRES_PER_DEGREE)
        )
    data_dir = write_tables(tmp_path, gps_points=rows)
    expected = brute_force.detect_stays(data_dir)
    assert len(expected) > 5
    assert_rows(places.stay_points(spark, data_dir), expected)


def test_frequent_locations_match_brute_force(spark, data_dir):
    expected = []
    for user_id, stays in brute_force.group_rows_by(
        brute_force.detect_stays(data_dir), lambda stay: stay[0]
    ).items():
        stays_by_cell = brute_force.group_rows_by(
            stays, lambda stay: (stay[3] * 100 // 1, stay[4] * 100 // 1)
        )
        dwell_seconds = {
            cell: sum((stay[2] - stay[1]).seconds for stay in cell_stays)
            for cell, cell_stays in stays_by_cell.items()
        }
        ranked_cells = sorted(
            stays_by_cell, key=lambda cell: (-dwell_seconds[cell], cell)
        )
        for rank_no, cell in enumerate(ranked_cells[:3], start=1):
            expected.append(
                (
                    user_id,
                    rank_no,
                    *map(int, cell),
                    len(stays_by_cell[cell]),
                    dwell_seconds[cell],
                )
            )
    assert_rows(places.frequent_locations(spark, data_dir), expected)


def test_stay_clusters_match_brute_force(spark, data_dir):
    positions = {stay[:2]: stay[3:5] for stay in brute_force.detect_stays(data_dir)}
    expected = brute_force.dbscan(positions, 100, 4)
    assert_rows(places.stay_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("max_group_rows", ["200000", "30"])
def test_dbscan_with_cluster_gaps_near_epsilon(spark, max_group_rows):
    """Cluster a line of dense groups crossing the antimeridian at the equator, plus one at a pole."""
    rng = random.Random(2)
    positions = [(90.0, float(longitude)) for longitude in range(0, 50, 10)] + [
        (10.0, 10.0)
    ] * 3
    for group_index in range(14):
        for _ in range(40):
            longitude = (
                179.99 + (group_index * 129 + rng.uniform(0, 31)) / METRES_PER_DEGREE
            )
            positions.append(
                (rng.uniform(0, 31) / METRES_PER_DEGREE, (longitude + 180) % 360 - 180)
            )
    positions += [
        (rng.uniform(90, 160) / METRES_PER_DEGREE, rng.uniform(179.99, 180))
        for _ in range(6)
    ]
    rng.shuffle(positions)
    expected = brute_force.dbscan(
        {(n,): position for n, position in enumerate(positions)}, 100, 4
    )
    assert 4 < len({cluster_no for _, _, cluster_no in expected}) < 14

    points_df = spark.createDataFrame(
        [(n, *position) for n, position in enumerate(positions)],
        "id bigint, latitude double, longitude double",
    )
    with setting(spark, MAX_GROUP_ROWS_SETTING, max_group_rows):
        assert_rows(cluster_by_density(points_df, ["id"], 100, 4), expected)
