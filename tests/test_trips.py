"""Tests for trips across midnight, smoothing, resampling, simplification and route corridors."""

import random

from tests import brute_force
from tests.support import (
    KM_PER_DEGREE,
    METRES_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    point,
    make_points_df,
    write_tables,
)
from wayfold.operators.corridors import find_route_corridors
from wayfold.operators.reshaping import resample_tracks, smooth_tracks
from wayfold.operators.trips import trips
from wayfold.plans import trips as trip_jobs


def test_trip_spans_multiple_days_and_ends_at_long_gap(spark):
    offsets_s = [1200 * n for n in range(200)]
    offsets_s += [offsets_s[-1] + 1201, offsets_s[-1] + 2402, offsets_s[-1] + 2403]
    rows = [point(1, after(NOON, s), 0, n / 10) for n, s in enumerate(offsets_s)]
    result = trips(make_points_df(spark, rows * 2))
    assert_rows(
        result.select(
            "trip_no", "n_fixes", "duration_s", "distance_km", "end_longitude"
        ),
        [
            (1, 200, 1200 * 199, 19.9 * KM_PER_DEGREE, 19.9),
            (2, 2, 1, 0.1 * KM_PER_DEGREE, 20.2),
        ],
    )


def test_smoothing_window_spans_midnight(spark):
    latitudes = [9, 1, 50, 3, 4, 0]
    rows = [
        point(1, after(MIDNIGHT, 1200 * (n - 2)), lat)
        for n, lat in enumerate(latitudes)
    ]
    smoothed = smooth_tracks(make_points_df(spark, rows)).orderBy("utc_ts").collect()
    assert [row.latitude for row in smoothed] == [9, 9, 4, 3, 3, 0]
    assert [row.changed for row in smoothed] == [False, True, True, False, True, False]


def test_resampling_interpolates_shortest_path_across_antimeridian(spark):
    rows = [
        point(1, NOON, 0, 179.0),
        point(1, after(NOON, 150), 5, -178.0),
        point(2, NOON),
    ]
    assert_rows(
        resample_tracks(make_points_df(spark, rows)),
        [
            (1, NOON, 0.0, 179.0, False),
            (1, after(NOON, 60), 2.0, -179.8, True),
            (1, after(NOON, 120), 4.0, -178.6, True),
        ],
    )


def test_simplify_tracks(spark, data_dir):
    assert_rows(
        trip_jobs.simplify_tracks(spark, data_dir), brute_force.simplify_trips(data_dir)
    )


def test_simplifies_trips_too_large_for_one_task(spark, tmp_path, tiny_tasks):
    """Cover a straight trip, a closed loop with two fixes tied for farthest, and a noisy bend."""
    rng = random.Random(3)
    shapes = [
        [(0.0, n / 1000) for n in range(100)],
        [(0.01 if n in (30, 35) else 0.0, 0.0) for n in range(66)],
        [(abs(n - 35) / 1000 + rng.gauss(0, 0.0003), n / 1000) for n in range(100)],
    ]
    rows = [
        point(user_id, after(NOON, 1000 * n), *coords)
        for user_id, shape in enumerate(shapes)
        for n, coords in enumerate(shape)
    ]
    data_dir = write_tables(tmp_path, gps_points=rows)
    assert_rows(
        trip_jobs.simplify_tracks(spark, data_dir), brute_force.simplify_trips(data_dir)
    )


def make_trip(rng, user_id, day, waypoints, fixes_per_leg):
    positions = [
        [
            a + (b - a) * n / fixes_per_leg + rng.gauss(0, 8) / METRES_PER_DEGREE
            for a, b in zip(start, end)
        ]
        for start, end in zip(waypoints, waypoints[1:])
        for n in range(fixes_per_leg + 1)
    ]
    start = after(NOON, day * 86_400)
    return [
        point(user_id, after(start, 30 * n), *coords)
        for n, coords in enumerate(positions)
    ]


def test_corridors_distinguish_routes_with_same_endpoints(spark):
    rng = random.Random(4)
    home, work = (30.001, 110.001), (30.041, 110.041)
    north_route = [home, (30.041, 110.001), work]
    east_route = [home, (30.001, 110.041), work]
    rows = []
    for day in range(9):
        rows += make_trip(
            rng, day % 3, day, north_route[:: (-1) ** day], rng.choice([10, 40])
        )
    for day in range(6):
        trip_with_outlier = make_trip(rng, 5, day, east_route, 30)
        trip_with_outlier[20]["latitude"] = 0.0
        rows += trip_with_outlier
    for day in range(4):
        rows += make_trip(rng, 6, day, [home, (29.9, 109.9)], 30)

    result = (
        find_route_corridors(make_points_df(spark, rows)).orderBy("point_no").collect()
    )
    paths = brute_force.group_rows_by(
        result, lambda row: (row.corridor_no, row.n_trips, row.n_users)
    )
    assert sorted(paths) == [(1, 9, 3), (2, 6, 1)]
    for corridor, waypoints in zip(sorted(paths), [north_route, east_route]):
        polyline = [(row.latitude, row.longitude) for row in paths[corridor]]
        assert [row.point_no for row in paths[corridor]] == [1, 2, 3]
        assert max(map(brute_force.metres, sorted(polyline, key=sum), waypoints)) < 60


def test_same_route_at_different_sampling_rates_forms_one_corridor(spark):
    rows = [
        point(
            day,
            after(NOON, day * 86_400 + metres / 50),
            30.001 + metres / METRES_PER_DEGREE,
            110.001,
        )
        for day, step_m in enumerate([500, 4000] * 3)
        for metres in range(0, 40_001, step_m)
    ]
    result = find_route_corridors(make_points_df(spark, rows))
    assert_rows(result.select("corridor_no", "n_trips").distinct(), [(1, 6)])


def test_corridor_requires_six_cells_including_start_cell(spark):
    # Each trip starts at the very edge of a grid cell, which is 1/400 of a degree wide.
    rows = [
        point(
            n_cells,
            after(NOON, day * 86_400 + 60 * cell),
            (cell + 0.99) / 400,
            n_cells + 0.001,
        )
        for n_cells in (5, 6)
        for day in range(5)
        for cell in range(n_cells)
    ]
    result = find_route_corridors(make_points_df(spark, rows))
    assert_rows(result.select("n_trips", "longitude").distinct(), [(5, 6.001)])


def test_sample_corridor_points_are_subset_of_input_fixes(spark, sample_dir):
    result = trip_jobs.common_route_corridors(spark, sample_dir).collect()
    fixes = set(map(brute_force.at, brute_force.table(sample_dir, "FROM trip_fixes")))
    sizes = [
        n_trips
        for _, n_trips in sorted({(row.corridor_no, row.n_trips) for row in result})
    ]
    assert len(sizes) > 5 and sizes == sorted(sizes, reverse=True) and min(sizes) >= 5
    assert {(row.latitude, row.longitude) for row in result} <= fixes
