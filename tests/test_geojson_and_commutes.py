"""Tests for GeoJSON trip export and home-work commute inference."""

import json
import math
from collections import Counter
from datetime import timedelta
from statistics import mean

from tests import brute_force
from tests.support import (
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    point,
    make_points_df,
    write_tables,
)
from wayfold.loads.geojson import export_trips_geojson
from wayfold.plans import loads, places

LOCAL_OFFSET = timedelta(hours=8)


def test_features_contain_all_trip_fixes_at_full_precision(spark, data_dir):
    fixes = brute_force.table(data_dir, "FROM trip_fixes ORDER BY ts")
    trips = brute_force.group_rows_by(
        fixes, lambda fix: (fix["user_id"], fix["run"])
    ).values()
    expected = {(trip[0]["user_id"], trip[0]["ts"]): trip for trip in trips}
    for row in loads.export_trips_geojson(spark, data_dir).collect():
        trip, feature = expected.pop((row.user_id, row.start_utc)), json.loads(
            row.feature
        )
        lines = feature["geometry"]["coordinates"]
        coordinates = lines[0]
        for line in lines[1:]:
            coordinates = coordinates[:-1] + line[1:]
        assert coordinates == [[fix["longitude"], fix["latitude"]] for fix in trip]
        assert (row.n_lines, row.n_positions) == (
            len(lines),
            len(trip) + 2 * (len(lines) - 1),
        )
    assert not expected


def test_export_splits_lines_at_antimeridian_and_overwrites_on_rerun(spark, tmp_path):
    def export_trip(user_id, *positions):
        rows = [
            point(user_id, after(MIDNIGHT, n - 1), *position)
            for n, position in enumerate(positions)
        ]
        return export_trips_geojson(make_points_df(spark, rows), str(tmp_path))

    export_trip(1, (0, 0), (1, 1))
    assert export_trip(
        2, (10, 179), (14, -177), (15, -180), (16, 180), (17, 0)
    ).first()[2:4] == (3, 9)
    [json_line] = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    expected_times = {
        "start_utc": "2022-06-01T15:59:59Z",
        "end_utc": "2022-06-01T16:00:03Z",
    }
    expected_lines = [
        [[179, 10], [180, 11]],
        [[-180, 11], [-177, 14], [-180, 15], [-180, 15]],
        [[180, 15], [180, 16], [0, 17]],
    ]
    assert json.loads(json_line) == {
        "type": "Feature",
        "properties": {"user_id": "2", **expected_times},
        "geometry": {"type": "MultiLineString", "coordinates": expected_lines},
    }


def test_work_location_requires_working_hours_stay_outside_home_cell(spark, tmp_path):
    def make_round_trip(user_id, start):
        waypoints = [(0, 0.005), (600, 0.025), (7800, 0.025), (8800, 0.005)]
        return [
            point(user_id, after(start, offset_s), latitude)
            for offset_s, latitude in waypoints
        ]

    saturday = after(NOON, 3 * 86_400)
    evening = after(NOON, 5 * 3600 - 600)
    rows = (
        make_round_trip(1, NOON)
        + make_round_trip(2, saturday)
        + make_round_trip(3, evening)
    )
    commutes_df = places.home_work_commutes(
        spark, write_tables(tmp_path, gps_points=rows)
    )
    expected_without_work = [(user_id, 0, 0, None, None, 0, None) for user_id in (2, 3)]
    assert_rows(
        commutes_df.drop("mean_km"), [(1, 0, 0, 2, 0, 2, 800.0), *expected_without_work]
    )


def test_commutes_match_brute_force(spark, data_dir):
    def get_cell(*position):
        return tuple(math.floor(degrees * 100) for degrees in position)

    def get_endpoint_cells(trip):
        return [
            get_cell(trip[f"{endpoint}_latitude"], trip[f"{endpoint}_longitude"])
            for endpoint in ("start", "end")
        ]

    def get_top_cell(weights):
        return min(
            weights, key=lambda cell: (-weights[cell], cell), default=(None, None)
        )

    stays_by_user = brute_force.group_rows_by(
        brute_force.detect_stays(data_dir), lambda stay: stay[0]
    )
    trips = brute_force.table(data_dir, "FROM trips ORDER BY start_utc")
    expected = []
    for user_id, user_trips in brute_force.group_rows_by(
        trips, lambda trip: trip["user_id"]
    ).items():
        daily_trips = brute_force.group_rows_by(
            user_trips, lambda trip: (trip["start_utc"] + LOCAL_OFFSET).date()
        ).values()
        home_cell = get_top_cell(
            Counter(
                cell
                for day in daily_trips
                for cell in (
                    get_endpoint_cells(day[0])[0],
                    get_endpoint_cells(day[-1])[1],
                )
            )
        )
        dwell_seconds = Counter()
        for _, arrival, departure, *position, _ in stays_by_user[user_id]:
            work_start = (arrival + LOCAL_OFFSET).replace(hour=9, minute=0, second=0)
            overlap = min(departure + LOCAL_OFFSET, work_start.replace(hour=17)) - max(
                arrival + LOCAL_OFFSET, work_start
            )
            if (
                work_start.weekday() < 5
                and overlap > timedelta()
                and get_cell(*position) != home_cell
            ):
                dwell_seconds[get_cell(*position)] += overlap.total_seconds()
        work_cell = get_top_cell(dwell_seconds)
        commutes = [
            trip
            for trip in user_trips
            if set(get_endpoint_cells(trip)) == {home_cell, work_cell}
        ]
        means = (
            float(mean(trip[column] for trip in commutes)) if commutes else None
            for column in ("distance_km", "duration_s")
        )
        expected.append((user_id, *home_cell, *work_cell, len(commutes), *means))
    assert_rows(places.home_work_commutes(spark, data_dir), expected)
