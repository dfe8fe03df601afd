"""Job tests on small inputs with hand-computed results: boundary values, ties, nulls and midnight.

NOON is 12:00 local time on Wednesday, 1 June 2022. Movement follows a meridian or the equator, so
distances are multiples of KM_PER_DEGREE.
"""

import math
from datetime import date, timedelta

import pytest

from tests.support import (
    KM_PER_DEGREE,
    METRES_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    point,
    write_tables,
)
from wayfold.plans import catalog


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, points, **tables):
        return catalog.get_jobs()[name](
            spark, write_tables(tmp_path, gps_points=points, **tables)
        )

    return run_job


def noon(day_offset):
    return NOON + timedelta(days=day_offset)


def make_date(day_offset):
    return noon(day_offset).date()


def make_segment(user_id, day_offset, degrees):
    return [
        point(user_id, noon(day_offset)),
        point(user_id, after(noon(day_offset), 60), degrees),
    ]


def place(place_id, latitude, longitude, radius_m=None):
    geofence = {"latitude": latitude, "longitude": longitude, "radius_m": radius_m}
    return {"place_id": place_id, "place_name": f"place {place_id}", **geofence}


def test_streaks_require_five_points_per_day_and_break_ties_by_earliest_start(run):
    days = [-1, 0, 2, 3, 5] * 5 + [1] * 4
    rows = [point(user, noon(day), None) for user in (1, None) for day in days]
    assert_rows(
        run("active_day_streaks", rows), [(1, 3, date(2022, 5, 31), make_date(0), 2)]
    )


def test_weekday_hour_activity_uses_local_time_and_includes_empty_hours(run):
    rows = [point(1, NOON)] * 2 + [point(1, noon(7)), point(2, after(NOON, 3599))]
    result = run(
        "weekday_hour_activity", [*rows, point(2, MIDNIGHT), point(None, NOON)]
    ).collect()
    assert len(result) == 168
    assert_rows(
        [row for row in result if any(row[2:])], [(3, 12, 4, 2, 3), (4, 0, 1, 1, 1)]
    )


def test_compass_extremes_use_earliest_non_null_date(run):
    rows = [point(1, noon(day), -5, 180) for day in (2, 1)] + [point(1, NOON, -91, 0)]
    rows += [point(1, NOON, -5, -179, utc_date=None), point(1, noon(3), 90, 0)]
    expected = {"south": (-5.0, make_date(1)), "north": (90.0, make_date(3))}
    expected |= {"west": (-179.0, None), "east": (180.0, make_date(1))}
    assert_rows(
        run("user_compass_extremes", rows),
        [(1, direction, *values) for direction, values in expected.items()],
    )


def test_climb_skips_missing_altitudes_and_sorts_ties_ascending(run):
    readings = [(0, 100), (10, 400), (10, 50), (20, None), (30, math.inf), (40, 300)]
    rows = [
        point(1, after(NOON, second), altitude_ft=altitude)
        for second, altitude in readings
    ]
    result = run("daily_climb", [*rows, point(1, MIDNIGHT, altitude_ft=9000)])
    assert_rows(result, [(1, make_date(0), 350 * 0.3048, 150 * 0.3048)])


def test_user_profile_combines_all_metrics(run):
    def make_track(day):
        return [
            point(1, after(noon(day), 5400 * n), -n, altitude_ft=100 * n)
            for n in (0, 1, 2)
        ]

    rows = make_track(0) + make_track(1) + [point(1, noon(2))] * 95
    rows += [point(2, NOON, None, altitude_ft=None)] * 100
    result = run("user_profile", rows).orderBy("user_id").collect()
    assert result[0][:6] == (1, 101, 1, 1, -2.0, make_date(0))
    assert_rows(
        [result[0][6:10]], [(60.96, 4 * KM_PER_DEGREE, 2 * KM_PER_DEGREE, make_date(0))]
    )
    assert result[0][10:] == (pytest.approx(KM_PER_DEGREE / 1.5), make_date(0))
    assert result[1] == (2, 100, 1, 0, *[None] * 8)


def test_rollup_sums_distance_at_every_grain(run):
    result = run(
        "distance_rollup",
        make_segment(1, -1, 1) + make_segment(1, 0, 2) + make_segment(None, 0, 4),
    )
    expected = {
        "user_month": [(1, 2022, 5, 1, 1), (1, 2022, 6, 1, 2), (None, 2022, 6, 1, 4)],
        "user_year": [(1, 2022, None, 2, 3), (None, 2022, None, 1, 4)],
        "user": [(1, None, None, 2, 3), (None, None, None, 1, 4)],
        "month": [(None, 2022, 5, 1, 1), (None, 2022, 6, 2, 6)],
        "year": [(None, 2022, None, 3, 7)],
        "all": [(None, None, None, 3, 7)],
    }
    rows = [
        (grain, *row[:4], row[4] * KM_PER_DEGREE)
        for grain in expected
        for row in expected[grain]
    ]
    assert_rows(result, rows)


def test_weekly_leaders_keep_top_five_and_break_ties_by_lowest_user_id(run):
    rows = [row for user in range(1, 7) for row in make_segment(user, 0, 1)]
    sunday = make_segment(6, 4, 1)
    monday = make_segment(5, 5, 9)
    week1, week2 = date(2022, 5, 30), date(2022, 6, 6)
    tied = [(week1, user + 1, user, KM_PER_DEGREE, 1) for user in range(1, 5)]
    expected = [
        (week1, 1, 6, 2 * KM_PER_DEGREE, 2),
        *tied,
        (week2, 1, 5, 9 * KM_PER_DEGREE, 1),
    ]
    assert_rows(
        run(
            "weekly_distance_leaders",
            rows + sunday + monday + make_segment(None, 0, 50),
        ),
        expected,
    )


def test_rolling_windows_include_6_and_27_preceding_days(run):
    days = {0: (1, 1, 1), 6: (2, 3, 3), 7: (4, 6, 7), 27: (8, 8, 15), 28: (16, 24, 30)}
    result = run(
        "rolling_distance",
        [row for day in days for row in make_segment(1, day, days[day][0])],
    )
    assert_rows(
        result,
        [
            (1, make_date(day), *(n * KM_PER_DEGREE for n in sums))
            for day, sums in days.items()
        ],
    )


def test_unusual_days_require_seven_days_and_more_than_five_deviations(run):
    days = {
        1: [5.1, 9, 10, 10, 11, 11, 15.1],
        2: [9, 10, 10, 11, 11, 80],
        3: [1] * 6 + [80],
    }
    rows = [
        row
        for user in days
        for day in enumerate(days[user])
        for row in make_segment(user, *day)
    ]
    expected = (
        1,
        make_date(6),
        15.1 * KM_PER_DEGREE,
        10 * KM_PER_DEGREE,
        KM_PER_DEGREE,
    )
    assert_rows(run("unusual_days", rows), [expected])


def test_quality_audit_counts_every_violation_including_in_duplicate_rows(run):
    rows = [
        point(1, NOON, 90, -180),
        point(1, NOON, 90.001),
        point(1, NOON, math.nan, 999),
    ]
    rows += [point(1, NOON, utc_time="24:00:00", serial_day=None)] * 3
    rows += [
        point(None, NOON, utc_date="2022-02-29", altitude_ft=ft)
        for ft in (None, math.inf)
    ]
    expected = [(1, 6, 2, 3, 3, 0, 1, 1), (None, 2, 1, 2, 0, 2, 0, 0)]
    assert_rows(run("point_quality_audit", rows), expected)


def test_clean_fixes_deduplicates_to_lowest_valid_reading_per_second(run):
    readings = [
        (1, 5, None),
        (1, 5, 70),
        (1, 5, 80),
        (1, 6, 10),
        (2, 0, 0),
        (-91, 0, 0),
    ]
    rows = [
        point(1, NOON, *coords, altitude_ft=altitude) for *coords, altitude in readings
    ]
    rows += [point(None, NOON), point(1, NOON, utc_time=" 04:00:00")]
    assert_rows(run("clean_fixes", rows), [(1, NOON, 1.0, 5.0, 70.0, 5)])


def test_sampling_intervals_are_per_day_and_gaps_exceed_1200_seconds(run):
    rows = [
        point(1, after(MIDNIGHT, -s), None)
        for s in (2417, 2412, 2412, 2402, 1202, 1, 0)
    ]
    assert_rows(run("sampling_intervals", rows), [(1, 4, 1, 10, 1201, 1201)])


def test_step_distance_across_midnight_is_prorated_by_time(run):
    steps = {1: (-900, 300), 2: (-900, 301), 3: (-10, 0)}
    rows = [
        point(user, after(MIDNIGHT, s), n)
        for user in steps
        for n, s in enumerate(steps[user])
    ]
    crossings = [(1, make_date(1), 1200, 0.75), (3, make_date(1), 10, 1.0)]
    expected = [
        (*row, KM_PER_DEGREE, fraction * KM_PER_DEGREE, (1 - fraction) * KM_PER_DEGREE)
        for *row, fraction in crossings
    ]
    assert_rows(run("midnight_crossings", rows), expected)


def test_motion_profile_counts_stops_below_2_kmh_and_turns_above_30_degrees(run):
    # Each step takes 36 seconds, so ten metres per step equals 1 km/h.
    steps = [(100, 0), (100, 29), (500, 60), (19, 60), (9, 150), (21, 240), (11, 330)]
    rows = [point(1, after(MIDNIGHT, -150))]
    lat = 0
    lon = 0
    for step_no, (metres, bearing) in enumerate(steps, start=1):
        lat += metres * math.cos(math.radians(bearing)) / METRES_PER_DEGREE
        lon += metres * math.sin(math.radians(bearing)) / METRES_PER_DEGREE
        rows.append(point(1, after(MIDNIGHT, 36 * step_no - 150), lat, lon))
    expected = (1, after(MIDNIGHT, -150), 4 * 36, 3 * 36, 2, 50.0, 2)
    assert_rows(run("trip_motion_profile", rows), [expected])


def test_step_uses_latest_label_covering_both_endpoints(run):
    spans = [(0, 120, " Walk "), (60, 120, "bus"), (60, 120, "CAR"), (121, 180, "bike")]
    spans += [(0, 180, " "), (180, 9e9, "train"), (-9e9, -8e9, "plane")]
    start = after(MIDNIGHT, -90)
    labels = [
        {"label_id": n, "user_id": 1, "travel_mode": mode}
        | {"start_utc": after(start, start_s), "end_utc": after(start, end_s)}
        for n, (start_s, end_s, mode) in enumerate(spans)
    ]
    rows = [point(1, after(start, 60 * n), n) for n in range(5)]
    result = run("distance_by_travel_mode", rows, mode_labels=labels)
    assert_rows(
        result,
        [(1, mode, 1, 60, KM_PER_DEGREE) for mode in ("walk", "car", None, "train")],
    )


def test_heatmap_floors_cell_indices_and_counts_distinct_users_and_days(run):
    events = [(1, NOON), (1, NOON), (1, after(NOON, 1)), (1, MIDNIGHT), (2, NOON)]
    result = run("grid_heatmap", [point(*event, -0.0005, 1.2345) for event in events])
    columns = {1: 1, 10: 12, 100: 123, 1000: 1234}
    assert_rows(result, [(level, -1, col, 4, 2, 3) for level, col in columns.items()])


def test_flows_are_directed_and_average_path_lengths(run):
    detour = [point(2, after(NOON, 1200 * n), lat) for n, lat in enumerate((0, 2, 1))]
    return_trip = [
        point(2, noon(1), 1),
        point(2, after(noon(1), 30)),
        point(2, after(noon(1), 1231), 7),
    ]
    result = run(
        "origin_destination_flows",
        make_segment(1, 0, 1) + make_segment(1, 1, 1) + detour + return_trip,
    )
    outbound_flow = (0, 0, 100, 0, 3, 2, 5 / 3 * KM_PER_DEGREE, 840.0)
    assert_rows(result, [outbound_flow, (100, 0, 0, 0, 1, 1, KM_PER_DEGREE, 30.0)])


def test_gyration_handles_antimeridian_sub_metre_radius_and_undefined_centroid(run):
    longitudes = {1: (179, 180, -179), 2: (0, 1.9 / METRES_PER_DEGREE), 3: (0, 180)}
    rows = [
        point(user, noon(day), 0, lon)
        for user in longitudes
        for day, lon in enumerate(longitudes[user])
    ]
    spread = (1, 3, math.sqrt(2 / 3) * KM_PER_DEGREE, KM_PER_DEGREE)
    assert_rows(
        run("radius_of_gyration", rows), [spread, (2, 2, 0.0, 0.0), (3, 2, None, None)]
    )


def test_nearest_place_matches_within_1_km_and_breaks_ties_by_lowest_id(run):
    places = [
        place(5, 0, 180),
        place(4, 0, 180),
        place(3, 0, 180 - 0.5 / METRES_PER_DEGREE),
    ]
    places += [place(1, None, 180)]
    rows = [
        point(metres, NOON, 0, metres / METRES_PER_DEGREE - 180)
        for metres in (999, 1001)
    ]
    expected = [(999, NOON, 4, "place 4", 999.0), (1001, NOON, None, None, None)]
    assert_rows(run("nearest_place", rows, places=places), expected)


def test_visit_ends_on_geofence_exit_or_long_gap_but_not_at_midnight(run):
    distances = {-600: 0, 600: 99, 700: 101, 800: 0, 2001: 0}
    rows = [
        point(1, after(MIDNIGHT, second), metres / METRES_PER_DEGREE)
        for second, metres in distances.items()
    ]
    result = run("place_visits", rows, places=[place(1, 0, 0, 100), place(2, 0, 0, 0)])
    visits = [(-600, 600, 2), (800, 800, 1), (2001, 2001, 1)]
    assert_rows(
        result,
        [(1, 1, after(MIDNIGHT, a), after(MIDNIGHT, b), n) for a, b, n in visits],
    )
