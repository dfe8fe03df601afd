"""Known-answer tests for timestamps, thresholds, distances and tie-breaking rules."""

import math
from datetime import date, datetime

import pytest

from tests.support import (
    KM_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_rows,
    frame,
    point,
    make_points_df,
)
from wayfold.operators import activity, extremes, movement, quality, summaries
from wayfold.operators.points import shift_timezone

DAY = date(2022, 6, 1)
HOUR_S = 3600


def make_hourly_track(user_id, positions, start=NOON):
    """Build one point per position at hourly intervals."""
    return [
        point(user_id, after(start, HOUR_S * n), *position)
        for n, position in enumerate(positions)
    ]


def test_timestamp_and_serial_day_shift_by_eight_hours(spark):
    rows = [
        point(1, datetime(2021, 12, 31, 16)),
        point(2, datetime(2023, 3, 11, 18, 30)),
    ]
    assert_rows(
        make_points_df(spark, rows).select(
            "user_id", "local_ts", "local_date", "serial_day"
        ),
        [
            (1, datetime(2022, 1, 1), date(2022, 1, 1), 44562.0),
            # This local time falls in a DST gap in the test session's time zone.
            (2, datetime(2023, 3, 12, 2, 30), date(2023, 3, 12), 44997 + 2.5 / 24),
        ],
    )


def test_shift_timezone_accepts_negative_offset(spark):
    shifted_df = shift_timezone(
        make_points_df(spark, [point(1, NOON)]), offset_s=-4 * HOUR_S - 1
    )
    assert_rows(shifted_df.select("local_ts"), [(datetime(2022, 5, 31, 23, 59, 59),)])


def test_malformed_date_or_time_keeps_row_with_null_timestamp(spark):
    # Synthetic, deliberately malformed date and time strings.
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2022-6-1",
        " 2022-06-01",
        "2022/06/01",
        "0000-06-01",
    ]
    invalid_times = [
        None,
        "",
        "04:00",
        "4:00:00",
        "24:00:00",
        "04:00:60",
        "04:00:00.5",
        "04:00:00\n",
    ]
    rows = [point(1, NOON, utc_date=text) for text in invalid_dates]
    rows += [point(1, NOON, utc_time=text) for text in invalid_times]
    rows += [
        point(2, NOON, utc_date="2022-06-01 23:00:00"),
        point(2, NOON, utc_date="2022-06-019"),
    ]
    expected = [(1, None)] * (len(invalid_dates) + len(invalid_times)) + [(2, NOON)] * 2
    assert_rows(make_points_df(spark, rows).select("user_id", "ts"), expected)


def test_half_second_clock_offsets_round_away_from_zero(spark):
    day_start = datetime(2022, 6, 1)
    serial_day_at_337_5_s = 44713 + 1 / 256
    rows = [
        point(1, after(day_start, s), serial_day=serial_day_at_337_5_s)
        for s in (337, 338)
    ]
    raw_df = frame(spark, "gps_points", [*rows, point(1, NOON), point(2, NOON)])
    assert_rows(quality.detect_clock_mismatches(raw_df), [(1, DAY, 3, 2, -1, 1)])


def test_active_day_and_busy_week_point_count_thresholds(spark):
    rows = [point(n, after(NOON, 60 * i)) for n in (4, 5, 100, 101) for i in range(n)]
    points_df = make_points_df(
        spark, rows + [point(7, NOON, utc_time=None, serial_day=None)] * 101
    )
    daily_df = activity.daily_point_counts(points_df)
    weekly_df = activity.count_weekly_points(points_df)
    assert_rows(
        activity.count_active_days(daily_df), [(5, 1), (7, 0), (100, 1), (101, 1)]
    )
    assert_rows(activity.busy_weeks(weekly_df), [(7, 0), (101, 1)], ordered=True)
    assert_rows(
        activity.top_active_users(daily_df, min_points=4, k=2),
        [(4, 1), (5, 1)],
        ordered=True,
    )


def test_weeks_start_on_monday_and_span_year_boundaries(spark):
    new_year = datetime(2008, 12, 31, 16)
    monday = datetime(2009, 1, 4, 16)
    rows = [point(1, after(new_year, s)) for s in (-1, 0)]
    rows += [point(2, after(monday, s)) for s in (-1, 0)]
    weekly_df = activity.count_weekly_points(make_points_df(spark, rows))
    assert_rows(weekly_df, [(1, 5687, 2), (2, 5687, 1), (2, 5688, 1)])


def test_great_circle_distances(spark):
    rows = make_hourly_track(1, [(0, 0), (0, 1)]) + make_hourly_track(
        2, [(0, 179.5), (0, -179.5)]
    )
    rows += make_hourly_track(3, [(8, 0), (-8, 180)]) + make_hourly_track(
        4, [(51.5, 7.25)] * 2
    )
    rows += make_hourly_track(5, [(0, 0), (0, 361)])
    assert_rows(
        movement.daily_distance(make_points_df(spark, rows)).drop("local_date"),
        [
            (1, KM_PER_DEGREE),
            (2, KM_PER_DEGREE),
            (3, 180 * KM_PER_DEGREE),
            (4, 0.0),
            (5, KM_PER_DEGREE),
        ],
    )


def test_segments_do_not_span_midnight_or_missing_positions(spark):
    rows = [point(1, after(MIDNIGHT, -1)), point(1, MIDNIGHT, 0, 1)]
    rows += make_hourly_track(2, [(0, 0), (None, 1), (0, 2)]) + make_hourly_track(
        3, [(0, 0), (0, math.inf), (0, 2)]
    )
    daily_df = summaries.user_day_summary(make_points_df(spark, rows))
    assert_rows(movement.total_distance(daily_df), [(None,)])
    assert (
        movement.furthest_day(daily_df).isEmpty()
        and movement.max_speed(daily_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("first_segment", "degrees_per_hour"),
    [("zero", [0.5, 0, 0]), ("measured", [1, 1, 0])],
)
def test_speed_of_first_and_zero_duration_segments(
    spark, first_segment, degrees_per_hour
):
    rows = make_hourly_track(0, [(0, 0), (0, 1), (0, 1.5)]) + make_hourly_track(
        1, [(0, 0), (0, 1)]
    )
    rows += [
        *make_hourly_track(2, [(0, 0), (0, 0)]),
        point(2, after(NOON, HOUR_S), 0, 1),
    ]
    daily_df = movement.daily_movement(
        make_points_df(spark, rows), first_segment=first_segment
    )
    expected = [
        (user_id, DAY, speed * KM_PER_DEGREE)
        for user_id, speed in enumerate(degrees_per_hour)
    ]
    assert_rows(movement.max_speed(daily_df), expected, ordered=True)


def test_invalid_first_segment_option_raises(spark):
    with pytest.raises(ValueError, match="first_segment"):
        movement.segment_speeds(spark.range(1), first_segment="guess")


def test_ties_resolve_to_earliest_day_and_radius_scales_distances(spark):
    positions = [(-10, 0), (-9, 0), (-8, 0)]
    rows = make_hourly_track(
        1, positions, after(NOON, 24 * HOUR_S)
    ) + make_hourly_track(1, positions)
    daily_df = summaries.user_day_summary(make_points_df(spark, rows), radius_km=6373)
    scaled_km_per_degree = KM_PER_DEGREE * 6373 / 6371
    assert_rows(
        movement.build_travel_report(daily_df),
        [(1, DAY, DAY, scaled_km_per_degree, 4 * scaled_km_per_degree)],
    )
    assert_rows(extremes.find_southernmost_per_user(daily_df), [(1, -10.0, DAY)])


def test_tie_breakers_order_points_with_equal_timestamps(spark):
    rows = [
        point(1, NOON, 0, longitude, altitude_ft=order)
        for order, longitude in enumerate([0, 2, 1])
    ]
    segments_df = movement.segments(
        make_points_df(spark, rows), tie_breakers=["altitude_ft"]
    )
    assert_rows(segments_df.select("segment_no", "longitude"), [(1, 2.0), (2, 1.0)])


def test_extremes_prefer_non_null_dates_and_rank_nulls_last(spark):
    rows = [
        point(1, NOON, -5, utc_date=None),
        point(1, NOON, -5),
        point(1, NOON, altitude_ft=1000),
    ]
    rows += [point(0, NOON, None, altitude_ft=math.nan), point(None, NOON, -80)]
    daily_df = summaries.user_day_summary(make_points_df(spark, rows))
    assert_rows(extremes.top_southernmost_users(daily_df), [(1, -5.0, DAY)])
    expected_spans = [(1, 304.8), (None, 0.0), (0, None)]
    assert_rows(
        extremes.top_altitude_span_users(daily_df), expected_spans, ordered=True
    )


def test_position_spike_is_detected_and_excluded_from_plausible_movement(spark):
    points_df = make_points_df(
        spark, make_hourly_track(1, [(0, 0), (0, 1), (50, 1), (0, 2), (0, 4)])
    )
    assert_rows(
        quality.position_spikes(points_df).select("utc_ts"),
        [(after(NOON, 2 * HOUR_S),)],
    )
    summary_df = quality.summarize_plausible_movement(points_df)
    assert_rows(
        summary_df,
        [(1, 2, 2, 3 * KM_PER_DEGREE, 3 * KM_PER_DEGREE, DAY, 2 * KM_PER_DEGREE, DAY)],
    )
