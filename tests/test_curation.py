"""Tests for injected duplicates, cold-start outliers and invalid altitudes, plus near misses."""

import pytest

from tests.support import (
    KM_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_matches_sql,
    assert_rows,
    frame,
    point,
    make_points_df,
    collect_tuples,
    write_tables,
)
from wayfold.loads.curated import curate_archive, classify_rows
from wayfold.operators.altitudes import repair_altitudes
from wayfold.operators.curation import (
    find_duplicate_user_days,
    detect_cold_start_outliers,
)
from wayfold.plans.curation import CURATE_ARCHIVE_SQL


def make_track(user_id, latitudes, start=NOON, step_s=10):
    return [
        point(user_id, after(start, step_s * n), lat) for n, lat in enumerate(latitudes)
    ]


def test_only_identical_user_days_are_duplicates(spark):
    latitudes = [0.0, 0.001, 0.002]
    rows = (
        make_track(7, latitudes) * 2
        + make_track(3, [-0.0, 0.001, 0.002])
        + make_track(9, latitudes)
        + make_track(9, [5.0])
    )
    truncated = make_track(4, latitudes[:2])
    reordered = make_track(5, latitudes[::-1])
    time_shifted = make_track(6, latitudes, after(NOON, 1))
    actual = find_duplicate_user_days(
        make_points_df(spark, rows + truncated + reordered + time_shifted * 2)
    )
    assert_rows(
        actual,
        [(user, NOON.date(), 3, 3, 3, 0.002 * KM_PER_DEGREE) for user in (3, 7, 9)],
    )


def test_detects_cold_start_outliers_and_ignores_near_misses(spark):
    start = after(MIDNIGHT, -15)
    two_outliers = make_track(1, [0, 10, 30, 30, 30], start)
    valid_first_fix = make_track(2, [30, 0, 30, 30, 30])
    tie = make_track(3, [0, 30], step_s=300)
    late_gps_lock = make_track(4, [0, 30, 30], step_s=301)
    no_gps_lock = make_track(5, [0, 0, 30])
    rows = two_outliers + valid_first_fix + tie + late_gps_lock + no_gps_lock
    assert_rows(
        detect_cold_start_outliers(make_points_df(spark, rows)),
        [
            (1, start, 0.0, 0.0, after(start, 20), 30 * KM_PER_DEGREE),
            (1, after(start, 10), 10.0, 0.0, after(start, 20), 20 * KM_PER_DEGREE),
            (3, NOON, 0.0, 0.0, after(NOON, 300), 30 * KM_PER_DEGREE),
        ],
    )


def test_curation_writes_each_row_once_and_overwrites_on_rerun(spark, tmp_path):
    latitudes = [0, 30, 30.001, 30.002, 40, 30.003]
    rows = make_track(1, latitudes) + make_track(2, latitudes) + make_track(1, [0])
    rows += [point(1, NOON, None), point(None, NOON)]
    raw_df = frame(spark, "gps_points", rows)
    curate_archive(frame(spark, "gps_points", make_track(8, [1, 1])), str(tmp_path))
    raw_km = (40 + 9.997) * KM_PER_DEGREE
    assert_rows(
        curate_archive(raw_df, str(tmp_path)),
        [
            (1, 1, 1, 0, 1, 1, 4, raw_km, 0.003 * KM_PER_DEGREE),
            (2, 0, 0, 6, 0, 0, 0, raw_km, 0.0),
            (None, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("outcome")
    assert_rows(spark.read.parquet(f"{tmp_path}/points").union(quarantine_df), raw_df)


def test_repairs_altitudes_per_recording_across_day_boundaries(spark):
    def make_recording(user_id, altitudes, start, step_s):
        timestamps = (after(start, step_s * n) for n in range(len(altitudes)))
        return [
            point(user_id, ts, altitude_ft=feet)
            for ts, feet in zip(timestamps, altitudes)
        ]

    rows = make_recording(
        1, [None, 100, 200, 9000, -9999, 500, 3600, 600], after(MIDNIGHT, -35), 10
    )
    rows += make_recording(1, [None, 60_001], after(MIDNIGHT, 5000), 10)
    rows += make_recording(
        2, [0, *[None] * 199, 50_000, *[None] * 199, 400], NOON, 1200
    )
    actual = collect_tuples(
        repair_altitudes(make_points_df(spark, rows)).orderBy("user_id", "utc_ts")
    )
    assert [row[2] for row in actual[:10]] == [
        100,
        100,
        200,
        300,
        400,
        500,
        3600,
        600,
        None,
        None,
    ]
    assert "".join(row[3][0] for row in actual[:10]) == "mggrrgggmr"
    assert [round(row[2], 6) for row in actual[10:]] == list(range(401))


def test_timestamp_dedup_keeps_same_row_for_normal_and_oversized_days(
    spark, tiny_tasks
):
    rows, expected = [], []
    for user_id, n_copies in [(1, 1), (2, 30)]:
        altitudes = [5.0, *[None, float("-inf"), 7.0, 5.0] * n_copies]
        rows += [
            point(user_id, NOON, user_id, altitude_ft=feet) for feet in altitudes[::-1]
        ]
        expected += [
            (user_id, 5.0, "kept"),
            *((user_id, ft, "repeated") for ft in altitudes[1:]),
        ]
    classified_df = classify_rows(frame(spark, "gps_points", rows))
    assert_rows(classified_df.select("user_id", "altitude_ft", "outcome"), expected)


@pytest.mark.parametrize("n_copies", [0, 2, 30], ids=["empty", "ordinary", "oversized"])
def test_invalid_rows_count_toward_raw_distance_and_never_replace_valid_fixes(
    spark, tiny_tasks, tmp_path, n_copies
):
    # Synthetic rows with a null user ID, an invalid date or invalid coordinates.
    edge_cases = make_track(None, [0, 1, 2]) + [
        row | {"utc_date": "soon"} for row in make_track(1, [0, 3])
    ]
    edge_cases += [
        point(2, NOON, latitude) for latitude in (None, -91.0, float("nan"), 1.0)
    ]
    edge_cases += [dict.fromkeys(edge_cases[0])] * 2
    rows = edge_cases * n_copies + make_track(3, [0, 0.001]) * bool(n_copies)
    raw_df = frame(spark, "gps_points", rows)
    report = curate_archive(raw_df, str(tmp_path))
    assert_matches_sql(
        report, write_tables(tmp_path, gps_points=rows), CURATE_ARCHIVE_SQL
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").drop("outcome")
    assert_rows(spark.read.parquet(f"{tmp_path}/points").union(quarantine_df), raw_df)
