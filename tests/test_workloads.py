"""Tests that bound the rows jobs shuffle, write and hold in memory without broadcast joins."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    after,
    assert_rows,
    frame,
    point,
    make_points_df,
    recording_stages,
    setting,
    write_tables,
)
from wayfold.loads.curated import curate_archive
from wayfold.loads.point_store import DailySummaryStore, PointStore
from wayfold.operators import stays
from wayfold.operators.corridors import find_route_corridors
from wayfold.operators.labels import distance_by_travel_mode
from wayfold.operators.similarity import similar_day_tracks
from wayfold.operators.spatial import grid_heatmap
from wayfold.plans import curation, loads, places
from wayfold.scale.skew import MAX_GROUP_ROWS_SETTING


def make_overlapping_tracks(n_users=10, n_fixes=400):
    """Build logger rows for users travelling north along the same route, one second apart."""
    return [
        point(user_id, after(NOON, user_id + 10 * n), n / 10_000, 0.001)
        for user_id in range(n_users)
        for n in range(n_fixes)
    ]


def count_rows_written(stages):
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def count_rows_read(stages):
    return sum(stage.inputRecords() for stage in stages)


def test_similarity_join_does_not_shuffle_pairs_sharing_only_one_cell(spark):
    # Straight lines on a torus of prime size share one cell at most.
    side = 23
    lines = [(slope, shift) for slope in range(side) for shift in range(side)] + [
        (0, 0)
    ]
    rows = [
        point(
            user_id,
            after(NOON, x),
            (x + 0.5) / 500,
            ((slope * x + shift) % side + 0.5) / 500,
        )
        for user_id, (slope, shift) in enumerate(lines)
        for x in range(side)
    ]
    with recording_stages(spark) as stages:
        result = similar_day_tracks(make_points_df(spark, rows[:-1])).collect()
    assert_rows(result, [(0, NOON.date(), side**2, NOON.date(), 22, 23, 22 / 23)])
    assert max(stage.shuffleWriteRecords() for stage in stages) <= len(rows)


def test_curation_bounds_shuffle_writes_and_leaves_catalog_unchanged(spark, tmp_path):
    rows = make_overlapping_tracks()
    tables_before = spark.catalog.listTables()
    with recording_stages(spark) as stages:
        report = curate_archive(
            frame(spark, "gps_points", rows), str(tmp_path)
        ).collect()
    assert [user.n_kept for user in report] == [400] * 10
    assert count_rows_written(stages) < 6.5 * len(rows)
    assert spark.catalog.listTables() == tables_before


def test_curation_reuses_rows_materialized_by_day(spark, tmp_path):
    rows = make_overlapping_tracks() + [point(0, NOON, None)]
    data_dir = write_tables(tmp_path, gps_points=rows)
    with recording_stages(spark) as stages:
        report = curation.curate_archive(spark, data_dir, f"{tmp_path}/store")
        result = report.collect()
    assert sorted((user.n_unusable, user.n_kept) for user in result) == [
        (0, 400)
    ] * 9 + [(1, 400)]
    assert count_rows_read(stages) < 10.5 * len(rows)
    assert count_rows_written(stages) < 5.5 * len(rows)
    assert not any("gps_points" in file for file in report.inputFiles())


def test_corridors_shuffle_and_materialize_fixes_once(spark):
    rows = make_overlapping_tracks(n_users=20)
    with recording_stages(spark) as stages:
        result = find_route_corridors(make_points_df(spark, rows)).collect()
    assert_rows(result, [(1, 20, 20, 1, 0.0, 0.001), (1, 20, 20, 2, 0.0399, 0.001)])
    assert count_rows_written(stages) < 2.75 * len(rows)


@pytest.fixture
def resting_dir(spark, tmp_path, monkeypatch):
    """Write two days of stationary users and cap each stay scan at one Arrow batch plus one day."""
    original_scan = stays._scan
    batch_size = 20
    rows_per_day = 31

    def bounded_scan(vectors, *args):
        if len(vectors) > batch_size + rows_per_day:
            raise MemoryError(f"{len(vectors)} fixes at once")
        return original_scan(vectors, *args)

    monkeypatch.setattr(stays, "_scan", bounded_scan)
    rows = [
        point(user_id, after(NOON, 86_400 * day + 60 * minute))
        for user_id in range(12)
        for day in range(2)
        for minute in range(rows_per_day)
    ]
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size)
    ):
        yield write_tables(tmp_path, gps_points=rows * 2)


def test_commutes_use_bounded_python_memory(spark, resting_dir):
    expected = [(user_id, 0, 0, None, None, 0, None, None) for user_id in range(12)]
    assert_rows(places.home_work_commutes(spark, resting_dir), expected)


def test_stays_are_not_split_at_arrow_batch_boundaries(spark, resting_dir):
    starts = [NOON, after(NOON, 86_400)]
    expected = [
        (user, ts, after(ts, 1800), 0.0, 0.0, 31) for user in range(12) for ts in starts
    ]
    assert_rows(places.stay_points(spark, resting_dir), expected)


def test_stay_clusters_use_bounded_python_memory(spark, resting_dir):
    expected = [
        (user, after(NOON, 86_400 * day), True, 1)
        for user in range(12)
        for day in (0, 1)
    ]
    assert_rows(places.stay_clusters(spark, resting_dir), expected)


def measure_fixes_per_task(spark, job, n_users):
    """Return the job's rows and the mean fixes per task in the first stage that reads all fixes."""
    rows = make_overlapping_tracks(n_users, n_fixes=40)
    with setting(spark, MAX_GROUP_ROWS_SETTING, "200"), recording_stages(
        spark
    ) as stages:
        result = job(make_points_df(spark, rows)).collect()
    stage = next(stage for stage in stages if stage.shuffleReadRecords() >= len(rows))
    return result, len(rows) / stage.numTasks()


def test_step_labelling_scales_task_count_not_task_size(spark):
    span = {"user_id": 0, "start_utc": NOON, "end_utc": after(NOON, 100)}
    labels = frame(
        spark, "mode_labels", [span | {"label_id": 1, "travel_mode": "walk"}]
    )
    result, fixes_per_task = measure_fixes_per_task(
        spark, partial(distance_by_travel_mode, labels=labels), 300
    )
    assert [row.n_steps for row in result if row.travel_mode] == [10]
    assert sum(row.n_steps for row in result) == 300 * 39 and fixes_per_task <= 800


def test_refresh_shuffles_and_writes_points_of_unchanged_days_once(spark, tmp_path):
    rows = make_overlapping_tracks(n_users=40, n_fixes=100)
    store = DailySummaryStore(spark, str(tmp_path))
    store.build(frame(spark, "gps_points", rows))
    upload = point(3, after(NOON, -1), upload_id=1, received_at=NOON)
    with recording_stages(spark) as stages:
        store.refresh(frame(spark, "gps_uploads", [upload]))
    expected = [(user_id, 100 + (user_id == 3), user_id == 3) for user_id in range(40)]
    assert_rows(store.read().select("user_id", "n_points", "refreshed"), expected)
    assert count_rows_written(stages) < 2.5 * len(rows)


def test_archive_build_deduplicates_hot_key_before_its_single_shuffle(spark, tmp_path):
    rows = make_overlapping_tracks()
    store = PointStore(spark, str(tmp_path))
    duplicates = [
        point(0, NOON, 5.0),
        point(0, NOON, -5.0, utc_date="2022-06-01 00:00:00"),
    ] * 2000
    with setting(spark, MAX_GROUP_ROWS_SETTING, "1000"), recording_stages(
        spark
    ) as stages:
        store.build(frame(spark, "gps_points", rows + duplicates))
    assert_rows(store.read().agg(F.count("*"), F.min("latitude")), [(len(rows), -5.0)])
    assert count_rows_written(stages) < 2.5 * len(rows)


@pytest.fixture
def uploaded_dir(tmp_path):
    """Write an archive of 4,000 points and one late upload."""
    upload = point(3, after(NOON, -1), upload_id=1, received_at=NOON)
    return write_tables(
        tmp_path, gps_points=make_overlapping_tracks(), gps_uploads=[upload]
    )


def test_point_store_partitioning_computes_daily_counts_once(
    spark, uploaded_dir, tmp_path
):
    with recording_stages(spark) as stages:
        points = loads.upsert_uploaded_points(spark, uploaded_dir, f"{tmp_path}/store")
    assert_rows(points.groupBy("origin").count(), [("kept", 4000), ("inserted", 1)])
    assert count_rows_read(stages) < 7.5 * 4000


def test_summary_scans_stored_points_once(spark, tmp_path):
    rows = make_overlapping_tracks()
    store = DailySummaryStore(spark, str(tmp_path))
    archive = frame(spark, "gps_points", rows)
    store.points.build(archive)
    with recording_stages(spark) as stages:
        store.build(archive)
    assert_rows(
        store.read().select("user_id", "n_points"), [(user, 400) for user in range(10)]
    )
    assert count_rows_read(stages) == len(rows)


def test_skewed_day_is_written_by_multiple_tasks_of_bounded_size(spark, tmp_path):
    sparse_rows = [point(0, after(NOON, 86_400 * day)) for day in range(1, 100)]
    rows = [point(user_id, NOON) for user_id in range(8000)] + sparse_rows
    store = PointStore(spark, str(tmp_path))
    upload = point(3, NOON, upload_id=1, received_at=NOON)
    with setting(spark, MAX_GROUP_ROWS_SETTING, "200"):
        store.build(frame(spark, "gps_points", rows))
        before_merge = store.read()
        store.merge(frame(spark, "gps_uploads", [upload]))
    for stored in (before_merge, store.read()):
        sizes = [
            file["count"]
            for file in stored.groupBy(F.input_file_name()).count().collect()
        ]
        assert sum(sizes) == len(rows) and max(sizes) < 900


def test_heatmap_scales_task_count_not_task_size(spark):
    result, fixes_per_task = measure_fixes_per_task(spark, grid_heatmap, 300)
    assert [row for row in result if row.cells_per_degree == 1] == [
        (1, 0, 0, 12_000, 300, 300)
    ]
    assert fixes_per_task <= 800
