"""Streaming jobs give the batch result whatever the batches, and resume after a stop."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    KM_PER_DEGREE,
    MIDNIGHT,
    NOON,
    after,
    assert_matches_sql,
    assert_rows,
    frame,
    point,
    stopping_at_write,
)
from wayfold.plans import catalog, streams
from wayfold.sources.tables import table_path
from wayfold.streaming.activity import DailyActivity, UserActivity
from wayfold.streaming.feed import read_upload_stream
from wayfold.streaming.movement import DailyMovement, Trips

STREAMING_JOBS = list(catalog.get_jobs("streams").values())


@pytest.fixture
def arrive(awkward_dir, tmp_path):
    """Lets one third of the uploads arrive in a data folder under ``tmp_path``."""
    uploads = pq.read_table(table_path(awkward_dir, "gps_uploads"))
    pq.write_table(
        pq.read_table(table_path(awkward_dir, "places")), tmp_path / "places.parquet"
    )
    (tmp_path / "gps_uploads.parquet").mkdir()

    def write(third: int) -> None:
        part = uploads.take(list(range(third, len(uploads), 3)))
        pq.write_table(part, tmp_path / "gps_uploads.parquet" / f"{third}.parquet")

    return write


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_restarts_and_a_replayed_batch_change_nothing(
    spark, job, arrive, awkward_dir, tmp_path
):
    def run():
        return job(spark, str(tmp_path), f"{tmp_path}/store")

    for third in (2, 0):
        arrive(third)
        run()
    # Without its commit mark, the second batch is run again although its output is stored.
    marks = list(tmp_path.glob("store/checkpoint/commits/*1*"))
    assert marks
    for mark in marks:
        mark.unlink()
    arrive(1)
    assert_matches_sql(run(), awkward_dir, catalog.get_job_sql(job))


@pytest.mark.parametrize(
    ("job_type", "stop_at", "sql"),
    [
        (UserActivity, 4, streams.STREAM_USER_ACTIVITY_SQL),
        (DailyMovement, 4, streams.STREAM_DAILY_MOVEMENT_SQL),
        (Trips, 6, streams.STREAM_TRIPS_SQL),
    ],
    ids=["user activity", "daily movement", "trips"],
)
def test_a_stop_between_two_tables(
    spark, job_type, stop_at, sql, arrive, awkward_dir, tmp_path
):
    for third in range(3):
        arrive(third)
    uploads = read_upload_stream(spark, f"{tmp_path}/gps_uploads.parquet", max_files=1)
    with stopping_at_write(stop_at), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job_type(spark, f"{tmp_path}/store").catch_up(uploads)
    assert_matches_sql(
        job_type(spark, f"{tmp_path}/store").catch_up(uploads), awkward_dir, sql
    )


def test_a_late_point_merges_two_trips_across_midnight(spark, tmp_path):
    def uploads(*seconds):
        rows = [point(1, after(MIDNIGHT, s), 0, s / 1000) for s in seconds]
        return frame(spark, "gps_uploads", rows)

    job = Trips(spark, str(tmp_path))
    job.apply_batch(uploads(-2000, -1000, 1000, 2000), 0)
    assert job.result().count() == 2
    job.apply_batch(uploads(-100), 1)
    merged = (1, after(MIDNIGHT, -2000), after(MIDNIGHT, 2000), 5, 4 * KM_PER_DEGREE)
    assert_rows(job.result(), [merged])


def test_a_late_point_extends_a_trip_of_days_and_spares_its_neighbours(spark, tmp_path):
    def uploads(*seconds):
        return frame(
            spark, "gps_uploads", [point(1, after(MIDNIGHT, s)) for s in seconds]
        )

    job = Trips(spark, str(tmp_path))
    job.apply_batch(
        uploads(-300, 300, *range(5000, 300_001, 1000), 345_000, 346_000), 0
    )
    job.apply_batch(uploads(300_500), 1)
    spans = [(-300, 300, 2), (5000, 300_500, 297), (345_000, 346_000, 2)]
    expected = [
        (1, after(MIDNIGHT, a), after(MIDNIGHT, b), n, 0.0) for a, b, n in spans
    ]
    assert_rows(job.result(), expected)


@pytest.mark.parametrize("job_type", [DailyActivity, DailyMovement, Trips])
def test_a_late_point_opens_no_other_month(spark, tmp_path, job_type):
    june = after(NOON, 10 * 86_400)
    august = after(NOON, 70 * 86_400)
    job = job_type(spark, str(tmp_path))
    rows = [
        point(1, after(day, second)) for day in (june, august) for second in (0, 60)
    ]
    job.apply_batch(frame(spark, "gps_uploads", rows), 0)
    before = sorted(job.result().collect())

    saved = {
        file: file.read_bytes()
        for file in tmp_path.glob("**/local_month=2022-08/*.parquet")
    }
    for file in saved:
        # Deliberately corrupted for the test: opening this file would fail the batch.
        file.write_bytes(b"not parquet")
    job.apply_batch(frame(spark, "gps_uploads", [point(1, after(june, 30))]), 1)
    for file, content in saved.items():
        file.write_bytes(content)
    assert saved and [row in before for row in sorted(job.result().collect())] == [
        False,
        True,
    ]


def test_a_late_point_without_a_position_removes_a_day(spark, tmp_path):
    job = DailyMovement(spark, str(tmp_path))
    job.apply_batch(
        frame(spark, "gps_uploads", [point(1, NOON), point(1, after(NOON, 2))]), 0
    )
    assert job.result().count() == 1
    job.apply_batch(frame(spark, "gps_uploads", [point(1, after(NOON, 1), None)]), 1)
    assert job.result().isEmpty()
