"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from wayfold.plans import catalog

JOBS = catalog.get_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if catalog.get_job_sql(job)]
STREAMING_JOBS = list(catalog.get_jobs("streams"))
DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]

ORDERED_JOBS = {
    "top_active_users",
    "busy_weeks",
    "top_southernmost_users",
    "top_altitude_span_users",
    "furthest_day",
    "furthest_day_r6373",
    "max_speed",
    "max_speed_measured",
    "max_speed_r6373",
    "travel_report_r6373",
}

# Together, these jobs cover every skew-handling code path for oversized groups and hot join keys.
JOBS_WITH_SPLIT_GROUPS = [
    "segments",
    "user_day_summary",
    "daily_climb",
    "sampling_intervals",
    "trips",
    "user_encounters",
    "similar_day_tracks",
    "distance_by_travel_mode",
]


def check(spark, name, data_dir):
    job = JOBS[name]
    assert_matches_sql(
        job(spark, data_dir), data_dir, catalog.get_job_sql(job), name in ORDERED_JOBS
    )


@pytest.fixture(scope="module")
def finished_checks(request, spark):
    """Run the selected batch checks concurrently and return their completed futures.

    Small jobs spend most of their time in single-threaded query planning.
    """
    selected_cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["folder"]),
        )
        for item in request.session.items
        if item.originalname == "test_batch_job_matches_its_sql"
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {case: pool.submit(check, spark, *case) for case in selected_cases}


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in STREAMING_JOBS]
)
def test_batch_job_matches_its_sql(request, finished_checks, name, folder):
    finished_checks[name, request.getfixturevalue(folder)].result()


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_matches_its_sql(request, spark, name, folder):
    check(spark, name, request.getfixturevalue(folder))


@pytest.mark.parametrize("name", JOBS_WITH_SPLIT_GROUPS)
def test_splitting_oversized_groups_preserves_results(
    spark, name, awkward_dir, tiny_tasks
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["nearest_place", "place_visits", "load_csv_with_quarantine"]
)
def test_exceeding_broadcast_limit_preserves_results(
    spark, name, awkward_dir, monkeypatch
):
    monkeypatch.setattr("wayfold.scale.skew.MAX_BROADCAST_ROWS", 0)
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_sql_accepts_empty_tables(spark, name, empty_dir):
    assert JOBS[name](spark, empty_dir).collect() == []
