"""Helpers for building small inputs and comparing results."""

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wayfold.operators.points import local_points
from wayfold.sources.stored import StoredTable
from wayfold.sources.tables import SCHEMAS, table_path

KM_PER_DEGREE = 6371 * math.pi / 180
METRES_PER_DEGREE = KM_PER_DEGREE * 1000
NOON = datetime(2022, 6, 1, 4)
MIDNIGHT = datetime(2022, 6, 1, 16)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after(start: datetime, seconds: float) -> datetime:
    return start + timedelta(seconds=seconds)


def point(user_id, utc: datetime, latitude=0.0, longitude=0.0, **overrides) -> dict:
    """Build a GPS logger row whose serial day matches its UTC date and time, unless overridden.

    NOON and MIDNIGHT are the UTC timestamps of local noon and midnight.
    """
    return {
        "user_id": user_id,
        "latitude": latitude,
        "longitude": longitude,
        "all_zero": 0,
        "altitude_ft": 0.0,
        "serial_day": round((utc - datetime(1899, 12, 30)) / timedelta(days=1), 10),
        "utc_date": utc.date().isoformat(),
        "utc_time": utc.strftime("%H:%M:%S"),
    } | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_points_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return local_points(frame(spark, "gps_points", rows))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to data_dir as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create(name)
        return conn.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Sort by non-float values first so floating-point error cannot reorder keyed rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.12e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-8)
    return one == other


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two collections of rows match within floating-point tolerance."""
    actual = collect_tuples(actual)
    expected = collect_tuples(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(actual, expected, ordered)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def recording_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    for stage_id in stage_ids:
        # Long-running sessions evict skipped stages from the status store immediately.
        # They processed no rows, so they are safe to ignore.
        with suppress(Py4JJavaError):
            stages.append(sc._jsc.sc().statusStore().lastStageAttempt(stage_id))
    assert any(stage.shuffleWriteRecords() for stage in stages)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at_write(number: int) -> Iterator[None]:
    """Fail the nth write to any stored table after its files are written but before the commit."""
    original_publish = StoredTable._publish
    write_counter = itertools.count(1)

    def publish_or_fail(table: StoredTable, manifest) -> None:
        if next(write_counter) == number:
            raise Stopped
        original_publish(table, manifest)

    with mock.patch.object(StoredTable, "_publish", publish_or_fail):
        yield
