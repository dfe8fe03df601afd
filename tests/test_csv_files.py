"""Tests for reading CSV files from disk, and for the report and CLI commands that use them."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    KM_PER_DEGREE,
    NOON,
    after,
    assert_matches_sql,
    assert_rows,
    point,
    collect_tuples,
    setting,
)
from wayfold import cli
from wayfold.loads.csv_load import CsvLoad
from wayfold.operators.points import normalize_points
from wayfold.plans.points import NORMALIZE_POINTS_SQL
from wayfold.plans.report import trajectory_report
from wayfold.sources.inferred_csv import read_points_csv_inferred, write_points_csv
from wayfold.sources.logger_csv import HEADER, read_lines, read_points_csv
from wayfold.sources.tables import read_table

HEADER_LINE = ",".join(HEADER)
DAY = date(2022, 6, 1)


def line(row: dict) -> str:
    return ",".join(map(str, row.values()))


def write_files(csv_dir: Path, **files: list[str]) -> str:
    csv_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (csv_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(csv_dir)


def with_file_basename(df):
    return df.withColumn("file_id", F.substring_index("file_id", "/", -1))


def test_malformed_lines_parse_to_rows_with_nulls(spark, tmp_path):
    # Synthetic lines that are deliberately malformed.
    lines = [
        ' 1 , "30.5" ,+110.,0,.5e2,44000.25, "2020-06-18" ,06:00:00 ,surplus',
        '2,"30,5",NaN,3000000000,1d,1e999,yesterday,',
        "3,-1",
        "4.0,1.2.3,-,+,.,1-1,,",
        "",
        "  ",
        HEADER_LINE.upper(),
    ]
    csv_dir = write_files(
        tmp_path, a=[f"\ufeff{HEADER_LINE}\r", *(f"{text}\r" for text in lines)]
    )
    assert_rows(
        read_points_csv(spark, csv_dir).points.drop("file_id"),
        [
            (1, 30.5, 110.0, 0, 50.0, 44000.25, "2020-06-18", "06:00:00"),
            (2, None, None, None, None, None, "yesterday", None),
            (3, -1.0, None, None, None, None, None, None),
            (None,) * 8,
        ],
    )


def test_unmatched_quote_affects_only_its_own_line(spark, tmp_path):
    valid_row = point(2, NOON)
    csv_dir = write_files(
        tmp_path, a=[HEADER_LINE, '1,"30.5,110', line(valid_row), '3,4"']
    )
    rows = collect_tuples(read_points_csv(spark, csv_dir).points.drop("file_id"))
    assert len(rows) == 3 and tuple(valid_row.values()) in rows


def test_validates_header_on_first_line_regardless_of_file_splits(
    spark, tmp_path, caplog
):
    body = [line(point(n, NOON)) if n % 2 else HEADER_LINE for n in range(1, 201)]
    swapped = HEADER_LINE.replace("Latitude,Longitude", "Longitude,Latitude")
    headers = {
        "good": [HEADER_LINE.lower()],
        "swapped": [swapped],
        "late": ["", HEADER_LINE],
    }
    files = {name: header + body for name, header in headers.items()}
    csv_dir = write_files(tmp_path, **files)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        result = read_points_csv(spark, csv_dir)
        accepted_df = with_file_basename(result.points).select("file_id", "user_id")
        assert_rows(accepted_df, [("good", n) for n in range(1, 201, 2)])
        assert_rows(with_file_basename(result.refused_files), [("swapped",), ("late",)])
        expected_lines = [
            (name, *row)
            for name, lines in files.items()
            for row in enumerate(lines, start=1)
        ]
        assert_rows(with_file_basename(read_lines(spark, csv_dir)), expected_lines)
    assert "swapped" in caplog.text and "Refused 2 CSV files" in caplog.text


@pytest.mark.parametrize("other_time", ["15:00:00", "14:05", "noon"])
def test_schema_inference_preserves_dates_and_times(spark, tmp_path, other_time):
    header = "Time,Date,UserID,Latitude,Longitude,AllZero,Altitude,Timestamp"
    lines = [
        "02:30:00,2023-03-12 00:00:00,1,30,110.5,0,,4.5",
        f"{other_time},2023-3-1,2,0,0,0,,1",
    ]
    inferred_df = read_points_csv_inferred(
        spark, write_files(tmp_path, a=[header, *lines])
    )
    valid_time = other_time if other_time == "15:00:00" else None
    assert_rows(
        inferred_df,
        [
            (1, 30.0, 110.5, 0, None, 4.5, "2023-03-12", "02:30:00"),
            (2, 0.0, 0.0, 0, None, 1.0, None, valid_time),
        ],
    )


def test_points_round_trip_through_csv_with_schema_inference(
    spark, awkward_dir, tmp_path
):
    write_points_csv(read_table(spark, awkward_dir, "gps_points"), f"{tmp_path}/csv")
    inferred_df = read_points_csv_inferred(spark, f"{tmp_path}/csv", multi_line=True)
    assert_matches_sql(
        normalize_points(inferred_df).drop("utc_s"), awkward_dir, NORMALIZE_POINTS_SQL
    )


@pytest.fixture
def logger_folder(tmp_path):
    moving = [
        point(7, after(NOON, 3600 * n), 0, n * n, altitude_ft=250 * n) for n in range(5)
    ]
    stationary = [point(3, after(NOON, n), -20) for n in range(101)]
    files = {
        "a": [HEADER_LINE, *map(line, moving)],
        "b": [HEADER_LINE, *map(line, stationary)],
    }
    return write_files(tmp_path / "csv", headless=[line(point(9, NOON, -80))], **files)


def test_report_computes_all_metrics(spark, logger_folder):
    report = trajectory_report(spark, logger_folder)
    assert report.points.count() == 106 and report.refused_files.count() == 1
    assert_rows(
        report.as_table(),
        [
            ("shift_timezone", 1, None, None, 106.0),
            ("top_active_users", 1, 3, None, 1.0),
            ("top_active_users", 2, 7, None, 1.0),
            ("busy_weeks", 1, 3, None, 1.0),
            ("top_southernmost_users", 1, 3, DAY, -20.0),
            ("top_southernmost_users", 2, 7, DAY, 0.0),
            ("top_altitude_span_users", 1, 7, None, 304.8),
            ("top_altitude_span_users", 2, 3, None, 0.0),
            ("furthest_day", 1, 3, DAY, None),
            ("furthest_day", 2, 7, DAY, None),
            ("total_distance", 1, None, None, 16 * KM_PER_DEGREE),
            ("max_speed", 1, 3, DAY, 0.0),
            ("max_speed", 2, 7, DAY, 7 * KM_PER_DEGREE),
        ],
    )


def test_report_without_points(spark, tmp_path):
    table = trajectory_report(spark, write_files(tmp_path, a=[HEADER_LINE])).as_table()
    expected = [
        ("shift_timezone", 1, None, None, 0.0),
        ("total_distance", 1, None, None, None),
    ]
    assert_rows(table, expected)


def test_report_command_writes_each_metric(spark, logger_folder, tmp_path):
    options = [
        "--offset-hours",
        "-10.5",
        "--radius-km",
        "12742",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["report", logger_folder, *options])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/total_distance"), [(32 * KM_PER_DEGREE,)]
    )
    prev_day = date(2022, 5, 31)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/furthest_day"),
        [(3, prev_day), (7, prev_day)],
    )


def test_load_command_quarantines_invalid_lines_with_line_numbers(
    spark, logger_folder, tmp_path
):
    cli.main(["load", logger_folder, f"{tmp_path}/store"])
    write_files(Path(logger_folder), c=[HEADER_LINE, "", "1,2", line(point(1, NOON))])
    cli.main(["load", logger_folder, f"{tmp_path}/store"])
    tables = CsvLoad(spark, f"{tmp_path}/store")
    quarantine_df = with_file_basename(tables.quarantine.read()).drop("raw_line")
    assert_rows(quarantine_df, [("headless", 1, "bad_header"), ("c", 3, "malformed")])
    assert tables.points.read().count() == 107


def test_list_and_run_commands(spark, awkward_dir, capsys):
    cli.main(["list"])
    cli.main(["run", "top_active_users", awkward_dir])
    stdout = capsys.readouterr().out
    assert "stream_trips" in stdout and "|n_days|" in stdout
    with pytest.raises(SystemExit, match="no stored tables"):
        cli.main(["run", "trips", awkward_dir, "--store", "anywhere"])
