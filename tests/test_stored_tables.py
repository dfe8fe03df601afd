"""Tests for stored tables and for the failure recovery and idempotency of loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    Stopped,
    after,
    assert_matches_sql,
    assert_rows,
    point,
    run_sql,
    setting,
    stopping_at_write,
    write_tables,
)
from wayfold.loads.csv_load import CsvLoad
from wayfold.loads.point_store import DailySummaryStore, PointStore
from wayfold.plans import loads
from wayfold.plans.common_sql import UTC_TS
from wayfold.sources.stored import StoredTable
from wayfold.sources.tables import read_table


def test_upserts_and_deletes_with_null_keys(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, value string")

    table = StoredTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df((1, "a"), (2, "a"), (None, "a")))
    snapshot = table.read()
    assert table.retired_folders() == []
    table.upsert(make_df((None, "b"), (3, "b")), removed=make_df((1, None)))
    table.upsert(make_df((3, None)), removed=make_df((2, None), (9, None)))
    assert_rows(table.read(), [(None, "b"), (3, None)])

    table.upsert(make_df((1, "d")))
    assert_rows(table.read(), [(None, "b"), (3, None), (1, "d")])
    assert len(table.retired_folders()) == 3
    assert_rows(snapshot, [(1, "a"), (2, "a"), (None, "a")])


def test_replayed_batch_overwrites_its_rows_and_failed_batch_is_not_committed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayfold.sources.stored.FOLD_EVERY", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id, value in [(0, 0), (1, 10), (1, 11), (2, 20), (3, 30), (3, 31)]:
        table.append(spark.range(value, value + 1), batch_id)
    with stopping_at_write(1), pytest.raises(Stopped):
        table.append(spark.range(40, 41), 4)
    assert_rows(table.read(), [(0,), (11,), (20,), (31,)])
    assert table.last_batch_id() == 3


def test_compaction_limits_layer_count_and_skips_base_layer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wayfold.sources.stored.FOLD_EVERY", 2)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(batch_id,) for batch_id in range(13)])
    versions = {int(file.split("layer=")[1][:10]) for file in table.read().inputFiles()}
    assert versions == {1, 8, 12, 13}


def test_upsert_rewrites_only_affected_partitions_and_read_is_single_scan(
    spark, tmp_path, capsys
):
    def make_df(value, *months):
        rows = [
            (date(2024, month, day), value)
            for month in months
            for day in range(value, 3)
        ]
        return spark.createDataFrame(rows, "day date, value int")

    table = StoredTable(spark, str(tmp_path), ["day"], filed_by="day")
    table.replace(make_df(1, 1, 2))
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(2, 2, 3))
    assert [row.value for row in table.read().orderBy("day").collect()] == [
        1,
        1,
        1,
        2,
        2,
    ]
    assert [
        "2024-01" in file for file in files_before & set(table.read().inputFiles())
    ] == [True]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_read_days_excludes_rows_deleted_from_partitioned_table(spark, tmp_path):
    schema = "user_id bigint, local_date date"
    df = spark.createDataFrame([(1, date(2024, 1, 5)), (2, date(2024, 1, 5))], schema)
    table = StoredTable(spark, str(tmp_path), ["user_id"], filed_by="local_date")
    table.replace(df)
    table.upsert(df.limit(0), removed=df.filter("user_id = 1"))
    assert_rows(table.read_days(df), [(2, date(2024, 1, 5))])


@pytest.mark.parametrize("keys", [["key"], ["key", "day"]])
def test_upsert_keeps_null_dates_and_duplicates_and_accepts_empty_input(
    spark, tmp_path, keys
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, day date, value string")

    first = date(2024, 1, 1)
    last = date(2024, 1, 31)
    epoch = date(1970, 1, 1)
    table = StoredTable(spark, str(tmp_path), keys, filed_by="day")
    table.replace(make_df())
    table.upsert(make_df())
    table.upsert(
        make_df((None, None, "a"), (None, epoch, "a"), (1, first, "a"), (2, first, "a"))
    )
    changed = [(None, None, "b"), (1, first, "b"), (1, first, "b"), (2, last, "b")]
    table.upsert(make_df(*changed))
    table.upsert(make_df())
    unchanged = [(None, epoch, "a")] + [(2, first, "a")] * ("day" in keys)
    assert_rows(table.read(), changed + unchanged)


def test_read_days_prunes_month_partitions(spark, tmp_path):
    schema = "user_id bigint, local_date date"
    requested = [(1, date(2024, 1, 5)), (None, date(2024, 1, 6)), (2, None)]
    excluded = [(2, date(2024, 1, 5)), (1, date(2024, 2, 5)), (1, None)]
    table = StoredTable(spark, str(tmp_path), filed_by="local_date")
    table.replace(spark.createDataFrame(requested + excluded, schema))
    [february_file] = tmp_path.glob("layers/*/local_month=2024-02/*.parquet")
    # Deliberately corrupt the file so the read fails unless its partition is pruned.
    february_file.write_bytes(b"not parquet")
    assert_rows(table.read_days(spark.createDataFrame(requested, schema)), requested)


@pytest.mark.parametrize("stop_at", [2, 3])
def test_retried_csv_load_ingests_each_file_once(spark, awkward_dir, tmp_path, stop_at):
    lines = read_table(spark, awkward_dir, "gps_csv_lines")
    loader = CsvLoad(spark, str(tmp_path))
    loader.load(lines.filter("file_id = 0"))
    with stopping_at_write(stop_at), pytest.raises(Stopped):
        loader.load(lines.filter("file_id IN (0, 1, 3)"))
    loader.load(lines)
    ledger = loader.load(lines)

    assert_matches_sql(ledger, awkward_dir, loads.LOAD_CSV_WITH_QUARANTINE_SQL)
    loaded = loader.points.read().select("file_id", F.lit("loaded").alias("outcome"))
    stored = loaded.union(loader.quarantine.read().select("file_id", "outcome"))
    assert_rows(
        stored.groupBy("file_id", "outcome").count(),
        ledger.filter("outcome != 'skipped'"),
    )
    assert loader.quarantine.read().drop("outcome").exceptAll(lines).isEmpty()


def test_export_overwrites_previous_output(spark, awkward_dir, sample_dir, tmp_path):
    loads.export_local_points(spark, sample_dir, str(tmp_path))
    report = loads.export_local_points(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(report, awkward_dir, loads.EXPORT_LOCAL_POINTS_SQL)
    assert len(list(tmp_path.glob("local_month=*"))) == report.count()
    assert list(tmp_path.glob("_replaced/*/local_month=*/*.parquet"))
    expected_sql = f"""
        SELECT * EXCLUDE (utc_date, utc_time) REPLACE (serial_day + 8 / 24 AS serial_day),
               {UTC_TS} + INTERVAL 8 HOUR AS local_ts, local_ts::DATE AS local_date
        FROM gps_points"""
    exported = spark.read.parquet(str(tmp_path))
    assert_matches_sql(exported.drop("local_month"), awkward_dir, expected_sql)


def test_upload_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    store = PointStore(spark, str(tmp_path))
    uploads = read_table(spark, awkward_dir, "gps_uploads")
    store.build(read_table(spark, awkward_dir, "gps_points"))
    store.merge(uploads.filter("upload_id % 3 = 2"))
    with stopping_at_write(2), pytest.raises(Stopped):
        store.merge(uploads)
    store.merge(uploads.filter("upload_id % 3 >= 1"))
    store.merge(uploads.filter("upload_id % 3 <= 1"))

    assert_matches_sql(store.read(), awkward_dir, loads.UPSERT_UPLOADED_POINTS_SQL)
    quarantines = {
        "gps_points": store.archive_quarantine,
        "gps_uploads": store.upload_quarantine,
    }
    for name, quarantine in quarantines.items():
        rejected = run_sql(
            awkward_dir, f"FROM {name} WHERE user_id IS NULL OR {UTC_TS} IS NULL"
        )
        assert_rows(quarantine.read(), rejected)


def test_refresh_interrupted_after_merge_recomputes_only_changed_days(
    spark, awkward_dir, tmp_path
):
    summary = DailySummaryStore(spark, str(tmp_path))
    summary.build(read_table(spark, awkward_dir, "gps_points"))
    with stopping_at_write(3), pytest.raises(Stopped):
        summary.refresh(read_table(spark, awkward_dir, "gps_uploads"))
    assert summary.read().filter("refreshed").isEmpty()

    result = loads.refresh_user_day_summary(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(result, awkward_dir, loads.REFRESH_USER_DAY_SUMMARY_SQL)
    written = spark.read.parquet(str(max(tmp_path.glob("summary/layers/*"))))
    assert (
        written.filter("refreshed").count()
        == result.filter("refreshed").count()
        < result.count()
    )
    months = written.groupBy("local_month").agg(F.max("refreshed").alias("touched"))
    assert all(month.touched for month in months.collect())


def test_summary_handles_skewed_days_with_duplicate_and_null_rows(
    spark, tiny_tasks, tmp_path
):
    # Synthetic data: every row is duplicated; some have a null position, user or date, or all nulls.
    rows = [
        point(user_id, after(NOON, second), second / 1000 if second % 7 else None)
        for user_id in (1, 2, None)
        for second in range(100)
    ]
    rows += [point(1, NOON, utc_date=None), dict.fromkeys(rows[0])] * 50
    uploads = [
        row | {"upload_id": n, "received_at": NOON} for n, row in enumerate(rows[150:])
    ]
    data_dir = write_tables(tmp_path, gps_points=rows * 2, gps_uploads=uploads)
    result = loads.refresh_user_day_summary(spark, data_dir, f"{tmp_path}/store")
    assert_matches_sql(result, data_dir, loads.REFRESH_USER_DAY_SUMMARY_SQL)
    assert_rows(result.select("n_points", "refreshed"), [(100, False), (100, True)])
