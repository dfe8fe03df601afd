"""Tests for physical plan properties and the helpers that distribute skewed groups across tasks."""

import os
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, setting
from wayfold.plans import catalog
from wayfold.scale import skew
from wayfold.scale.ordering import with_row_number, with_previous_row
from wayfold.scale.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    releasing_scratch,
    new_scratch_path,
)

# Expected shuffles per job. Only each job's first shuffle moves as many rows as there are points.
SHUFFLE_COUNTS = {
    "shift_timezone": 0,
    "daily_point_counts": 1,
    "top_active_users": 2,
    "segment_speeds": 1,
    "daily_distance": 1,
    "user_day_summary": 1,
    "clean_fixes": 1,
    "position_spikes": 1,
    "smooth_tracks": 1,
    "resample_tracks": 1,
    "user_profile": 2,
    "trips": 2,
    "trip_motion_profile": 2,
    "grid_heatmap": 3,
    "radius_of_gyration": 4,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        with setting(spark, "spark.sql.adaptive.enabled", "false"):
            catalog.get_jobs()[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "n_shuffles"), SHUFFLE_COUNTS.items())
def test_main_plan_has_expected_shuffles_single_scan_and_no_python_udfs(
    plan_of, name, n_shuffles
):
    plan = plan_of(name)
    assert plan.count("- Exchange ") == n_shuffles and plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    ["nearest_place", "place_visits", "user_encounters", "distance_by_travel_mode"],
)
def test_proximity_joins_are_equi_joins(plan_of, name):
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", ["weekly_distance_leaders", "frequent_locations"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<user_id:bigint,serial_day:double>" in plan_of(
        "busy_weeks"
    )


def test_skewed_group_of_duplicate_rows_is_split_across_tasks(spark):
    row_id = F.col("id")
    df = spark.range(1_200_000).select(
        F.when(row_id % 3 > 0, row_id % 1000).alias("key"), F.lit(7).alias("value")
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        pairs_df = with_previous_row(
            df, ["key"], ["value"], ["value"], F.isnotnull("prev_value")
        )
        hot_key_df = pairs_df.withColumn("task", F.spark_partition_id()).filter(
            F.isnull("key")
        )
        task_stats = hot_key_df.groupBy("task").agg(
            F.count("*").alias("n"), F.sum("pair_no").alias("total")
        )
        task_stats = task_stats.collect()
    assert sum(task.total for task in task_stats) == sum(range(400_000))
    assert (
        sum(task.n for task in task_stats) == 400_000
        and max(task.n for task in task_stats) < 220_000
    )


def test_split_groups_respect_row_limit_and_are_not_broadcast(spark, capsys):
    df = spark.range(400_000).select(F.lit(1).alias("key"), F.lit(7).alias("value"))
    pairs_df = with_previous_row(
        df, ["key"], ["value"], ["value"], F.isnotnull("prev_value")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1g"):
        task_counts_df = pairs_df.groupBy(F.spark_partition_id()).agg(
            F.count("pair_no").alias("n")
        )
        assert (
            max(task.n for task in task_counts_df.collect())
            < 1.25 * skew.DEFAULT_MAX_GROUP_ROWS
        )
        task_counts_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("name", ["user_day_summary", "trips", "stay_points"])
def test_building_plan_scans_group_keys_once(spark, sample_dir, monkeypatch, name):
    scan_calls, original_scan = [], skew._groups_above
    monkeypatch.setattr(
        skew,
        "_groups_above",
        lambda *args, **kwargs: scan_calls.append(args)
        or original_scan(*args, **kwargs),
    )
    catalog.get_jobs()[name](spark, sample_dir)
    assert len(scan_calls) == 1


def test_releasing_scratch_deletes_only_tables_written_in_scope(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with releasing_scratch(spark):
        scoped_path = (
            materialize(existing_df, "inside").inputFiles()[0].removeprefix("file://")
        )
        assert os.path.exists(scoped_path)
    assert not os.path.exists(scoped_path) and existing_df.count() == 3


def test_all_rows_are_treated_as_oversized_above_max_listed_groups(
    spark, tiny_tasks, monkeypatch
):
    df = spark.range(130).select(F.floor(F.col("id") / 50).alias("key"))
    assert [
        split_df.count() for split_df in skew.split_oversized_groups(df, ["key"])
    ] == [30, 100]
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", 1)
    assert [
        split_df.count() for split_df in skew.split_oversized_groups(df, ["key"])
    ] == [0, 130]


def test_tiled_join_distributes_hot_key_and_preserves_all_pairs(spark, tiny_tasks):
    left_df = spark.range(30).withColumn("key", F.greatest("id", F.lit(20)))
    right_df = left_df.toDF("other", "key").hint("merge")
    joined_df = skew.tiled_join(
        left_df, right_df, ["key"], skew.find_hot_keys(left_df, ["key"])
    )
    assert_rows(joined_df, left_df.join(right_df, "key"))
    hot_key_partitions_df = (
        joined_df.select("key", F.spark_partition_id()).distinct().filter("key = 20")
    )
    assert hot_key_partitions_df.count() == 8


def test_lookup_join_splits_hot_key_across_tasks(spark):
    df = spark.range(90_000).withColumn("key", F.greatest("id", F.lit(30_000)))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.shuffle.partitions", "40"),
    ):
        joined_df = skew.lookup_join(
            df.repartition(8), df.groupBy("key").count(), ["key"]
        )
        hot_key_df = joined_df.select("*", F.spark_partition_id().alias("task")).filter(
            "count > 1"
        )
        assert len({row.task for row in hot_key_df.collect()}) > 1


def test_salted_join_fallback_distributes_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    df = spark.range(0, 9000, 1, 10).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "30"),
    ):
        joined_df = skew.broadcast_or_salted_join(df, df.groupBy("key").count(), "key")
        actual = joined_df.select("key", "count", F.spark_partition_id()).collect()
    assert Counter(count for _, count, _ in actual) == {1: 6000, 3000: 3000}
    assert (
        max(
            Counter(
                partition_id for key, _, partition_id in actual if key == -1
            ).values()
        )
        <= 900
    )


def test_salted_left_join_preserves_all_rows_and_columns(spark):
    rows = [(key, 7, "own") for key in [*["hot"] * 20, "rare", "unknown", *[None] * 10]]
    df = spark.createDataFrame(rows, "host string, salt int, row string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("rare", 2), ("x", 3)], "host string, code int"
    )
    joined_df = skew.salted_join(df, lookup_df, "host", "left")
    assert joined_df.columns == ["host", "salt", "row", "code"]
    expected_codes = {"hot": 1, "rare": 2}
    assert Counter(joined_df.collect()) == Counter(
        (*row, expected_codes.get(row[0])) for row in rows
    )
    assert skew.salted_join(df.limit(0), lookup_df, "host").isEmpty()


def test_row_numbers_are_consecutive_across_group_splits(spark, tiny_tasks):
    df = spark.range(500).select(-F.col("id"), F.nullif(F.col("id") % 2, F.lit(0)))
    numbered_df = with_row_number(
        df.toDF("rank", "key"), ["rank"], "row_no", keys=["key"]
    )
    assert_rows(numbered_df, [(-n, n % 2 or None, 250 - n // 2) for n in range(500)])


def make_stub_session(master: str, **settings: str) -> SimpleNamespace:
    """Build a stub SparkSession, since a process can have only one active SparkContext."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf={"spark.app.id": "app", **settings}, sparkContext=context
    )


def test_scratch_path_requires_shared_directory_on_cluster():
    cluster_session = make_stub_session(
        "yarn", **{CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/wayfold-app/x-"
    )
    local_session = make_stub_session("local[2]")
    assert os.path.isdir(
        new_scratch_path(local_session, "x").partition("/wayfold-app/")[0]
    )
    assert local_session.sparkContext.getCheckpointDir() is None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_session("yarn"), "x")
