"""Sessionize consecutive fixes into runs, such as trips and visits, spanning any number of days.

Runs are aggregated in two stages: first into one *partial run* per day, then across days. Only the
partial aggregates are shuffled by user, never the individual fixes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.operators.fixes import track_window
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.ordering import preceding_frame, cumulative_frame


def aggregate_partial_runs(
    fixes: DataFrame,
    is_run_start: Column,
    *aggregates: Column,
    keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per run and day, with ``start_s``, ``end_s``, ``n_fixes`` and ``aggregates``.

    A run starts at each fix where ``is_run_start`` is true. ``opened_s`` is that fix's time, or
    null for a partial run that continues from the previous day.
    """
    run_start_s = F.max(F.when(is_run_start, F.col("utc_s"))).over(
        cumulative_frame(track_window(*keys))
    )
    return (
        fixes.withColumn("opened_s", run_start_s)
        .groupBy(*USER_DAY_KEYS, *keys, "opened_s")
        .agg(
            F.min("utc_s").alias("start_s"),
            F.max("utc_s").alias("end_s"),
            F.count("*").alias("n_fixes"),
            *aggregates,
        )
    )


def merge_partial_runs(
    partial_runs: DataFrame, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial runs into one row per run: ``start_s``, ``end_s``, ``n_fixes``, ``aggregates``."""
    user_window = Window.partitionBy("user_id", *keys).orderBy("start_s")
    return (
        partial_runs.withColumn(
            "opened_s", F.max("opened_s").over(cumulative_frame(user_window))
        )
        .groupBy("user_id", *keys, "opened_s")
        .agg(
            F.max("end_s").alias("end_s"),
            F.sum("n_fixes").alias("n_fixes"),
            *aggregates,
        )
        .withColumnRenamed("opened_s", "start_s")
    )


def with_run_start_fix(
    fixes: DataFrame, is_run_start: Column, *columns: str
) -> DataFrame:
    """Add ``opening``, a struct with ``utc_s`` and ``columns`` from the run's first fix."""
    start_fix = F.when(is_run_start, F.struct("utc_s", *columns))
    user_window = Window.partitionBy("user_id").orderBy("local_date")
    previous_starts = (
        fixes.groupBy(USER_DAY_KEYS)
        .agg(F.max(start_fix).alias("latest"))
        .select(
            *USER_DAY_KEYS,
            F.max("latest").over(preceding_frame(user_window)).alias("carried"),
        )
    )
    same_day_start = F.max(start_fix).over(cumulative_frame(track_window()))
    return (
        fixes.join(previous_starts.hint("merge"), USER_DAY_KEYS)
        .withColumn("opening", F.coalesce(same_day_start, "carried"))
        .drop("carried")
    )
