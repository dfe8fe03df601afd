"""Build a curated point table and quarantine all rejected logger rows."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions.clock import (
    LOCAL_OFFSET_S,
    date_from_epoch_seconds,
    epoch_seconds,
    parse_seconds,
)
from wayfold.functions.columns import finite
from wayfold.functions.geo import CURRENT_POSITION
from wayfold.operators.curation import (
    find_duplicate_user_days,
    detect_cold_start_outliers,
)
from wayfold.operators.fixes import (
    FIX_COLUMNS,
    build_daily_tracks,
    has_user_and_valid_position,
    with_steps,
)
from wayfold.operators.movement import daily_movement
from wayfold.operators.points import USER_DAY_KEYS, local_points
from wayfold.operators.quality import position_spikes
from wayfold.scale.scratch import materialize, materialize_bucketed
from wayfold.scale.skew import split_oversized_groups, compute_num_partitions
from wayfold.sources.published import publishing

# In order of precedence: each row is assigned the first matching outcome.
OUTCOMES = ("unusable", "repeated", "copied", "false_first", "spike", "kept")


class StagedDays(NamedTuple):
    """Logger rows staged in scratch tables, with ``utc_s`` and ``local_date`` added."""

    # Bucketed by user-day: all rows of normal-sized days, plus deduplicated fixes of oversized days.
    rows: DataFrame
    # Duplicate and unusable rows from oversized days.
    surplus: DataFrame
    # The same data split by user-day size, for steps that need complete days.
    ordinary: DataFrame
    oversized: DataFrame | None


def stage_days(raw: DataFrame, offset_s: int = LOCAL_OFFSET_S) -> StagedDays:
    """Parse, shuffle and materialise the logger rows once, so later steps do not rescan ``raw``."""
    utc_s = parse_seconds("utc_date", "utc_time")
    parsed = raw.withColumn("utc_s", utc_s)
    parsed = parsed.withColumn(
        "local_date", date_from_epoch_seconds(F.col("utc_s") + offset_s)
    )
    # Pass the date as an expression so it is parsed only for the rows used to estimate group sizes.
    ordinary, oversized = split_oversized_groups(
        parsed, ["user_id", date_from_epoch_seconds(utc_s + offset_s)]
    )
    if oversized is not None:
        # Materialise row IDs to keep them stable across retries. They also distinguish duplicates.
        with_ids = oversized.withColumn("row_id", F.monotonically_increasing_id())
        oversized = materialize(with_ids, "numbered-rows")
    rows, rejected = _deduplicate_oversized_days(ordinary, oversized)
    rows = _bucket_by_user_day(rows, compute_num_partitions(raw))
    ordinary = rows if oversized is None else rows.filter("row_id IS NULL")
    return StagedDays(rows, rejected, ordinary, oversized)


def classify_rows(
    raw: DataFrame, offset_s: int = LOCAL_OFFSET_S, staged: StagedDays | None = None
) -> DataFrame:
    """Return every logger row with an added ``outcome`` column.

    A row is ``unusable`` if it lacks a valid user, time or position, and ``repeated`` if another
    row was selected as the fix for its user and second. A fix is ``copied`` if its day duplicates
    that of a lower user ID, and ``false_first`` if it is a cold-start outlier. Spike detection
    runs once on the remaining fixes.

    Full rows are shuffled only once, into user-day buckets, and the quality flags are joined to
    them. Pass an existing :func:`stage_days` result as ``staged`` to reuse it.
    """
    staged = staged or stage_days(raw, offset_s)
    fixes = staged.rows.filter(_is_usable() & ~F.col("repeated"))
    fixes = fixes.withColumn("local_s", F.col("utc_s") + offset_s).select(FIX_COLUMNS)

    def collect_seconds_by_day(outliers: DataFrame, name: str) -> DataFrame:
        utc_s = epoch_seconds("utc_ts").cast("bigint")
        days = outliers.groupBy(
            "user_id", date_from_epoch_seconds(utc_s + offset_s).alias("local_date")
        )
        return days.agg(F.collect_list(utc_s).alias(name))

    def is_flagged_in(name: str) -> Column:
        return F.array_contains(name, F.col("utc_s"))

    duplicate_days = find_duplicate_user_days(fixes, bucketed=True).filter(
        "user_id != first_user_id"
    )
    duplicate_days = duplicate_days.select(*USER_DAY_KEYS, F.lit(True).alias("copied"))
    cold_starts = collect_seconds_by_day(
        detect_cold_start_outliers(fixes, bucketed=True), "false_first"
    )
    flags = materialize(
        duplicate_days.join(cold_starts, USER_DAY_KEYS, "full"), "wrong-fixes"
    ).hint("merge")
    reject_reason = F.when(F.col("copied"), "copied").when(
        is_flagged_in("false_first"), "false_first"
    )
    remaining = fixes.join(flags, USER_DAY_KEYS, "left").filter(reject_reason.isNull())
    spikes = position_spikes(remaining, bucketed=True)
    spikes = materialize(collect_seconds_by_day(spikes, "spikes"), "spikes").hint(
        "merge"
    )

    unusable = F.when(~_is_usable(), "unusable")
    repeated = F.when(F.col("repeated"), "repeated")
    spike = F.when(is_flagged_in("spikes"), "spike")
    outcome = F.coalesce(unusable, repeated, reject_reason, spike, F.lit("kept"))
    return (
        staged.rows.join(flags, USER_DAY_KEYS, "left")
        .join(spikes, USER_DAY_KEYS, "left")
        .select(*raw.columns, outcome.alias("outcome"))
        .union(staged.surplus.select(*raw.columns, unusable.otherwise("repeated")))
    )


def _is_usable() -> Column:
    return (has_user_and_valid_position() & F.col("utc_s").isNotNull()).eqNullSafe(True)


def _dedup_order() -> list[Column]:
    """Return the sort keys for deduplicating usable rows per user and second; the first row is kept."""
    tiebreakers = map(finite, ("altitude_ft", "serial_day"))
    return [
        *map(F.col, CURRENT_POSITION),
        *(F.coalesce(value, F.lit(math.inf)) for value in tiebreakers),
    ]


def _deduplicate_oversized_days(
    ordinary: DataFrame, oversized: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate oversized days. Return their fixes unioned with ``ordinary``, and the rejected rows."""
    if oversized is None:
        return ordinary, ordinary.limit(0)
    usable = oversized.filter(_is_usable())
    unusable = oversized.filter(~_is_usable())
    first_row_id = F.min_by("row_id", F.struct(*_dedup_order(), "row_id")).alias(
        "row_id"
    )
    fix_ids = usable.groupBy("utc_s", "user_id").agg(first_row_id).select("row_id")
    fixes, duplicates = (
        usable.join(fix_ids, "row_id", how) for how in ("semi", "anti")
    )
    return ordinary.unionByName(
        fixes, allowMissingColumns=True
    ), duplicates.unionByName(unusable)


def _bucket_by_user_day(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket rows by user-day, flagging all but the first per user and second as ``repeated``."""
    window = Window.partitionBy(USER_DAY_KEYS).orderBy(
        "utc_s", ~_is_usable(), *_dedup_order()
    )
    is_duplicate = F.lag("utc_s").over(window).eqNullSafe(F.col("utc_s"))
    flagged = rows.repartition(n_buckets, *USER_DAY_KEYS).withColumn(
        "repeated", is_duplicate
    )
    return materialize_bucketed(
        flagged, "rows-by-day", n_buckets, USER_DAY_KEYS, ["utc_s"]
    )


def curate_archive(
    raw: DataFrame, root: str, offset_s: int = LOCAL_OFFSET_S
) -> DataFrame:
    """Overwrite ``root/points`` and ``root/quarantine``, and return a per-user report.

    The report counts the written rows by outcome. ``raw_km`` is the distance computed from all
    input rows, and ``clean_km`` is the distance computed from the kept rows.
    """
    spark = raw.sparkSession
    staged = stage_days(raw, offset_s)
    classified = classify_rows(raw, offset_s, staged)

    def publish_table(rows: DataFrame, name: str) -> DataFrame:
        with publishing(spark, f"{root}/{name}") as staging_path:
            rows.write.parquet(staging_path)
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    quarantine = publish_table(classified.filter("outcome != 'kept'"), "quarantine")
    points = publish_table(
        classified.filter("outcome = 'kept'").drop("outcome"), "points"
    )

    # Every curated point is a fix and yields exactly one row, so these rows also give the kept count.
    steps = with_steps(build_daily_tracks(local_points(points, offset_s), bounded=True))
    clean_distances = steps.selectExpr(
        "user_id", "'kept' AS outcome", "distance_km AS clean_km"
    )
    raw_distances = _compute_raw_movement(staged, offset_s).selectExpr(
        "user_id", "distance_km AS raw_km"
    )
    report_rows = quarantine.select("user_id", "outcome")
    for distances in (clean_distances, raw_distances):
        report_rows = report_rows.unionByName(distances, allowMissingColumns=True)
    return report_rows.groupBy("user_id").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in OUTCOMES
        ),
        *(F.zeroifnull(F.sum(name)).alias(name) for name in ("raw_km", "clean_km")),
    )


def _compute_raw_movement(staged: StagedDays, offset_s: int) -> DataFrame:
    """The daily movement by all logger rows. Ordinary days are measured in their buckets."""
    # Spark recognises bucketing only on the stored date column, so use it instead of the derived one.
    points = local_points(
        staged.ordinary.withColumnRenamed("local_date", "stored_date"), offset_s
    )
    movement = daily_movement(
        points.withColumn("local_date", F.col("stored_date")), bounded=True
    )
    if staged.oversized is None:
        return movement
    return movement.unionByName(
        daily_movement(local_points(staged.oversized, offset_s))
    )
