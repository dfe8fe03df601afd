"""Detection of groups that are too large for one task, and skew-resistant joins.

Group sizes are estimated from a small sample. Estimates only select the execution strategy for a
group: every strategy processes all of its rows and produces the same result.
"""

import math
from collections.abc import Sequence
from typing import Literal

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.scale.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.wayfold.maxGroupRows"

# Well above a GPS logger's daily output at one point per second.
DEFAULT_MAX_GROUP_ROWS = 120_000
MAX_LISTED_GROUPS = 10_000
MAX_BROADCAST_ROWS = 500_000

_FULL_GROUPS_PER_TASK = 4


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def compute_num_partitions(rows: DataFrame, n_rows: int | None = None) -> int:
    """Return a partition count that keeps the number of rows per partition bounded.

    Triggers a count unless ``n_rows`` is provided.
    """
    spark = rows.sparkSession
    n_groups = math.ceil(
        (rows.count() if n_rows is None else n_rows) / max_group_rows(spark)
    )
    n_cores = spark.sparkContext.defaultParallelism
    return max(2, min(n_groups, n_cores), math.ceil(n_groups / _FULL_GROUPS_PER_TASK))


def repartition_by_day(
    rows: DataFrame, day: Column, keys: Sequence[str], days: DataFrame
) -> DataFrame:
    """Split rows into equal, size-bounded partitions in ``day`` order, adding the ID as ``_task``.

    Large days are split by ``keys``. Row counts come from one scan of ``days``, whose only column
    holds each row's date, whereas ``repartitionByRange`` would compute full rows to sample them.
    """

    def to_epoch_day(date: Column) -> Column:
        return F.zeroifnull(F.unix_date(date))

    # Safe to collect: there is one row per date, regardless of input size.
    by_day = days.toDF("date").groupBy(to_epoch_day(F.col("date")).alias("_day"))
    day_counts = by_day.agg(F.count("*").alias("_size")).toArrow().sort_by("_day")
    day_counts = day_counts.append_column(
        "_end", pc.cumulative_sum(day_counts["_size"])
    )
    n_rows = pc.sum(day_counts["_size"]).as_py() or 1
    n_partitions = compute_num_partitions(rows, n_rows)

    row_offset = F.col("_end") - F.col("_size") + F.pmod(F.xxhash64(*keys), "_size")
    return (
        rows.withColumn("_day", to_epoch_day(day))
        .join(
            F.broadcast(rows.sparkSession.createDataFrame(day_counts)), "_day", "left"
        )
        .select(
            *rows.columns,
            F.zeroifnull(row_offset * n_partitions / n_rows).cast("int").alias("_task"),
        )
        .repartitionById(n_partitions, "_task")
    )


def _groups_above(
    rows: DataFrame, keys: Sequence[Column | str], limit: int, error: float
) -> DataFrame:
    """Return keys estimated to exceed ``limit`` rows, with ``load`` as a multiple of the limit.

    ``error`` is the relative standard error of the estimate for a group at the limit.
    """
    fraction = min(1.0, 1 / (limit * error**2))
    load = F.count("*") / (fraction * limit)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(load.alias("load"))
        .filter("load > 1")
    )


def split_oversized_groups(
    rows: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups and the rows of oversized groups (None if there are none).

    Eagerly scans the keys once. If there are too many oversized groups to collect, all rows are
    treated as oversized.
    """
    key_hash = F.xxhash64(*keys)
    oversized_groups = _groups_above(
        rows, [key_hash.alias("key")], max_group_rows(rows.sparkSession), error=0.05
    )
    oversized_hashes = [row.key for row in oversized_groups.take(MAX_LISTED_GROUPS + 1)]
    if not oversized_hashes:
        return rows, None
    is_oversized = (
        key_hash.isin(oversized_hashes)
        if len(oversized_hashes) <= MAX_LISTED_GROUPS
        else F.lit(True)
    )
    return rows.filter(~is_oversized), rows.filter(is_oversized)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count fixed-width ``rows`` and hint a broadcast join if small, else a sort-merge join."""
    return (
        F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows.hint("merge")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table aggregated by the same ``keys``, which may be skewed.

    Adaptive query execution only splits a hot key if both sides come directly from a shuffle.
    Without the rebalance, the task that aggregates a key would also join all rows for that key.
    """
    return rows.join(lookup_df.hint("rebalance"), list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Shuffle join rows to a lookup table with one row per ``key``, salting hot keys.

    A key's salt count is its row count divided by the average partition size, rounded up. Each
    row's salt is derived from its input partition ID, so duplicate rows are distributed too.
    """
    key_hash = F.xxhash64(key).alias("code")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_key = F.ceil(F.count("*") * n_partitions / max(1, rows.count())).alias(
        "shares"
    )
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_keys = F.broadcast(
        materialize(
            rows.groupBy(key_hash).agg(salts_per_key).filter("shares > 1"), "hot-keys"
        )
    )
    n_salts = F.coalesce("shares", F.lit(1))

    def add_salt(df: DataFrame, struct_name: str, salt: Column) -> DataFrame:
        packed = df.select(
            key_hash, F.col(key).alias("key"), F.struct("*").alias(struct_name)
        )
        return packed.join(hot_keys, "code", "left").select(
            "key", struct_name, salt.alias("salt")
        )

    left = add_salt(rows, "row", F.pmod(F.spark_partition_id(), n_salts))
    right = add_salt(lookup_df, "summary", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    lookup_cols = (
        F.col("summary")[name].alias(name) for name in lookup_df.drop(key).columns
    )
    return left.join(right.hint("merge"), ["key", "salt"], how).select(
        "row.*", *lookup_cols
    )


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Join a lookup table of one fixed-width row per ``key``: broadcast if small, else salted."""
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key)
    return salted_join(rows, lookup_df, key)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[Column | str], stripes_per_group: int = 100
) -> DataFrame | None:
    """Return the hot join keys that :func:`tiled_join` must salt, or None if there are none.

    The cost of a many-to-many join is quadratic in a key's row count, so the threshold is the group
    size limit divided by ``stripes_per_group``. Fewer, larger salt buckets replicate fewer rows.
    """
    rows_per_salt = max(2, max_group_rows(rows.sparkSession) // stripes_per_group)
    hot_keys = _groups_above(rows, keys, rows_per_salt, error=0.25).dropna()
    hot_keys = materialize(
        hot_keys.withColumn("_stripes", F.ceil("load")).drop("load"), "crowded"
    )
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Shuffle join on ``keys``, salting hot keys on both sides (fragment-and-replicate join).

    Each side of a hot key is hashed into salt buckets, and every left bucket is joined to every
    right bucket exactly once. A left join can therefore emit an unmatched row once per empty right
    bucket; follow it with an aggregation that ignores nulls.
    """
    if hot_keys is None:
        return left.join(right.hint("merge"), list(keys), how)

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        n_salts = F.coalesce("_stripes", F.lit(1))
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), n_salts))
            .withColumn(other_salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1)))
            .drop("_stripes")
        )

    left = salt_and_replicate(left, "_left", "_right")
    right = salt_and_replicate(right, "_right", "_left")
    return left.join(right.hint("merge"), [*keys, "_left", "_right"], how).drop(
        "_left", "_right"
    )
