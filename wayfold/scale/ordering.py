"""Window functions for ordered groups of any size.

Spark processes each window partition in a single task. This module range-partitions large groups
into chunks instead and applies the window per chunk. A table with one row per chunk propagates the
last row and the running total across chunk boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wayfold.scale.scratch import materialize
from wayfold.scale.skew import max_group_rows, split_oversized_groups

_CHUNK_KEYS = ["_group", "_piece"]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _split_into_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return range-partitioned rows with ``_group`` and ``_piece``, and the partition count."""
    # Range bounds are non-deterministic, so materialize the chunks before anything reads them.
    # Structs with null fields compare equal in a join, which lets null keys form groups.
    group_key = F.struct(*keys) if keys else F.lit(0)
    n_partitions = max(1, math.ceil(df.count() / max_group_rows(df.sparkSession)))
    partitioned = df.repartitionByRange(n_partitions, *keys, *order)
    chunks = partitioned.withColumns(
        {"_group": group_key, "_piece": F.spark_partition_id()}
    )
    return materialize(chunks, "pieces"), n_partitions


def _join_by_chunk(
    chunks: DataFrame, chunk_summary: DataFrame, n_partitions: int
) -> DataFrame:
    """Join each chunk to its summary row, keeping every range in its own partition.

    The hint forces a sort-merge join. If ``chunks`` were broadcast, the join and the subsequent
    window would inherit the partitioning of ``chunk_summary``, which is one task per group.
    """
    joined = chunks.join(chunk_summary.hint("merge"), _CHUNK_KEYS)
    return joined.repartitionById(n_partitions, "_piece")


def _cross_chunk_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_piece")


def _running_total_over_chunks(
    chunks: DataFrame,
    n_partitions: int,
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    totals = chunks.groupBy(_CHUNK_KEYS).agg(F.sum(value).alias("_total"))
    offset = F.coalesce(
        F.sum("_total").over(preceding_frame(_cross_chunk_window())), F.lit(0)
    )
    chunk_running_total = F.sum(value).over(
        cumulative_frame(Window.partitionBy(_CHUNK_KEYS).orderBy(*order))
    )
    return (
        _join_by_chunk(
            chunks, totals.select(*_CHUNK_KEYS, offset.alias("_earlier")), n_partitions
        )
        .withColumn(output_col, F.col("_earlier") + chunk_running_total)
        .drop("_earlier", *_CHUNK_KEYS)
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[str],
    value: Column,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of ``value``, per ``keys`` or globally. ``order`` must have no ties."""
    df = materialize(df, "unordered")
    if df.count() > max_group_rows(df.sparkSession):
        return _running_total_over_chunks(
            *_split_into_chunks(df, keys, order), order, value, output_col
        )
    window = Window.partitionBy(*keys or [F.lit(0)]).orderBy(*order)
    return df.withColumn(output_col, F.sum(value).over(cumulative_frame(window)))


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, per ``keys`` or globally. ``order`` must have no ties."""
    return with_running_total(df, order, F.lit(1), output_col, keys)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    keep: Column,
    bounded: bool = False,
) -> DataFrame:
    """Add the ``carry`` columns of the previous row in each group as ``prev_*`` lag columns.

    Also adds ``paired``, the result of the non-null predicate ``keep`` on the two rows, and
    ``pair_no``, the running count of paired rows in the group. Regular groups need one shuffle;
    only oversized groups are split into chunks. Set ``bounded`` to skip the size scan when group
    sizes are known to be bounded.
    """
    regular_df, oversized_df = (
        (df, None) if bounded else split_oversized_groups(df, keys)
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    pairs = (
        regular_df.withColumns(
            {f"prev_{name}": F.lag(name).over(window) for name in carry}
        )
        .withColumn("paired", keep)
        .withColumn("pair_no", F.count_if("paired").over(cumulative_frame(window)))
    )
    if oversized_df is None:
        return pairs
    return pairs.unionByName(
        _with_previous_row_chunked(oversized_df, keys, order, carry, keep)
    )


def _with_previous_row_chunked(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    keep: Column,
) -> DataFrame:
    # A row ID lets duplicates span chunks. Materializing keeps it stable across retries.
    df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id()), "oversized"
    )
    order = [*order, "_row"]
    chunks, n_partitions = _split_into_chunks(df, keys, order)

    lag_struct = F.struct(*carry)
    last_rows = chunks.groupBy(_CHUNK_KEYS).agg(
        F.max_by(lag_struct, F.struct(*order)).alias("_last")
    )
    boundary_rows = last_rows.select(
        *_CHUNK_KEYS, F.lag("_last").over(_cross_chunk_window()).alias("_previous")
    )
    chunk_window = Window.partitionBy(_CHUNK_KEYS).orderBy(*order)
    pairs = (
        _join_by_chunk(chunks, boundary_rows, n_partitions)
        .withColumn(
            "_previous", F.coalesce(F.lag(lag_struct).over(chunk_window), "_previous")
        )
        .withColumns({f"prev_{name}": F.col("_previous")[name] for name in carry})
        .withColumn("paired", keep)
    )
    numbered = _running_total_over_chunks(
        pairs, n_partitions, order, F.col("paired").cast("int"), "pair_no"
    )
    return numbered.drop("_previous", "_row")
