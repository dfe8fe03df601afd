"""Find spatially similar daily tracks with an exact Jaccard similarity join.

Each user-day is represented by its set of grid cells. Identical sets share one ``shape`` ID, so
duplicates are compared only once. Candidates come from prefix and positional filtering: with cells
ordered by ascending frequency, two similar sets must share a cell early enough to reach the
required overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Joining only on prefix cells keeps frequent cells, such as busy junctions, out of the join. Each
candidate pair is then verified against the full sets.

Most sets that share a cell overlap very little. A bitmap filter prunes those pairs inside the join,
so they are never shuffled (Sandes et al., "Bitmap Filter", 2020). Each cell flips one bit, so the
Hamming distance between two bitmaps is at most the size of the sets' symmetric difference, and the
filter has no false negatives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.operators.fixes import build_daily_tracks
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import find_hot_keys, lookup_join, tiled_join

# Prevents floating-point error from raising a threshold that is exactly an integer cell count.
_EPSILON = 1e-9

# One column per 64-bit word of the bitmap.
_BITMAP_COLUMNS = [f"bits_{word_index}" for word_index in range(8)]


def similar_day_tracks(
    points: DataFrame,
    min_jaccard: float = 0.5,
    min_cells: int = 10,
    cells_per_degree: int = 500,
) -> DataFrame:
    """Return user-day pairs, lower key first, with cell set similarity of at least ``min_jaccard``."""
    daily_cells = (
        build_daily_tracks(points)
        .groupBy(USER_DAY_KEYS)
        .agg(
            F.sort_array(F.collect_set(grid.encode_cell_id(cells_per_degree))).alias(
                "cells"
            )
        )
        .filter(F.size("cells") >= min_cells)
    )
    daily_cells = materialize(daily_cells, "footprints")
    cell_sets = daily_cells.select("cells").distinct()
    cell_sets = materialize(
        cell_sets.withColumn("shape", F.monotonically_increasing_id()), "shapes"
    )
    days = daily_cells.join(cell_sets, "cells").select(
        "shape", F.struct(*USER_DAY_KEYS).alias("day")
    )
    other_days = days.toDF("other_shape", "other_day")

    matches = _find_similar_cell_sets(cell_sets, min_jaccard).join(days, "shape")
    day_a = F.least("day", "other_day")
    day_b = F.greatest("day", "other_day")
    return (
        tiled_join(
            matches,
            other_days,
            ["other_shape"],
            find_hot_keys(other_days, ["other_shape"]),
        )
        .filter(
            (F.col("shape") != F.col("other_shape"))
            | (F.col("day") < F.col("other_day"))
        )
        .select(
            day_a["user_id"].alias("user_a"),
            day_a["local_date"].alias("date_a"),
            day_b["user_id"].alias("user_b"),
            day_b["local_date"].alias("date_b"),
            "n_shared",
            "n_union",
            (F.col("n_shared") / F.col("n_union")).alias("jaccard"),
        )
    )


def _required_overlap(size: Column, other_size: Column, min_jaccard: float) -> Column:
    """Return the minimum intersection size for sets of these sizes to reach ``min_jaccard``."""
    return (size + other_size) * (min_jaccard / (1 + min_jaccard)) - _EPSILON


def _find_similar_cell_sets(cell_sets: DataFrame, min_jaccard: float) -> DataFrame:
    """Return each pair of similar cell sets once, including self-pairs."""
    size = F.size("cells")
    other_size = F.size("other_cells")
    n_shared = F.col("n_shared")
    verified_pairs = (
        _generate_candidate_pairs(cell_sets, min_jaccard)
        .join(cell_sets, "shape")
        .join(cell_sets.toDF("other_cells", "other_shape"), "other_shape")
        .withColumn(
            "n_shared", F.size(F.array_intersect("cells", "other_cells")).cast("bigint")
        )
        .filter(n_shared >= _required_overlap(size, other_size, min_jaccard))
        .select(
            "shape",
            "other_shape",
            n_shared,
            (size + other_size - n_shared).alias("n_union"),
        )
    )
    return verified_pairs.union(cell_sets.select("shape", "shape", size, size))


def _bitmap_aggregates() -> dict[str, Column]:
    """Return window aggregates that build each ``shape``'s bitmap words from its ``cell`` rows."""
    bit_index = F.pmod(F.hash("cell"), 64 * len(_BITMAP_COLUMNS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    word_index = F.shiftright(bit_index, 6)
    cell_set_window = Window.partitionBy("shape")
    return {
        name: F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).over(
            cell_set_window
        )
        for i, name in enumerate(_BITMAP_COLUMNS)
    }


def _generate_candidate_pairs(cell_sets: DataFrame, min_jaccard: float) -> DataFrame:
    size = F.col("size")
    other_size = F.col("other_size")
    remaining = F.col("remaining")
    cells = cell_sets.select(
        "shape", F.size("cells").alias("size"), F.explode("cells").alias("cell")
    )
    frequency_window = Window.partitionBy("shape").orderBy(F.desc("count"), "cell")
    # "remaining" counts this cell and all more frequent ones: an upper bound on the overlap from here.
    probe_prefixes = (
        lookup_join(cells, cells.groupBy("cell").count(), ["cell"])
        .withColumn("remaining", F.row_number().over(frequency_window))
        .withColumns(_bitmap_aggregates())
        .filter(remaining >= size * min_jaccard - _EPSILON)
        .select("cell", "shape", "size", "remaining", *_BITMAP_COLUMNS)
    )
    probe_prefixes = materialize(probe_prefixes, "rare-cells")
    index_prefixes = probe_prefixes.filter(
        remaining >= _required_overlap(size, size, min_jaccard)
    )
    index_prefixes = index_prefixes.toDF(
        "cell", *(f"other_{name}" for name in probe_prefixes.columns[1:])
    )

    same_size_and_lower_id = (other_size == size) & (
        F.col("other_shape") < F.col("shape")
    )
    min_overlap = _required_overlap(size, other_size, min_jaccard)
    positional_filter = F.least(remaining, "other_remaining") >= min_overlap
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    bitmap_filter = size + other_size - hamming_distance >= 2 * min_overlap
    return (
        tiled_join(
            probe_prefixes,
            index_prefixes,
            ["cell"],
            find_hot_keys(probe_prefixes, ["cell"], stripes_per_group=20),
        )
        .filter(
            ((other_size < size) | same_size_and_lower_id)
            & positional_filter
            & bitmap_filter
        )
        .select("shape", "other_shape")
        .distinct()
    )
