"""Approximate aggregations using fixed-size, mergeable sketches where exact results are costly."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.clock import format_month
from wayfold.functions.geo import is_valid_position
from wayfold.operators.fixes import has_user_and_valid_position
from wayfold.operators.points import USER_DAY_KEYS
from wayfold.scale.scratch import materialize


def approx_speed_quantiles(speeds: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate each user's p50, p95 and p99 segment speed to within ``rank_error``."""
    percentiles = (50, 95, 99)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        "speed_kmh", probabilities, math.ceil(1 / rank_error)
    )
    return speeds.groupBy("user_id").agg(
        F.count("*").alias("n_segments"),
        *(
            quantiles[index].alias(f"p{percentile}_kmh")
            for index, percentile in enumerate(percentiles)
        ),
    )


def approx_coverage(
    points: DataFrame, cells_per_degree: int = 1000, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct users, user-days and grid cells per local month, year and ``all`` time.

    A single scan builds monthly HyperLogLog sketches, which are merged for the longer periods.
    The standard error is about ``2 ** (-precision_bits / 2)``, under 1 percent by default.
    """
    sketch_keys = {
        "est_users": F.col("user_id"),
        "est_user_days": F.xxhash64(*USER_DAY_KEYS),
        "est_cells": grid.encode_cell_id(cells_per_degree),
    }
    monthly_sketches = (
        points.filter(has_user_and_valid_position())
        .groupBy(F.trunc("local_date", "month").alias("month"))
        .agg(
            F.count("local_date").alias("n_points"),
            *(
                F.hll_sketch_agg(key, precision_bits).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
        .filter(F.col("n_points") > 0)
    )
    month = format_month("month")
    periods = F.explode(F.array(month, F.substring_index(month, "-", 1), F.lit("all")))
    return (
        monthly_sketches.withColumn("time_span", periods)
        .groupBy("time_span")
        .agg(
            F.sum("n_points").alias("n_points"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_keys
            ),
        )
    )


def approx_busiest_cells(
    points: DataFrame,
    min_share: float = 0.001,
    error: float = 0.0001,
    cells_per_degree: int = 1000,
) -> DataFrame:
    """Find grid cells with at least ``min_share`` of the ``n_total`` points with valid positions.

    ``est_points`` undercounts by at most ``error * n_total``. There are no false negatives, but
    cells within that margin below the threshold may be included. Each task emits a Misra-Gries
    heavy-hitters sketch of ``1 / error`` counters, regardless of cell cardinality.
    """
    sketch_partition = partial(_sketch_frequent_cells, n_counters=math.ceil(1 / error))
    counters = (
        points.filter(is_valid_position())
        .select(grid.encode_cell_id(cells_per_degree).alias("cell"))
        .mapInArrow(sketch_partition, "cell bigint, n_points bigint")
        .groupBy("cell")
        .agg(F.sum("n_points").alias("est_points"))
    )
    counters = materialize(counters, "cell-counters")
    is_heavy_hitter = F.col("est_points") >= F.col("n_total") * (min_share - error)
    return (
        counters.withColumn("n_total", counters.agg(F.sum("est_points")).scalar())
        .filter(F.col("cell").isNotNull() & is_heavy_hitter)
        .select(
            *grid.decode_cell_id(cells_per_degree, F.col("cell")),
            "est_points",
            "n_total",
        )
    )


def _sketch_frequent_cells(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Misra-Gries counters, plus a null cell with the residual point count."""
    cells = counts = np.empty(0, dtype=np.int64)
    n_seen = 0
    for batch in batches:
        n_seen += len(batch)
        cells, inverse = np.unique(
            np.concatenate([cells, batch["cell"]]), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, np.ones(len(batch)))).astype(
            np.int64
        )
        if len(cells) > n_counters:
            counts -= np.partition(counts, -n_counters - 1)[-n_counters - 1]
            cells = cells[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch(
        {
            "cell": pa.array([*cells, None], pa.int64()),
            "n_points": np.append(counts, n_seen - counts.sum()),
        }
    )
