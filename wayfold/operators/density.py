"""Exact density clustering (DBSCAN) of positions, avoiding all-pairs comparison in dense areas.

Space is partitioned into cubes small enough that all rows in a cube are neighbours (Gan and Tao,
"DBSCAN Revisited", 2015). All rows of a *dense* cube are therefore core rows of one cluster, and a
sparse cube has few enough rows to enumerate their neighbours. The remaining step is to check
whether neighbouring dense cubes have any pair of rows within the radius.

Rows are aggregated into distinct positions, weighted by row count. A *box* is the bounding box of
the positions in a cube or in one of its subdivisions.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.functions import grid
from wayfold.functions.geo import (
    EARTH_RADIUS_M,
    CURRENT_POSITION,
    haversine_m,
    position,
)
from wayfold.scale.graphs import connected_components
from wayfold.scale.ordering import with_row_number
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import lookup_join, max_group_rows

# With a smaller radius, global cube ids would not fit in 64 bits.
MIN_RADIUS_M = 12.0


def cluster_by_density(
    df: DataFrame, id_columns: Sequence[str], radius_m: float, min_neighbours: int
) -> DataFrame:
    """Return each row's ``id_columns``, ``core`` flag and ``cluster_no``.

    A row is core if at least ``min_neighbours`` rows, itself included, lie within ``radius_m``.
    Connected core rows form clusters, numbered from 1 in order of their lowest core row id. Other
    rows are assigned the lowest cluster number among their core neighbours, or null if none exist.
    """
    if radius_m < MIN_RADIUS_M:
        raise ValueError(f"radius_m must be at least {MIN_RADIUS_M}")
    side_m = (radius_m - grid.TOLERANCE_M) / math.sqrt(3)
    df = materialize(
        df.select(*id_columns, F.struct(*CURRENT_POSITION).alias("at")), "cluster-rows"
    )
    positions = materialize(_aggregate_by_position(df, id_columns, side_m), "spots")
    box_pairs = materialize(
        _find_neighbouring_boxes(_compute_bounding_boxes(positions), side_m, radius_m),
        "box-pairs",
    )

    is_sparse = F.col("a.weight") < min_neighbours
    neighbours = materialize(
        _join_positions_within_radius(box_pairs.filter(is_sparse), positions, radius_m),
        "neighbours",
    )
    non_core = (
        neighbours.groupBy("at")
        .agg(F.sum("other_weight").alias("n_neighbours"))
        .filter(F.col("n_neighbours") < min_neighbours)
    )
    core = materialize(
        positions.join(non_core, "at", "anti").select("at", "cube", "lowest"), "core"
    )
    core_neighbours = neighbours.join(
        core.select(F.col("at").alias("other_at")), "other_at", "semi"
    )

    dense_pairs = box_pairs.filter(
        ~is_sparse
        & (F.col("b.weight") >= min_neighbours)
        & (F.col("a.cube") < F.col("b.cube"))
    )
    edges = core_neighbours.join(core, "at", "semi").select("cube", "other_cube")
    edges = edges.unionByName(
        _find_dense_cube_edges(dense_pairs, positions, side_m, radius_m)
    )

    candidates = core.select("at", "cube", F.lit(True).alias("core")).union(
        core_neighbours.select("at", "other_cube", F.lit(False))
    )
    assignments = (
        candidates.join(_assign_cluster_numbers(core, edges), "cube")
        .groupBy("at")
        .agg(F.max("core").alias("core"), F.min("cluster_no").alias("cluster_no"))
    )
    return lookup_join(df, assignments, ["at"], "left").select(
        *id_columns, F.coalesce("core", F.lit(False)).alias("core"), "cluster_no"
    )


def _aggregate_by_position(
    df: DataFrame, id_columns: Sequence[str], side_m: float
) -> DataFrame:
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_M / side_m) + 1
    x, y, z = (F.col("box")[axis] for axis in grid.AXES)
    return (
        df.groupBy("at")
        .agg(F.count("*").alias("weight"), F.min(F.struct(*id_columns)).alias("lowest"))
        .withColumn("point", grid.to_cartesian(position("at.")))
        .withColumn("box", grid.cube("point", side_m))
        .withColumn("cube", (x * cubes_per_axis + y) * cubes_per_axis + z)
    )


def _compute_bounding_boxes(positions: DataFrame, *keys: str) -> DataFrame:
    """Return each box's counts, ``low`` and ``high`` corners and a sample position, ``witness``."""
    return positions.groupBy("cube", "box", *keys).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("n_spots"),
        F.min("at").alias("witness"),
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in grid.AXES)).alias(
            "low"
        ),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in grid.AXES)).alias(
            "high"
        ),
    )


def _boxes_within_radius(radius_m: float) -> Column:
    a, b = F.col("a"), F.col("b")
    x, y, z = (
        F.greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], F.lit(0)
        )
        for axis in grid.AXES
    )
    return F.sqrt(x * x + y * y + z * z) <= radius_m + grid.TOLERANCE_M


def _find_neighbouring_boxes(
    boxes: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Return ordered box pairs ``a``, ``b`` within ``radius_m``. Geometry bounds the fan-out."""
    search_radius_m = radius_m + side_m
    left = boxes.select(F.struct("*").alias("a"))
    left = grid.explode_nearby_cubes(
        left, "a.low", 2 * search_radius_m, search_radius_m
    )
    right = boxes.select(
        F.struct("*").alias("b"), grid.cube("low", 2 * search_radius_m).alias("cube")
    )
    return (
        left.join(right, "cube").filter(_boxes_within_radius(radius_m)).select("a", "b")
    )


def _select_box_pair_keys(box_pairs: DataFrame) -> DataFrame:
    return box_pairs.select(
        F.col("a.box").alias("box"), F.col("b.box").alias("other_box")
    )


def _join_positions_within_radius(
    box_pairs: DataFrame, positions: DataFrame, radius_m: float
) -> DataFrame:
    """Join each position in box ``a`` to every position in box ``b`` within ``radius_m``."""
    other_positions = positions.select(
        *(F.col(name).alias(f"other_{name}") for name in positions.columns)
    )
    return (
        _select_box_pair_keys(box_pairs)
        .join(positions, "box")
        .join(other_positions, "other_box")
        .filter(haversine_m(position("at."), position("other_at.")) <= radius_m)
        .select("at", "cube", "other_at", "other_cube", "other_weight")
    )


def _find_dense_cube_edges(
    pairs: DataFrame, positions: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Return dense ``cube``, ``other_cube`` pairs with a pair of positions within ``radius_m``.

    Comparing ``witness`` positions resolves most box pairs, and small boxes are compared
    exhaustively. The rest are subdivided, and only pairs still within the radius are checked again.
    """
    edge_columns = ["cube", "other_cube"]
    edge_dfs = []
    while True:
        pairs = pairs.withColumns(
            {"cube": F.col("a.cube"), "other_cube": F.col("b.cube")}
        )
        witnesses_in_range = (
            haversine_m(position("a.witness."), position("b.witness.")) <= radius_m
        )
        n_comparisons = F.col("a.n_spots").cast("double") * F.col("b.n_spots")
        is_small = (n_comparisons <= max_group_rows(positions.sparkSession)) | (
            side_m < grid.TOLERANCE_M
        )
        matches = _join_positions_within_radius(
            pairs.filter(~witnesses_in_range & is_small), positions, radius_m
        )
        edge_dfs.append(
            pairs.filter(witnesses_in_range)
            .select(edge_columns)
            .union(matches.select(edge_columns))
        )

        unresolved = pairs.filter(~witnesses_in_range & ~is_small)
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        edge_dfs[-1] = materialize(edge_dfs[-1].distinct(), "dense-links")
        side_m /= 4
        pairs, positions = _subdivide_boxes(
            unresolved.join(edge_dfs[-1], edge_columns, "anti"),
            positions,
            side_m,
            radius_m,
        )


def _subdivide_boxes(
    pairs: DataFrame, positions: DataFrame, side_m: float, radius_m: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the boxes in ``pairs`` to ``side_m``; return the new pairs and their positions."""
    parents = _select_box_pair_keys(pairs)
    parent_boxes = parents.select(F.explode(F.array("box", "other_box")).alias("box"))
    positions = positions.join(parent_boxes, "box", "semi")
    positions = positions.withColumns(
        {"parent": F.col("box"), "box": grid.cube("point", side_m)}
    )
    positions = materialize(positions, "spots")
    children = _compute_bounding_boxes(positions, "parent").select(
        "parent", F.struct("*")
    )
    pairs = (
        parents.join(children.toDF("box", "a"), "box")
        .join(children.toDF("other_box", "b"), "other_box")
        .filter(_boxes_within_radius(radius_m))
        .select("a", "b")
    )
    return materialize(pairs, "box-pairs"), positions


def _assign_cluster_numbers(core: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign a ``cluster_no`` to every ``cube`` that contains a core position."""
    components = connected_components(edges.toDF("src", "dst")).toDF("cube", "root")
    cubes = (
        core.groupBy("cube")
        .agg(F.min("lowest").alias("lowest"))
        .join(components, "cube", "left")
        .withColumn("root", F.coalesce("root", "cube"))
    )
    clusters = cubes.groupBy("root").agg(F.min("lowest").alias("lowest"))
    numbered = with_row_number(clusters, ["lowest"], "cluster_no")
    return cubes.join(numbered, "root").select("cube", "cluster_no")
