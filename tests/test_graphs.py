"""Tests for connected components and PageRank on single-block and multi-block graphs."""

import math
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_rows, setting
from wayfold.plans.spatial import cell_flow_rank
from wayfold.scale.graphs import connected_components, page_rank
from wayfold.scale.skew import MAX_GROUP_ROWS_SETTING


@pytest.fixture(params=["100000", "4"], ids=["one block", "blocks of forty edges"])
def blocks(request, spark):
    with setting(spark, MAX_GROUP_ROWS_SETTING, request.param):
        yield


def test_connected_components_on_chain_star_and_random_edges(spark, blocks):
    rng = random.Random(5)
    chain = rng.sample(range(-150, 150), 300)
    edges = list(zip(chain, chain[1:])) + [
        (2**63 - 1, leaf) for leaf in range(1000, 1150)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    edges_by_node = brute_force.group_rows_by(
        edges + [edge[::-1] for edge in edges], lambda edge: edge[0]
    )
    expected = brute_force.components(
        edges_by_node, lambda node: [dst for _, dst in edges_by_node[node]]
    )

    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (9999, 9999)], "src bigint, dst bigint"
    )
    rows_by_root = brute_force.group_rows_by(
        connected_components(edges_df).collect(), lambda row: row.root
    )
    assert (
        sorted(({row.node for row in rows} for rows in rows_by_root.values()), key=min)
        == expected
    )


def test_small_graph_is_contracted_in_parallel_before_final_single_task_pass(
    spark, monkeypatch
):
    chain_df = spark.range(2000).selectExpr("id AS src", "id + 1 AS dst")
    original_map_in_arrow = type(chain_df).mapInArrow
    pass_stats = []

    def spy_map_in_arrow(df, *args):
        pass_stats.append((df.rdd.getNumPartitions(), df.count()))
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(chain_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    component_sizes = Counter(
        row.root for row in connected_components(chain_df).collect()
    )
    assert list(component_sizes.values()) == [2001]
    assert pass_stats == [(4, 2000), (1, 3)]


def test_page_rank_with_cycles_and_dangling_nodes(spark, blocks):
    rng = random.Random(6)
    edge_weights = Counter(
        (src, src + rng.choice([-2, -1, 1, 3])) for src in list(range(30)) * 3
    )
    edge_weights.update([(100, 101), (101, 100), (5, 100)])
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "src bigint, dst bigint, weight bigint",
    )
    expected = brute_force.page_rank(edge_weights, damping=0.5)
    ranks_df = page_rank(edges_df, region_size=64, damping=0.5)
    assert_rows(ranks_df, [(node, *row) for node, row in expected.items()])


def test_page_rank_converges_quickly_with_cross_block_cycles(spark, caplog):
    edge_weights = Counter([(1, 2), (2, 1), (3, 4), (4, 5), (5, 3), (6, 3), (6, 1)])
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edge_weights], "src long, dst long, weight long"
    )
    with caplog.at_level("INFO", "wayfold.scale.graphs"):
        ranks_df = page_rank(edges_df, region_size=1)
    assert_rows(
        ranks_df,
        [(node, *row) for node, row in brute_force.page_rank(edge_weights).items()],
    )
    assert caplog.records[-1].args[0] <= 16


def test_cell_flow_rank_matches_brute_force(spark, data_dir):
    def get_cell(trip, endpoint):
        return tuple(
            math.floor(trip[f"{endpoint}_{axis}"] * 100)
            for axis in ("latitude", "longitude")
        )

    edges = [
        (get_cell(trip, "start"), get_cell(trip, "end"))
        for trip in brute_force.table(data_dir, "FROM trips")
    ]
    expected = brute_force.page_rank(
        Counter(edge for edge in edges if edge[0] != edge[1])
    )
    assert_rows(
        cell_flow_rank(spark, data_dir),
        [(*cell, *row) for cell, row in expected.items()],
    )
