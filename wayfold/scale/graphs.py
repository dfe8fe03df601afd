"""Connected components and PageRank on edge tables with ``bigint`` node IDs.

Both algorithms partition the graph into blocks of bounded size, solve each block locally with NumPy
and use Spark to exchange results between blocks. Movement data is spatially local, so most edges
stay within a block and far fewer shuffles are needed than with one hop per shuffle.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.scale.ordering import with_running_total
from wayfold.scale.scratch import materialize
from wayfold.scale.skew import max_group_rows

logger = logging.getLogger(__name__)

# Number of cross-block PageRank passes to run in one Spark job before extrapolating.
_PASSES_PER_JOB = 8
_WALK_SCHEMA = "block bigint, node bigint, age int, walkers double, visits double"


def _compute_block_size(edges: DataFrame) -> int:
    """Return the number of edges per block. Edge rows are narrow, so more of them fit in a task."""
    return 10 * max_group_rows(edges.sparkSession)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` linked to another by ``src`` and ``dst``.

    The root is an arbitrary node of the component. Each pass merges every node into the
    minimum-rank node reachable within a block. Ranks are rehashed on each pass, so the graph
    shrinks by a constant factor even along a chain. The first pass uses all cores regardless of
    graph size; only later passes may coalesce the remaining edges into a single block.
    """
    root_mappings = []
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = materialize(_to_undirected_edges(edges), "edges")
        n_blocks = max(
            1 if root_mappings else n_cores,
            math.ceil(edges.count() / _compute_block_size(edges)),
        )
        ranks = {
            f"{endpoint}_rank": F.xxhash64(endpoint, F.lit(len(root_mappings)))
            for endpoint in ("src", "dst")
        }
        if n_blocks == 1:
            blocks = edges.coalesce(1)
        else:
            blocks = edges.repartitionByRange(n_blocks, "src", "dst")
        roots = (
            blocks.withColumns(ranks)
            .mapInArrow(_find_block_roots, "node bigint, root bigint, rank bigint")
            .groupBy("node")
            .agg(F.min_by("root", "rank").alias("root"))
        )
        root_mappings.append(materialize(roots, "roots"))
        if n_blocks == 1:
            break
        edges = _replace_nodes_with_roots(
            _replace_nodes_with_roots(edges, "src", root_mappings[-1]),
            "dst",
            root_mappings[-1],
        )

    roots = root_mappings.pop()
    while root_mappings:
        roots = materialize(
            _replace_nodes_with_roots(root_mappings.pop(), "root", roots), "roots"
        )
    return roots


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _replace_nodes_with_roots(
    rows: DataFrame, node_col: str, roots: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined = rows.join(roots.toDF(node_col, "_new"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_new", node_col)).select(
        rows.columns
    )


def _find_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]),
        return_index=True,
        return_inverse=True,
    )
    ranks = np.concatenate([edges["src_rank"], edges["dst_rank"]])[first_indices]
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parent], "rank": ranks[parent]})


def page_rank(
    links: DataFrame, region_size: int, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over ``src, dst, weight``, returning ``node, n_in, n_out, score``.

    A random walk starts at every node and terminates instead of teleporting; scores are the
    normalised ``visits``. In each pass, a block propagates its residual mass (``walkers``) until it
    decays or leaves the block. Each range of ``region_size`` consecutive node IDs forms one block,
    or several if it has too many edges.

    Mass that cycles between blocks converges slowly, so every few passes the intermediate states
    are combined to minimise the residual (reduced rank extrapolation). Iteration stops when the
    residual is at most ``tolerance`` times the total visits.
    """
    links = materialize(links, "links")
    nodes = materialize(_partition_nodes_into_blocks(links, region_size), "nodes")
    sources = nodes.select(F.col("node").alias("src"), "n_out", "block")
    targets = nodes.select(
        F.col("node").alias("dst"), F.col("block").alias("dst_block")
    )
    transition_prob = (damping * F.col("weight") / F.col("n_out")).alias("share")
    links = links.join(sources, "src").join(targets, "dst")
    links = materialize(
        links.select("src", "dst", "block", "dst_block", transition_prob), "links"
    )
    n_partitions = math.ceil(links.count() / _compute_block_size(links))
    n_partitions = max(n_partitions, links.sparkSession.sparkContext.defaultParallelism)
    links_by_block = links.repartition(n_partitions, "block").groupBy("block")

    state = nodes.withColumns({"walkers": F.lit(1.0), "visits": F.lit(0.0)})
    n_passes = 0
    while True:
        walk_states = state.select(
            "block", "node", F.lit(0).alias("age"), "walkers", "visits"
        )
        for _ in range(_PASSES_PER_JOB):
            states_by_block = walk_states.repartition(n_partitions, "block").groupBy(
                "block"
            )
            walk_states = states_by_block.cogroup(links_by_block).applyInArrow(
                _propagate_within_block, _WALK_SCHEMA
            )
        state, residual, total_visits = _select_lowest_residual_state(walk_states)
        n_passes += _PASSES_PER_JOB
        if residual <= tolerance * total_visits:
            logger.info("PageRank converged after %d passes", n_passes)
            scores = state.select(
                "node", (F.col("visits") / total_visits).alias("score")
            )
            return nodes.drop("block").join(scores, "node")


def _partition_nodes_into_blocks(links: DataFrame, region_size: int) -> DataFrame:
    """Compute weighted in- and out-degrees and assign nodes to size-bounded blocks in ID order."""
    outgoing = links.select(F.col("src").alias("node"), F.col("weight").alias("n_out"))
    incoming = links.select(F.col("dst").alias("node"), F.col("weight").alias("n_in"))
    nodes = (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node", F.expr(f"node DIV {region_size}").alias("region"))
        .agg(
            F.zeroifnull(F.sum("n_in")).alias("n_in"),
            F.zeroifnull(F.sum("n_out")).alias("n_out"),
            (F.count("n_out") + 1).alias("load"),
        )
    )
    block_id = F.xxhash64(
        "region", F.floor(F.col("load_so_far") / _compute_block_size(links))
    )
    nodes_with_load = with_running_total(
        nodes, ["node"], F.col("load"), "load_so_far", keys=["region"]
    )
    return nodes_with_load.select("node", "n_in", "n_out", block_id.alias("block"))


def _propagate_within_block(rows: pa.Table, links: pa.Table) -> pa.Table:
    """Propagate the latest residual through a block, keeping ``rows`` with ``age`` incremented."""
    age = rows["age"].to_numpy()
    current_block = rows["block"][0].as_py()
    latest_rows = rows.filter(age == 0)
    node_id_arrays = latest_rows["node"], links["src"], links["dst"]
    nodes = np.unique(np.concatenate(node_id_arrays))
    latest_idx, src_idx, dst_idx = (
        np.searchsorted(nodes, ids) for ids in node_id_arrays
    )
    block_ids = np.full(len(nodes), current_block)
    transition_prob = links["share"].to_numpy()
    block_ids[dst_idx] = links["dst_block"]
    is_local = block_ids == current_block

    total_mass = np.zeros(len(nodes))
    residual = np.bincount(latest_idx, latest_rows["walkers"], len(nodes))
    threshold = np.finfo(float).eps * np.abs(residual).sum()
    while np.abs(residual).sum() > threshold:
        total_mass += residual
        residual = np.bincount(dst_idx, transition_prob * residual[src_idx], len(nodes))
    new_cols = [
        block_ids,
        nodes,
        np.zeros(len(nodes), age.dtype),
        total_mass * ~is_local,
        total_mass * is_local,
    ]
    history_cols = [
        age + 1 if name == "age" else rows[name] for name in rows.column_names
    ]
    return pa.concat_tables(
        pa.table(cols, names=rows.column_names) for cols in (history_cols, new_cols)
    )


def _select_lowest_residual_state(
    walk_states: DataFrame,
) -> tuple[DataFrame, float, float]:
    """Return the lower-residual state (latest or extrapolated), its residual and total visits."""
    ages = range(_PASSES_PER_JOB + 1)
    age_col = F.col("age")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0.0))

    history = walk_states.groupBy("block", "node").agg(
        F.array(*(sum_if("walkers", age_col == age) for age in ages)).alias("walkers"),
        F.array(*(sum_if("visits", age_col >= age) for age in ages)).alias("visits"),
    )
    history = materialize(history, "walks")
    dot_products = (
        f"coalesce(sum(walkers[{i}] * walkers[{j}]), 0)" for i in ages for j in ages
    )
    gram = np.reshape(history.selectExpr(*dot_products).first(), (len(ages), len(ages)))
    # Solve for the weights that minimise the least-squares residual, subject to summing to 1.
    scale = 1 / np.sqrt(gram.diagonal().clip(1e-100))
    scaled_gram = gram * np.outer(scale, scale) + 1e-14 * np.eye(len(ages))
    weights = scale * np.linalg.solve(scaled_gram, scale)

    def combine_states(coefficients: np.ndarray) -> dict[str, Column]:
        terms = list(enumerate(coefficients.tolist()))
        return {
            name: sum(F.col(name)[i] * w for i, w in terms)
            for name in ("walkers", "visits")
        }

    candidates = combine_states(np.eye(len(ages))[0]), combine_states(
        weights / weights.sum()
    )
    totals = (
        F.array(F.sum(F.abs(state["walkers"])), F.sum(state["visits"]))
        for state in candidates
    )
    totals = np.nan_to_num(np.array(history.agg(*totals).first(), float))
    best_idx = totals[:, 0].argmin()
    return history.withColumns(candidates[best_idx]), *totals[best_idx].tolist()
