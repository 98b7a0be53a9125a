"""Algorithms for weighted, directed graphs, given as edge lists with `source`, `target` and `weight` columns.

For a zone graph, the expensive step is aggregating billions of trips into edges; the graph itself has only
a few hundred nodes. Each algorithm therefore runs on the driver when the adjacency matrix is within the
local row limit, and falls back to iterative joins otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from farehouse.operators.sizing import (
    LOCAL_ROWS_SETTING,
    broadcast_if_small,
    collect_if_small,
    get_row_limit,
)
from farehouse.scratch import eager_checkpoint


class AdjacencyMatrix(NamedTuple):
    """A small graph as sorted node ids and a dense weight matrix, with NaN for missing edges."""

    nodes: np.ndarray
    weights: np.ndarray


def collect_matrix_if_small(edges: DataFrame) -> AdjacencyMatrix | None:
    """Collect checkpointed edges into a matrix, or return None if its cell count exceeds the local row limit."""
    table = collect_if_small(edges)
    if table is None:
        return None
    sources = table["source"].to_numpy()
    targets = table["target"].to_numpy()
    nodes = np.union1d(sources, targets)
    if len(nodes) ** 2 > get_row_limit(edges.sparkSession, LOCAL_ROWS_SETTING):
        return None
    weights = np.full((len(nodes), len(nodes)), np.nan)
    weights[nodes.searchsorted(sources), nodes.searchsorted(targets)] = table[
        "weight"
    ].to_numpy()
    return AdjacencyMatrix(nodes, weights)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each `node` with its total `weight_out` and `weight_in`, and its PageRank `score`.

    From a dangling node (one with no outgoing edges), the random walk teleports uniformly to any node.
    """
    edges = eager_checkpoint(edges)
    nodes = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        .groupBy("node")
        .agg(expr("sum(weight_out) AS weight_out"), expr("sum(weight_in) AS weight_in"))
    )
    matrix = collect_matrix_if_small(edges)
    if matrix is None:
        return _distributed_page_rank(
            edges, eager_checkpoint(nodes), damping, tolerance
        )
    weights = np.nan_to_num(matrix.weights)
    transitions = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    # Teleportation is uniform, including from dangling nodes, so it only scales the solution.
    raw_scores = np.linalg.solve(
        np.eye(len(transitions)) - damping * transitions.T, np.ones(len(transitions))
    )
    scores = pa.table({"node": matrix.nodes, "score": raw_scores / raw_scores.sum()})
    return nodes.join(edges.sparkSession.createDataFrame(scores), "node")


def _distributed_page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    transitions = eager_checkpoint(
        edges.join(nodes, expr("source = node")).selectExpr(
            "node", "target", "weight / weight_out AS chance"
        )
    )
    num_nodes = nodes.count()
    scores = nodes.select(
        "node", lit(0.0).alias("followed"), lit(1 / num_nodes).alias("score")
    )
    delta = 1.0
    while delta > tolerance:
        inflow = transitions.join(scores, "node").selectExpr(
            "target AS node", f"{damping}D * chance * score AS inflow"
        )
        updated = eager_checkpoint(
            inflow.unionByName(scores, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                expr("coalesce(sum(inflow), 0) AS followed"),
                expr("max(followed) AS before"),
            )
        )
        total_inflow, delta = updated.selectExpr(
            "sum(followed)", "sum(abs(followed - before))"
        ).first()
        # Probability mass that was not propagated along an edge is redistributed uniformly.
        scores = updated.select(
            "node",
            "followed",
            (col("followed") + (1 - total_inflow) / num_nodes).alias("score"),
        )
    return nodes.join(scores.drop("followed"), "node")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each `source` to every other reachable `target`, with ties broken by `hops`.

    Weights must be non-negative integers. The result includes the `weight` of the direct edge, if there is one.
    """
    edges = eager_checkpoint(edges.filter("source != target"))
    matrix = collect_matrix_if_small(edges)
    paths = (
        _bellman_ford(edges)
        if matrix is None
        else edges.sparkSession.createDataFrame(_floyd_warshall(matrix))
    )
    return paths.join(edges, ["source", "target"], "left")


def _floyd_warshall(matrix: AdjacencyMatrix) -> pa.Table:
    """Run Floyd-Warshall on a single encoded cost that orders paths by distance, then by hop count."""
    hop_range = 2 * len(matrix.nodes)
    costs = np.nan_to_num(matrix.weights * hop_range + 1, nan=np.inf)
    for via in range(len(costs)):
        np.minimum(costs, costs[:, [via]] + costs[[via], :], out=costs)
    np.fill_diagonal(costs, np.inf)
    sources, targets = np.nonzero(np.isfinite(costs))
    distance, hops = np.divmod(costs[sources, targets].astype(np.int64), hop_range)
    columns = {
        "source": matrix.nodes[sources],
        "target": matrix.nodes[targets],
        "distance": distance,
    }
    return pa.table(columns | {"hops": hops.astype(np.int32)})


def _bellman_ford(edges: DataFrame) -> DataFrame:
    """Run Bellman-Ford from all sources at once, extending only the paths improved in the previous iteration."""
    next_edges = broadcast_if_small(
        edges.selectExpr("source AS target", "target AS next", "weight")
    )
    paths = edges.selectExpr("source", "target", "weight AS distance", "1 AS hops")
    hops = 1
    while not (frontier := paths.filter(f"hops = {hops}")).isEmpty():
        extended = frontier.join(next_edges, "target").filter("source != next")
        paths = eager_checkpoint(
            paths.union(
                extended.selectExpr("source", "next", "distance + weight", "hops + 1")
            )
            .groupBy("source", "target")
            .agg(expr("min((distance, hops)) AS best"))
            .select("source", "target", "best.*")
        )
        hops += 1
    return paths
