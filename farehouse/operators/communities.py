"""Community detection in weighted graphs by modularity optimisation.

Graphs of all sizes use the Louvain method (Blondel et al., 2008), implemented with joins and aggregations and moving
many nodes in parallel. The result is at least as good as the initial assignment, and no single-node move improves it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from farehouse.operators.sizing import broadcast_if_small
from farehouse.scratch import materialized
from farehouse.session import map_concurrently

# Smaller modularity gains may be rounding errors, and accepting them could prevent convergence.
MIN_MODULARITY_GAIN = 1e-12
LINKS_PER_TASK = 250_000


@dataclass(frozen=True)
class _Graph:
    """An undirected, weighted graph.

    `links` holds each edge in both directions, `total` is the sum of all degrees, `nodes` is an upper bound on
    the node count, and `tasks` is the number of tasks per pass.
    """

    links: DataFrame
    total: float
    nodes: int
    tasks: int

    def lookup(self, node_attrs: DataFrame) -> DataFrame:
        return broadcast_if_small(node_attrs, self.nodes)

    def stored(self, df: DataFrame) -> DataFrame:
        # A checkpoint would retain Spark's size estimate, which the joins in each iteration multiply by itself.
        return materialized(df).coalesce(self.tasks)

    def neighbours(self, target_attrs: DataFrame) -> DataFrame:
        # Force a sort-merge join, as broadcasts would accumulate in memory across iterations.
        return self.links.join(target_attrs.hint("merge"), "target").withColumnRenamed(
            "source", "node"
        )


def find_communities(edges: DataFrame, initial_labels: DataFrame) -> DataFrame:
    """Return each `node` with its `degree`, its `community` (the smallest member id) and the overall `modularity`.

    `edges` has `source`, `target` and `weight`; direction and self-loops are ignored. `initial_labels` assigns a
    `label` to some nodes, and unlabelled nodes start in one shared community. The search runs from both this
    assignment and singleton communities, and returns the result with the higher modularity.
    """
    symmetric_edges = materialized(
        edges.filter("source != target")
        .selectExpr(
            "stack(2, source, target, target, source) AS (source, target)", "weight"
        )
        .groupBy("source", "target")
        .agg(expr("sum(weight) AS weight"))
    )
    degrees = materialized(
        symmetric_edges.groupBy(expr("source AS node")).agg(
            expr("sum(weight) AS degree")
        )
    )
    num_nodes, total_degree = degrees.agg(F.count("*"), F.sum("degree")).first()
    if not total_degree:
        return degrees.selectExpr(
            "node", "degree", "node AS community", "0D AS modularity"
        )

    num_tasks = math.ceil(symmetric_edges.count() / LINKS_PER_TASK)
    graph = _Graph(
        symmetric_edges.coalesce(num_tasks), float(total_degree), num_nodes, num_tasks
    )
    initial_assignments = (
        degrees.join(initial_labels, "node", "left").selectExpr(
            "node", "degree", "xxhash64(label) AS label"
        ),
        degrees.withColumn("label", xxhash64("node")),
    )
    results = map_concurrently(
        edges.sparkSession, partial(_louvain, graph), initial_assignments
    )
    members, modularity = max(results, key=lambda result: result[1])
    community_ids = members.groupBy("label").agg(F.min("node").alias("community"))
    assignments = members.join(graph.lookup(community_ids), "label")
    return assignments.select(
        "node", "degree", "community", lit(modularity).alias("modularity")
    )


def _louvain(graph: _Graph, members: DataFrame) -> tuple[DataFrame, float]:
    """Alternate node moves and community merges until convergence. Return the assignment and its modularity."""
    steps = count()
    while True:
        members, _ = _run_local_moves(graph, members, steps)
        communities = (
            members.groupBy("label")
            .agg(expr("sum(degree) AS degree"))
            .withColumn("node", col("label"))
        )
        merged, moved = _run_local_moves(
            _contract_graph(graph, members), communities, steps
        )
        if not moved:
            return members, _compute_modularity(graph, members)
        label_mapping = graph.lookup(
            merged.selectExpr("node AS label", "label AS merged")
        )
        members = members.join(label_mapping, "label").selectExpr(
            "node", "degree", "merged AS label"
        )


def _run_local_moves(
    graph: _Graph, members: DataFrame, steps: Iterator[int]
) -> tuple[DataFrame, bool]:
    """Move nodes until convergence. Return each `node` with its `degree` and `label`, and whether any node moved."""
    moved = False
    while True:
        members = graph.stored(members)
        stats = Observation()
        moves = graph.stored(
            _find_best_moves(graph, members, next(steps)).observe(
                stats, F.count("*").alias("moves")
            )
        )
        if not stats.get["moves"]:
            return members, moved
        moved = True
        members = (
            members.unionByName(
                _filter_safe_moves(graph, moves), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                expr("max(degree) AS degree"),
                expr("coalesce(max(goal), max(label)) AS label"),
            )
        )


def _find_best_moves(graph: _Graph, members: DataFrame, step: int) -> DataFrame:
    """Find the best target community, possibly a new one, for each node with a positive `gain` if moved in isolation.

    A community's score (`pull`) is the weight of the node's edges to it, minus the weight expected from their degrees.
    """
    nodes = members.withColumn(
        "share", expr("sum(degree) OVER (PARTITION BY label)") / graph.total
    )
    edges = graph.neighbours(
        nodes.selectExpr("node AS target", "label AS goal", "share AS goal_share")
    )
    neighbour_move = (
        "if(goal != label, struct(weight - degree * goal_share AS pull, goal), NULL)"
    )
    singleton_move = f"struct(0D AS pull, xxhash64(node, '{step}') AS goal)"
    current_score = col("inside") - col("degree") * (
        col("share") - col("degree") / graph.total
    )
    return (
        _attach_node_attributes(
            edges.groupBy("node", "goal", "goal_share").agg(
                expr("sum(weight) AS weight")
            ),
            nodes,
        )
        .groupBy("node", "degree", "label", "share")
        .agg(
            expr("sum(if(goal = label, weight, 0)) AS inside"),
            expr(f"max(greatest({neighbour_move}, {singleton_move})) AS best"),
        )
        .withColumn("gain", col("best.pull") - current_score)
        .filter(col("gain") > MIN_MODULARITY_GAIN * graph.total)
        .selectExpr(
            "node",
            "degree",
            "label",
            "best.goal",
            "gain",
            f"xxhash64(node, '{step}') AS turn",
        )
    )


def _filter_safe_moves(graph: _Graph, moves: DataFrame) -> DataFrame:
    """Keep the moves that increase modularity regardless of which moves with an earlier `turn` are applied.

    A move's gain drops when an earlier node leaves the same source community or joins the same target, or when an
    earlier neighbour leaves its target or joins its source. The first move is always safe. Moves are ordered by
    hash to break up dependency chains.
    """
    other_moves = moves.selectExpr(
        "node AS target", "label AS leaves", "goal AS enters", "turn AS other_turn"
    )
    is_earlier = "other_turn < turn OR other_turn = turn AND target < node"
    leaving_degree, entering_degree = (
        expr(
            f"sum(degree) OVER (PARTITION BY {community_col} ORDER BY turn, node) - degree"
        )
        for community_col in ("label", "goal")
    )
    return (
        _attach_node_attributes(graph.neighbours(other_moves), moves)
        .groupBy(*moves.columns)
        .agg(
            expr(
                f"sum(if({is_earlier}, weight * (int(leaves = goal) + int(enters = label)), 0)) AS parted"
            )
        )
        .withColumn(
            "crowding", (leaving_degree + entering_degree) / graph.total * col("degree")
        )
        .filter(expr("gain - crowding - parted") > MIN_MODULARITY_GAIN * graph.total)
        .select("node", "goal")
    )


def _attach_node_attributes(df: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Add the `node_attrs` columns by node, dropping unmatched rows and appending one attribute-only row per node."""
    columns = {
        name: expr(f"max({name}) OVER (PARTITION BY node)")
        for name in node_attrs.columns
        if name != "node"
    }
    return (
        df.unionByName(node_attrs, allowMissingColumns=True)
        .withColumns(columns)
        .filter("label IS NOT NULL")
    )


def _get_community_edges(graph: _Graph, members: DataFrame) -> DataFrame:
    edges = graph.links
    for endpoint in ("source", "target"):
        labels = graph.lookup(members.selectExpr(f"node AS {endpoint}", "label"))
        edges = (
            edges.join(labels, endpoint)
            .withColumn(endpoint, col("label"))
            .drop("label")
        )
    return edges


def _contract_graph(graph: _Graph, members: DataFrame) -> _Graph:
    """Contract each community into a single node."""
    edges = _get_community_edges(graph, members).filter("source != target")
    return replace(
        graph,
        links=graph.stored(
            edges.groupBy("source", "target").agg(expr("sum(weight) AS weight"))
        ),
    )


def _compute_modularity(graph: _Graph, members: DataFrame) -> float:
    internal_weight = (
        _get_community_edges(graph, members)
        .filter("source = target")
        .agg(F.sum("weight"))
        .first()[0]
        or 0
    )
    degree_shares = members.groupBy("label").agg(
        (F.sum("degree") / graph.total).alias("share")
    )
    # Sum as decimals so that summation order cannot break a tie between equally good assignments.
    expected_fraction = degree_shares.agg(
        expr("sum(CAST(share * share AS decimal(28, 27)))")
    ).first()[0]
    return float(internal_weight) / graph.total - float(expected_fraction)
