"""Connected components for graphs of any diameter."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from farehouse.operators.sizing import collect_if_small
from farehouse.scratch import eager_checkpoint
from farehouse.sources.literals import create_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges between `a` and `b`. Self-loops are ignored.

    A component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each step merges every node into the neighbour with the smallest hash, which shrinks
    any graph by a constant fraction. Once small enough, the remaining graph is solved on the driver.
    """
    mappings = []
    for step in count():
        edges = eager_checkpoint(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        local_edges = collect_if_small(edges)
        if local_edges is not None:
            break
        mappings.append(_find_merge_targets(edges, step))
        for end in ("a", "b"):
            edges = (
                edges.join(mappings[-1].toDF(end, "target"), end)
                .withColumn(end, col("target"))
                .drop("target")
            )

    roots = _union_find(
        zip(local_edges["a"].to_pylist(), local_edges["b"].to_pylist(), strict=True)
    )
    components = create_dataframe(
        edges.sparkSession, roots.items(), edges.toDF("node", "component").schema
    )
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("target", "component"), "target", "left"
        ).selectExpr("node", "coalesce(component, target) AS component")
    return components


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    min_hash_node = f"if(xxhash64({step}, a) < xxhash64({step}, b), a, b) AS target"
    targets = edges.selectExpr("explode(array(a, b)) AS node", min_hash_node)
    return eager_checkpoint(
        targets.groupBy("node").agg(
            expr(f"min_by(target, xxhash64({step}, target)) AS target")
        )
    )


def _union_find(edges: Iterable[tuple[Hashable, Hashable]]) -> dict[Hashable, Hashable]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for a, b in edges:
        parents[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parents}
