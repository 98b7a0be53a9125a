"""Cluster near-duplicates from candidate buckets, keeping task size bounded regardless of bucket or cluster size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    xxhash64,
)

from farehouse.llm.words import mix64
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint

LINKS_PER_TASK = 250_000


def assign_tiles(
    candidates: DataFrame, bucket_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Assign each `node` to tiles so that every pair of nodes in a bucket shares exactly one tile.

    Oversized buckets are hashed into blocks of about `block_size` nodes, and each pair of blocks forms a `tile`. Within
    a tile, `side` is -1 for one block and 1 for the other, or 0 for all rows when a block is compared with itself.
    """
    oversized_buckets = (
        candidates.groupBy(*bucket_cols)
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > block_size)
    )
    n_blocks = coalesce(ceil(col("crowd") / block_size), lit(1))
    return (
        join_summary(
            candidates,
            eager_checkpoint(oversized_buckets),
            bucket_cols,
            "crowd",
            "left",
        )
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile", least("block", "partner") * n_blocks + greatest("block", "partner")
        )
        .withColumn("side", signum(col("block") - col("partner")).cast("byte"))
        .drop("crowd", "block", "partner")
    )


class UnionFind:
    """Vectorised union-find over `range(size)`. `roots` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                self.roots, grandparents := self.roots[self.roots]
            ):
                self.roots = grandparents


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the `component` of each `node`, given undirected edges as long columns `a` and `b`.

    Each task labels the components of its local edges. A node labelled by multiple tasks connects those labels,
    producing a contracted graph for the next iteration. Labels are chosen by hash, so chains converge in a logarithmic
    number of iterations. No rows are collected to the driver.
    """
    levels = []
    while True:
        local_labels = edges.mapInArrow(
            partial(_label_links, limit=edges_per_task),
            "node long, rank long, label long",
        )
        sorted_labels = sort_array(collect_set(struct("rank", "label")))["label"]
        level = eager_checkpoint(
            local_labels.groupBy("node").agg(sorted_labels.alias("labels"))
        )
        levels.append(level.selectExpr("node", "labels[0] AS label"))
        edges = level.selectExpr(
            "labels[0] AS a", "explode(slice(labels, 2, size(labels))) AS b"
        )
        if not (n_edges := edges.count()):
            break
        edges = edges.repartition(math.ceil(n_edges / edges_per_task))

    components = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        joined = level.join(components.toDF("label", "component"), "label", "left")
        components = joined.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components


def with_component_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return nodes that have an edge or exact duplicates, with their component's minimum `first` as `leader`.

    Each `node` represents `copies` identical rows, and `first` identifies the lowest of them.
    """
    connected_nodes = eager_checkpoint(
        nodes.select("node", "first").join(connected_components(edges), "node")
    )
    representatives = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("members")
    )
    assignments = join_summary(
        connected_nodes, eager_checkpoint(representatives), ["component"], "members"
    ).select("node", "leader")
    return (
        nodes.join(assignments, "node", "left")
        .filter("copies > 1 OR leader IS NOT NULL")
        .withColumn("leader", coalesce("leader", "first"))
        .drop("first")
    )


def _label_links(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _label_components(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _label_components(pa.concat_batches(buffer))


def _label_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes, first_indices, node_indices = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    union_find = UnionFind(len(hashes))
    union_find.link(*np.split(node_indices, 2))
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "rank": hashes[union_find.roots],
            "label": nodes[union_find.roots],
        }
    )
