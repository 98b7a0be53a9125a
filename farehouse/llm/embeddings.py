"""Find near-duplicate embeddings using spherical k-means cells and blockwise cosine similarity within each cell.

Each vector is assigned to the cell of its nearest centroid (`home`) and replicated to every cell whose boundary with
that cell is within half the link distance (`visits`). If two linked vectors are in different cells, at least one is
that close to the boundary between them, so every link is found. The partitioning only affects the amount of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.linking import (
    UnionFind,
    assign_tiles,
    with_component_representatives,
)
from farehouse.operators.sizing import join_summary
from farehouse.scratch import eager_checkpoint, materialized

MIN_COSINE = 0.95

# Limits on the total elements in all centroids, the elements in one cell block, and the rows of a similarity matrix.
CENTROID_VALUES = 1 << 24
BLOCK_VALUES = 1 << 21
PRODUCT_ROWS = 1024

# Pads the search radius so that rounding errors cannot exclude a vector from a cell.
SEARCH_RADIUS_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellIndex:
    """Settings for partitioning vectors into cells. All vectors are indexed; only centroid fitting uses a sample."""

    # Approximate number of sampled vectors per centroid, and the number of k-means iterations.
    sample_per_cell: int = 64
    iterations: int = 4
    # Defaults to twice the square root of the vector count, which balances assignment cost against comparison cost.
    cells: int | None = None
    # Larger cells are split into blocks and compared pairwise across tasks. Defaults to what `BLOCK_VALUES` allows.
    block_size: int | None = None


def group_by_embedding(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Group rows by similar `embedding`, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the group. Two vectors are linked if they are equal or their cosine similarity
    is at least `min_cosine` in double precision. Vectors that are null, empty, all zero, or contain a null or
    non-finite value are never linked, nor are vectors of different dimensions. Duplicate rows link to each other and
    get the same result. A row with a null id is kept if its group has no other id. Other columns are ignored, and empty
    input produces no rows.
    """
    vector = col("embedding")
    digest = struct(
        xxhash64(vector).alias("one"), xxhash64(size(vector), vector).alias("other")
    )
    hashed_df = embeddings.select(
        "vec_id", "embedding", when(_is_valid_vector(vector), digest).alias("digest")
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    nodes = materialized(
        valid_df.groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "length": size(vector)})
    )
    matches = materialized(_find_similar_vectors(nodes, min_cosine, index))
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    edges = matches.filter("node != root").selectExpr("node AS a", "root AS b")
    summary = (
        nodes.select("node", "digest", "copies")
        .join(
            with_component_representatives(
                nodes.select("node", "first", "copies"), edges
            ).drop("copies"),
            "node",
            "left",
        )
        .join(neighbour_counts, "node", "left")
        .selectExpr(
            "digest",
            "copies",
            "leader",
            "copies - 1 + coalesce(neighbours, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return (
        join_summary(valid_df, eager_checkpoint(summary), ["digest"], "copies", "left")
        .unionByName(hashed_df.filter("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def spherical_kmeans(vectors: DataFrame, num_cells: int, iterations: int) -> np.ndarray:
    """Fit up to `num_cells` unit centroids to the `embedding` vectors, which must all have the same dimension.

    In each iteration, tasks emit partial sums rather than individual vectors.
    """
    centroids = _normalize_rows(
        vectors.orderBy(xxhash64("embedding")).limit(num_cells).toArrow()["embedding"]
    )
    for _ in range(iterations):
        partial_sums = vectors.mapInArrow(
            partial(_sum_vectors_by_cell, centroids=centroids), "place long, total long"
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
        )
        sums = np.zeros_like(centroids)
        sums.flat[totals["place"].to_numpy()] = totals["total"].to_numpy()
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _find_similar_vectors(
    nodes: DataFrame, min_cosine: float, index: CellIndex
) -> DataFrame:
    """Return one row per linked `node` per tile, with its neighbour count and component `root` within that tile."""
    dim_counts = nodes.groupBy("length").count().orderBy(desc("count"), "length")
    common_dims = dict(
        dim_counts.filter(col("count") > PRODUCT_ROWS).collect() or dim_counts.take(1)
    )
    vectors = nodes.select("node", "copies", "length", "embedding")
    # Each common dimension gets its own centroids. Vectors of a rare dimension fit in one matrix, so they share a cell.
    rare_vectors = vectors.filter(~col("length").isin(list(common_dims)))
    assigned = rare_vectors.withColumns(
        {"home": lit(0), "visits": array().cast("array<int>")}
    )
    for dim, count in common_dims.items():
        assigned = assigned.union(
            _with_cells(
                vectors.filter(col("length") == dim), dim, count, min_cosine, index
            )
        )
    members = (
        materialized(assigned)
        .withColumn("cell", explode(array_prepend("visits", col("home"))))
        .withColumn(
            "visits",
            expr("if(cell = home, filter(visits, visit -> visit < home), array())"),
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    tiles = assign_tiles(
        members,
        ["length", "cell"],
        index.block_size or max(1, BLOCK_VALUES // max(common_dims, default=1)),
    )
    return tiles.groupBy("length", "cell", "tile").applyInArrow(
        compare_tile, "node long, root long, neighbours long"
    )


def _with_cells(
    vectors: DataFrame, dim: int, num_vectors: int, min_cosine: float, index: CellIndex
) -> DataFrame:
    """Add the primary cell (`home`) and replica cells (`visits`) to vectors of dimension `dim`."""
    num_cells = max(
        1, min(index.cells or math.isqrt(4 * num_vectors), CENTROID_VALUES // dim)
    )
    stride = math.ceil(num_vectors / (num_cells * index.sample_per_cell))
    sample = vectors.filter(pmod(xxhash64("embedding"), lit(stride)) == 0).select(
        "embedding"
    )
    centroids = _merge_close_centroids(
        spherical_kmeans(materialized(sample), num_cells, index.iterations), min_cosine
    )
    assign = partial(
        _assign_cells, centroids=centroids, reach=math.sqrt(2 - 2 * min_cosine) / 2
    )
    return vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, home int, visits array<int>"
    )


def _merge_close_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Deduplicate centroids within link distance so a dense cluster isn't split and replicated across many cells."""
    keep_mask = np.ones(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < min_cosine
    return centroids[keep_mask]


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_cosines(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with their unit vectors and their cosine similarities to all centroids."""
    chunk_size = max(1, PRODUCT_ROWS**2 // len(centroids))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            unit_vectors = _normalize_rows(chunk["embedding"])
            yield chunk, unit_vectors, unit_vectors @ centroids.T


def _sum_vectors_by_cell(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sum unit vectors by nearest centroid, using fixed-point arithmetic so the result is order-independent."""
    sums = np.zeros(centroids.shape, np.int64)
    for _, unit_vectors, cosines in _with_cosines(batches, centroids):
        np.add.at(
            sums, cosines.argmax(axis=1), np.rint(unit_vectors * 2**24).astype(np.int64)
        )
    indices = np.flatnonzero(sums)
    yield pa.record_batch({"place": indices, "total": sums.ravel()[indices]})


def _assign_cells(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, reach: float
) -> Iterator[pa.RecordBatch]:
    """Append each row's primary cell and, in ascending order, all other cells whose boundary is within `reach`."""
    for chunk, _, cosines in _with_cosines(batches, centroids):
        row_idx = np.arange(len(chunk))
        primary_cell = cosines.argmax(axis=1).astype(np.int32)
        centroid_distances = np.sqrt(
            np.maximum(2 - 2 * centroids[primary_cell] @ centroids.T, 0)
        )
        is_near = (
            cosines[row_idx, primary_cell, None] - cosines
            <= reach * centroid_distances + SEARCH_RADIUS_TOLERANCE
        )
        is_near[row_idx, primary_cell] = False
        offsets = np.cumsum(np.append(0, is_near.sum(axis=1)), dtype=np.int32)
        replica_cells = pa.ListArray.from_arrays(
            offsets, np.nonzero(is_near)[1].astype(np.int32)
        )
        yield chunk.append_column("home", pa.array(primary_cell)).append_column(
            "visits", replica_cells
        )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    unit_vectors = _normalize_rows(tile["embedding"])
    nodes, copies, side, primary_cell, cell = (
        tile[name].to_numpy() for name in ("node", "copies", "side", "home", "cell")
    )
    is_primary = primary_cell == cell
    replica_cells = tile["visits"].combine_chunks()
    lower_replica_keys = (
        replica_cells.value_parent_indices().to_numpy() * CENTROID_VALUES
        + replica_cells.flatten().to_numpy()
    )
    neighbour_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left_side in np.unique(side):
        for left_chunk, right_chunk in product(
            _chunk_indices(is_primary & (side == left_side)),
            _chunk_indices(side == -left_side),
        ):
            is_linked = (
                unit_vectors[left_chunk] @ unit_vectors[right_chunk].T >= min_cosine
            )
            # Drop self-pairs and mirrored pairs among vectors that are in their primary cell.
            is_linked &= ~is_primary[right_chunk] | (left_chunk[:, None] < right_chunk)
            left, right = np.nonzero(is_linked)
            left, right = left_chunk[left], right_chunk[right]
            # Vectors replicated to each other's cells are compared in both; count the pair in the lower-numbered cell.
            is_canonical = ~_isin_sorted(
                left * CENTROID_VALUES + primary_cell[right], lower_replica_keys
            )
            left = left[is_canonical]
            right = right[is_canonical]
            np.add.at(neighbour_counts, left, copies[right])
            np.add.at(neighbour_counts, right, copies[left])
            union_find.link(left, right)
    linked_idx = np.flatnonzero(neighbour_counts)
    return pa.table(
        {
            "node": nodes[linked_idx],
            "root": nodes[union_find.roots[linked_idx]],
            "neighbours": neighbour_counts[linked_idx],
        }
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _chunk_indices(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + PRODUCT_ROWS]
        for start in range(0, len(indices), PRODUCT_ROWS)
    ]
