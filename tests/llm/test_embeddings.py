from __future__ import annotations

import math

import numpy as np
import pytest

from farehouse.llm.embeddings import CellIndex, group_by_embedding, spherical_kmeans
from farehouse.sources.literals import create_dataframe
from tests.comparing import sort_rows


def embeddings(spark, rows):
    return create_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "1 AS node", "2 AS digest")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def links(vectors):
    unit_vectors = l2_normalize(vectors.astype(np.float32).astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_finds_pairs_near_similarity_threshold_across_cells(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=base_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = rng.uniform(0.945, 0.96, (len(base_vectors), 1))
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    link_counts = np.array(
        [
            row[1]
            for row in sort_rows(
                group_by_embedding(embeddings(spark, enumerate(vectors.tolist())))
            )
        ]
    )
    expected_counts = links(vectors).sum(axis=1)
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.95 * expected_counts.sum()


@pytest.mark.parametrize("spread", [0.1, 0.23])
def test_finds_all_links_in_large_near_duplicate_cluster(spark, spread):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=64) + spread * rng.normal(size=(2000, 64))
    vectors = np.vstack([cluster, rng.normal(size=(4000, 64))])
    link_counts = [
        row[1]
        for row in sort_rows(
            group_by_embedding(embeddings(spark, enumerate(vectors.tolist())))
        )
    ]
    np.testing.assert_array_equal(link_counts, links(vectors).sum(axis=1))


@pytest.mark.parametrize("index", [CellIndex(), CellIndex(block_size=200)])
def test_links_across_cell_boundaries_are_counted_once(spark, index):
    vectors = np.random.default_rng(4).normal(size=(3000, 8)) * 0.3 + np.eye(8)[0]
    groups_df = group_by_embedding(
        embeddings(spark, enumerate(vectors.tolist())), index=index
    )
    np.testing.assert_array_equal(
        [row[1] for row in sort_rows(groups_df)], links(vectors).sum(axis=1)
    )


def test_skewed_cells_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    angles = np.arange(12) * 0.25
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 4))])
    cluster = rng.normal(size=(150, 6)) * 0.2 + np.eye(6)[5]
    vectors = np.vstack(
        [cluster, chain, cluster[:1].repeat(40, axis=0), rng.normal(size=(50, 6))]
    )
    adjacency, component_ids = links(vectors), np.arange(len(vectors))
    for _ in vectors:
        component_ids = np.minimum(
            component_ids, np.where(adjacency, component_ids, len(vectors)).min(axis=1)
        )
    expected = [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    ]
    index = CellIndex(cells=4, block_size=25)
    assert (
        sort_rows(
            group_by_embedding(
                embeddings(spark, enumerate(vectors.tolist())), index=index
            )
        )
        == expected
    )


def test_fits_separate_centroids_for_each_common_dimension(spark, monkeypatch):
    fitted_centroids = []

    def kmeans_spy(*args):
        fitted_centroids.append(spherical_kmeans(*args))
        return fitted_centroids[-1]

    monkeypatch.setattr("farehouse.llm.embeddings.spherical_kmeans", kmeans_spy)
    rng = np.random.default_rng(2)
    base_vectors = [
        vector
        for shape in ((600, 32), (550, 48), (5, 40))
        for vector in rng.normal(size=shape)
    ]
    vectors = [(vector * scale).tolist() for vector in base_vectors for scale in (1, 2)]
    groups_df = group_by_embedding(
        embeddings(spark, enumerate(vectors)), index=CellIndex(iterations=1)
    )
    assert sort_rows(groups_df) == [
        (vec_id, 1, vec_id - vec_id % 2, vec_id % 2 == 0)
        for vec_id in range(len(vectors))
    ]
    assert [centroids.shape[1] for centroids in fitted_centroids] == [32, 48]


def test_handles_edge_case_vectors_and_ids(spark, either_size):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 1.0]),
        (21, [-1e-40, 0.0]),
    ]
    rows += [(30, [1.0, 0.0, 0.0]), (31, [2.0, 0.1, 0.0]), (None, [0.0, 1.0])]
    assert sort_rows(group_by_embedding(embeddings(spark, rows))) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *2 * [(20, 2, 20, True)],
        (21, 0, 21, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (None, 0, None, True),
        (None, 2, 20, False),
    ]


def test_handles_empty_table(spark):
    assert group_by_embedding(embeddings(spark, [])).collect() == []
