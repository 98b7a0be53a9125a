from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from farehouse.models import inputs
from farehouse.operators.communities import find_communities
from farehouse.operators.graphs import page_rank, shortest_paths
from farehouse.operators.sizing import BROADCAST_ROWS_SETTING, LOCAL_ROWS_SETTING
from farehouse.reports import queries
from farehouse.session import clone_session
from farehouse.sources.literals import create_dataframe
from farehouse.specs import render_spec
from tests.comparing import assert_same_rows, fetch_sql_rows

Edges = list[tuple[int, int, int]]


def make_edges_df(spark, edges: Edges):
    return create_dataframe(spark, edges, "source bigint, target bigint, weight bigint")


def count_trips_per_route(data_dir: str) -> Edges:
    routes_sql = f"SELECT pickup_location_id, dropoff_location_id, count(*) FROM ({render_spec('routed_trips')}) GROUP BY ALL"
    return fetch_sql_rows(routes_sql, data_dir)


def compute_reference_pagerank(edges: Edges) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = out_weights | in_weights
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        contributions = Counter()
        for source, target, weight in edges:
            contributions[target] += (
                0.85 * scores[source] * weight / out_weights[source]
            )
        teleport_score = (1 - sum(contributions.values())) / len(nodes)
        scores = {node: contributions[node] + teleport_score for node in nodes}
    return [(node, out_weights[node], in_weights[node], scores[node]) for node in nodes]


def compute_reference_shortest_paths(edges: Edges) -> list[tuple]:
    adjacency = defaultdict(dict)
    for source, target, weight in edges:
        adjacency[source][target] = weight
    paths = []
    for source in list(adjacency):
        visited, heap = {}, [(0, 0, source)]
        while heap:
            distance, hops, node = heapq.heappop(heap)
            if node not in visited:
                visited[node] = distance, hops
                for target, weight in adjacency[node].items():
                    heapq.heappush(heap, (distance + weight, hops + 1, target))
        paths += [
            (source, node, *cost, adjacency[source].get(node))
            for node, cost in visited.items()
            if node != source
        ]
    return paths


def modularity(edges: Edges, membership: dict) -> float:
    community_degrees, internal_weight = Counter(), 0
    for source, target, weight in edges:
        community_degrees[membership.get(source)] += weight
        community_degrees[membership.get(target)] += weight
        internal_weight += weight * (membership.get(source) == membership.get(target))
    total_degree = community_degrees.total()
    return 2 * internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )


def assert_community_quality(rows, edges: Edges, initial_labels: dict) -> dict:
    edges = [edge for edge in edges if edge[0] != edge[1]]
    membership = {node: label for node, _, label, _ in rows}
    actual_modularity = modularity(edges, membership)
    assert set(membership) == {node for edge in edges for node in edge[:2]}
    assert actual_modularity >= modularity(edges, initial_labels) - 1e-12
    for node, degree, label, reported_modularity in rows:
        assert degree == sum(
            weight for *endpoints, weight in edges if node in endpoints
        )
        assert label == min(
            member for member in membership if membership[member] == label
        )
        assert reported_modularity == pytest.approx(actual_modularity)
        for candidate_label in {*membership.values(), "alone"}:
            assert (
                modularity(edges, membership | {node: candidate_label})
                <= actual_modularity + 0.001
            )
    return membership


def test_page_rank_handles_self_loops_and_dangling_nodes(spark, either_size):
    edges = [
        (1, 2, 3),
        (1, 1, 1),
        (2, 1, 1),
        (2, 3, 30),
        (1, 3, 20),
        (-4, 1, 2),
        (5, 6, 1),
    ]
    assert_same_rows(
        page_rank(make_edges_df(spark, edges)), compute_reference_pagerank(edges)
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark, either_size):
    rng = random.Random(2)
    pairs = {(rng.randrange(25), rng.randrange(25)) for _ in range(70)}
    edges = [(source, target, rng.randrange(4)) for source, target in pairs]
    assert_same_rows(
        shortest_paths(make_edges_df(spark, edges)),
        compute_reference_shortest_paths(edges),
    )


def test_recovers_planted_communities_from_poor_initial_labels(spark):
    edges = [(a, b, 9) for a in range(15) for b in range(a, 15) if a // 5 == b // 5]
    edges += [(a, a + 5, 1) for a in range(10)]
    initial_labels = {node: "abc"[(node + 1) // 5 % 3] for node in range(13)}
    initial_labels_df = create_dataframe(
        spark, initial_labels.items(), "node bigint, label string"
    )
    rows = find_communities(make_edges_df(spark, edges), initial_labels_df).collect()
    assert assert_community_quality(rows, edges, initial_labels) == {
        node: node // 5 * 5 for node in range(15)
    }


def test_finds_communities_in_thousand_node_graph(spark):
    rng = random.Random(5)
    edges = [
        (node, node // 100 * 100 + rng.randrange(100), 5)
        for node in range(1000)
        for _ in range(12)
    ]
    edges += [(node, rng.randrange(1000), 1) for node in range(1000)]
    rows = find_communities(
        make_edges_df(spark, edges),
        create_dataframe(spark, [], "node bigint, label string"),
    ).collect()
    assert {row.node: row.community for row in rows} == {
        node: node // 100 * 100 for node in range(1000)
    }


def test_low_degree_nodes_join_community_of_high_degree_neighbour(spark):
    edges = [(1, 2, 9000), (3, 4, 9000), (2, 3, 5), (5, 1, 1), (6, 2, 1), (7, 4, 1)]
    initial_labels = {1: "a", 2: "b", 3: "a", 4: "b", 5: "c", 6: "c", 7: "d"}
    communities_df = find_communities(
        make_edges_df(spark, edges),
        create_dataframe(spark, initial_labels.items(), "node bigint, label string"),
    )
    assert assert_community_quality(
        communities_df.collect(), edges, initial_labels
    ) == {1: 1, 2: 1, 5: 1, 6: 1, 3: 3, 4: 3, 7: 3}


@pytest.mark.parametrize("labels", [1, 1200])
def test_low_degree_nodes_in_large_graph_join_community_of_own_neighbour(spark, labels):
    edges = [(node, node + 1, 9) for node in range(0, 4000, 2)] + [
        (2 * n, 4000 + n, 1) for n in range(1200)
    ]
    initial_labels_df = spark.range(4000, 5200).selectExpr(
        "id AS node", f"id % {labels} AS label"
    )
    rows = find_communities(make_edges_df(spark, edges), initial_labels_df).collect()
    assert {row.node: row.community for row in rows} == {
        node: edge[0] for edge in edges for node in edge[:2]
    }


def test_finds_communities_when_graph_spans_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("farehouse.operators.communities.LINKS_PER_TASK", 10)
    edges = [(a, b, 2) for a in range(12) for b in range(a) if a // 4 == b // 4]
    rows = find_communities(
        make_edges_df(spark, edges),
        create_dataframe(spark, [], "node bigint, label string"),
    ).collect()
    assert assert_community_quality(rows, edges, {}) == {
        node: node // 4 * 4 for node in range(12)
    }


def test_merging_ring_graph_communities_does_not_improve_modularity(spark):
    edges = [(node, (node + 1) % 120, 1) for node in range(120)]
    rows = find_communities(
        make_edges_df(spark, edges),
        create_dataframe(spark, [], "node bigint, label string"),
    ).collect()
    membership = assert_community_quality(rows, edges, {})
    for target_label, source_label in combinations(set(membership.values()), 2):
        merged = {
            node: target_label if label == source_label else label
            for node, label in membership.items()
        }
        assert modularity(edges, merged) <= modularity(edges, membership) + 1e-9


def test_zone_flow_communities_are_independent_of_row_thresholds(spark, medium_tables):
    zero_threshold_session = clone_session(
        spark, {BROADCAST_ROWS_SETTING: "0", LOCAL_ROWS_SETTING: "0"}
    )
    assert_same_rows(
        *(
            queries.zone_flow_communities(session, medium_tables)
            for session in (spark, zero_threshold_session)
        )
    )


def test_zone_flow_rank_matches_reference(spark, small_tables):
    assert_same_rows(
        queries.zone_flow_rank(spark, small_tables),
        compute_reference_pagerank(count_trips_per_route(small_tables)),
    )


def test_zone_travel_times_match_reference(spark, medium_tables):
    median_durations_sql = f"""
        SELECT pickup_location_id, dropoff_location_id, list_sort(list(seconds))[(count(*) + 1) // 2]
        FROM (
            SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
            FROM ({render_spec("routed_trips")})
        )
        GROUP BY 1, 2 HAVING count(*) >= 3"""
    assert_same_rows(
        queries.zone_travel_times(spark, medium_tables),
        compute_reference_shortest_paths(
            fetch_sql_rows(median_durations_sql, medium_tables)
        ),
    )


def test_zone_flow_communities_pass_quality_checks(spark, small_tables):
    boroughs = dict(
        inputs.zones(spark, small_tables).select("location_id", "borough").collect()
    )
    rows = queries.zone_flow_communities(spark, small_tables).collect()
    assert_community_quality(rows, count_trips_per_route(small_tables), boroughs)
