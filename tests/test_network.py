"""Test the graph algorithms against dense-matrix reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from starmart.network import queries
from starmart.network.communities import refine_communities
from starmart.network.pagerank import pagerank
from starmart.network.paths import all_pairs_shortest_paths
from tests.ahead import run_checks_concurrently
from tests.compare import fetch_sql_rows
from tests.rows import make_df, collect_sorted_rows

TRAFFIC_SQL = """
    SELECT PULocationID, DOLocationID, count(*) FROM unique_trips
    WHERE PULocationID <> DOLocationID GROUP BY ALL
"""
TRAVEL_TIMES_SQL = """
    SELECT PULocationID, DOLocationID, list_sort(list(seconds))[(count(*) + 1) // 2] FROM rich_trips
    WHERE PULocationID <> DOLocationID AND seconds > 0 GROUP BY ALL HAVING count(*) >= 3
"""
WEIGHTED_EDGE_SCHEMA = "src long, dst long, weight long"
COST_EDGE_SCHEMA = "src long, dst long, cost long"


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] += weight
    return nodes, weights


def assert_pagerank(result_rows, edges):
    nodes, weights = build_adjacency_matrix(edges)
    num_nodes = len(nodes)
    out_degrees = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    expected_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    ids, scores, weight_out, weight_in = zip(*result_rows)
    assert list(ids) == nodes
    np.testing.assert_allclose(scores, expected_scores, rtol=1e-7)
    assert (list(weight_out), list(weight_in)) == (
        list(out_degrees[:, 0]),
        list(weights.sum(axis=0)),
    )


def floyd_warshall(edges):
    nodes, direct_cost = build_adjacency_matrix(edges)
    cost, hops = np.where(direct_cost > 0, direct_cost, np.inf), np.ones_like(
        direct_cost
    )
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[via]
        new_hops = hops[:, [via]] + hops[via]
        is_shorter = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(is_shorter, new_cost, cost), np.where(
            is_shorter, new_hops, hops
        )
    return [
        (nodes[i], nodes[j], cost[i, j], hops[i, j], direct_cost[i, j] or None)
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]


def assert_locally_optimal_communities(result_rows, edges, initial_groups):
    nodes, weights = build_adjacency_matrix(edges)
    weights += weights.T
    degrees = weights.sum(axis=1)
    total_weight = weights.sum()
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / total_weight
    ) / total_weight

    def compute_modularity(groups):
        return modularity_matrix[
            np.array([[a == b for b in groups] for a in groups])
        ].sum()

    assert [row[:2] for row in result_rows] == list(zip(nodes, degrees))
    labels = [row[2] for row in result_rows]
    assert all(nodes[labels.index(label)] == label for label in labels)
    assert (
        compute_modularity(labels)
        >= compute_modularity([initial_groups.get(node) for node in nodes]) - 1e-12
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = np.array(
        [[node_label == label for label in set(labels)] for node_label in labels]
    )
    modularity_gains = modularity_matrix @ membership
    assert (
        2 * (modularity_gains.max(axis=1) - modularity_gains[membership])
    ).max() <= 1e-4


def check_zone_pagerank(spark, data):
    assert_pagerank(
        collect_sorted_rows(queries.zone_pagerank(spark, data)),
        fetch_sql_rows(data, TRAFFIC_SQL),
    )


def check_zone_fastest_paths(spark, data):
    expected = floyd_warshall(fetch_sql_rows(data, TRAVEL_TIMES_SQL))
    assert collect_sorted_rows(queries.zone_fastest_paths(spark, data)) == expected


def check_zone_communities(spark, data):
    boroughs = dict(fetch_sql_rows(data, "SELECT LocationID, Borough FROM zones"))
    result_rows = collect_sorted_rows(queries.zone_communities(spark, data))
    assert_locally_optimal_communities(
        result_rows, fetch_sql_rows(data, TRAFFIC_SQL), boroughs
    )


CHECKS = {
    "zone_pagerank": check_zone_pagerank,
    "zone_fastest_paths": check_zone_fastest_paths,
    "zone_communities": check_zone_communities,
}


@pytest.fixture(scope="module", params=["small_data", "medium_data", "awkward_data"])
def graph_checks(request, spark):
    data = request.getfixturevalue(request.param)
    yield from run_checks_concurrently(request, lambda name: CHECKS[name](spark, data))


@pytest.mark.parametrize("name", CHECKS)
def test_query_matches_dense_matrix_reference(graph_checks, name):
    graph_checks[name].result()


def test_pagerank_handles_dangling_nodes_rank_sink_and_disconnected_cycle(spark):
    edges = [
        (1, 2, 5),
        (1, 3, 1),
        (1, 4, 1),
        (4, 5, 1),
        (5, 4, 9),
        (6, 7, 1),
        (7, 8, 1),
        (8, 6, 1),
    ]
    ranks_df = pagerank(make_df(spark, edges, WEIGHTED_EDGE_SCHEMA))
    assert_pagerank(
        collect_sorted_rows(ranks_df, "node", "score", "weight_out", "weight_in"), edges
    )


def test_shortest_paths_handle_long_chains_and_cost_ties(spark):
    edges = [(a, b, 2) for a, b in pairwise(range(60))] + [
        (0, 5, 10),
        (10, 20, 21),
        (59, 30, 1),
    ]
    assert collect_sorted_rows(
        all_pairs_shortest_paths(make_df(spark, edges, COST_EDGE_SCHEMA))
    ) == floyd_warshall(edges)


def test_community_refinement_converges_without_oscillating(spark):
    rng = random.Random(5)
    edges = [(2 * n, 2 * n + 1, 5) for n in range(3)] + [(0, 7, 1), (7, 8, 1)]
    initial_groups = {node: rng.choice(["a", "b", None]) for node in (7, 8)}
    initial_groups.update({node: str(node) for node in range(6)})
    groups_df = make_df(spark, list(initial_groups.items()), "node long, group string")
    communities_df = refine_communities(
        make_df(spark, edges, WEIGHTED_EDGE_SCHEMA), groups_df
    )
    assert_locally_optimal_communities(
        collect_sorted_rows(communities_df), edges, initial_groups
    )


def test_empty_graph_returns_no_rows(spark):
    empty_edges_df = make_df(spark, [], WEIGHTED_EDGE_SCHEMA)
    assert pagerank(empty_edges_df).isEmpty()
    assert all_pairs_shortest_paths(make_df(spark, [], COST_EDGE_SCHEMA)).isEmpty()
    assert refine_communities(
        empty_edges_df, make_df(spark, [], "node long, group string")
    ).isEmpty()
