"""Tests for PageRank and shortest paths against dense, brute-force reference implementations."""

import numpy as np
import pytest

from fareword.operators.pagerank import page_rank
from fareword.operators.paths import shortest_paths
from fareword.plans.trips import queries
from fareword.sources.files import from_rows
from tests.support import SECONDS_SQL, query_duckdb, assert_same_rows, rows


def to_adjacency_matrix(
    edges: list[tuple], fill_value: float
) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: n for n, node in enumerate(nodes)}
    matrix = np.full((len(nodes), len(nodes)), fill_value)
    for src, dst, weight in edges:
        matrix[node_index[src], node_index[dst]] = weight
    return nodes, matrix


def solve_page_rank(edges: list[tuple]) -> list[tuple]:
    if not edges:
        return []
    nodes, weights = to_adjacency_matrix(edges, 0.0)
    n = len(nodes)
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15 / n))
    return list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0), scores, strict=True)
    )


def floyd_warshall(edges: list[tuple]) -> list[tuple]:
    nodes, direct_cost = to_adjacency_matrix(edges, np.inf)
    cost, hops = direct_cost.copy(), np.ones_like(direct_cost)
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[[via]]
        new_hops = hops[:, [via]] + hops[[via]]
        improved = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(improved, new_cost, cost), np.where(
            improved, new_hops, hops
        )
    direct_cost = np.where(np.isinf(direct_cost), None, direct_cost)
    return [
        (nodes[src], nodes[dst], cost[src, dst], hops[src, dst], direct_cost[src, dst])
        for src, dst in np.argwhere(np.isfinite(cost))
        if src != dst
    ]


def test_zone_flow_rank(spark, any_dir):
    routes = query_duckdb(
        any_dir,
        """SELECT PULocationID, DOLocationID, count(*) FROM trips_2019
           WHERE PULocationID + DOLocationID NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        queries.zone_flow_rank(spark, any_dir), solve_page_rank(rows(routes))
    )


def test_zone_travel_times(spark, any_dir):
    edges = query_duckdb(
        any_dir,
        f"""SELECT PULocationID, DOLocationID, list_sort(list(seconds))[(count(*) + 1) // 2]
            FROM (SELECT *, {SECONDS_SQL} AS seconds FROM trips_2019)
            WHERE PULocationID <> DOLocationID AND seconds BETWEEN 1 AND 10800 GROUP BY ALL""",
    )
    assert_same_rows(
        queries.zone_travel_times(spark, any_dir), floyd_warshall(rows(edges))
    )


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(1, 1, 3)], id="one node"),
        pytest.param([(1, 2, 1), (1, 3, 5)], id="dead ends"),
        pytest.param([(1, 2, 1), (2, 1, 1), (3, 1, 1), (4, 4, 1)], id="slow to settle"),
    ],
)
def test_page_rank_on_edge_case_graphs(spark, edges):
    ranked = page_rank(from_rows(spark, edges, "src long, dst long, weight long"))
    assert_same_rows(ranked, solve_page_rank(edges))


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    chain = [(n, n + 1, 2) for n in range(20)]
    edges = [*chain, (0, 2, 4), (3, 9, 13), (20, 0, 1), (30, 31, 5)]
    result = shortest_paths(from_rows(spark, edges, "src long, dst long, cost long"))
    assert_same_rows(result, floyd_warshall(edges))
