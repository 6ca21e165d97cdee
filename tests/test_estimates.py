"""Tests that compare estimates with exact values."""

import math

import pytest

from arcwalk.operators import cycles, estimates
from arcwalk.queries.cycles import SIMPLE_CYCLE_COUNTS_SQL
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import (
    RANDOM_HUB_GRAPH,
    TWO_COMPONENT_GRAPH,
    clique_edges,
    side_by_side,
)


@pytest.fixture(scope="module")
def follow_distances(follow_rows):
    return naive.distances(follow_rows)


def harmonic_centrality(graph, distances):
    scores = dict.fromkeys(naive.vertices(graph), 0.0)
    for (_, dst), distance in distances.items():
        scores[dst] += 1 / distance
    return scores


def assert_top_betweenness(actual, graph, k):
    exact = naive.betweenness(graph)
    num_pairs = len(exact) * (len(exact) - 1)
    assert len(actual) == min(k, len(exact))
    assert sum(exact[vertex] for vertex, _ in actual) >= 0.8 * sum(
        sorted(exact.values())[-k:]
    )
    assert all(
        abs(estimate - exact[vertex] / num_pairs) <= 0.05 for vertex, estimate in actual
    )


def test_approx_totals_are_within_tolerance_and_ignore_duplicates_and_row_order(spark):
    edges_df = spark.range(200_000).selectExpr(
        "id % 70000 AS src", "50000 + id DIV 5 AS dst"
    )
    exact = {
        "vertices": 90_000,
        "vertices_with_in_edges": 40_000,
        "vertices_with_out_edges": 70_000,
    }
    actual = dict(collect_rows(estimates.approx_graph_totals(edges_df.coalesce(1))))
    assert actual == pytest.approx({**exact, "distinct_edges": 200_000}, rel=0.05)
    assert actual == dict(
        collect_rows(
            estimates.approx_graph_totals(edges_df.union(edges_df).repartition(5))
        )
    )


def test_approx_cycle_counts_are_within_tolerance(table):
    # In addition to the cliques, two hubs share 300 reciprocal neighbors, so many 4-cycles pass through both hubs.
    hub_edges = [
        edge
        for hub in (-1, -2)
        for neighbor in range(-303, -3)
        for edge in ((hub, neighbor), (neighbor, hub))
    ]
    exact = {3: 20 * 3000, 4: 30 * 3000 + 300 * 299}
    edges_df = table(side_by_side([clique_edges(5)] * 3000) + hub_edges)
    actual = dict(collect_rows(estimates.approx_cycle_counts(edges_df, fraction=1 / 3)))
    assert actual == pytest.approx(exact, rel=0.1) and actual != exact


def test_insufficient_sample_falls_back_to_exact_count(table):
    assert_rows_equal(
        estimates.approx_cycle_counts(table(TWO_COMPONENT_GRAPH), fraction=1 / 5),
        [(3, 1.0), (4, 0.0)],
    )


def test_full_sample_counts_each_cycle_once_despite_duplicate_edges(
    table, both_plan_forms
):
    edges_df = table([*RANDOM_HUB_GRAPH, *RANDOM_HUB_GRAPH[::3] * 4, (1, 1), (None, 2)])
    exact = collect_rows(cycles.cycle_counts(edges_df).where("cycle_length > 2"))
    assert all(count for _, count in exact)
    assert dict(
        collect_rows(estimates.approx_cycle_counts(edges_df, fraction=1))
    ) == dict(exact)


def test_small_endpoint_sample_grows_and_ignores_row_order(table):
    edges_df = table(side_by_side([clique_edges(5)] * 3000))
    actual = dict(collect_rows(estimates.approx_cycle_counts(edges_df, far_ends=500)))
    assert actual == pytest.approx({3: 20 * 3000, 4: 30 * 3000}, rel=0.1)
    assert (
        dict(
            collect_rows(
                estimates.approx_cycle_counts(edges_df.repartition(5), far_ends=500)
            )
        )
        == actual
    )


def test_sampling_avoids_wedge_join_fan_out_from_hub_followers(table, monkeypatch):
    second_hop_row_counts = []
    original_wedges = estimates.wedges
    monkeypatch.setattr(
        estimates,
        "wedges",
        lambda first, second: second_hop_row_counts.append(second.rows)
        or original_wedges(first, second),
    )
    star_edges = [
        edge for follower in range(10, 3010) for edge in ((0, follower), (follower, 0))
    ]
    assert_rows_equal(
        estimates.approx_cycle_counts(table(star_edges + clique_edges(5)), far_ends=30),
        [(3, 20.0), (4, 30.0)],
    )
    assert second_hop_row_counts[0] < 300
