"""Tests for cleaning, filtering and reshaping edge tables."""

import math
from statistics import median

from arcwalk.operators import edges
from arcwalk.operators.peeling import k_core, prune_to_fixpoint
from arcwalk.queries import edges as edge_queries
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import (
    RANDOM_HUB_GRAPH,
    TWO_COMPONENT_GRAPH,
    path_edges,
    clique_edges,
    parse_edges,
)


def test_subgraph_below_is_exclusive_and_up_to_is_inclusive(table):
    edges_df = table(TWO_COMPONENT_GRAPH + [(None, 1)])
    assert_rows_equal(edges.subgraph_below(edges_df, 3), parse_edges("0>1 0>2 1>2 2>1"))
    assert_rows_equal(
        edges.subgraph_up_to(edges_df, 3), parse_edges("0>1 0>2 1>2 2>1 1>3 2>3")
    )


def test_reversing_twice_returns_original_non_null_edges(table):
    assert_rows_equal(
        edges.reverse_edges(edges.reverse_edges(table(RANDOM_HUB_GRAPH))),
        naive.valid_edges(RANDOM_HUB_GRAPH),
    )


def test_edges_by_source_are_in_numeric_order(table):
    assert collect_rows(edges.edges_by_source(table(RANDOM_HUB_GRAPH))) == sorted(
        naive.valid_edges(RANDOM_HUB_GRAPH)
    )


def test_adjacency_lists_round_trip(table):
    assert_rows_equal(
        edges.adjacency_to_edges(edges.adjacency_lists(table(RANDOM_HUB_GRAPH))),
        naive.valid_edges(RANDOM_HUB_GRAPH),
    )


def test_adjacency_to_edges_skips_null_sources_lists_and_neighbors(table):
    adjacency_rows = [(1, [2, None, 2, 1]), (None, [3]), (4, None), (5, [])]
    assert_rows_equal(
        edges.adjacency_to_edges(
            table(adjacency_rows, "src BIGINT, neighbors ARRAY<BIGINT>")
        ),
        parse_edges("1>2 1>2 1>1"),
    )


def test_adjacency_chunks_are_full_and_sorted_with_duplicate_edges(table):
    expected = []
    for source in {src for src, _ in naive.valid_edges(RANDOM_HUB_GRAPH)}:
        targets = sorted(
            dst for src, dst in naive.valid_edges(RANDOM_HUB_GRAPH) if src == source
        )
        expected += [
            (source, start // 5, targets[start : start + 5])
            for start in range(0, len(targets), 5)
        ]
    assert_rows_equal(edges.adjacency_chunks(table(RANDOM_HUB_GRAPH), 5), expected)


def test_pruning_once_may_leave_new_dead_ends(table, both_plan_forms):
    graph = parse_edges("1>2 1>2 2>3 3>4 5>5 6>5") + [(4, None)]
    assert_rows_equal(
        edges.prune_dead_ends(table(graph)), parse_edges("1>2 2>3 5>5 6>5")
    )


def test_prune_to_fixpoint_keeps_edges_that_reach_a_cycle(table, both_plan_forms):
    remaining_edges = set(naive.valid_edges(RANDOM_HUB_GRAPH))
    while dead_end_edges := {
        (src, dst)
        for src, dst in remaining_edges
        if dst not in {source for source, _ in remaining_edges}
    }:
        remaining_edges -= dead_end_edges
    assert_rows_equal(prune_to_fixpoint(table(RANDOM_HUB_GRAPH)), remaining_edges)


def test_prune_to_fixpoint_removes_long_dead_end_path(table):
    assert_rows_equal(
        prune_to_fixpoint(table(path_edges(range(30)) + [(1, 0)])),
        parse_edges("0>1 1>0"),
    )


def test_k_core(table, both_plan_forms):
    assert_rows_equal(
        k_core(table(RANDOM_HUB_GRAPH), 3), naive.k_core(RANDOM_HUB_GRAPH, 3)
    )


def test_k_core_may_be_empty(table):
    assert_rows_equal(k_core(table(clique_edges(5)), 5), [])


def test_ego_networks(table, both_plan_forms):
    graph = naive.simple_edge_set(RANDOM_HUB_GRAPH)
    expected = []
    for center in (0, 72):
        members = {endpoint for edge in graph if center in edge for endpoint in edge}
        expected += [(center, *edge) for edge in graph if set(edge) <= members]
    centers_df = table([(0,), (72,), (72,), (888,), (None,)], "id BIGINT")
    assert_rows_equal(edges.ego_networks(table(RANDOM_HUB_GRAPH), centers_df), expected)


def test_sample_is_unbiased_induced_subgraph(spark, small_data, follow_rows):
    sample = dict(collect_rows(edge_queries.sample_subgraph(spark, small_data)))
    adjacency = naive.successors(naive.simple_edge_set(follow_rows))
    all_vertices = naive.vertices(follow_rows)
    assert sample == {
        vertex: sorted(adjacency[vertex] & sample.keys()) for vertex in sample
    }
    median_id = median(all_vertices)
    for group in (
        all_vertices,
        [v for v in all_vertices if v % 2 == 0],
        [v for v in all_vertices if v < median_id],
    ):
        assert abs(len(sample.keys() & group) - 0.1 * len(group)) <= 1.5 * math.sqrt(
            len(group)
        )


def test_vertex_sampling_is_independent_of_edges(table):
    self_loops = [(vertex, vertex) for vertex in naive.vertices(RANDOM_HUB_GRAPH)]
    sampled_ids = [
        {row.id for row in edges.sample_subgraph(table(rows), 0.5).collect()}
        for rows in (RANDOM_HUB_GRAPH, self_loops)
    ]
    assert sampled_ids[0] == sampled_ids[1] != set()
