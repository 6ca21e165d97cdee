"""Tests for weakly and strongly connected components, bow-tie decomposition and cut vertices."""

import pytest

from arcwalk.operators import components, cuts
from tests import naive
from tests.compare import assert_rows_equal
from tests.graphs import (
    EDGE_CASE_ROWS,
    RANDOM_HUB_GRAPH,
    TWO_COMPONENT_GRAPH,
    path_edges,
    clique_edges,
    parse_edges,
    random_edges,
    side_by_side,
)

# A small core around a hub, plus an "in" vertex, an "out" vertex, a tendril and disconnected components.
SMALL_BOW_TIE_EDGES = [
    *(edge for member in range(11, 19) for edge in ((10, member), (member, 10))),
    *parse_edges("20>10 10>30 20>21 40>41"),
    *EDGE_CASE_ROWS,
]


def test_weak_components(table, both_plan_forms):
    assert_rows_equal(
        components.weak_components(table(RANDOM_HUB_GRAPH)),
        naive.strong_components(naive.symmetrize_edges(RANDOM_HUB_GRAPH)),
    )


def test_long_path_is_single_weak_component(table):
    components_df = components.weak_components(
        table(path_edges(range(3000)) + path_edges(range(5000, 5020)))
    )
    assert_rows_equal(
        components_df.groupBy("component", "component_size").count(),
        [(0, 3000, 3000), (5000, 20, 20)],
    )


def test_strong_components(table, both_plan_forms):
    assert_rows_equal(
        components.strong_components(table(SMALL_BOW_TIE_EDGES)),
        naive.strong_components(SMALL_BOW_TIE_EDGES),
    )


def test_strong_components_with_cross_component_edges(table):
    graph = side_by_side(random_edges(12, 18, seed) for seed in range(200))
    assert_rows_equal(
        components.strong_components(table(graph)), naive.strong_components(graph)
    )


def test_component_diameters_ignore_vertices_outside_component(table):
    graph = TWO_COMPONENT_GRAPH + parse_edges("10>11 11>10 11>12 12>11 12>4 8>8")
    expected = [(1, 2, 1, 1, 1), (4, 3, 2, 2, 4), (10, 3, 2, 1, 11)]
    assert_rows_equal(components.component_diameters(table(graph)), expected)


def test_bow_tie(table, both_plan_forms):
    regions = naive.bow_tie(SMALL_BOW_TIE_EDGES)
    assert len(set(regions.values())) == 5
    assert_rows_equal(components.bow_tie(table(SMALL_BOW_TIE_EDGES)), regions.items())


@pytest.mark.parametrize(
    "graph",
    [
        parse_edges("1>2 2>1 5>6 6>5 7>5 8>5 5>9"),
        clique_edges(3) + parse_edges("2>10 10>11 11>12 12>13 13>10"),
        parse_edges("5>3 3>4 5>6 8>9"),
        parse_edges("1>1 2>3"),
    ],
    ids=[
        "tie_for_largest",
        "busiest_vertex_outside_core",
        "no_cycle",
        "core_without_edges",
    ],
)
def test_bow_tie_core_is_largest_strong_component(table, graph):
    assert_rows_equal(components.bow_tie(table(graph)), naive.bow_tie(graph).items())


def test_cut_vertices(table):
    graph = side_by_side(
        [
            *(random_edges(25, 22 + seed, seed) for seed in range(12)),
            [*path_edges(range(9)), (8, 0)],
        ]
    )
    neighbors = naive.successors(naive.simple_edge_set(naive.symmetrize_edges(graph)))
    expected = []
    for vertex in naive.vertices(graph):
        visited, component_sizes = {vertex}, []
        for start in neighbors[vertex]:
            frontier, previous_count = {start} - visited, len(visited)
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbors[member] for member in frontier)) - visited
                )
            component_sizes += [len(visited) - previous_count] * (
                len(visited) > previous_count
            )
        if len(component_sizes) > 1:
            expected.append(
                (
                    vertex,
                    len(component_sizes),
                    sum(component_sizes) - max(component_sizes),
                )
            )
    assert_rows_equal(cuts.cut_vertices(table(graph)), expected)
    assert_rows_equal(cuts.cut_vertices(table([(1, 1), (None, 2)])), [])
