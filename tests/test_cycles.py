"""Tests for closed walks and simple cycles."""

from collections import Counter
from itertools import compress, product

import pytest

from arcwalk.operators import cycles, walks
from arcwalk.plans.scratch import materialize
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import (
    RANDOM_HUB_GRAPH,
    TWO_COMPONENT_GRAPH,
    path_edges,
    clique_edges,
    parse_edges,
    random_edges,
    side_by_side,
)

# Every graph on three vertices, including self-loops, plus many random graphs on five vertices.
SMALL_GRAPHS = side_by_side(
    [
        *(
            list(compress(product(range(3), repeat=2), edge_mask))
            for edge_mask in product((0, 1), repeat=9)
        ),
        *(random_edges(5, 4 + seed % 7, seed) for seed in range(2000)),
    ]
)
SMALL_GRAPHS_WITH_HUB = [
    (src + 1000, dst + 1000) for src, dst in SMALL_GRAPHS
] + RANDOM_HUB_GRAPH


def naive_closed_walk_counts(graph, max_length):
    return [
        (n, sum(src == dst for src, dst in naive.walk_endpoints(graph, n)))
        for n in range(2, max_length + 1)
    ]


@pytest.mark.parametrize(
    ("graph", "returning", "total", "longest"),
    [
        (TWO_COMPONENT_GRAPH, (2, 3, 0), 0, 3),
        (parse_edges("0>1 1>2 2>3 3>0"), (0, 0, 4), 1, 4),
        (parse_edges("0>1 1>0 1>2 2>1 2>3 3>2"), (4, 0, 4), 1, 4),
        (parse_edges("0>0"), (1, 0, 0), 0, 2),
        (parse_edges("0>0 0>1 1>0"), (2, 2, 1), 0, 4),
        ([], (0, 0, 0), 0, 0),
    ],
    ids=["two_pieces", "square", "mutual_chain", "lone_loop", "loop_and_pair", "empty"],
)
def test_returning_vertices_and_cycle_summary(table, graph, returning, total, longest):
    counts_df = materialize(walks.returning_vertices(table(graph))).frame
    assert_rows_equal(counts_df, zip((2, 3, 4), returning))
    report = f"Total Cycles with length 4 is: {total}\nMax Cycle Size is: {longest}"
    assert collect_rows(walks.cycle_summary(counts_df)) == [(4, total, longest, report)]


def test_returning_vertices_on_small_graphs(table, both_plan_forms):
    assert_rows_equal(
        walks.returning_vertices(table(SMALL_GRAPHS_WITH_HUB), 6),
        naive_closed_walk_counts(SMALL_GRAPHS_WITH_HUB, 6),
    )


@pytest.mark.parametrize("k", [1, 4])
def test_k_hop_pairs(table, both_plan_forms, k):
    assert_rows_equal(
        walks.k_hop_pairs(table(SMALL_GRAPHS_WITH_HUB), k),
        naive.walk_endpoints(SMALL_GRAPHS_WITH_HUB, k),
    )


@pytest.mark.parametrize(
    ("size", "counts"),
    [(4, [6, 8, 6]), (5, [10, 20, 30, 24, 0]), (3, [3]), (3, [3, 2])],
)
def test_cycle_counts_of_cliques(table, size, counts):
    assert_rows_equal(
        cycles.cycle_counts(table(clique_edges(size)), len(counts) + 1),
        enumerate(counts, 2),
    )


@pytest.mark.parametrize("max_length", [4, 7])
def test_cycle_counts(table, both_plan_forms, max_length):
    counts = Counter(map(len, naive.cycles(SMALL_GRAPHS_WITH_HUB, max_length)))
    expected = [(length, counts[length]) for length in range(2, max_length + 1)]
    assert_rows_equal(
        cycles.cycle_counts(table(SMALL_GRAPHS_WITH_HUB), max_length), expected
    )


@pytest.mark.parametrize("max_length", [4, 5])
def test_list_cycles(table, both_plan_forms, max_length):
    all_cycles = naive.cycles(SMALL_GRAPHS_WITH_HUB, max_length)
    expected = [
        (len(cycle), *cycle, *[None] * (max_length - len(cycle)))
        for cycle in all_cycles
    ]
    assert_rows_equal(
        cycles.list_cycles(table(SMALL_GRAPHS_WITH_HUB), max_length), expected
    )


def test_shortest_cycle_per_vertex(table, both_plan_forms):
    distances = naive.distances(SMALL_GRAPHS_WITH_HUB)
    predecessors = naive.followers(SMALL_GRAPHS_WITH_HUB)
    expected = [
        (
            vertex,
            min(
                (
                    distances[vertex, pred] + 1
                    for pred in predecessors[vertex]
                    if (vertex, pred) in distances
                ),
                default=None,
            ),
        )
        for vertex in naive.vertices(SMALL_GRAPHS_WITH_HUB)
    ]
    assert_rows_equal(
        cycles.shortest_cycle_per_vertex(table(SMALL_GRAPHS_WITH_HUB)), expected
    )


def test_shortest_cycle_has_no_length_limit(table):
    cycle_edges = path_edges([*range(31), 0])
    assert_rows_equal(
        cycles.shortest_cycle_per_vertex(table(cycle_edges)),
        [(vertex, 31) for vertex in range(31)],
    )


def test_triangles_closed_by_new_edges(table, both_plan_forms):
    graph = sorted(naive.simple_edge_set(SMALL_GRAPHS_WITH_HUB))
    new_edges = graph[::2]
    existing_edges = graph[1::2]
    expected = {cycle for cycle in naive.cycles(graph, 3) if len(cycle) == 3} - set(
        naive.cycles(existing_edges, 3)
    )
    assert_rows_equal(
        cycles.triangles_closed_by(materialize(table(new_edges)), table(graph)),
        expected,
    )


def test_cycle_counts_scale_to_hubs_with_many_common_neighbors(spark):
    num_neighbors = 50_000
    spokes_df = spark.range(2, num_neighbors + 2).selectExpr(
        "id AS src", "explode(array(0L, 1L)) AS dst"
    )
    # In addition to its reciprocal edges with both hubs, each even-numbered neighbor follows the next one.
    pairs_df = spark.range(2, num_neighbors + 2, 2).selectExpr("id", "id + 1")
    edges_df = spokes_df.union(spokes_df.select("dst", "src")).union(pairs_df)
    num_pairs = num_neighbors // 2
    expected = [
        2 * num_neighbors,
        2 * num_pairs,
        num_neighbors * (num_neighbors - 1),
        2 * num_pairs * (num_neighbors - 2),
        num_pairs * (num_pairs - 1),
    ]
    assert_rows_equal(cycles.cycle_counts(edges_df, 6), enumerate(expected, 2))


def test_total_and_per_edge_cycle_counts_on_dense_graph(table, both_plan_forms):
    graph = random_edges(11, 70, seed=8)
    all_cycles = list(naive.cycles(graph, 6))
    assert_rows_equal(
        cycles.cycle_counts(table(graph), 6), Counter(map(len, all_cycles)).items()
    )
    per_edge_counts = Counter(
        (cycle[i - 1], cycle[i], len(cycle))
        for cycle in all_cycles
        if len(cycle) <= 4
        for i in range(len(cycle))
    )
    expected = {
        (src, dst, *(per_edge_counts[src, dst, n] for n in (2, 3, 4)))
        for src, dst, _ in per_edge_counts
    }
    assert_rows_equal(cycles.cycles_per_edge(table(graph)), expected)
