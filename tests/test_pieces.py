"""Tests for all-pairs operations on a graph that is too large to broadcast but splits into small components."""

from collections import Counter
from unittest.mock import Mock

import pytest

from arcwalk.jobs.resumable import ResumablePaths
from arcwalk.operators.closeness import closeness_centrality
from arcwalk.operators.cycles import shortest_cycle_per_vertex
from arcwalk.operators.paths import AllPairsShortestPaths
from arcwalk.operators.pieces import ComponentSplit
from arcwalk.operators.tails import MIN_HUB_IN_DEGREE, MAX_TAIL_EDGES
from arcwalk.operators.walks import k_hop_pairs
from arcwalk.operators.weighted_paths import weighted_shortest_paths
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import materialize
from arcwalk.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from arcwalk.queries import paths as path_queries
from arcwalk.sources.tables import table_path
from arcwalk.stores.distances import DistanceStore
from tests import naive
from tests.compare import assert_rows_equal
from tests.graphs import (
    TWO_COMPONENT_GRAPH,
    path_edges,
    parse_edges,
    random_edges,
    side_by_side,
)

# One component has more sources than fit in a batch, and all components lead to the same sink vertex.
EGO_NETWORK_EDGES = side_by_side(
    [random_edges(90, 400, seed=3), TWO_COMPONENT_GRAPH, path_edges(range(14))]
) + [(0, -1), (101, -1), (213, -1)]


@pytest.fixture(autouse=True)
def too_large_to_broadcast(configure):
    configure({BROADCAST_BYTES: "8000"})


@pytest.fixture
def forbid(monkeypatch):
    return lambda name: monkeypatch.setattr(
        f"arcwalk.operators.{name}", lambda *_, **__: pytest.fail(f"{name} ran")
    )


@pytest.fixture
def no_shuffled_hops(monkeypatch):
    """Fail if any traversal, including component detection, runs on an edge set too large to broadcast."""
    monkeypatch.setattr(
        "arcwalk.plans.adjacency._PartitionedAdjacency",
        lambda *_: pytest.fail("a hop was shuffled"),
    )


def test_weighted_shortest_paths_avoid_per_hop_shuffle(table, forbid):
    forbid("weighted_paths.colocate")
    weights = {
        (src, dst): 1 + (src + 3 * dst) % 5
        for src, dst in naive.simple_edge_set(EGO_NETWORK_EDGES)
    }
    min_costs = dict(weights)
    successors = naive.successors(weights)
    queue = list(weights)
    for src, via in queue:
        for dst in successors[via] - {src}:
            if min_costs[src, via] + weights[via, dst] < min_costs.get((src, dst), 999):
                min_costs[src, dst] = min_costs[src, via] + weights[via, dst]
                queue.append((src, dst))
    weighted_df = table(
        [(*pair, weight) for pair, weight in weights.items()],
        "src BIGINT, dst BIGINT, weight INT",
    )
    assert_rows_equal(
        weighted_shortest_paths(weighted_df),
        [(*pair, cost) for pair, cost in min_costs.items()],
    )


def test_shortest_cycles_avoid_per_hop_shuffle(table, forbid):
    forbid("cycles.PairSearch")
    distances = naive.distances(EGO_NETWORK_EDGES)
    successors = naive.successors(naive.simple_edge_set(EGO_NETWORK_EDGES))
    expected = [
        (
            vertex,
            min(
                (
                    1 + distances[via, vertex]
                    for via in successors[vertex]
                    if (via, vertex) in distances
                ),
                default=None,
            ),
        )
        for vertex in naive.vertices(EGO_NETWORK_EDGES)
    ]
    assert_rows_equal(shortest_cycle_per_vertex(table(EGO_NETWORK_EDGES)), expected)


def test_k_hop_pairs_run_within_tasks_and_allow_self_loop_at_shared_sink(table, capsys):
    graph = {*EGO_NETWORK_EDGES, (-1, -1), (100, 100), (999, 999)}
    endpoints, successors = graph, naive.successors(graph)
    for hops in range(1, 4):
        endpoints = {
            (src, dst)
            for src, via in endpoints
            if hops < 2 or src != via
            for dst in successors[via]
        }
    result_df = k_hop_pairs(table(graph), 4)
    assert_rows_equal(result_df, endpoints)
    result_df.explain()
    assert "MapInArrow" in capsys.readouterr().out


@pytest.mark.parametrize("most_edges", [100, 1000])
def test_job_resumes_with_small_and_large_components(
    spark, table, configure, forbid, tmp_path, most_edges
):
    configure({HOT_KEY_ROWS: str(most_edges)})
    forbid(
        "search._frontier_waves"
        if most_edges > len(EGO_NETWORK_EDGES)
        else "search._chained_waves"
    )
    job = ResumablePaths(spark, str(tmp_path))
    job.run(table(EGO_NETWORK_EDGES), stop_after=3)
    assert not job.is_complete
    job.run(table(EGO_NETWORK_EDGES))
    assert job.is_complete
    assert_rows_equal(
        job.read(),
        [
            (*row, 1 if row[2] <= 3 else 2)
            for row in naive.distance_rows(EGO_NETWORK_EDGES)
        ],
    )


def test_stored_distances_update_when_new_edges_connect_components(
    spark, table, forbid, tmp_path
):
    forbid("search._frontier_waves")
    added_edges = [(103, 5), (207, 104)]
    store = DistanceStore(spark, str(tmp_path))
    store.load_graph(table(EGO_NETWORK_EDGES))
    old_distances = naive.distances(EGO_NETWORK_EDGES)
    new_distances = naive.distances(EGO_NETWORK_EDGES + added_edges)
    expected = [
        (*pair, old_distances.get(pair), hops)
        for pair, hops in new_distances.items()
        if old_distances.get(pair) != hops
    ]
    assert_rows_equal(store.add_edges(table(added_edges), "added").frame, expected)
    assert_rows_equal(
        store.read(), naive.distance_rows(EGO_NETWORK_EDGES + added_edges)
    )


def test_closeness_counts_shared_sink_once(table, forbid):
    forbid("search.waves")
    distances = naive.distances(EGO_NETWORK_EDGES)
    expected = []
    for vertex in naive.vertices(EGO_NETWORK_EDGES):
        hops = [distance for (src, _), distance in distances.items() if src == vertex]
        expected.append(
            (
                vertex,
                len(hops),
                max(hops, default=0),
                sum(1 / distance for distance in hops),
            )
        )
    assert_rows_equal(
        closeness_centrality(table(EGO_NETWORK_EDGES)).drop("closeness"), expected
    )


def test_distances_avoid_per_hop_shuffle(table, forbid):
    forbid("search.waves")
    shortest_paths = AllPairsShortestPaths.of(table(EGO_NETWORK_EDGES))
    assert_rows_equal(
        shortest_paths.distances(), naive.distance_rows(EGO_NETWORK_EDGES)
    )
    assert shortest_paths.reach.pairs_at == Counter(
        naive.distances(EGO_NETWORK_EDGES).values()
    )
    assert shortest_paths.width().first().diameter == shortest_paths.diameter == 14
    assert_rows_equal(shortest_paths.farthest(2), [(1, 200, -1, 14), (2, 200, 213, 13)])


def test_diameter_stats_avoid_per_hop_and_source_shuffles(
    table, forbid, no_shuffled_hops
):
    forbid("piece_search.starting_state")
    hops = sorted(naive.distances(EGO_NETWORK_EDGES).values())
    effective_diameter = next(
        distance for rank, distance in enumerate(hops, 1) if 10 * rank >= 9 * len(hops)
    )
    assert_rows_equal(
        AllPairsShortestPaths.of(table(EGO_NETWORK_EDGES)).width(),
        [(len(hops), hops[-1], effective_diameter, sum(hops) / len(hops))],
    )


def test_components_are_complete_and_not_merged_by_shared_sink(table, configure):
    configure({BROADCAST_BYTES: "0", HOT_KEY_ROWS: "12"})
    small_components = [
        path_edges([*range(12), -1]),
        path_edges([*range(30, 20, -1), -1]),
        [(41, 43), (42, 43), (43, 40)],
    ]
    small_components += [[(follower, -1)] for follower in range(50, 70)]
    large_component = path_edges([*range(100, 113), -1])
    split = ComponentSplit.of(
        materialize(
            table(
                [
                    edge
                    for component in [*small_components, large_component]
                    for edge in component
                ]
            )
        )
    )
    rows = split.small.frame.collect()
    actual = {
        frozenset((row.src, row.dst) for row in rows if row.piece == other.piece)
        for other in rows
    }
    assert actual == set(map(frozenset, small_components)) and len(
        rows
    ) == split.small.rows == sum(map(len, small_components))
    assert_rows_equal(split.large.frame, large_component)


def test_saved_farthest_pairs_lists_only_sources_with_long_paths(
    spark, table, no_shuffled_hops, monkeypatch, tmp_path
):
    lookup_spy = Mock(wraps=lookup)
    monkeypatch.setattr("arcwalk.operators.search.lookup", lookup_spy)
    graph = side_by_side([path_edges(range(30)), *[TWO_COMPONENT_GRAPH] * 40])
    table(graph).write.parquet(table_path(str(tmp_path), "circle_edges"))
    expected = sorted(naive.distance_rows(graph), key=lambda row: (-row[2], row))[
        : path_queries.FARTHEST_PAIRS
    ]
    assert_rows_equal(path_queries.saved_farthest_pairs(spark, str(tmp_path)), expected)
    assert [row.roster for row in lookup_spy.call_args.args[1].frame.collect()] == [
        list(range(29))
    ]


def test_farthest_pairs_are_ranked_across_small_and_large_components(
    table, configure, no_shuffled_hops
):
    configure({HOT_KEY_ROWS: "12"})
    graph = side_by_side(
        [
            path_edges(range(12)),
            path_edges(range(14)),
            path_edges(range(12, -1, -1)),
            *[TWO_COMPONENT_GRAPH] * 40,
        ]
    )
    ranked = sorted(naive.distance_rows(graph), key=lambda row: (-row[2], row))[:20]
    assert_rows_equal(
        AllPairsShortestPaths.of(table(graph)).farthest(20),
        [(rank, *row) for rank, row in enumerate(ranked, 1)],
    )


def build_follower_edges(hub, start_id):
    return [(start_id + offset, hub) for offset in range(MIN_HUB_IN_DEGREE)]


def test_farthest_pairs_avoid_per_hop_shuffle_when_hub_has_outgoing_edges(
    spark, table, configure, no_shuffled_hops, tmp_path
):
    configure({HOT_KEY_ROWS: str(len(EGO_NETWORK_EDGES))})
    graph = [
        *EGO_NETWORK_EDGES,
        *build_follower_edges(-1, 1000),
        *parse_edges("-1>-2 -2>-3 -3>-1 -3>-4"),
    ]
    table(graph).write.parquet(table_path(str(tmp_path), "circle_edges"))
    ranked = sorted(naive.distance_rows(graph), key=lambda row: (-row[2], row))[
        : path_queries.FARTHEST_PAIRS
    ]
    expected = [(rank, *row) for rank, row in enumerate(ranked, 1)]
    assert_rows_equal(path_queries.farthest_pairs(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("broadcast_bytes", "max_hops"), [(8000, 3), (0, None)])
def test_paths_into_overlapping_tails_are_not_duplicated(
    table, configure, broadcast_bytes, max_hops
):
    configure({BROADCAST_BYTES: str(broadcast_bytes), HOT_KEY_ROWS: "40"})
    tail_edges = parse_edges("1>3 2>3 3>4 4>3 4>5")
    small_component_edges = [
        *build_follower_edges(1, 1000),
        *build_follower_edges(2, 1200),
        *parse_edges("10>11 11>4 20>21 21>1 20>5"),
    ]
    large_component_edges = [*((follower, 30) for follower in range(100, 150)), (30, 2)]
    graph = [*tail_edges, *small_component_edges, *large_component_edges]
    expected = [
        row
        for row in naive.distance_rows(graph)
        if max_hops is None or row[2] <= max_hops
    ]
    shortest_paths = AllPairsShortestPaths.of(table(graph), max_hops=max_hops)
    assert_rows_equal(shortest_paths.distances(), expected)
    assert shortest_paths.reach.pairs_at == Counter(row[2] for row in expected)


def test_only_complete_tails_within_edge_limit_are_replicated(table):
    def build_star_edges(center, size):
        return [(center, -i) for i in range(1, size + 1)]

    short_tail = [(1, 11), *build_star_edges(11, MAX_TAIL_EDGES - 1)]
    oversized_tails = [
        (2, 12),
        *build_star_edges(12, MAX_TAIL_EDGES),
        (3, 13),
        *build_star_edges(13, MAX_TAIL_EDGES + 1),
    ]
    follower_edges = [
        *build_follower_edges(1, 1000),
        *build_follower_edges(2, 2000),
        *build_follower_edges(3, 3000),
        *path_edges(range(1000, 1250)),
    ]
    split = ComponentSplit.of(
        materialize(table([*short_tail, *oversized_tails, *follower_edges])),
        copy_tails=True,
    )
    assert_rows_equal(split.large.frame, short_tail)
    assert_rows_equal(
        split.small.frame.where("copied").select("src", "dst"), short_tail * 7
    )
    assert_rows_equal(
        split.small.frame.where("copied IS NULL").select("src", "dst"),
        [*oversized_tails, *follower_edges],
    )


def test_tail_is_not_replicated_when_it_would_multiply_edge_count(table):
    graph = [
        *build_follower_edges(0, 1000),
        *build_follower_edges(0, 2000),
        *((0, sink) for sink in range(1, 21)),
    ]
    split = ComponentSplit.of(materialize(table(graph)), copy_tails=True)
    assert_rows_equal(split.small.frame.select("src", "dst"), graph)
    assert split.large.rows == 0
