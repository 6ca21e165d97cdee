"""Tests for shortest paths, routes and distance-based centrality measures."""

from collections import Counter
from itertools import pairwise, permutations, product
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from arcwalk.operators import paths, routes
from arcwalk.operators.closeness import closeness_centrality
from arcwalk.operators.paths import AllPairsShortestPaths
from arcwalk.operators.reachability import ReachabilityFilter
from arcwalk.operators.search import SourceBatches, search
from arcwalk.operators.weighted_paths import (
    weighted_shortest_paths,
    weight_edges_by_reciprocity,
)
from arcwalk.plans.scratch import materialize
from arcwalk.queries import paths as path_queries
from arcwalk.sources.tables import table_path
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

REQUESTS_SCHEMA = "request_id BIGINT, src BIGINT, dst BIGINT"


def build_all_pairs_requests(graph) -> list[tuple]:
    """Build requests for all vertex pairs, plus one duplicate and pairs with null or unknown endpoints."""
    endpoints = [*naive.vertices(graph), None, 12345]
    return [
        (request_id, *pair)
        for request_id, pair in enumerate([*product(endpoints, endpoints), graph[0]])
    ]


def assert_shortest_paths(results, graph):
    distances = naive.distances(graph)
    edges = naive.simple_edge_set(graph)
    for src, dst, distance, route in results:
        assert distance == distances.get((src, dst))
        if distance is None:
            assert route is None
        else:
            assert (route[0], route[-1], len(route)) == (src, dst, distance + 1)
            assert set(pairwise(route)) <= edges


def test_all_pairs_with_multiple_source_batches(table, both_plan_forms):
    graph = RANDOM_HUB_GRAPH + [
        (src + 100, dst + 100) for src, dst in random_edges(150, 900, seed=4)
    ]
    assert_rows_equal(paths.shortest_paths(table(graph)), naive.distance_rows(graph))


def test_all_pairs_do_not_depend_on_partitioning(table, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert_rows_equal(
        paths.shortest_paths(table(RANDOM_HUB_GRAPH).repartition(5)),
        naive.distance_rows(RANDOM_HUB_GRAPH),
    )


def test_search_runs_to_completion_on_long_paths(table):
    graph = path_edges(range(32))
    assert_rows_equal(paths.shortest_paths(table(graph)), naive.distance_rows(graph))


def test_all_pairs_summary_metrics(table):
    all_pairs = AllPairsShortestPaths.of(table(TWO_COMPONENT_GRAPH))
    assert all_pairs.diameter == 3
    assert_rows_equal(all_pairs.pairs_per_distance(), [(1, 10), (2, 5), (3, 1)])
    assert_rows_equal(all_pairs.width(), [(16, 3, 2, 23 / 16)])
    assert collect_rows(all_pairs.farthest(3)) == [
        (1, 4, 7, 3),
        (2, 0, 3, 2),
        (3, 4, 6, 2),
    ]
    assert all_pairs.farthest(100).count() == 16


def test_duplicate_edges_do_not_terminate_search_early(table):
    assert (
        AllPairsShortestPaths.of(table(parse_edges("0>1 0>1 0>1 1>2 2>3"))).diameter
        == 3
    )


@pytest.mark.parametrize("graph", [[], [(0, 0), (1, None)]])
def test_graph_without_reachable_pairs(table, graph):
    all_pairs = AllPairsShortestPaths.of(table(graph))
    assert all_pairs.diameter == 0
    assert_rows_equal(all_pairs.width(), [(0, 0, 0, None)])
    assert_rows_equal(all_pairs.farthest(1), [])


def test_hop_limit_and_edge_weight(table):
    expected = [
        (src, dst, 5 * hops)
        for src, dst, hops in naive.distance_rows(RANDOM_HUB_GRAPH)
        if hops <= 2
    ]
    assert_rows_equal(
        paths.shortest_paths(table(RANDOM_HUB_GRAPH), max_hops=2, edge_weight=5),
        expected,
    )


def test_labels_are_compared_exactly(table, both_plan_forms):
    graph = path_edges(["01", "1", "a", "A"]) + [("é", "é"), ("a", "a"), ("a", None)]
    assert_rows_equal(
        paths.shortest_paths(table(graph, "src STRING, dst STRING")),
        naive.distance_rows(graph),
    )


def test_distances_from_listed_sources(table, both_plan_forms):
    sources_df = table([(0,), (70,), (70,), (51,), (12345,), (None,)], "id BIGINT")
    expected = [
        row for row in naive.distance_rows(RANDOM_HUB_GRAPH) if row[0] in (0, 70)
    ]
    assert_rows_equal(
        paths.distances_from(table(RANDOM_HUB_GRAPH), sources_df), expected
    )


def test_single_relaxation_returns_pairs_within_two_hops(table, both_plan_forms):
    relaxed_df = paths.relax_distances(
        paths.seed_distances(table(RANDOM_HUB_GRAPH)), table(RANDOM_HUB_GRAPH)
    )
    assert_rows_equal(
        relaxed_df,
        [row for row in naive.distance_rows(RANDOM_HUB_GRAPH) if row[2] <= 2],
    )


@pytest.mark.parametrize("max_hops", [1, 4])
def test_pair_distances_respect_max_hops(table, both_plan_forms, max_hops):
    distances = {
        pair: hops
        for pair, hops in naive.distances(RANDOM_HUB_GRAPH).items()
        if hops <= max_hops
    }
    requests = build_all_pairs_requests(RANDOM_HUB_GRAPH)
    result_df = routes.pair_distances(
        table(RANDOM_HUB_GRAPH), table(requests, REQUESTS_SCHEMA), max_hops=max_hops
    )
    assert_rows_equal(
        result_df, [(*request, distances.get(request[1:])) for request in requests]
    )


def test_routes_between_all_pairs(table, both_plan_forms):
    requests = build_all_pairs_requests(RANDOM_HUB_GRAPH)
    results = collect_rows(
        routes.shortest_routes(
            table(RANDOM_HUB_GRAPH), table(requests, REQUESTS_SCHEMA)
        ).drop("request_id")
    )
    assert len(results) == len(requests)
    assert_shortest_paths(results, RANDOM_HUB_GRAPH)


def test_routes_when_bidirectional_search_defers_hub_expansion(table):
    graph = (
        [(0, leaf) for leaf in range(100, 300)]
        + [(leaf, 9) for leaf in range(300, 900)]
        + path_edges(range(10))
    )
    requests = [
        (request_id, *pair)
        for request_id, pair in enumerate(product([0, 1, 9, 100, 300], repeat=2))
    ]
    result_df = routes.shortest_routes(
        table(graph), table(requests, REQUESTS_SCHEMA)
    ).drop("request_id")
    assert_shortest_paths(collect_rows(result_df), graph)


def test_reachability_filter_has_no_false_negatives_and_few_false_positives(
    table, both_plan_forms
):
    graph = side_by_side(
        [clique_edges(4), clique_edges(4), clique_edges(3)]
    ) + parse_edges("1>101 102>50 60>200")
    reachable_pairs = {
        *naive.distances(graph),
        *((vertex, vertex) for vertex in naive.vertices(graph)),
    }
    candidates = list(product(naive.vertices(graph), repeat=3))
    on_path = {
        (src, via, dst)
        for src, via, dst in candidates
        if {(src, via), (via, dst)} <= reachable_pairs
    }
    candidates_df = table(candidates, "src BIGINT, id BIGINT, dst BIGINT")
    retained = set(
        collect_rows(
            ReachabilityFilter(
                materialize(table(graph)), near=candidates_df
            ).on_the_way(candidates_df)
        )
    )
    assert on_path <= retained and len(retained - on_path) < 0.05 * len(candidates)


def test_routes_are_correct_when_large_search_triggers_reachability_filter(
    table, monkeypatch
):
    filter_spy = Mock(wraps=ReachabilityFilter)
    monkeypatch.setattr("arcwalk.operators.two_sided.ReachabilityFilter", filter_spy)
    graph = [
        (src + 1000 * n, dst + 1000 * n)
        for n in range(3)
        for src, dst in random_edges(400, 1600, n)
    ]
    graph += path_edges([1, *range(5000, 5006), 1001])
    endpoints = [1000 * region + vertex for region in range(3) for vertex in range(12)]
    requests = [
        (request_id, *pair)
        for request_id, pair in enumerate(permutations(endpoints, 2))
    ]
    result_df = routes.shortest_routes(
        table(graph), table(requests, REQUESTS_SCHEMA)
    ).drop("request_id")
    assert_shortest_paths(collect_rows(result_df), graph)
    filter_spy.assert_called_once()


def test_shortest_routes_are_sampled_uniformly(table):
    # There are three routes from 0 to 9, two of which pass through vertex 4.
    graph = side_by_side(
        [parse_edges("0>1 0>2 0>3 1>4 2>4 3>5 4>6 5>6 6>7 7>8 8>9")] * 900
    )
    requests_df = table(
        [(i, 100 * i, 100 * i + 9) for i in range(900)], REQUESTS_SCHEMA
    )
    first_hop_counts = Counter(
        row.route[1] % 100
        for row in routes.shortest_routes(table(graph), requests_df).collect()
    )
    assert all(250 < first_hop_counts[vertex] < 350 for vertex in (1, 2, 3))


def test_shortest_routes_query_on_circle_edges(spark, small_data):
    def read_rows(table_name):
        return list(
            zip(*pq.read_table(table_path(small_data, table_name)).to_pydict().values())
        )

    requested_pairs = {
        request_id: pair for request_id, *pair in read_rows("pair_requests")
    }
    results = path_queries.shortest_routes(spark, small_data).collect()
    assert sorted(row.request_id for row in results) == sorted(requested_pairs)
    assert_shortest_paths(
        [
            (*requested_pairs[row.request_id], row.distance, row.route)
            for row in results
        ],
        read_rows("circle_edges"),
    )


def test_landmark_bounds(table, both_plan_forms):
    graph = TWO_COMPONENT_GRAPH + [(3, 4), (None, 3)]
    landmarks = (1, 2, 6, 12345)
    distances = naive.distances(graph) | {
        (landmark, landmark): 0 for landmark in landmarks
    }
    expected = []
    for request_id, src, dst in build_all_pairs_requests(graph):
        connecting_landmarks = [
            via
            for via in landmarks
            if (src, via) in distances and (via, dst) in distances
        ]
        upper_bounds = [
            (distances[src, via] + distances[via, dst], via)
            for via in connecting_landmarks
        ]
        expected.append(
            (
                request_id,
                src,
                dst,
                *(min(upper_bounds) if upper_bounds and src != dst else (None, None)),
            )
        )
    landmarks_df = table(
        [(landmark,) for landmark in (*landmarks, 1, None)], "id BIGINT"
    )
    assert_rows_equal(
        routes.landmark_distance_bounds(
            table(graph),
            table(build_all_pairs_requests(graph), REQUESTS_SCHEMA),
            landmarks_df,
        ),
        expected,
    )


def test_closeness(table):
    distances = naive.distances(RANDOM_HUB_GRAPH)
    expected = []
    for vertex in naive.vertices(RANDOM_HUB_GRAPH):
        hops = [distance for (src, _), distance in distances.items() if src == vertex]
        closeness = len(hops) / sum(hops) if hops else 0
        expected.append(
            (
                vertex,
                len(hops),
                max(hops, default=0),
                closeness,
                sum(1 / distance for distance in hops),
            )
        )
    assert_rows_equal(closeness_centrality(table(RANDOM_HUB_GRAPH)), expected)


@pytest.mark.parametrize("options", [{"max_hops": 0}, {"edge_weight": 0}])
def test_rejects_invalid_options(table, options):
    with pytest.raises(ValueError):
        paths.shortest_paths(table(TWO_COMPONENT_GRAPH), **options)


def test_distance_candidates_keep_duplicates_and_self_loops(table, both_plan_forms):
    edges_df = table(parse_edges("1>1 1>2 1>2 2>3"))
    candidates_df = paths.distance_candidates(paths.seed_distances(edges_df), edges_df)
    one_hop_pairs = parse_edges("1>1 1>2 1>2 2>3")
    two_hop_pairs = parse_edges("1>1 1>2 1>2 1>3 1>3")
    assert_rows_equal(
        candidates_df,
        [(*pair, 1) for pair in one_hop_pairs] + [(*pair, 2) for pair in two_hop_pairs],
    )
    assert_rows_equal(
        paths.min_distance(candidates_df), [(1, 1, 1), (1, 2, 1), (2, 3, 1), (1, 3, 2)]
    )


def test_large_search_keeps_only_frontier_rows_on_disk(
    spark, table, configure, large_table_plans, tmp_path
):
    graph = materialize(table(path_edges(range(10))))
    source_batches = SourceBatches.of(spark.range(1))
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert_rows_equal(
        search(graph, source_batches).pairs(), [(0, n, n) for n in range(1, 10)]
    )
    assert (
        sum(
            pq.read_metadata(part).num_rows for part in tmp_path.rglob("part-*.parquet")
        )
        == 9
    )


def test_weighted_shortest_paths(table, both_plan_forms):
    graph = random_edges(14, 45, seed=2) + path_edges(range(13, 17))
    edges = naive.simple_edge_set(graph)
    distances = {(a, b): 2 if (b, a) in edges else 7 for a, b in edges}
    for via, a, b in product(naive.vertices(graph), repeat=3):
        if a != b and (a, via) in distances and (via, b) in distances:
            distances[a, b] = min(
                distances.get((a, b), 999), distances[a, via] + distances[via, b]
            )
    assert_rows_equal(
        weighted_shortest_paths(weight_edges_by_reciprocity(table(graph), 2, 7)),
        [(*pair, distance) for pair, distance in distances.items()],
    )


def test_stored_pairs_are_not_broadcast_despite_small_file_size(
    spark, tmp_path, capsys
):
    spark.range(100_000).selectExpr(
        "id DIV 300 AS src", "id % 300 AS dst", "2 AS distance"
    ).write.parquet(str(tmp_path / "old"))
    new_df = spark.range(1_000_000).selectExpr(
        "id DIV 300 AS src", "id % 300 AS dst", "IF(id = 7, 1, 2) AS distance"
    )
    changes_df = paths.changed_distances(
        spark.read.parquet(str(tmp_path / "old")), new_df
    )
    changes_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert changes_df.count() == 900_001
