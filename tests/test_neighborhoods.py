"""Tests for operators on one-hop and two-hop vertex neighborhoods."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from arcwalk.operators import cohesion, similarity
from tests import naive
from tests.compare import assert_rows_equal
from tests.graphs import EDGE_CASE_ROWS, RANDOM_HUB_GRAPH, random_edges, side_by_side

# Three hubs with overlapping followers, each producing far more two-hop pairs than there are edges.
THREE_HUB_EDGES = [
    *RANDOM_HUB_GRAPH,
    *((follower, 100) for follower in range(10, 60)),
    *((100, target) for target in range(0, 80, 2)),
    *((follower, 101) for follower in range(0, 101, 4)),
    *((101, target) for target in range(20, 101, 2)),
]
NO_HUB_EDGES = random_edges(60, 200, seed=6) + EDGE_CASE_ROWS


def naive_two_hop_reach(graph):
    followers = naive.followers(graph)
    for vertex in naive.vertices(graph):
        yield vertex, len(followers[vertex]), len(
            followers[vertex].union(
                *(followers[follower] for follower in followers[vertex])
            )
            - {vertex}
        )


def naive_top_three_recommendations(graph):
    successors = naive.successors(naive.simple_edge_set(graph))
    for src in naive.vertices(graph):
        path_counts = Counter(
            dst
            for via in successors[src]
            for dst in successors[via] - successors[src] - {src}
        )
        top_three = sorted(
            path_counts.items(), key=lambda entry: (-entry[1], entry[0])
        )[:3]
        yield from ((src, rank, *entry) for rank, entry in enumerate(top_three, 1))


def test_triad_census(table, both_plan_forms):
    graph = random_edges(14, 110, seed=3) + EDGE_CASE_ROWS
    edge_set = naive.simple_edge_set(graph)
    expected = dict.fromkeys(cohesion.TRIADS, 0)
    triad_names = {
        frozenset(edges.split()): name for name, edges in cohesion.TRIADS.items()
    }
    for triple in combinations(naive.vertices(graph), 3):
        labelings = (dict(zip(order, "abc")) for order in permutations(triple))
        patterns = {
            frozenset(
                labels[a] + labels[b]
                for a, b in permutations(triple, 2)
                if (a, b) in edge_set
            )
            for labels in labelings
        }
        for pattern in patterns & triad_names.keys():
            expected[triad_names[pattern]] += 1
    assert all(expected.values())
    assert_rows_equal(cohesion.triad_census(table(graph)), expected.items())


@pytest.mark.parametrize(("min_jaccard", "min_shared"), [(0.5, 5), (0.2, 1)])
def test_similar_accounts_finds_all_qualifying_pairs(
    table, both_plan_forms, min_jaccard, min_shared
):
    dense_edges = side_by_side(
        random_edges(8 + seed % 9, 150, seed) for seed in range(30)
    )
    graph = THREE_HUB_EDGES + [(src + 1000, dst + 1000) for src, dst in dense_edges]
    followers, expected = naive.followers(graph), []
    for first, second in combinations(sorted(followers), 2):
        shared_count = len(followers[first] & followers[second])
        union_count = len(followers[first] | followers[second])
        if shared_count >= min_shared and shared_count / union_count >= min_jaccard:
            expected.append((first, second, shared_count, shared_count / union_count))
    assert_rows_equal(
        similarity.similar_accounts(table(graph), min_jaccard, min_shared), expected
    )


def test_universal_followers_do_not_cause_pair_explosion(spark):
    # Each account has the same five followers and five of its own, so no pair meets the similarity threshold.
    slots_df = spark.range(400_000).selectExpr(
        "id", "id DIV 10 AS dst", "id % 10 AS slot"
    )
    assert similarity.similar_accounts(
        slots_df.selectExpr("-1 - IF(slot < 5, slot, id) AS src", "dst")
    ).isEmpty()


def test_reciprocity(table):
    successors = naive.successors(naive.simple_edge_set(RANDOM_HUB_GRAPH))
    followers = naive.followers(RANDOM_HUB_GRAPH)
    counts = [
        (vertex, len(successors[vertex]), len(successors[vertex] & followers[vertex]))
        for vertex in naive.vertices(RANDOM_HUB_GRAPH)
    ]
    expected = [
        (vertex, out_degree, mutual, mutual / out_degree if out_degree else None)
        for vertex, out_degree, mutual in counts
    ]
    assert_rows_equal(cohesion.reciprocity(table(RANDOM_HUB_GRAPH)), expected)


def test_clustering_coefficients(table, both_plan_forms):
    neighbors = naive.successors(
        naive.simple_edge_set(naive.symmetrize_edges(THREE_HUB_EDGES))
    )
    expected = []
    for vertex in naive.vertices(THREE_HUB_EDGES):
        adjacent = [
            second in neighbors[first]
            for first, second in combinations(neighbors[vertex], 2)
        ]
        expected.append(
            (
                vertex,
                len(neighbors[vertex]),
                sum(adjacent),
                sum(adjacent) / len(adjacent) if adjacent else 0,
            )
        )
    assert_rows_equal(
        cohesion.clustering_coefficients(table(THREE_HUB_EDGES)), expected
    )
