"""Tests for community detection and ML models, evaluated on planted communities and held-out data."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from arcwalk.learning.account_types import cluster_by_degree
from arcwalk.learning.link_prediction import build_pair_features, predict_links
from arcwalk.operators import communities
from arcwalk.operators.degrees import degree_table
from arcwalk.plans.settings import HOT_KEY_ROWS
from arcwalk.queries.common import read_follow_edges
from arcwalk.sources.tables import SCHEMAS, read_table
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import (
    RANDOM_HUB_GRAPH,
    clique_edges,
    parse_edges,
    random_edges,
    side_by_side,
)

RING_OF_CLIQUES = side_by_side([clique_edges(6)] * 8) + [
    (100 * n, 100 * ((n + 1) % 8) + 1) for n in range(8)
]


def test_label_propagation(table, both_plan_forms):
    edges = naive.simple_edge_set(RANDOM_HUB_GRAPH)
    reciprocal_neighbors = naive.successors(
        edge for edge in edges if edge[::-1] in edges
    )
    labels = {vertex: vertex for vertex in reciprocal_neighbors}
    for _ in range(3):
        votes = {
            vertex: Counter(
                labels[voter] for voter in reciprocal_neighbors[vertex] | {vertex}
            )
            for vertex in labels
        }
        labels = {
            vertex: max(sorted(label_counts), key=label_counts.get)
            for vertex, label_counts in votes.items()
        }
    sizes = Counter(labels.values())
    expected = [(vertex, label, sizes[label]) for vertex, label in labels.items()]
    assert_rows_equal(
        communities.label_propagation_communities(table(RANDOM_HUB_GRAPH), 3), expected
    )


def test_louvain_recovers_planted_communities(table, both_plan_forms):
    graph = RING_OF_CLIQUES + [(888, 888), (None, 1)]
    expected = [
        (vertex, vertex // 100 * 100, 6) for vertex in naive.vertices(RING_OF_CLIQUES)
    ]
    assert_rows_equal(
        communities.louvain_communities(table(graph)), [*expected, (888, 888, 1)]
    )


def test_louvain_recovers_large_dense_communities_despite_low_initial_modularity_gain(
    table,
):
    intra_community_edges = [
        (src + 300 * n, dst + 300 * n)
        for n in range(4)
        for src, dst in random_edges(300, 12_000, n)
    ]
    edges_df = table(intra_community_edges + random_edges(1200, 8_000, seed=9))
    planted_df = table(
        [(vertex, vertex // 300) for vertex in range(1200)], "id BIGINT, community INT"
    )
    louvain_modularity, planted_modularity = (
        communities.modularity(edges_df, membership_df).first()[0]
        for membership_df in (communities.louvain_communities(edges_df), planted_df)
    )
    assert louvain_modularity > 0.95 * planted_modularity


def test_louvain_adds_second_shuffle_only_for_hot_keys_without_changing_results(
    table, configure, monkeypatch, capsys
):
    original_materialize = communities.materialize
    monkeypatch.setattr(
        communities,
        "materialize",
        lambda df, **metrics: df.explain() or original_materialize(df, **metrics),
    )
    shuffle_pattern = re.compile(r"hashpartitioning\(id#\w+, community#")
    baseline_rows = collect_rows(
        communities.louvain_communities(table(RANDOM_HUB_GRAPH), min_gain=9)
    )
    assert not shuffle_pattern.search(capsys.readouterr().out)
    configure({HOT_KEY_ROWS: "8"})
    assert_rows_equal(
        communities.louvain_communities(table(RANDOM_HUB_GRAPH), min_gain=9),
        baseline_rows,
    )
    assert shuffle_pattern.search(capsys.readouterr().out)


def test_modularity_of_known_communities(table):
    membership_df = table(
        [(vertex, vertex // 100) for vertex in naive.vertices(RING_OF_CLIQUES)],
        "id BIGINT, community INT",
    )
    assert_rows_equal(
        communities.modularity(table(RING_OF_CLIQUES), membership_df),
        [(30 / 31 - 1 / 8,)],
    )


def test_clustering_with_fewer_distinct_points_than_clusters(table):
    clusters_df = cluster_by_degree(degree_table(table(parse_edges("1>2 3>4")))).select(
        "id", "cluster_id", "center_in"
    )
    assert_rows_equal(
        clusters_df,
        [(1, 0, 0.0), (3, 0, 0.0), (2, 1, math.log(2)), (4, 1, math.log(2))],
    )


def test_pair_features(table, both_plan_forms):
    pairs = [(0, 3), (3, 0), (2, 3), (5, 5), (41, 51), (12345, 0), (0, 3)]
    following = naive.successors(naive.simple_edge_set(RANDOM_HUB_GRAPH))
    followers = naive.followers(RANDOM_HUB_GRAPH)
    expected = {}
    for src, dst in pairs:
        common_neighbors = [
            following[src] & followers[dst],
            followers[src] & following[dst],
            following[src] & following[dst],
            followers[src] & followers[dst],
        ]
        counts = map(
            len,
            [
                followers[src],
                following[src],
                followers[dst],
                following[dst],
                *common_neighbors,
            ],
        )
        flags = [
            dst in following[src],
            dst in followers[src],
            *map(bool, common_neighbors),
        ]
        expected[src, dst] = pytest.approx(
            [*map(math.log1p, counts), *map(float, flags)]
        )
    actual = collect_rows(
        build_pair_features(table(RANDOM_HUB_GRAPH), table(pairs)).frame
    )
    assert {(src, dst): features for src, dst, features in actual} == expected


def test_link_prediction_beats_baseline_without_label_leakage(spark, medium_data):
    suggestions_df = read_table(spark, medium_data, "suggestions")
    flipped_df = suggestions_df.withColumn(
        "accepted", expr("IF(suggestion_id % 5 = 0, 1 - accepted, accepted)")
    )
    result, flipped_result = (
        predict_links(read_follow_edges(spark, medium_data), df)
        for df in (suggestions_df, flipped_df)
    )
    assert result.quality.area_under_roc > 0.65
    assert result.quality.mean_squared_error < result.quality.baseline_error
    assert_rows_equal(flipped_result.scores, collect_rows(result.scores))

    scores = dict(collect_rows(result.scores))
    scores_by_pair = defaultdict(set)
    for suggestion_id, src, dst, accepted in collect_rows(
        suggestions_df.dropna(subset=["src", "dst"])
    ):
        if accepted is None or suggestion_id % 5 == 0:
            scores_by_pair[src, dst].add(scores.pop(suggestion_id))
    assert not scores and all(
        len(probabilities) == 1 for probabilities in scores_by_pair.values()
    )


def test_link_prediction_returns_uniform_scores_without_training_rows(table):
    suggestions_df = table(
        [(1, 0, 3, None), (2, 0, 4, 7), (5, 9, 12345, 1), (6, None, 1, 1)],
        SCHEMAS["suggestions"],
    )
    assert_rows_equal(
        predict_links(table(RANDOM_HUB_GRAPH), suggestions_df).scores,
        [(1, 0.5), (2, 0.5), (5, 0.5)],
    )
