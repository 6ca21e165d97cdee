"""Tests comparing PageRank scores with the exact solution."""

import pyarrow.parquet as pq
import pytest

from arcwalk.operators import ranking
from tests import naive
from tests.compare import collect_rows
from tests.graphs import RANDOM_HUB_GRAPH, path_edges


def test_pagerank_scores_are_within_tolerance(table, both_plan_forms):
    assert dict(
        collect_rows(ranking.pagerank(table(RANDOM_HUB_GRAPH)))
    ) == pytest.approx(naive.pagerank(RANDOM_HUB_GRAPH), rel=0.01)


def test_hub_score_propagates_through_long_chain_into_spider_trap(table):
    graph = (
        [(follower, 0) for follower in range(100, 900)]
        + path_edges(range(30))
        + path_edges([29, 40, 41, 42, 43, 44, 40])
    )
    assert dict(collect_rows(ranking.pagerank(table(graph)))) == pytest.approx(
        naive.pagerank(graph), rel=0.01
    )


def test_personalized_pagerank_is_empty_when_no_seed_is_in_graph(table):
    assert ranking.personalized_pagerank(
        table(RANDOM_HUB_GRAPH), table([(777,), (None,)], "id BIGINT")
    ).isEmpty()


def test_pagerank_uses_packed_blocks(table, no_row_per_edge):
    graph = path_edges([1, 2, 3, 1, 4])
    assert dict(collect_rows(ranking.pagerank(table(graph)))) == pytest.approx(
        naive.pagerank(graph), rel=0.01
    )


def test_personalized_pagerank_uses_packed_blocks(table, no_row_per_edge):
    graph = path_edges([0, 1, 2, 3, 1, 4])
    scores = dict(
        collect_rows(
            ranking.personalized_pagerank(table(graph), table([(2,)], "id BIGINT"))
        )
    )
    assert (
        scores == pytest.approx(naive.pagerank(graph, {2}), abs=0.001)
        and scores[0] == 0
    )


def test_pagerank_supports_string_vertex_ids(table):
    graph = path_edges("abcaé")
    scores = dict(
        collect_rows(ranking.pagerank(table(graph, "src STRING, dst STRING")))
    )
    assert scores == pytest.approx(naive.pagerank(graph), rel=0.01)
