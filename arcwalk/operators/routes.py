"""Point-to-point shortest-path queries from ``src`` to ``dst``, without computing all pairs.

Each function returns the requests with result columns appended. Duplicate pairs are computed only once.
The result is null if the endpoints are equal, either endpoint is null, or no path qualifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.edges import EDGE_KEY, simple_edges
from arcwalk.operators.search import (
    SearchResult,
    SourceBatches,
    search_forward_and_backward,
)
from arcwalk.operators.two_sided import PairSearch
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.scratch import SizedFrame, materialize, materialize_all


def pair_distances(
    edges: DataFrame, requests: DataFrame, *, max_hops: int | None = None
) -> DataFrame:
    """Add the shortest-path ``distance`` to each request, or null if it exceeds ``max_hops``."""
    search = PairSearch(materialize(simple_edges(edges)))
    return _join_results_to_requests(
        requests, search.connect(simple_edges(requests), max_hops=max_hops)
    )


def shortest_routes(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``distance`` and a ``route``: the vertices of one shortest path, starting at ``src``."""
    search = PairSearch(materialize(simple_edges(edges)))
    return _join_results_to_requests(
        requests, search.connect(simple_edges(requests), routes=True)
    )


def landmark_distance_bounds(
    edges: DataFrame, requests: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Add ``upper_bound``, the shortest distance via any ``id`` in ``landmarks``, and the ``landmark`` used.

    Two searches from the landmarks serve any number of requests. Ties are broken by the smallest landmark ID.
    """
    graph, pairs = materialize_all(simple_edges(edges), simple_edges(requests))
    outbound, inbound = search_forward_and_backward(
        graph, SourceBatches.of(landmarks.select("id").dropna().distinct())
    )

    def get_landmark_distances(result: SearchResult, endpoint_col: str) -> SizedFrame:
        sources = result.seating.table
        self_pairs = sources.frame.selectExpr("id AS src", "id AS dst", "0 AS distance")
        distances = union_by_name(result.pairs(), self_pairs).toDF(
            "landmark", endpoint_col, f"{endpoint_col}_leg"
        )
        requested_endpoints = SizedFrame(
            pairs.frame.select(endpoint_col).distinct(), pairs.rows
        )
        return SizedFrame(
            lookup(distances, requested_endpoints, [endpoint_col], "semi"),
            pairs.rows * sources.rows,
        )

    candidates = lookup(
        skew_join(pairs.frame, get_landmark_distances(inbound, "src"), ["src"]),
        get_landmark_distances(outbound, "dst"),
        ["landmark", "dst"],
    )
    min_bound = expr("min(struct(src_leg + dst_leg AS upper_bound, landmark))").alias(
        "best"
    )
    return _join_results_to_requests(
        requests,
        SizedFrame(
            candidates.groupBy(*EDGE_KEY).agg(min_bound).select(*EDGE_KEY, "best.*"),
            pairs.rows,
        ),
    )


def _join_results_to_requests(requests: DataFrame, results: SizedFrame) -> DataFrame:
    result_columns = [name for name in results.frame.columns if name not in EDGE_KEY]
    return lookup(requests, results, EDGE_KEY, "left").select(
        *requests.columns, *result_columns
    )
