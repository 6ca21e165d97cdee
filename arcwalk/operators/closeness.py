"""Closeness centrality and related distance metrics. Duplicate edges count once and self-loops are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.edges import simple_edges, vertices
from arcwalk.operators.piece_search import search_from_all_vertices
from arcwalk.plans.scratch import materialize


def closeness_centrality(edges: DataFrame) -> DataFrame:
    """Compute distance metrics from each vertex to its reachable vertices; all are 0 if none are reachable.

    ``reached`` is the number of reachable vertices, ``eccentricity`` the maximum distance, ``closeness`` the inverse
    of the mean distance and ``harmonic`` the sum of inverse distances.
    """
    # Searching the reversed graph turns counting reachable vertices into a popcount of each vertex's source bitmask.
    reachability = search_from_all_vertices(
        materialize(simple_edges(edges)), backward=True
    )
    counts = reachability.arrivals.selectExpr(
        "id", "distance", "bigint(bit_count(mask)) AS targets"
    )
    return (
        union_by_name(
            counts, vertices(edges).selectExpr("id", "0 AS distance", "0 AS targets")
        )
        .groupBy("id")
        .agg(
            F.sum("targets").alias("reached"),
            F.max("distance").alias("eccentricity"),
            expr(
                "coalesce(try_divide(sum(targets), sum(targets * distance)), 0) AS closeness"
            ),
            expr("coalesce(sum(try_divide(targets, distance)), 0) AS harmonic"),
        )
    )
