"""Graph peeling: iteratively remove low-degree vertices until convergence.

The only state between iterations is a count per vertex. A removed vertex decrements its neighbours' counts once,
so each edge is traversed at most once over the whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from arcwalk.operators.degrees import degree_table
from arcwalk.operators.edges import (
    symmetrize_edges,
    distinct_edges,
    reverse_sized_edges,
    undirected_edges,
)
from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import SizedFrame, materialize


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the vertices of the maximal subgraph with all degrees at least ``k``, with their ``core_degree``.

    Edge direction is ignored, and a mutual pair counts as one edge.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    undirected = materialize(undirected_edges(edges))
    return _peel_vertices(symmetrize_edges(undirected), k).frame.withColumnRenamed(
        "support", "core_degree"
    )


def prune_to_fixpoint(edges: DataFrame) -> DataFrame:
    """Keep the distinct edges whose target is on a cycle or can reach one. A self-loop counts as a cycle."""
    graph = materialize(distinct_edges(edges))
    remaining_targets = _peel_vertices(reverse_sized_edges(graph), 1).select(
        "id AS dst"
    )
    return lookup(graph.frame, remaining_targets, ["dst"], "semi").select("src", "dst")


def _peel_vertices(edges: SizedFrame, min_degree: int) -> SizedFrame:
    """Iteratively remove vertices whose remaining in-degree (``support``) is below ``min_degree``; return the rest."""
    initial_state = degree_table(edges.frame).selectExpr("id", "in_degree AS support")
    below_threshold = f"support < {min_degree}"
    # A removed vertex has no state row, so any later decrements sum to a negative value and are filtered out.
    updated_support = expr(
        f"sum(IF(moved OR {below_threshold}, -1, support)) AS support"
    )
    with Adjacency.of(edges) as graph:

        def remove_low_degree_vertices(state: DataFrame) -> DataFrame:
            return (
                graph.spread(state, below_threshold)
                .groupBy("id")
                .agg(updated_support)
                .where("support >= 0")
            )

        return graph.converge(
            initial_state, remove_low_degree_vertices, below_threshold
        )
