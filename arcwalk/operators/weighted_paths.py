"""All-pairs shortest paths on weighted graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.edges import explode_link_endpoints, links
from arcwalk.operators.pieces import ComponentGroup, ComponentSplit
from arcwalk.plans.adjacency import Adjacency, replace_state
from arcwalk.plans.joins import colocate, lookup
from arcwalk.plans.scratch import SizedFrame, materialize


def weight_edges_by_reciprocity(
    edges: DataFrame, mutual_weight: int, one_way_weight: int
) -> DataFrame:
    """Return the simple graph with each edge's ``weight`` set by whether its reverse edge exists."""
    if min(mutual_weight, one_way_weight) < 1:
        raise ValueError("weights must be positive")
    weight = (
        when(col("enters"), mutual_weight).otherwise(one_way_weight).alias("weight")
    )
    return (
        explode_link_endpoints(links(edges))
        .where("leaves")
        .select(col("id").alias("src"), col("other").alias("dst"), weight)
    )


def weighted_shortest_paths(weighted_edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest distances for a graph whose edges have a positive ``weight``.

    Each step relaxes edges only from pairs whose distance improved in the previous step. A source with no improved
    pairs has converged, and its pairs are excluded from later steps.
    """
    components = ComponentSplit.of(
        materialize(weighted_edges.select("src", "dst", "weight"))
    )
    if not components.small.rows:
        return _relax_by_joins(components.large)
    small_component_distances = materialize(
        components.map(_relax_component_group, "src", "dst", "weight AS distance")
    ).frame
    return (
        union_by_name(small_component_distances, _relax_by_joins(components.large))
        if components.large.rows
        else small_component_distances
    )


def _relax_component_group(bundle: ComponentGroup) -> Iterator[tuple[np.ndarray, ...]]:
    weights = bundle.edges["weight"].to_numpy()
    for batch in bundle.slices(bundle.senders):
        distances = np.zeros(batch.count, np.result_type(weights, np.int64))
        frontier = batch.home
        unvisited = batch.source != batch.vertex
        while len(frontier):
            origins, targets, edge_indices = batch.onward(frontier)
            candidate_distances = distances[origins] + weights[edge_indices]
            is_improved = unvisited[targets] | (
                candidate_distances < distances[targets]
            )
            targets = targets[is_improved]
            candidate_distances = candidate_distances[is_improved]
            distances[targets], unvisited[targets] = candidate_distances, False
            np.minimum.at(distances, targets, candidate_distances)
            frontier = batch.distinct(targets)
        reachable = np.flatnonzero(distances)
        yield *batch.pairs(reachable), distances[reachable]


def _relax_by_joins(graph: SizedFrame) -> DataFrame:
    state = graph.select(
        "src AS source", "dst AS id", "weight AS distance", "true AS lighter"
    )
    best_distance = "min(IF(moved, distance + weight, distance))"
    previous_distance = "min(IF(moved, NULL, distance))"
    aggregates = expr(f"{best_distance} AS distance"), expr(
        f"NOT {best_distance} <=> {previous_distance} AS lighter"
    )
    converged_results, checkpoint = [], None
    with Adjacency.of(graph, crowded=True) as adjacency:
        while True:
            pairs = colocate(state, ["source"], graph)
            for _ in range(adjacency.steps_per_job):
                pairs = (
                    adjacency.spread(pairs, "lighter")
                    .where("source <> id")
                    .groupBy("source", "id")
                    .agg(*aggregates)
                )
            checkpoint = replace_state(checkpoint, pairs, lighter=count_if("lighter"))
            if not checkpoint.metrics["lighter"]:
                return union_by_name(checkpoint.frame, *converged_results).selectExpr(
                    "source AS src", "id AS dst", "distance"
                )
            active_sources = materialize(
                checkpoint.frame.where("lighter").select("source").distinct()
            )
            converged_results.append(
                materialize(
                    lookup(checkpoint.frame, active_sources, ["source"], "anti")
                ).frame
            )
            state = checkpoint.derive(
                lookup(checkpoint.frame, active_sources, ["source"], "semi")
            )
