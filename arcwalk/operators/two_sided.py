"""Bidirectional breadth-first search over many vertex pairs.

The forward search from ``src`` uses the column prefix ``head``, and the backward search from ``dst`` uses ``tail``.
A side pauses when its next expansion would cost much more than the other's, so a search that reaches a hub is
completed from the opposite end instead of fanning out (Borassi and Natale, "KADABRA", ESA 2016).

The state has one row per pair and visited ``id``, with these columns for each side:

* ``hops``: the distance from that side's endpoint, null if the side has not visited the vertex;
* ``fanout``: the number of edges left to expand from the vertex, 0 once it has been expanded;
* ``go``: whether the vertex is expanded in the next step;
* ``paths`` and ``route``, if routes are requested: the number of shortest paths to the vertex, and one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    log,
    min_by,
    when,
)

from arcwalk.functions.hashing import hash_to_uniform
from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.degrees import degree_table
from arcwalk.operators.edges import EDGE_KEY
from arcwalk.operators.reachability import ReachabilityFilter
from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.joins import colocate, lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

_SIDES = ("head", "tail")
# A side expands if it would traverse at most this many edges, or at most twice as many as the other side.
_CHEAP_HOP_THRESHOLD = 64
_EXPECTED_VISITS_PER_ENDPOINT = 100
_MAX_STEPS_PER_JOB = 4
# Estimated cost of building the reachability filter, measured in edge traversals of this search.
_FILTER_COST_PER_EDGE = 2
_FILTER_FIXED_COST = 500_000


class PairSearch:
    """Reusable bidirectional search between vertex pairs of a simple graph."""

    def __init__(self, graph: SizedFrame) -> None:
        self._graph = graph
        self._degrees = materialize(degree_table(graph.frame))
        edges = materialize(
            with_ends(graph.frame, self._degrees).select(
                *EDGE_KEY, "dst_out_degree", "src_in_degree"
            )
        )
        forward_edges = edges.select("src", "dst", "dst_out_degree AS head_onward")
        backward_edges = edges.select(
            "dst AS src", "src AS dst", "src_in_degree AS tail_onward"
        )
        self._forward = Adjacency.of(forward_edges, crowded=True)
        self._backward = Adjacency.of(backward_edges, crowded=True)
        self._filter: ReachabilityFilter | None = None

    def connect(
        self, pairs: DataFrame, *, max_hops: int | None = None, routes: bool = False
    ) -> MaterializedTable:
        """Return the ``distance``, and optionally a ``route``, for each pair connected within ``max_hops``.

        Pairs must be distinct, with ``src`` different from ``dst``. Each route is sampled uniformly from the
        pair's shortest paths and is deterministic across runs.
        """
        endpoints = pairs.selectExpr(
            *EDGE_KEY,
            unpivot_sql(id=EDGE_KEY, head_hops=(0, "NULL"), tail_hops=("NULL", 0)),
        )
        return self._run(endpoints, max_hops, routes)

    def close_cycles(self, first_edges: DataFrame) -> MaterializedTable:
        """For each ``src`` on a cycle starting with one of its ``first_edges``, return the shortest ``distance``."""
        forward_seeds = first_edges.selectExpr(
            "src", "src AS dst", "dst AS id", "1 AS head_hops"
        )
        backward_seeds = (
            first_edges.select("src")
            .distinct()
            .selectExpr("src", "src AS dst", "src AS id", "0 AS tail_hops")
        )
        return self._run(
            union_by_name(forward_seeds, backward_seeds), max_hops=None, routes=False
        )

    def _run(
        self, endpoints: DataFrame, max_hops: int | None, routes: bool
    ) -> MaterializedTable:
        """Expand until every pair is connected or its search is exhausted, and return one row per connected pair."""
        initial_visits = materialize(
            self._screened(_build_initial_visits(endpoints, self._degrees, routes))
        )
        search_step = _SearchStep(self._forward, self._backward, max_hops, routes)
        with self._forward, self._backward:
            state = colocate(
                initial_visits,
                EDGE_KEY,
                self._forward.edges,
                initial_visits.rows * _EXPECTED_VISITS_PER_ENDPOINT,
            )
            checkpoints = [
                search_step.take(search_step.review(state), _MAX_STEPS_PER_JOB)
            ]
            while next_step_cost := checkpoints[-1].metrics["next_hops"]:
                state = checkpoints[-1].frame.where("distance IS NULL")
                # Endpoints in two large regions with no path between them would each explore a whole region. Once a
                # step costs more than building the reachability filter, build it and run one step per job.
                exceeds_filter_cost = (
                    next_step_cost
                    > _FILTER_COST_PER_EDGE * self._graph.rows + _FILTER_FIXED_COST
                )
                if exceeds_filter_cost and max_hops is None:
                    self._filter = self._filter or ReachabilityFilter(
                        self._graph, near=state
                    )
                    state = self._screened(state)
                state = colocate(
                    checkpoints[-1].derive(state),
                    EDGE_KEY,
                    self._forward.edges,
                    checkpoints[-1].rows + next_step_cost,
                )
                checkpoints.append(
                    search_step.take(
                        state, 1 if exceeds_filter_cost else _MAX_STEPS_PER_JOB
                    )
                )
        meeting_vertices = union_by_name(
            *(checkpoint.frame for checkpoint in checkpoints)
        ).where("distance IS NOT NULL")
        result = materialize(
            _sample_route_per_pair(meeting_vertices)
            if routes
            else meeting_vertices.select(*EDGE_KEY, "distance").distinct()
        )
        for checkpoint in checkpoints:
            checkpoint.discard()
        return result

    def _screened(self, visits: DataFrame) -> DataFrame:
        return visits if self._filter is None else self._filter.on_the_way(visits)


class _SearchStep:
    """Frontier expansion and pruning for one bidirectional search."""

    def __init__(
        self,
        forward: Adjacency,
        backward: Adjacency,
        max_hops: int | None,
        routes: bool,
    ) -> None:
        self._forward = forward
        self._backward = backward
        self._hops_left = (
            "2" if max_hops is None else f"{max_hops} - head_radius - tail_radius"
        )
        self._per_visit = [
            column for side in _SIDES for column in _merge_visit_columns(side, routes)
        ]
        self._per_pair = {"distance": expr("min(head_hops + tail_hops)")}
        for side in _SIDES:
            self._per_pair |= {
                f"{side}_cost": F.sum(f"{side}_fanout"),
                f"{side}_radius": F.max(f"{side}_hops"),
            }

    def take(self, state: DataFrame, max_steps: int) -> MaterializedTable:
        """Run up to ``max_steps`` steps in one job. The ``next_hops`` metric counts the edges to traverse next."""
        for _ in range(min(self._forward.steps_per_job, max_steps)):
            forward_expanded = self._forward.spread(state, "head_go").withColumnRenamed(
                "moved", "head_moved"
            )
            expanded = self._backward.spread(
                forward_expanded, "tail_go AND NOT head_moved"
            ).withColumnRenamed("moved", "tail_moved")
            state = self.review(expanded.groupBy(*EDGE_KEY, "id").agg(*self._per_visit))
        return materialize(
            state,
            next_hops=expr(
                "sum(IF(head_go, head_fanout, 0) + IF(tail_go, tail_fanout, 0))"
            ),
        )

    def review(self, state: DataFrame) -> DataFrame:
        """Reduce connected pairs to their meeting vertices, drop exhausted pairs, and flag the sides to expand."""
        can_continue = f"head_cost > 0 AND tail_cost > 0 AND {self._hops_left} > 0"

        def build_expand_flag_sql(side: str, other_side: str, is_cheaper: str) -> str:
            within_budget = f"{self._hops_left} > 1 AND {side}_cost <= greatest({_CHEAP_HOP_THRESHOLD}, 2 * {other_side}_cost)"
            return f"distance IS NULL AND {side}_fanout > 0 AND ({is_cheaper} OR {within_budget}) AS {side}_go"

        return (
            self._forward.with_totals(state, EDGE_KEY, **self._per_pair)
            .where(
                f"IF(distance IS NULL, {can_continue}, head_hops + tail_hops = distance)"
            )
            .selectExpr(
                "* EXCEPT (head_cost, tail_cost, head_radius, tail_radius)",
                build_expand_flag_sql("head", "tail", "head_cost <= tail_cost"),
                build_expand_flag_sql("tail", "head", "tail_cost < head_cost"),
            )
        )


def _build_initial_visits(
    endpoints: DataFrame, degrees: SizedFrame, routes: bool
) -> DataFrame:
    columns = list(endpoints.columns)
    for side, degree_column in zip(_SIDES, ("out_degree", "in_degree"), strict=True):
        is_visited = f"{side}_hops IS NOT NULL"
        columns.append(f"IF({is_visited}, {degree_column}, 0) AS {side}_fanout")
        if routes:
            columns += [
                f"IF({is_visited}, 1D, NULL) AS {side}_paths",
                f"IF({is_visited}, array(id), NULL) AS {side}_route",
            ]
    return lookup(endpoints, degrees, ["id"]).selectExpr(*columns)


def _merge_visit_columns(side: str, routes: bool) -> list[Column]:
    """Build the aggregates that merge one side's columns after a hop, preferring an earlier visit to new ones."""
    already_visited = expr(
        f"{side}_hops IS NOT NULL AND NOT (head_moved OR tail_moved)"
    )
    is_incoming = col(f"{side}_moved")
    hops, paths, route = (col(f"{side}_{name}") for name in ("hops", "paths", "route"))
    pending_fanout = when(already_visited, expr(f"IF({side}_go, 0, {side}_fanout)"))
    aggregates = {
        "hops": F.min(when(already_visited, hops).when(is_incoming, hops + 1)),
        "fanout": coalesce(F.max(pending_fanout), F.max(f"{side}_onward"), lit(0)),
    }
    if routes:
        sampling_key = when(already_visited, 0.0).when(
            is_incoming, _weighted_sampling_key(paths, "id", element_at(route, -1))
        )
        aggregates["paths"] = coalesce(
            F.sum(when(already_visited, paths)), F.sum(when(is_incoming, paths))
        )
        aggregates["route"] = min_by(
            when(is_incoming, array_append(route, col("id"))).otherwise(route),
            sampling_key,
        )
    return [column.alias(f"{side}_{name}") for name, column in aggregates.items()]


def _sample_route_per_pair(meeting_vertices: DataFrame) -> DataFrame:
    route = expr("concat(head_route, reverse(slice(tail_route, 1, tail_hops)))")
    sampling_key = _weighted_sampling_key(col("head_paths") * col("tail_paths"), "id")
    return meeting_vertices.groupBy(*EDGE_KEY, "distance").agg(
        min_by(route, sampling_key).alias("route")
    )


def _weighted_sampling_key(weight: Column, *hash_columns: Column | str) -> Column:
    """Return an exponential sampling key. Taking the minimum picks a row with probability proportional to ``weight``."""
    return -log(hash_to_uniform(*EDGE_KEY, *hash_columns)) / weight
