"""Fixed-length walks, and the cycle report derived from them.

Unlike a cycle, a walk may repeat vertices and use self-loops. The only restriction is that a walk terminates when it
is back at its start after two or more steps. So a, b, c, b, a counts as a closed walk of length 4 but a, b, a, b, a
does not, and a walk may begin with a self-loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, count

from arcwalk.functions.formats import format_cycle_report
from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.edges import (
    EDGE_KEY,
    distinct_edges,
    prune_dead_ends,
    reverse_sized_edges,
)
from arcwalk.operators.pieces import ComponentGroup, ComponentSplit
from arcwalk.operators.wedges import (
    SPAN_KEY,
    first_wedge_edges,
    ranked_links,
    second_wedge_edges,
    spans,
    wedges,
    expand_spans_to_wedges,
)
from arcwalk.plans.joins import colocate, skew_join, lookup
from arcwalk.plans.scratch import SizedFrame, materialize, materialize_all


def k_hop_pairs(edges: DataFrame, k: int) -> DataFrame:
    """Return the distinct ``src`` and ``dst`` pairs connected by a walk of exactly ``k`` edges."""
    if k < 1:
        raise ValueError("k must be at least 1")
    graph = materialize(distinct_edges(edges))
    if (
        k == 1
        or not (components := ComponentSplit.of(graph.where("src <> dst"))).small.rows
    ):
        return _walk_by_joins(graph, graph, k)
    self_loops = materialize(graph.frame.where("src = dst"))
    component_vertices = components.small.frame.selectExpr(
        "piece", "explode(array(src, dst)) AS id"
    )
    self_loop_vertices = lookup(
        component_vertices, self_loops.select("src AS id"), ["id"], "semi"
    ).distinct()
    # A sink is not a source in any component, so walks that begin with its self-loop are computed with joins.
    remaining_loops = self_loops.frame.join(
        components.small.frame.select("src").distinct(), "src", "anti"
    )
    first_edges, subsequent_edges = materialize_all(
        union_by_name(components.large.frame, remaining_loops),
        union_by_name(components.large.frame, self_loops.frame),
    )
    return union_by_name(
        components.map(
            partial(_walk_component_group, k=k), *EDGE_KEY, rows=self_loop_vertices
        ),
        _walk_by_joins(first_edges, subsequent_edges, k),
    )


def returning_vertices(edges: DataFrame, max_length: int = 4) -> DataFrame:
    """Count the ``vertices`` that start a closed walk, for each ``walk_length`` from 2 to ``max_length``."""
    if max_length < 2:
        raise ValueError("max_length must be at least 2")
    short_lengths = range(2, min(max_length, 4) + 1)
    totals = _flag_short_closed_walks(edges).selectExpr(
        *(f"count_if(at_{n}) AS at_{n}" for n in short_lengths)
    )
    counts = totals.selectExpr(
        unpivot_sql(walk_length=short_lengths, vertices=totals.columns)
    )
    return (
        counts
        if max_length <= 4
        else counts.union(_count_long_closed_walks(edges, max_length))
    )


def cycle_summary(vertex_counts: DataFrame, cycle_length: int = 4) -> DataFrame:
    """Aggregate the output of :func:`returning_vertices` into the single-row cycle report.

    ``max_cycle_size`` is the length of the longest closed walk found. ``total_cycles`` is the number of vertices
    that start a closed walk of that length, divided by ``cycle_length`` and truncated. It equals the number of
    cycles only if they all have that length and are vertex-disjoint; use ``cycles.cycle_counts`` for exact counts.
    """
    summary = vertex_counts.where("vertices > 0").selectExpr(
        f"{cycle_length} AS cycle_length",
        f"coalesce(max_by(vertices, walk_length) DIV {cycle_length}, 0) AS total_cycles",
        "coalesce(max(walk_length), 0) AS max_cycle_size",
    )
    return summary.withColumn("report", format_cycle_report())


def _walk_component_group(
    bundle: ComponentGroup, looped: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    has_self_loop = np.zeros(len(bundle.ids), bool)
    has_self_loop[
        bundle.number(looped["piece"].to_numpy(), looped["id"].to_numpy())
    ] = True
    for batch in bundle.slices(bundle.senders):
        frontier = batch.home
        for walk_length in range(k):
            active = (
                frontier
                if walk_length < 2
                else frontier[batch.source[frontier] != batch.vertex[frontier]]
            )
            frontier = batch.distinct(
                np.r_[
                    batch.onward(active)[1], active[has_self_loop[batch.vertex[active]]]
                ]
            )
        yield batch.pairs(np.sort(frontier))


def _walk_by_joins(first_edges: SizedFrame, graph: SizedFrame, k: int) -> DataFrame:
    frontier = colocate(first_edges, ["src"], graph, work=graph.rows * 3**k)
    for walk_length in range(1, k):
        frontier = _extend_walks(frontier, graph, walk_length)
        if not graph.fits_broadcast:
            frontier = materialize(frontier).frame
    return frontier


def _extend_walks(
    frontier: DataFrame, graph: SizedFrame, walk_length: int
) -> DataFrame:
    """Extend walks of ``walk_length`` edges by one hop."""
    active = frontier if walk_length < 2 else frontier.where("src <> dst")
    extended = skew_join(
        active.withColumnRenamed("dst", "via"),
        graph.select("src AS via", "dst"),
        ["via"],
    )
    return extended.select("src", "dst").distinct()


def _count_long_closed_walks(edges: DataFrame, max_length: int) -> DataFrame:
    """Count the vertices that start a closed walk of each length from 5 to ``max_length``.

    Walks are extended one hop at a time. The last hop is only a semi join that checks for an edge back to the start.
    """
    graph = materialize(prune_dead_ends(edges))
    frontier, counts = graph.frame, []
    for walk_length in range(2, max_length):
        frontier = materialize(_extend_walks(frontier, graph, walk_length - 1)).frame
        if walk_length >= 4:
            closable_walks = frontier.where("src <> dst").join(
                reverse_sized_edges(graph).hinted, EDGE_KEY, "semi"
            )
            counts.append(
                closable_walks.selectExpr(
                    f"{walk_length + 1} AS walk_length",
                    "count(DISTINCT src) AS vertices",
                )
            )
    return union_by_name(*counts)


def _flag_short_closed_walks(edges: DataFrame) -> DataFrame:
    """Return ``id`` with the closed-walk flags ``at_2``, ``at_3`` and ``at_4``, derived from small motifs.

    Enumerating the walks would be quadratic in a hub's degree. A vertex starts a closed walk of

    * length 2 if it has a self-loop or a mutual neighbour;
    * length 3 if it is on a triangle, or in a mutual pair with a self-loop;
    * length 4 if it is on a 4-cycle, or on a triangle with a self-loop, or has a mutual neighbour that has a
      self-loop or a second mutual neighbour.
    """
    ranked = ranked_links(edges)
    second_edges = second_wedge_edges(ranked)
    cycle_spans = spans(
        wedges(first_wedge_edges(ranked), second_edges), ranked
    ).selectExpr(
        *SPAN_KEY,
        "outward_paths",
        "homeward_paths",
        "squares > 0 AS square",
        "(up AND outward_paths > 0) OR (down AND homeward_paths > 0) AS triangle",
        "(up AND outward_looped) OR (down AND homeward_looped) AS looped_triangle",
    )
    cycle_spans = materialize(cycle_spans.where("square OR triangle"))
    self_loop_flags = edges.where("src = dst").selectExpr("src AS id", "true AS at_2")
    endpoint_flags = cycle_spans.frame.selectExpr(
        "explode(array(anchor, far)) AS id",
        "triangle AS at_3",
        "square OR looped_triangle AS at_4",
    )
    partial_flags = materialize(
        _aggregate_flags_per_vertex(
            union_by_name(
                self_loop_flags, _flag_mutual_closed_walks(ranked), endpoint_flags
            )
        )
    )

    # Flag the remaining vertices, which appear in 4-cycles only as the middle vertex of a wedge.
    unresolved_edges = lookup(
        second_edges.frame,
        partial_flags.where("at_4").select("id AS middle"),
        ["middle"],
        "anti",
    )
    square_spans = cycle_spans.where("square").select(
        *SPAN_KEY, "outward_paths", "homeward_paths"
    )
    middle_flags = (
        expand_spans_to_wedges(
            square_spans, ranked, second_edges.derive(unresolved_edges)
        )
        .where(
            "(outward AND homeward_paths > int(homeward)) OR (homeward AND outward_paths > int(outward))"
        )
        .selectExpr("middle AS id", "true AS at_4")
    )
    return _aggregate_flags_per_vertex(union_by_name(partial_flags.frame, middle_flags))


def _flag_mutual_closed_walks(ranked: SizedFrame) -> DataFrame:
    both_directions_sql = unpivot_sql(
        id=("high", "low"),
        partner=("low", "high"),
        partner_loop=("low_loop", "high_loop"),
    )
    mutual_edges = ranked.frame.where("down AND up").selectExpr(
        both_directions_sql, "high_loop OR low_loop AS any_loop"
    )
    mutual_degrees = SizedFrame(
        mutual_edges.groupBy("partner").agg(count("*").alias("partners")),
        2 * ranked.rows,
    )
    return lookup(mutual_edges, mutual_degrees, ["partner"]).selectExpr(
        "id", "true AS at_2", "any_loop AS at_3", "partner_loop OR partners > 1 AS at_4"
    )


def _aggregate_flags_per_vertex(flags: DataFrame) -> DataFrame:
    return flags.groupBy("id").agg(
        *(bool_or(f"at_{n}").alias(f"at_{n}") for n in (2, 3, 4))
    )
