"""Directed simple cycles: closed paths with no repeated vertices.

Rotations of a cycle count as the same cycle, its reverse is a distinct cycle, and a mutual pair is a 2-cycle.
Duplicate edges and self-loops are ignored.
"""

from __future__ import annotations

from itertools import combinations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    explode,
    expr,
    sort_array,
)

from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.closed_walks import count_cycles_up_to_six
from arcwalk.operators.edges import (
    EDGE_KEY,
    explode_link_endpoints,
    links,
    simple_edges,
    vertices,
)
from arcwalk.operators.pieces import ComponentGroup, ComponentSplit
from arcwalk.operators.two_sided import PairSearch
from arcwalk.operators.wedges import (
    SPAN_KEY,
    count_cycles_per_edge,
    first_wedge_edges,
    outranks,
    ranked_links,
    second_wedge_edges,
    spans,
    wedges,
)
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.scratch import SizedFrame, materialize


def cycle_counts(edges: DataFrame, max_length: int = 4) -> DataFrame:
    """Count the ``cycles`` of each ``cycle_length`` from 2 to ``max_length`` exactly, without enumerating them.

    Lengths above 6 require enumerating half-cycles, which is expensive when several hubs share neighbours.
    """
    _validate_max_length(max_length)
    ranked = ranked_links(edges)
    counts = ranked.frame.selectExpr(
        "2 AS cycle_length", "count_if(down AND up) AS cycles"
    )
    if max_length > 6:
        counts = counts.union(_count_cycles_from_halves(ranked, max_length))
    elif max_length > 4:
        counts = counts.union(count_cycles_up_to_six(ranked))
    elif max_length > 2:
        totals = spans(
            wedges(first_wedge_edges(ranked), second_wedge_edges(ranked)), ranked
        ).selectExpr(
            "coalesce(sum(triangles), 0) AS triangles",
            "coalesce(sum(squares), 0) AS squares",
        )
        counts = counts.union(
            totals.selectExpr(
                unpivot_sql(cycle_length=(3, 4), cycles=("triangles", "squares"))
            )
        )
    return counts.where(col("cycle_length") <= max_length)


def cycles_per_edge(edges: DataFrame) -> DataFrame:
    """Return ``cycles_2``, ``cycles_3`` and ``cycles_4`` counts for each edge on a cycle of up to four vertices."""
    return count_cycles_per_edge(ranked_links(edges)).drop("mutual_triangles")


def list_cycles(edges: DataFrame, max_length: int = 4) -> DataFrame:
    """List all cycles of up to ``max_length`` vertices as ``v1`` (the smallest id), ``v2``, ... in path order."""
    _validate_max_length(max_length)
    half_cycles = materialize(_half_cycles(ranked_links(edges), max_length))
    # Explode the join key so each outbound half matches inbound halves of the same length or one less.
    outbound = half_cycles.frame.where("outward").selectExpr(
        *SPAN_KEY,
        "via AS out_via",
        "length AS out_length",
        "explode(array(length, length - 1)) AS length",
    )
    outbound = outbound.where(f"length > 0 AND out_length + length <= {max_length}")
    cycles = (
        skew_join(
            outbound,
            half_cycles.where("NOT outward").select(*SPAN_KEY, "length", "via"),
            [*SPAN_KEY, "length"],
        )
        .where("NOT arrays_overlap(out_via, via)")
        .selectExpr("concat(array(anchor), out_via, array(far), reverse(via)) AS ring")
        .selectExpr(
            "ring",
            "size(ring) AS cycle_length",
            "array_position(ring, array_min(ring)) - 1 AS first",
        )
    )
    vertex_exprs = [
        f"IF({step} < cycle_length, ring[(first + {step}) % cycle_length], NULL) AS v{step + 1}"
        for step in range(max_length)
    ]
    return cycles.selectExpr("cycle_length", *vertex_exprs)


def shortest_cycle_per_vertex(edges: DataFrame) -> DataFrame:
    """Return the ``cycle_length`` of the shortest cycle through each vertex, or null if there is none.

    There is no length limit. Vertices in a mutual pair are resolved immediately. The rest use bidirectional
    search, or forward-only search if their component is small.
    """
    components = ComponentSplit.of(materialize(simple_edges(edges)))
    lengths = [vertices(edges).selectExpr("id", "int(NULL) AS hops")]
    if components.small.rows:
        lengths.append(
            components.map(_shortest_cycles_in_bundle, "src AS id", "0 AS hops")
        )
    if components.large.rows:
        lengths.append(_shortest_cycles_by_joins(components.large.frame))
    return (
        union_by_name(*lengths).groupBy("id").agg(F.min("hops").alias("cycle_length"))
    )


def _shortest_cycles_in_bundle(
    bundle: ComponentGroup,
) -> Iterator[tuple[np.ndarray, ...]]:
    cycle_lengths = np.zeros(len(bundle.ids), np.int32)
    for cells in bundle.slices(bundle.senders):
        visited = np.zeros(cells.count, bool)
        frontier = cells.home
        hops = 0
        while len(frontier):
            reached = cells.onward(frontier)[1]
            hops = hops + 1
            source = cells.source[reached]
            cycle_lengths[source[source == cells.vertex[reached]]] = hops
            frontier = cells.distinct(
                reached[~visited[reached] & (cycle_lengths[source] == 0)]
            )
            visited[frontier] = True
    yield bundle.ids[cycle_lengths > 0], cycle_lengths[cycle_lengths > 0]


def _shortest_cycles_by_joins(edges: DataFrame) -> DataFrame:
    pairs = materialize(links(edges))
    endpoints = explode_link_endpoints(pairs.frame)
    mutual_flags = materialize(
        endpoints.groupBy("id").agg(expr("bool_or(leaves AND enters) AS mutual"))
    )
    graph = SizedFrame(
        endpoints.where("leaves").selectExpr("id AS src", "other AS dst"),
        2 * pairs.rows,
    )
    first_edges = lookup(
        graph.frame,
        mutual_flags.where("NOT mutual").select("id AS src"),
        ["src"],
        "semi",
    )
    lengths = (
        PairSearch(graph).close_cycles(first_edges).select("src AS id", "distance")
    )
    return mutual_flags.frame.join(lengths.hinted, "id", "left").selectExpr(
        "id", "IF(mutual, 2, distance) AS hops"
    )


def triangles_closed_by(
    new_edges: SizedFrame, edges: DataFrame, in_edges: DataFrame | None = None
) -> DataFrame:
    """Return the 3-cycles ``v1``, ``v2``, ``v3`` of the simple graph ``edges`` that use one of its ``new_edges``.

    If ``in_edges`` holds the edges into the new edges' sources, ``edges`` only needs those out of their targets.
    Each new edge is expanded from its lower-degree endpoint, so an edge at a hub costs no more than any other.
    """
    # The third vertex is a successor of the new edge's target (``ahead``) and a predecessor of its source.
    endpoints = SizedFrame(
        new_edges.frame.selectExpr(
            unpivot_sql(id=("dst", "src"), ahead=(True, False))
        ).distinct(),
        2 * new_edges.rows,
    )
    all_neighbors = union_by_name(
        edges.selectExpr("src AS id", "true AS ahead", "dst AS third"),
        (edges if in_edges is None else in_edges).selectExpr(
            "dst AS id", "false AS ahead", "src AS third"
        ),
    )
    neighbors = materialize(lookup(all_neighbors, endpoints, ["id", "ahead"], "semi"))

    degrees = endpoints.derive(neighbors.frame.groupBy("id", "ahead").count())
    with_degrees = lookup(
        new_edges.frame,
        degrees.where("ahead").select("id AS dst", "count AS ways_on"),
        ["dst"],
    )
    with_degrees = lookup(
        with_degrees,
        degrees.where("NOT ahead").select("id AS src", "count AS ways_in"),
        ["src"],
    )
    low_degree_side = with_degrees.selectExpr(
        *EDGE_KEY,
        "ways_on <= ways_in AS ahead",
        "IF(ways_on <= ways_in, dst, src) AS id",
    )
    candidates = skew_join(low_degree_side, neighbors, ["id", "ahead"]).selectExpr(
        *EDGE_KEY, "third", "IF(ahead, src, dst) AS id", "NOT ahead AS ahead"
    )

    canonical_rotation = "least(array(src, dst, third), array(dst, third, src), array(third, src, dst)) AS ring"
    triangles = lookup(
        candidates, neighbors, ["id", "ahead", "third"], "semi"
    ).selectExpr(canonical_rotation)
    return triangles.selectExpr(
        "ring[0] AS v1", "ring[1] AS v2", "ring[2] AS v3"
    ).distinct()


def _validate_max_length(max_length: int) -> None:
    if max_length < 2:
        raise ValueError("a cycle has at least 2 vertices")


def _half_cycles(ranked: SizedFrame, max_length: int) -> DataFrame:
    """Enumerate paths between ``anchor`` and ``far`` through lower-ranked vertices, up to half of ``max_length``.

    Outbound paths (``outward``) start at the anchor and inbound paths end at it. ``via`` lists the intermediate
    vertices from the anchor's side. A cycle is an outbound half plus an inbound half of the same length or one less.
    """
    second_edges = second_wedge_edges(ranked)
    by_direction = second_edges.frame.selectExpr(
        "*", unpivot_sql(outward=(True, False), present=("second_out", "second_back"))
    )
    steps = SizedFrame(
        by_direction.where("present").select("middle", "outward", "far", "far_degree"),
        2 * second_edges.rows,
    )
    first_edges = first_wedge_edges(ranked).selectExpr(
        "*", unpivot_sql(outward=(True, False), present=("first_out", "first_back"))
    )
    empty_via = "CAST(array() AS ARRAY<BIGINT>) AS via"
    paths = [
        first_edges.where("present").selectExpr(
            "anchor", "anchor_degree", "middle AS far", "outward", empty_via
        )
    ]
    for length in range(2, (max_length + 1) // 2 + 1):
        prefixes = (
            paths[-1] if length <= max_length // 2 else paths[-1].where("outward")
        )
        extended = skew_join(
            prefixes.withColumnRenamed("far", "middle"), steps, ["middle", "outward"]
        )
        extended = extended.where(
            outranks("anchor", "far") & ~array_contains("via", col("far"))
        )
        paths.append(
            extended.withColumn("via", array_append("via", col("middle"))).drop(
                "middle", "far_degree"
            )
        )
    return union_by_name(*paths).selectExpr(
        *SPAN_KEY, "outward", "via", "size(via) + 1 AS length"
    )


def _count_cycles_from_halves(ranked: SizedFrame, max_length: int) -> DataFrame:
    """Count half-cycle pairs with disjoint intermediate vertices, using inclusion-exclusion over shared subsets."""
    max_half_length = (max_length + 1) // 2
    halves = _half_cycles(ranked, max_length).withColumn("via", sort_array("via"))
    halves = halves.select(
        *SPAN_KEY,
        "outward",
        "length",
        explode(_subsets("via", max_half_length - 1)).alias("shared"),
    )
    counts = halves.groupBy(*SPAN_KEY, "shared").agg(
        *(
            expr(f"count_if(outward AND length = {n}) AS out_{n}")
            for n in range(1, max_half_length + 1)
        ),
        *(
            expr(f"count_if(NOT outward AND length = {n}) AS back_{n}")
            for n in range(1, max_half_length + 1)
        ),
    )
    sign = "IF(size(shared) % 2 = 0, 1, -1)"
    lengths = range(3, max_length + 1)
    totals = counts.selectExpr(
        *(
            f"coalesce(sum({sign} * out_{(n + 1) // 2} * back_{n // 2}), 0) AS cycles_{n}"
            for n in lengths
        )
    )
    return totals.selectExpr(unpivot_sql(cycle_length=lengths, cycles=totals.columns))


def _subsets(array_col: str, max_size: int) -> Column:
    """Return all subsets of an array column, preserving order. Arrays must have at most ``max_size`` elements."""

    def build_subsets_sql(size: int) -> str:
        subsets = [
            indices
            for count in range(size + 1)
            for indices in combinations(range(size), count)
        ]
        return ", ".join(
            f"array({', '.join(f'{array_col}[{index}]' for index in indices)})"
            for indices in subsets
        )

    cases = " ".join(
        f"WHEN {size} THEN array({build_subsets_sql(size)})"
        for size in range(max_size + 1)
    )
    return expr(f"CASE size({array_col}) {cases} END")
