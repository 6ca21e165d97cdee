"""Enumerate wedges (two-edge paths) from their highest-degree vertex, for counting short cycles.

Vertices are ranked by degree, and each cycle is found once, from its top-ranked vertex, the anchor. A wedge only
passes through vertices that rank below its anchor, so a hub is the middle vertex of very few wedges and the cost is
the sum over all edges of the smaller endpoint degree (Chiba and Nishizeki, 1985).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, expr

from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.edges import EDGE_KEY, explode_link_endpoints, links
from arcwalk.plans.joins import HotKeys, colocate, skew_join, lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

SPAN_KEY = ["anchor", "far"]


def outranks(first: str, second: str) -> Column:
    """Return whether the vertex in column ``first`` ranks above the one in ``second``, by ``<column>_degree``, then id."""
    return expr(
        f"IF({first}_degree = {second}_degree, {first} > {second}, {first}_degree > {second}_degree)"
    )


def ranked_links(edges: DataFrame) -> MaterializedTable:
    """Return one row per pair of adjacent vertices that both have in- and out-edges, and so could lie on a cycle.

    ``high`` and ``low`` are the endpoints ordered by rank, each with a ``_degree`` and a ``_loop`` (has a self-loop)
    column. ``down`` flags an edge from high to low, and ``up`` the reverse edge. The ``typical_degree`` metric is
    the mean degree of the ``low`` endpoints.
    """
    pairs = materialize(links(edges)).frame
    vertex_aggregates = [
        expr("count(*) AS degree"),
        expr("bool_or(id = other) AS loop"),
    ]
    has_in_and_out_edges = expr("bool_or(leaves) AND bool_or(enters) AS passable")
    vertex_stats = (
        explode_link_endpoints(pairs)
        .groupBy("id")
        .agg(*vertex_aggregates, has_in_and_out_edges)
        .where("passable")
        .drop("passable")
    )
    pairs_with_stats = with_ends(pairs.where("src <> dst"), materialize(vertex_stats))
    return materialize(
        pairs_with_stats.withColumn("upright", outranks("src", "dst")).selectExpr(
            *(
                f"IF(upright, src{suffix}, dst{suffix}) AS high{suffix}"
                for suffix in ("", "_degree", "_loop")
            ),
            *(
                f"IF(upright, dst{suffix}, src{suffix}) AS low{suffix}"
                for suffix in ("", "_degree", "_loop")
            ),
            "IF(upright, forward, backward) AS down",
            "IF(upright, backward, forward) AS up",
        ),
        typical_degree=avg("low_degree"),
    )


def first_wedge_edges(ranked: SizedFrame) -> DataFrame:
    """Project each link as the first edge of a wedge, from ``anchor`` to the lower-ranked ``middle``."""
    first_edges = ranked.select(
        "high AS anchor",
        "high_degree AS anchor_degree",
        "low AS middle",
        "down AS first_out",
        "up AS first_back",
        "high_loop OR low_loop AS first_loop",
    )
    return colocate(first_edges, ["anchor"], ranked)


def second_wedge_edges(ranked: SizedFrame) -> SizedFrame:
    """Project each link, in both directions, as the second edge of a wedge, from ``middle`` to ``far``."""
    both_directions_sql = unpivot_sql(
        middle=("high", "low"),
        far=("low", "high"),
        far_degree=("low_degree", "high_degree"),
        far_loop=("low_loop", "high_loop"),
        second_out=("down", "up"),
        second_back=("up", "down"),
    )
    return SizedFrame(ranked.frame.selectExpr(both_directions_sql), 2 * ranked.rows)


def wedges(first: DataFrame, second: SizedFrame) -> DataFrame:
    """Join edges into wedges. ``outward`` flags a directed path from anchor to far, ``homeward`` the reverse."""
    joined = skew_join(first, second, ["middle"]).where(outranks("anchor", "far"))
    return joined.selectExpr(
        *SPAN_KEY,
        "middle",
        "far_degree",
        "first_out AND second_out AS outward",
        "second_back AND first_back AS homeward",
        "first_loop OR far_loop AS looped",
    ).where("outward OR homeward")


def spans(wedge_paths: DataFrame, ranked: SizedFrame) -> DataFrame:
    """Aggregate wedges into one row per span, i.e. per pair of ``anchor`` and ``far`` endpoints.

    ``squares`` counts the directed 4-cycles with the two endpoints at opposite corners: each outward wedge paired
    with each homeward wedge through a different middle vertex. ``triangles`` counts the outward wedges closed by an
    edge. Neither count requires enumerating the cycles.
    """
    summary = wedge_paths.groupBy(*SPAN_KEY).agg(
        F.max("far_degree").alias("far_degree"),
        count_if("outward").alias("outward_paths"),
        count_if("homeward").alias("homeward_paths"),
        expr(
            "count_if(outward) * count_if(homeward) - count_if(outward AND homeward) AS squares"
        ),
        expr("bool_or(outward AND looped) AS outward_looped"),
        expr("bool_or(homeward AND looped) AS homeward_looped"),
    )
    direct_links = ranked.select("high AS anchor", "low AS far", "down", "up")
    joined = summary.join(direct_links.hinted, SPAN_KEY, "left").fillna(
        False, ["down", "up"]
    )
    return joined.withColumn("triangles", expr("IF(up, outward_paths, 0)"))


def expand_spans_to_wedges(
    selected_spans: SizedFrame, ranked: SizedFrame, second: SizedFrame
) -> DataFrame:
    """Return the wedges of the selected :func:`spans` with their span columns, rejoining only those anchors."""
    anchors = selected_spans.derive(
        selected_spans.frame.selectExpr("anchor AS high").distinct()
    )
    wedge_paths = wedges(
        first_wedge_edges(
            ranked.derive(lookup(ranked.frame, anchors, ["high"], "semi"))
        ),
        second,
    )
    if selected_spans.fits_broadcast:
        return wedge_paths.join(selected_spans.hinted, SPAN_KEY)
    span_costs = selected_spans.frame.withColumn(
        "work", expr("outward_paths + homeward_paths")
    )
    return HotKeys.by_work(span_costs, SPAN_KEY).join(wedge_paths, selected_spans.frame)


def count_cycles_per_edge(ranked: SizedFrame) -> DataFrame:
    """Return each edge on a short cycle with its cycle counts: ``cycles_2``, ``cycles_3`` and ``cycles_4``.

    ``mutual_triangles`` counts the edge's 3-cycles in which all three edges are mutual.
    """
    second_edges = second_wedge_edges(ranked)
    cycle_spans = spans(wedges(first_wedge_edges(ranked), second_edges), ranked).where(
        "squares > 0 OR triangles > 0"
    )
    selected_spans = materialize(
        cycle_spans.select(*SPAN_KEY, "outward_paths", "homeward_paths", "down", "up")
    )
    cycles_per_wedge = expand_spans_to_wedges(
        selected_spans, ranked, second_edges
    ).selectExpr(
        *SPAN_KEY,
        "middle",
        "int(outward AND up) AS closed",
        "int(outward AND homeward AND down AND up) AS mutual",
        "IF(outward, homeward_paths - int(homeward), 0) AS ways_home",
        "IF(homeward, outward_paths - int(outward), 0) AS ways_out",
    )
    edge_counts_sql = unpivot_sql(
        src=("anchor", "middle", "far", "far", "middle"),
        dst=("middle", "far", "anchor", "middle", "anchor"),
        cycles_3=("closed", "closed", "closed", 0, 0),
        cycles_4=("ways_home", "ways_home", "0L", "ways_out", "ways_out"),
        mutual_triangles=("mutual", "mutual", "mutual", 0, 0),
    )
    both_directions_sql = unpivot_sql(src=("high", "low"), dst=("low", "high"))
    mutual_edges = ranked.frame.where("down AND up").selectExpr(
        both_directions_sql, "1 AS cycles_2"
    )
    partial_counts = union_by_name(
        mutual_edges,
        cycles_per_wedge.selectExpr(edge_counts_sql).where("cycles_3 + cycles_4 > 0"),
    ).fillna(0)
    return partial_counts.groupBy(*EDGE_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in partial_counts.columns
            if name not in EDGE_KEY
        )
    )
