"""Reciprocity, clustering coefficients and triad census. Edges are deduplicated and self-loops are ignored."""

from __future__ import annotations

from collections import Counter
from itertools import permutations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, try_divide

from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.edges import explode_link_endpoints, links
from arcwalk.operators.wedges import outranks
from arcwalk.plans.joins import colocate, skew_join, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize

# The 13 connected triad types: standard name -> directed edges among vertices a, b and c.
TRIADS = {
    "021D": "ab ac",
    "021U": "ba ca",
    "021C": "ab bc",
    "111D": "ab ba cb",
    "111U": "ab ba bc",
    "201": "ab ba ac ca",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "120D": "ab ba ca cb",
    "120U": "ab ba ac bc",
    "120C": "ab ba bc ca",
    "210": "ab ba bc cb ac",
    "300": "ab ba ac ca bc cb",
}


def reciprocity(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``out_degree``, ``mutual`` edge count and their ratio (null if it has no out-edges)."""
    counts = (
        explode_link_endpoints(links(edges))
        .groupBy("id")
        .agg(
            expr("count_if(leaves) AS out_degree"),
            expr("count_if(leaves AND enters) AS mutual"),
        )
    )
    return counts.withColumn("reciprocity", try_divide("mutual", "out_degree"))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``degree``, number of ``triangles`` and local clustering ``coefficient``.

    The coefficient is the fraction of neighbour pairs that are adjacent. Edge direction is ignored.
    """
    pairs = materialize(links(edges)).frame
    degrees = materialize(
        explode_link_endpoints(pairs)
        .groupBy("id")
        .agg(expr("count_if(id <> other) AS degree"))
    )
    triangles = _enumerate_triangles(pairs, degrees)
    triangle_counts = (
        triangles.selectExpr("explode(array(top, middle, bottom)) AS id")
        .groupBy("id")
        .count()
    )
    return degrees.frame.join(triangle_counts, "id", "left").selectExpr(
        "id",
        "degree",
        "coalesce(count, 0) AS triangles",
        "coalesce(2 * count / (double(degree) * (degree - 1)), 0) AS coefficient",
    )


def triad_census(edges: DataFrame) -> DataFrame:
    """Count the ``triads`` of each ``triad_type`` in ``TRIADS``.

    Open triads are counted by deriving wedge counts from vertex degrees and subtracting the wedges closed by a
    triangle, so only triangles need to be enumerated.
    """
    pairs = materialize(links(edges).where("src <> dst")).frame
    filters = {
        "outgoing": "NOT enters",
        "incoming": "NOT leaves",
        "mutual": "leaves AND enters",
        "degree": "true",
    }
    degree_aggs = (
        count_if(expr(condition)).alias(name) for name, condition in filters.items()
    )
    degrees = materialize(explode_link_endpoints(pairs).groupBy("id").agg(*degree_aggs))
    directions = list(enumerate(("outgoing", "incoming", "mutual"), 1))
    wedge_exprs = {
        repr(_classify_triad(dir1, dir2, 0)): (
            f"{col1} * ({col1} - 1) DIV 2" if col1 == col2 else f"{col1} * {col2}"
        )
        for (dir1, col1), (dir2, col2) in product(directions, repeat=2)
    }

    deltas = Counter()
    for ab, ac, bc in product((1, 2, 3), repeat=3):
        deltas[ab, ac, bc, _classify_triad(ab, ac, bc)] += 1
        for wedge in ((ab, ac, 0), (ab, 0, bc), (0, ac, bc)):
            deltas[ab, ac, bc, _classify_triad(*wedge)] -= 1
    sides = ["top_middle", "top_bottom", "middle_bottom"]
    delta_df = edges.sparkSession.createDataFrame(
        [(*key, n) for key, n in deltas.items()], [*sides, "triad_type", "n"]
    )
    adjustments = delta_df.join(
        _enumerate_triangles(pairs, degrees).groupBy(*sides).count(), sides, "left"
    )
    partial_counts = union_by_name(
        degrees.frame.selectExpr(
            unpivot_sql(triad_type=list(wedge_exprs), triads=list(wedge_exprs.values()))
        ),
        adjustments.selectExpr("triad_type", "n * nvl(count, 0) AS triads"),
    )
    return partial_counts.groupBy("triad_type").agg(F.sum("triads").alias("triads"))


def _classify_triad(*codes: int) -> str:
    """Return the triad type for the direction codes of links ab, ac and bc: 0 none, 1 forward, 2 backward, 3 mutual."""
    arcs = {
        ln[::step]
        for ln, code in zip(("ab", "ac", "bc"), codes)
        for bit, step in ((1, 1), (2, -1))
        if code & bit
    }
    perms = [str.maketrans("abc", "".join(order)) for order in permutations("abc")]
    return next(
        name
        for name, pattern in TRIADS.items()
        for perm in perms
        if {*pattern.translate(perm).split()} == arcs
    )


def _enumerate_triangles(pairs: DataFrame, degrees: SizedFrame) -> DataFrame:
    """List triangles as ``top``, ``middle`` and ``bottom``, with a :func:`_classify_triad` direction code per side.

    Edges are oriented from higher to lower degree, so each triangle is found once and the neighbour pairs of a hub
    are never generated.
    """
    endpoints = with_ends(pairs.where("src <> dst"), degrees).withColumn(
        "upright", outranks("src", "dst")
    )
    code = "IF(upright, int(forward) + 2 * int(backward), int(backward) + 2 * int(forward)) AS way"
    ranked = materialize(
        endpoints.selectExpr(
            "IF(upright, src, dst) AS high", "IF(upright, dst, src) AS low", code
        )
    )
    first_hop = colocate(
        ranked.select("high AS top", "low AS middle", "way AS top_middle"),
        ["middle"],
        ranked,
    )
    paths = skew_join(
        first_hop,
        ranked.select("high AS middle", "low AS bottom", "way AS middle_bottom"),
        ["middle"],
    )
    # This join has no hot keys: every middle outranks the bottom, and at most sqrt(2m) of a vertex's neighbours can.
    return paths.join(
        ranked.select("high AS top", "low AS bottom", "way AS top_bottom").hinted,
        ["top", "bottom"],
    )
