"""Count 5-cycles and 6-cycles by counting closed walks and subtracting those that repeat a vertex.

Walks are aggregated per endpoint pair and never enumerated, so two hubs with many common neighbors cost linear work. A
walk that repeats a vertex decomposes into shorter cycles. Inclusion-exclusion over these decompositions needs only the
per-edge counts of cycles with up to four vertices (based on Alon, Yuster and Zwick, 1997).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.wedges import (
    SPAN_KEY,
    count_cycles_per_edge,
    first_wedge_edges,
    outranks,
    second_wedge_edges,
)
from arcwalk.plans.joins import skew_join, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize

# Around a hub, intermediate terms far exceed the final result and would overflow 64 bits.
_WIDE_DECIMAL = "DECIMAL(38, 0)"


def count_cycles_up_to_six(ranked_edges: SizedFrame) -> DataFrame:
    """Return the number of ``cycles`` for each ``cycle_length`` from 3 to 6."""
    edges = materialize(count_cycles_per_edge(ranked_edges)).frame
    sums = (
        F.sum(f"cycles_{n}").cast(_WIDE_DECIMAL).alias(name)
        for n, name in enumerate(("pairs", "triangles", "squares"), 2)
    )
    vertices = materialize(edges.groupBy(col("src").alias("id")).agg(*sums))
    mutual_edges = edges.where("cycles_2 = 1")
    mutual_pairs = mutual_edges.groupBy(least("src", "dst"), greatest("src", "dst"))
    terms = union_by_name(
        _count_closed_walks(ranked_edges),
        # Subtract walks that decompose into shorter cycles at a shared vertex.
        vertices.frame.selectExpr(
            "triangles AS walks_3",
            "squares AS walks_4",
            "-5 * pairs * triangles AS walks_5",
            "-2 * pairs * (3 * squares + pairs * pairs - 3 * pairs + 1) - triangles * (3 * triangles + 1) AS walks_6",
        ),
        # Add back walks whose cycles share an edge, since they were subtracted more than once.
        edges.withColumn("triangles", col("cycles_3").cast(_WIDE_DECIMAL)).selectExpr(
            "5 * cycles_2 * triangles AS walks_5",
            "6 * cycles_2 * cycles_4 + 3 * triangles * triangles - 3 * mutual_triangles AS walks_6",
        ),
        mutual_pairs.agg(
            (12 * F.min("cycles_3").cast(_WIDE_DECIMAL) * F.max("cycles_3")).alias(
                "walks_6"
            )
        ),
        with_ends(mutual_edges, vertices.select("id", "pairs")).selectExpr(
            "-3 * src_pairs * dst_pairs AS walks_6"
        ),
    )
    lengths = range(3, 7)
    totals = terms.selectExpr(
        *(f"coalesce(sum(walks_{n}) DIV {n}, 0) AS cycles_{n}" for n in lengths)
    )
    return totals.selectExpr(unpivot_sql(cycle_length=lengths, cycles=totals.columns))


def _count_closed_walks(ranked_edges: SizedFrame) -> DataFrame:
    """For each vertex, count the closed walks of length 5 and 6, from any start, on which it has the highest rank.

    Each such walk consists of loops that leave the vertex and first return to it after two to six edges.
    """
    second_edges = second_wedge_edges(ranked_edges)

    def extend_walks(walks: DataFrame) -> DataFrame:
        extended = skew_join(
            walks.withColumnRenamed("far", "middle"), second_edges, ["middle"]
        ).where(outranks("anchor", "far"))
        sums = (
            F.sum(col(direction) * col(f"second_{direction}").cast("int")).alias(
                direction
            )
            for direction in ("out", "back")
        )
        return (
            extended.groupBy(*SPAN_KEY, "anchor_degree")
            .agg(*sums)
            .where("out + back > 0")
        )

    one_hop = first_wedge_edges(ranked_edges).selectExpr(
        "anchor",
        "anchor_degree",
        "middle AS far",
        "bigint(first_out) AS out",
        "bigint(first_back) AS back",
    )
    two_hop = materialize(extend_walks(one_hop)).frame
    half_walks = union_by_name(
        *(
            walks.withColumn("length", lit(n))
            for n, walks in enumerate((one_hop, two_hop, extend_walks(two_hop)), 1)
        )
    )
    span_counts = half_walks.groupBy(*SPAN_KEY).agg(
        *(
            expr(f"sum(IF(length = {n}, {direction}, 0)) AS {direction}_{n}")
            for direction in ("out", "back")
            for n in (1, 2, 3)
        )
    )
    loop_counts = span_counts.groupBy("anchor").agg(
        *(
            expr(
                f"sum(CAST(out_{(n + 1) // 2} AS {_WIDE_DECIMAL}) * back_{n // 2}) AS loops_{n}"
            )
            for n in range(2, 7)
        )
    )
    return loop_counts.selectExpr(
        "5 * (loops_5 + loops_2 * loops_3) AS walks_5",
        "6 * (loops_6 + loops_2 * loops_4) + 3 * loops_3 * loops_3 + 2 * loops_2 * loops_2 * loops_2 AS walks_6",
    )
