"""Fast approximations of a graph's size, degrees and cycles. Totals and counts are deterministic."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from arcwalk.functions.hashing import hash_to_uniform
from arcwalk.functions.rows import unpivot_sql
from arcwalk.operators.degrees import unpivot_degrees, degree_table
from arcwalk.operators.edges import drop_self_pairs, valid_edges
from arcwalk.operators.wedges import outranks, spans, wedges
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import (
    SizedFrame,
    MaterializedTable,
    materialize,
    materialize_with_cleanup,
)

PERMILLES = (250, 500, 750, 900, 990, 999)

_STANDARD_ERRORS = 4


def approx_graph_totals(edges: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Return an ``estimate`` of distinct vertices, targets, sources and edges in one scan without a wide shuffle.

    Theta sketches keep the smallest hashes, so duplicates and row order have no effect. The standard error is
    ``2 ** (-log_sketch_size / 2)``, 0.8% by default, and counts up to the sketch size are exact.
    """
    sketches = valid_edges(edges).agg(
        theta_sketch_agg("dst", log_sketch_size).alias("targets"),
        theta_sketch_agg("src", log_sketch_size).alias("sources"),
        theta_sketch_agg(xxhash64("src", "dst"), log_sketch_size).alias("pairs"),
    )
    sketch_by_metric = {
        "vertices": theta_union("targets", "sources", log_sketch_size),
        "vertices_with_in_edges": col("targets"),
        "vertices_with_out_edges": col("sources"),
        "distinct_edges": col("pairs"),
    }
    totals = sketches.select(
        *(
            theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketch_by_metric.items()
        )
    )
    return totals.unpivot([], list(sketch_by_metric), "metric", "estimate")


def approx_degree_quantiles(
    edges: DataFrame, permilles: tuple[int, ...] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``degree`` at each ``permille`` per direction, with relative rank error at most ``1 / accuracy``."""
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = map_from_arrays(
        lit(list(permilles)), percentile_approx("degree", probabilities, accuracy)
    )
    return (
        unpivot_degrees(degree_table(edges))
        .groupBy("metric")
        .agg(quantiles.alias("quantiles"))
        .selectExpr("metric", "explode(quantiles) AS (permille, degree)")
    )


def approx_in_degree_heavy_hitters(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Find vertices that are the target of at least ``share`` of all edges, with their in-degree as ``estimate``.

    A fixed-size Misra-Gries summary selects the candidates and a second scan counts them, so shuffle size does
    not grow with the number of vertices.
    """
    targets = valid_edges(edges).selectExpr("dst AS id")
    candidates = targets.freqItems(["id"], share / 2).select(
        explode("id_freqItems").alias("suspect")
    )
    counts = (
        targets.join(broadcast(candidates), expr("id = suspect"), "left")
        .groupBy("suspect")
        .count()
    )
    return (
        counts.withColumn("edges", F.sum("count").over(Window.partitionBy()))
        .where(col("suspect").isNotNull() & (col("count") / col("edges") >= share))
        .selectExpr("suspect AS id", "count AS estimate")
    )


def approx_cycle_counts(
    edges: DataFrame,
    *,
    tolerance: float = 0.1,
    fraction: float = 1 / 8,
    far_ends: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return an ``estimate`` of the number of directed 3-cycles and 4-cycles.

    Only edges of wedges that end at sampled vertices are deduplicated, materialized and joined. Vertices up to the
    mean degree are sampled with probability ``fraction``, capped to yield about ``far_ends`` of them. Above the mean,
    the probability scales with the squared degree. The sample grows until its estimated error is within ``tolerance``.
    """
    if not 0 < fraction <= 1 or far_ends < 1:
        raise ValueError(
            "fraction must be above 0 and at most 1, and far_ends positive"
        )
    ends = drop_self_pairs(edges).selectExpr(
        unpivot_sql(id=("src", "dst"), other=("dst", "src"), leaves=(True, False))
    )
    # Any vertex ranking finds each cycle exactly once, so degrees can include duplicate edges.
    degrees = ends.groupBy("id").agg(
        count("*").alias("degree"), count_if("leaves").alias("leaving")
    )
    passable = materialize(
        degrees.where("leaving NOT IN (0, degree)").drop("leaving"),
        typical=avg("degree"),
    )
    fraction = min(fraction, far_ends / max(passable.rows, 1))
    variance_ratio = (
        _STANDARD_ERRORS**2
        * col("variance")
        / greatest(tolerance * col("estimate"), lit(1)) ** 2
    )
    while True:
        estimates = materialize_with_cleanup(
            partial(_estimate_cycles_from_sample, ends, passable, fraction, seed),
            excess=F.max(variance_ratio),
        )
        if estimates.metrics["excess"] <= 1:
            return estimates.frame.drop("variance")
        # Variance is proportional to the odds against being sampled; target half the allowed variance.
        odds = (1 / fraction - 1) / (2 * estimates.metrics["excess"])
        fraction = 1 / (1 + odds) if odds > 0.5 else 1.0


def _estimate_cycles_from_sample(
    ends: DataFrame, passable: MaterializedTable, fraction: float, seed: int
) -> DataFrame:
    """Compute the Horvitz-Thompson ``estimate`` and ``variance`` per ``cycle_length`` from one sample."""
    mean_degree = passable.metrics["typical"] or 1.0

    def inclusion_probability(vertex: str) -> Column:
        return least(
            fraction * greatest(col(f"{vertex}_degree") / mean_degree, lit(1)) ** 2,
            lit(1),
        )

    sampled = passable.select("id AS far", "degree AS far_degree").where(
        hash_to_uniform("far", seed=seed) < inclusion_probability("far")
    )
    sampled = sampled if sampled.fits_broadcast else materialize(sampled.frame)
    sampled_spans = _get_spans_for_far_endpoints(
        sampled, lambda vertex: inclusion_probability(vertex) == 1, ends, passable
    )
    by_far_endpoint = sampled_spans.withColumn(
        "chance", inclusion_probability("far")
    ).groupBy("far", "chance")
    weighted = by_far_endpoint.agg(
        *(expr(f"sum({kind}) / chance AS {kind}") for kind in ("triangles", "squares"))
    )

    def build_summary(length: int, kind: str, max_per_span: float) -> Column:
        # Pad the variance for one large span the sample may have missed. Decimal sums are order-independent.
        variance_margin = (max_per_span * (1 / fraction - 1)) ** 2
        return struct(
            lit(length).alias("cycle_length"),
            expr(
                f"double(coalesce(sum(CAST({kind} AS DECIMAL(38, 6))), 0)) AS estimate"
            ),
            expr(
                f"coalesce(sum((1 - chance) * {kind} * {kind}), 0) + {variance_margin}D AS variance"
            ),
        )

    summaries = array(
        build_summary(3, "triangles", mean_degree),
        build_summary(4, "squares", mean_degree**2),
    )
    return weighted.agg(summaries.alias("lengths")).selectExpr("inline(lengths)")


def _get_spans_for_far_endpoints(
    sampled: SizedFrame,
    is_hub: Callable[[str], Column],
    ends: DataFrame,
    passable: SizedFrame,
) -> DataFrame:
    """Compute :func:`spans` for the sampled far endpoints by traversing two hops back from them.

    Hubs are always sampled, and only another hub can outrank one. The first hop therefore finds both edges of every
    wedge that ends at a hub, and the second hop avoids expanding the hubs' many neighbours.
    """
    incident_edges = lookup(
        ends.selectExpr("id AS far", "other AS middle", "leaves"), sampled, ["far"]
    )
    direction_flags = expr("bool_or(NOT leaves) AS second_out"), expr(
        "bool_or(leaves) AS second_back"
    )
    far_links = materialize(
        incident_edges.groupBy("middle", "far", "far_degree").agg(*direction_flags)
    )
    middle_stats = far_links.frame.groupBy("middle").agg(
        F.min("far_degree").alias("far_degree"), count("*").alias("drawn")
    )
    # A vertex whose only sampled neighbour is a hub cannot be the middle of a wedge.
    candidates = middle_stats.where((col("drawn") > 1) | ~is_hub("far")).drop("drawn")
    middles = materialize(
        candidates.join(
            passable.select("id AS middle", "degree AS middle_degree").hinted, "middle"
        )
    )
    wedge_links = materialize(
        lookup(far_links.frame, middles.select("middle", "middle_degree"), ["middle"])
    )

    hub_edges = wedge_links.frame.where(is_hub("far")).withColumnsRenamed(
        {
            "far": "anchor",
            "far_degree": "anchor_degree",
            "second_back": "first_out",
            "second_out": "first_back",
        }
    )
    non_hub_middles = materialize(
        middles.frame.where(~is_hub("far") & ~is_hub("middle"))
    )
    middle_edges = materialize(
        lookup(
            ends.selectExpr("id AS middle", "other AS anchor", "leaves"),
            non_hub_middles,
            ["middle"],
        )
    )
    non_hub_edges = (
        lookup(
            middle_edges.frame,
            passable.select("id AS anchor", "degree AS anchor_degree"),
            ["anchor"],
        )
        .where(
            (col("anchor_degree") >= col("far_degree"))
            & outranks("anchor", "middle")
            & ~is_hub("anchor")
        )
        .groupBy("anchor", "anchor_degree", "middle")
        .agg(
            expr("bool_or(NOT leaves) AS first_out"),
            expr("bool_or(leaves) AS first_back"),
        )
    )
    first_edges = non_hub_edges.unionByName(
        hub_edges.where(outranks("anchor", "middle")).drop("middle_degree")
    )
    second_edges = wedge_links.select("* EXCEPT (middle_degree)", "false AS far_loop")
    paths = wedges(first_edges.withColumn("first_loop", lit(False)), second_edges)
    # A wedge's closing edge starts at its anchor, so if it ends at a hub it must also start at one.
    hubs = sampled.where(is_hub("far")).select("far AS middle")
    hub_to_hub_links = lookup(
        far_links.frame.where(is_hub("far")), hubs, ["middle"], "semi"
    )
    closing_links = materialize(
        far_links.frame.where(~is_hub("far")).unionByName(hub_to_hub_links)
    )
    return spans(
        paths,
        closing_links.select(
            "middle AS high", "far AS low", "second_out AS down", "second_back AS up"
        ),
    )
