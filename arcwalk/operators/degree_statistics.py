"""Summary statistics, distributions and power-law fits for a degree table.

Most functions operate on vertex counts per degree. A graph with m edges has at most sqrt(2m) + 1 distinct
degrees per direction, which bounds the size of the window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    expr,
    floor,
    lit,
    log,
    row_number,
    stddev_pop,
    struct,
    transform,
    when,
)

from arcwalk.operators.degrees import (
    SIDES,
    unpivot_degrees,
    degree_table,
    with_total_degree,
)
from arcwalk.operators.edges import simple_edges
from arcwalk.plans.joins import with_ends
from arcwalk.plans.ordering import top_k_per_group, with_offset
from arcwalk.plans.scratch import SizedFrame, materialize

_SUMMARY_AGGREGATES = (
    "sum(vertices) AS n",
    "sum(double(degree) * vertices) / sum(vertices) AS mean",
    "min(degree) AS min_value",
    "max(degree) AS max_value",
    "sum(IF(metric = 'id', NULL, degree) * vertices) AS degree_sum",
)
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
_DEGREES_PER_BLOCK = 1024


def degree_profile(degrees: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of ``id`` and both degrees, plus degree sums.

    Quartiles use linear interpolation. They are computed with a distributed sort because Spark's exact
    ``percentile`` would collect every id in a single task.
    """
    metrics = ("id", *SIDES)
    value_counts = materialize(_count_vertices_per_degree(degrees, *metrics)).frame
    totals = value_counts.groupBy("metric").agg(*map(expr, _SUMMARY_AGGREGATES))
    std_dev = expr(
        "sqrt(try_divide(sum(vertices * pow(degree - mean, 2)), n - 1)) AS std_dev"
    )
    profile = (
        with_offset(value_counts, ["degree"], by=["metric"], weight="vertices")
        .join(SizedFrame(totals, len(metrics)).hinted, "metric")
        .groupBy(*totals.columns)
        .agg(
            std_dev,
            *(
                _quantile_of_runs(probability).alias(name)
                for name, probability in _QUARTILES.items()
            ),
        )
        .select(
            "metric",
            "n",
            "mean",
            "std_dev",
            "min_value",
            *_QUARTILES,
            "max_value",
            "degree_sum",
        )
    )
    all_metrics = degrees.sparkSession.tvf.explode(lit(list(metrics))).toDF("metric")
    return all_metrics.join(profile, "metric", "left").fillna({"n": 0})


def degree_histogram(degrees: DataFrame, bins: int = 10) -> DataFrame:
    """Count vertices per equal-width bin, including empty bins. The last bin includes its upper bound.

    Metrics in the same chart share bin edges: ``in_out`` has both degrees, and ``with_total`` adds their sum.
    """
    chart_expr = "explode(IF(metric = 'total_degree', array('with_total'), array('in_out', 'with_total'))) AS chart"
    counts = _count_vertices_per_degree(
        with_total_degree(degrees), *SIDES, "total_degree"
    ).selectExpr("*", chart_expr)
    chart_window = Window.partitionBy("chart")
    with_bounds = counts.withColumns(
        {
            "lo": F.min("degree").over(chart_window),
            "hi": F.max("degree").over(chart_window),
        }
    )
    bin_index = expr(
        f"IF(hi = lo, 0, least({bins - 1}, ({bins} * (degree - lo)) DIV (hi - lo)))"
    )
    bin_counts = [
        F.sum(when(bin_index == index, col("vertices")).otherwise(0))
        for index in range(bins)
    ]
    return (
        with_bounds.groupBy("chart", "metric", "lo", "hi")
        .agg(array(*bin_counts).alias("heights"))
        .selectExpr("*", "posexplode(heights) AS (bin, vertices)")
        .selectExpr(
            "chart",
            "metric",
            "bin",
            f"lo + bin * (hi - lo) / {bins} AS bin_low",
            f"lo + (bin + 1) * (hi - lo) / {bins} AS bin_high",
            "vertices",
        )
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Count ``vertices`` per direction and degree, with the fraction that have at least that degree (the CCDF)."""
    total_count = F.sum("vertices").over(Window.partitionBy("metric"))
    tail_count = F.sum("vertices").over(
        Window.partitionBy("metric").orderBy(desc("degree"))
    )
    return _count_vertices_per_degree(degrees).withColumn(
        "tail_share", tail_count / total_count
    )


def degree_series(degrees: DataFrame, segments: int = 500) -> DataFrame:
    """Downsample for plotting: split vertices into equal segments in id order and return each one's max degrees."""
    table = materialize(degrees)
    segment = expr(f"int({segments} * offset DIV {max(table.rows, 1)})")
    return (
        with_offset(table.frame, ["id"])
        .groupBy(segment.alias("segment"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("vertices"),
            F.max("in_degree").alias("max_in"),
            F.max("out_degree").alias("max_out"),
            F.max(col("in_degree") + col("out_degree")).alias("max_total"),
        )
    )


def degree_power_law(
    degrees: DataFrame, min_tail: int = 50, min_distinct: int = 10
) -> DataFrame:
    """Fit a power law to the in- and out-degree tails, following Clauset, Shalizi and Newman (2009).

    Every degree whose tail has at least ``min_tail`` vertices and ``min_distinct`` distinct degrees is a candidate
    ``min_degree``. The fit with the smallest Kolmogorov-Smirnov distance is returned. Each candidate is joined to
    its tail in blocks of degrees, and the total number of comparisons is bounded by the edge count.
    """
    tails = materialize(_compute_tail_sums(degrees)).frame
    blocks = tails.groupBy("metric", "block").agg(
        collect_list(struct("degree", "tail_vertices")).alias("points")
    )
    candidates = tails.where(
        f"tail_vertices >= {min_tail} AND distinct_degrees >= {min_distinct}"
    ).selectExpr(
        "metric",
        "degree AS min_degree",
        "tail_vertices",
        "1 + tail_vertices / (log_sum - tail_vertices * ln(degree - 0.5D)) AS alpha",
        "explode(sequence(0, block)) AS block",
    )

    def compute_ccdf_error(point: Column) -> Column:
        fitted = ((point.degree - 0.5) / (col("min_degree") - 0.5)) ** (
            1 - col("alpha")
        )
        observed = point.tail_vertices / col("tail_vertices")
        return when(point.degree >= col("min_degree"), F.abs(observed - fitted))

    fits = (
        candidates.join(blocks, ["metric", "block"])
        .groupBy("metric", "min_degree", "tail_vertices", "alpha")
        .agg(
            F.max(array_max(transform("points", compute_ccdf_error))).alias(
                "ks_distance"
            )
        )
    )
    return top_k_per_group(fits, ["metric"], ["ks_distance", "min_degree"], 1).drop(
        "place"
    )


def degree_assortativity(edges: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of source and target degrees for all four in/out combinations.

    Uses the simple graph. The correlation is null if either endpoint's degree is constant.
    """
    graph = materialize(simple_edges(edges)).frame
    with_degrees = with_ends(graph, materialize(degree_table(graph)))
    correlations = [
        struct(
            lit(src_metric).alias("src_metric"),
            lit(dst_metric).alias("dst_metric"),
            _correlation(f"src_{src_metric}", f"dst_{dst_metric}").alias("correlation"),
        )
        for src_metric in SIDES
        for dst_metric in SIDES
    ]
    return with_degrees.agg(array(*correlations).alias("pairings")).selectExpr(
        "inline(pairings)"
    )


def _count_vertices_per_degree(degrees: DataFrame, *metrics: str) -> DataFrame:
    return (
        unpivot_degrees(degrees, *metrics)
        .groupBy("metric", "degree")
        .agg(count("*").alias("vertices"))
    )


def _compute_tail_sums(degrees: DataFrame) -> DataFrame:
    """Compute cumulative tail sums and a ``block`` index for each positive degree, in descending degree order."""
    tail_window = Window.partitionBy("metric").orderBy(desc("degree"))
    return (
        _count_vertices_per_degree(degrees)
        .where("degree > 0")
        .select(
            "metric",
            "degree",
            row_number().over(tail_window).alias("distinct_degrees"),
            F.sum("vertices").over(tail_window).alias("tail_vertices"),
            F.sum(col("vertices") * log("degree")).over(tail_window).alias("log_sum"),
        )
        .withColumn("block", expr(f"(distinct_degrees - 1) DIV {_DEGREES_PER_BLOCK}"))
    )


def _quantile_of_runs(probability: float) -> Column:
    """Build an interpolated quantile aggregate over sorted, run-length encoded values. Runs start at ``offset``."""
    position = (col("n") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(when(col("offset") <= index, col("degree"))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def _correlation(x: str, y: str) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(has_variance, covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)))
