"""Vertex degrees and the graph totals derived from them.

A degree table has the columns ``id``, ``in_degree`` and ``out_degree``. Duplicate edges are counted, and a
self-loop adds to both degrees. All counts use map-side aggregation, so a hub shuffles only one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from arcwalk.functions.rows import unpivot_sql
from arcwalk.operators.edges import valid_edges
from arcwalk.plans.ordering import top_k_per_group

SIDES = ("in_degree", "out_degree")


def degree_table(edges: DataFrame) -> DataFrame:
    """Compute each vertex's in- and out-degree in one scan and one shuffle. A direction with no edges is 0."""
    endpoints = valid_edges(edges).selectExpr(
        unpivot_sql(id=("dst", "src"), inward=(True, False))
    )
    is_inbound = col("inward")
    return endpoints.groupBy("id").agg(
        count_if(is_inbound).alias("in_degree"),
        count_if(~is_inbound).alias("out_degree"),
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``in_degree`` for vertices with at least one in-edge."""
    return (
        valid_edges(edges)
        .groupBy(col("dst").alias("id"))
        .agg(count("*").alias("in_degree"))
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``out_degree`` for vertices with at least one out-edge."""
    return (
        valid_edges(edges)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("out_degree"))
    )


def with_total_degree(degrees: DataFrame) -> DataFrame:
    """Add ``total_degree``, the sum of in-degree and out-degree."""
    return degrees.withColumn("total_degree", col("in_degree") + col("out_degree"))


def unpivot_degrees(degrees: DataFrame, *metrics: str) -> DataFrame:
    """Unpivot a degree table to ``id``, ``metric`` and ``degree``. Metrics default to in- and out-degree."""
    columns = metrics or SIDES
    return degrees.selectExpr(
        "id", unpivot_sql(metric=[f"'{name}'" for name in columns], degree=columns)
    )


def graph_totals(degrees: DataFrame) -> DataFrame:
    """Return one row with the counts of edges, vertices and vertices with edges in each direction, and the max id."""
    return degrees.agg(
        coalesce(F.sum("out_degree"), lit(0)).alias("edges"),
        count("*").alias("vertices"),
        count_if(col("in_degree") > 0).alias("vertices_with_in_edges"),
        count_if(col("out_degree") > 0).alias("vertices_with_out_edges"),
        F.max("id").alias("max_vertex_id"),
    )


def top_vertices(degrees: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` vertices by each of in-, out- and total degree. Ties are broken by ascending id."""
    unpivoted = unpivot_degrees(with_total_degree(degrees), *SIDES, "total_degree")
    ranked = top_k_per_group(unpivoted, ["metric"], [desc("degree"), "id"], k)
    return ranked.select("metric", "place", "id", "degree")
