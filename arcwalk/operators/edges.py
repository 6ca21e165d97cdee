"""Cleaning, filtering and reshaping edge tables.

Throughout the library, rows with a null endpoint are ignored, as are ids that appear only in such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    sort_array,
    spark_partition_id,
    when,
)

from arcwalk.functions.hashing import hash_to_uniform
from arcwalk.functions.rows import unpivot_sql
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.ordering import with_offset
from arcwalk.plans.scratch import SizedFrame, materialize, materialize_all

EDGE_KEY = ["src", "dst"]


def valid_edges(edges: DataFrame) -> DataFrame:
    """Select ``src`` and ``dst`` where both are non-null. Duplicates and self-loops are preserved."""
    return edges.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, preserving self-loops."""
    return valid_edges(edges).distinct()


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Keep rows whose endpoints are non-null and different."""
    return pairs.where("src <> dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Return the simple directed graph: deduplicated edges without self-loops."""
    return drop_self_pairs(edges).select("src", "dst").distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Return the transposed graph. Duplicates and self-loops are preserved."""
    return valid_edges(edges).selectExpr("dst AS src", "src AS dst")


def reverse_sized_edges(edges: SizedFrame) -> SizedFrame:
    """Reverse the edges of a ``SizedFrame``."""
    return edges.select("dst AS src", "src AS dst")


def symmetrize_edges(edges: SizedFrame) -> SizedFrame:
    """Emit each edge of a ``SizedFrame`` in both directions, copying any other columns."""
    extra_cols = [name for name in edges.frame.columns if name not in ("src", "dst")]
    both_directions = unpivot_sql(src=("src", "dst"), dst=("dst", "src"))
    return SizedFrame(
        edges.frame.selectExpr(both_directions, *extra_cols),
        2 * edges.rows,
        2 * edges.payload,
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return each distinct vertex ``id``, including vertices that only have a self-loop."""
    return valid_edges(edges).selectExpr("explode(array(src, dst)) AS id").distinct()


def links(edges: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent vertices, with ``src <= dst``.

    ``forward`` flags an edge from ``src`` to ``dst`` and ``backward`` the reverse. Both are false for a self-loop.
    """
    return (
        valid_edges(edges)
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "src < dst AS forward",
            "src > dst AS backward",
        )
        .groupBy("src", "dst")
        .agg(bool_or("forward").alias("forward"), bool_or("backward").alias("backward"))
    )


def explode_link_endpoints(links_df: DataFrame) -> DataFrame:
    """Explode :func:`links` to one row per endpoint ``id``. ``leaves``/``enters`` flag an edge to/from ``other``."""
    return links_df.selectExpr(
        unpivot_sql(
            id=("src", "dst"),
            other=("dst", "src"),
            leaves=("forward", "backward"),
            enters=("backward", "forward"),
        )
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, with ``src < dst``."""
    return drop_self_pairs(links(edges)).select("src", "dst")


def subgraph_below(edges: DataFrame, cap: int | None) -> DataFrame:
    """Keep edges with both ids strictly below ``cap``, or all rows if it is None."""
    return (
        edges if cap is None else edges.where((col("src") < cap) & (col("dst") < cap))
    )


def subgraph_up_to(edges: DataFrame, threshold: int | None) -> DataFrame:
    """Keep edges with both ids at most ``threshold``, or all rows if it is None."""
    if threshold is None:
        return edges
    return edges.where((col("src") <= threshold) & (col("dst") <= threshold))


def edges_by_source(edges: DataFrame) -> DataFrame:
    """Sort edges by source and then target, preserving duplicates."""
    salted = valid_edges(edges).withColumn("origin", spark_partition_id())
    return salted.orderBy("src", "dst", "origin").drop("origin")


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect a sorted ``neighbors`` array per source, with one element per edge.

    Each array must fit in a single row. Use :func:`adjacency_chunks` if some may be too large.
    """
    return (
        valid_edges(edges)
        .groupBy("src")
        .agg(sort_array(collect_list("dst")).alias("neighbors"))
    )


def adjacency_chunks(edges: DataFrame, size: int) -> DataFrame:
    """Return :func:`adjacency_lists` split into rows of at most ``size`` elements, indexed by ``chunk``.

    No task has to hold a full list, so this handles arbitrarily skewed sources.
    """
    edge_counts = (
        valid_edges(edges).groupBy("src", "dst").agg(count("*").alias("copies"))
    )
    chunked = with_offset(edge_counts, ["dst"], by=["src"], weight="copies").selectExpr(
        "*",
        f"explode(sequence(offset DIV {size}, (offset + copies - 1) DIV {size})) AS chunk",
    )
    copies_in_chunk = expr(
        f"int(least(offset + copies, (chunk + 1) * {size}) - greatest(offset, chunk * {size}))"
    )
    neighbors = sort_array(flatten(collect_list(array_repeat("dst", copies_in_chunk))))
    return chunked.groupBy("src", "chunk").agg(neighbors.alias("neighbors"))


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """Explode ``neighbors`` into one edge per non-null element, without deduplicating."""
    return valid_edges(adjacency.select("src", explode("neighbors").alias("dst")))


def prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep the distinct edges whose target has an out-edge. This is a single pass, so it can create new dead ends."""
    valid = valid_edges(edges)
    non_sinks = materialize(valid.selectExpr("src AS dst").distinct())
    return lookup(valid.distinct(), non_sinks, ["dst"], "semi", keys_from=valid).select(
        "src", "dst"
    )


def sample_subgraph(edges: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of the vertices, each with its sorted ``neighbors`` that are also in the sample.

    Sampling hashes only the id and the seed, so both endpoints of an edge can be tested without a join.
    """

    def is_sampled(column: str) -> Column:
        return hash_to_uniform(col(column).cast("long"), seed=seed) < fraction

    sampled_dst = when((col("src") != col("dst")) & is_sampled("dst"), col("dst"))
    endpoints = (
        valid_edges(edges)
        .select("src", "dst", sampled_dst.alias("neighbor"))
        .selectExpr(unpivot_sql(id=("src", "dst"), neighbor=("neighbor", "NULL")))
    )
    neighbors = sort_array(collect_list("neighbor")).alias("neighbors")
    return endpoints.where(is_sampled("id")).distinct().groupBy("id").agg(neighbors)


def ego_networks(edges: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the subgraph induced by each ``id`` in ``centers`` and its in- and out-neighbours, keyed by ``center``."""
    graph, center_ids = materialize_all(
        simple_edges(edges), centers.selectExpr("id AS center").dropna().distinct()
    )
    neighbors = lookup(
        symmetrize_edges(graph).frame.toDF("center", "id"),
        center_ids,
        ["center"],
        "semi",
    )
    members = materialize(
        neighbors.selectExpr("center", "explode(array(center, id)) AS id").distinct()
    )
    out_edges = skew_join(graph.frame, members.select("center", "id AS src"), ["src"])
    induced_edges = lookup(
        out_edges, members.select("center", "id AS dst"), ["center", "dst"], "semi"
    )
    return induced_edges.select("center", "src", "dst")
