"""All-pairs shortest paths and derived metrics such as diameter and mean distance.

A distance table has the columns ``src``, ``dst`` and ``distance``, the minimum number of edges on a directed
path. Unreachable pairs and self-pairs are omitted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)
from pyspark.sql.types import StringType

from arcwalk.operators.edges import drop_self_pairs, simple_edges, valid_edges, vertices
from arcwalk.operators.piece_search import search_from_all_vertices
from arcwalk.operators.search import SearchResult, SourceBatches, search
from arcwalk.plans.adjacency import Adjacency, replace_state
from arcwalk.plans.joins import colocate, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize, materialize_all


@dataclass(frozen=True)
class AllPairsShortestPaths:
    """Shortest paths for a whole graph, computed once and reused across queries."""

    reach: SearchResult
    labels: SizedFrame | None

    @classmethod
    def of(
        cls, edges: DataFrame, *, max_hops: int | None = None
    ) -> AllPairsShortestPaths:
        """Search from every vertex. String ids are encoded as integers for the search."""
        graph = materialize(simple_edges(edges))
        labels = None
        if isinstance(edges.schema["src"].dataType, StringType):
            id_map = materialize(
                vertices(graph.frame).withColumn("code", monotonically_increasing_id())
            )
            graph = replace_state(
                graph,
                with_ends(graph.frame, id_map).selectExpr(
                    "src_code AS src", "dst_code AS dst"
                ),
            )
            labels = id_map.select("code AS id", "id AS label")
        search_result = search_from_all_vertices(graph, max_hops=max_hops)
        graph.discard()
        return cls(search_result, labels)

    @property
    def diameter(self) -> int:
        """The maximum distance, or 0 if there are no reachable pairs."""
        return self.reach.depth

    def distances(self, min_distance: int = 1) -> DataFrame:
        """Return the distance table, filtered to distances of at least ``min_distance``."""
        return self.reach.pairs(min_distance, self.labels)

    def pairs_per_distance(self) -> DataFrame:
        """Count the ``pairs`` at each ``distance`` (degrees of separation)."""
        return self.reach.arrivals.groupBy("distance").agg(
            F.sum(bit_count("mask")).alias("pairs")
        )

    def width(self, percent: int = 90) -> DataFrame:
        """Return one row with ``pairs``, ``diameter``, the effective diameter at ``percent``, and the mean distance."""
        cumulative = self.pairs_per_distance().withColumns(
            {
                "within": F.sum("pairs")
                .over(Window.orderBy("distance"))
                .cast("decimal(30,0)"),
                "total": F.sum("pairs")
                .over(Window.partitionBy())
                .cast("decimal(30,0)"),
            }
        )
        return cumulative.selectExpr(
            "coalesce(sum(pairs), 0) AS pairs",
            "coalesce(max(distance), 0) AS diameter",
            f"coalesce(min(distance) FILTER (WHERE 100 * within >= {percent} * total), 0) AS effective_diameter",
            "sum(double(distance) * pairs) / sum(pairs) AS mean_distance",
        )

    def farthest(self, k: int) -> DataFrame:
        """Return the ``k`` farthest pairs, ranked in ``place``. Ties are broken by ascending ``src``, then ``dst``."""
        cutoff, pair_count = self.diameter + 1, 0
        while cutoff > 1 and pair_count < k:
            cutoff -= 1
            pair_count += self.reach.pairs_at[cutoff]
        sort_keys = [desc("distance"), "src", "dst"]
        top_pairs = self.distances(cutoff).orderBy(*sort_keys).limit(k)
        return top_pairs.select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
        )


def shortest_paths(
    edges: DataFrame, *, max_hops: int | None = None, edge_weight: int = 1
) -> DataFrame:
    """Return the distance table for pairs within ``max_hops``, using a uniform ``edge_weight``."""
    weighted = weighted_distance(edge_weight)
    return (
        AllPairsShortestPaths.of(edges, max_hops=max_hops)
        .distances()
        .withColumn("distance", weighted)
    )


def weighted_distance(edge_weight: int) -> Column:
    """Scale the hop count in ``distance`` by a uniform edge weight."""
    if edge_weight < 1:
        raise ValueError("edge_weight must be positive")
    return col("distance") * edge_weight


def distances_from(
    edges: DataFrame, sources: DataFrame, *, max_hops: int | None = None
) -> DataFrame:
    """Return the rows of the distance table whose ``src`` is an ``id`` in ``sources``."""
    source_batches = SourceBatches.of(sources.select("id").dropna().distinct())
    return search(
        materialize(simple_edges(edges)), source_batches, max_hops=max_hops
    ).pairs()


def seed_distances(edges: DataFrame, edge_weight: int = 1) -> DataFrame:
    """Initialize one row per edge at distance ``edge_weight``. Duplicates and self-loops are preserved."""
    return valid_edges(edges).withColumn("distance", lit(edge_weight))


def min_distance(candidates: DataFrame) -> DataFrame:
    """Return the minimum ``distance`` for each pair."""
    return candidates.groupBy("src", "dst").agg(F.min("distance").alias("distance"))


def distance_candidates(
    distances: DataFrame, edges: DataFrame, edge_weight: int = 1
) -> DataFrame:
    """Return each row plus its extension by every out-edge of its ``dst``. Duplicates and self-loops are preserved."""
    return _extend_distances(
        *materialize_all(distances, valid_edges(edges)), edge_weight
    )


def relax_distances(
    distances: DataFrame, edges: DataFrame, edge_weight: int = 1
) -> DataFrame:
    """Run one relaxation step: extend every pair by one edge and keep the minimum distance per pair."""
    current_distances, graph = materialize_all(
        min_distance(distances), simple_edges(edges)
    )
    return min_distance(
        drop_self_pairs(_extend_distances(current_distances, graph, edge_weight))
    )


def _extend_distances(
    distances: SizedFrame, graph: SizedFrame, edge_weight: int
) -> DataFrame:
    frontier = colocate(
        distances.select("src", "dst AS id", "distance"), ["src"], graph
    )
    extended = Adjacency.of(graph, crowded=True).spread(frontier)
    return extended.selectExpr(
        "src", "id AS dst", f"distance + IF(moved, {edge_weight}, 0) AS distance"
    )


def changed_distances(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the pairs in ``new`` that are missing from ``old`` or whose distance changed, with both distances."""
    # Force a sort-merge join: Spark estimates size from the files, which are dozens of times smaller than a broadcast.
    before = old.withColumnRenamed("distance", "old_distance").hint("merge")
    after = new.withColumnRenamed("distance", "new_distance")
    changed = after.join(before, ["src", "dst"], "left").where(
        "NOT old_distance <=> new_distance"
    )
    return changed.select("src", "dst", "old_distance", "new_distance")
