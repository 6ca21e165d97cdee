"""A persistent all-pairs distance table that is updated incrementally as edges are added."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.edges import EDGE_KEY, simple_edges
from arcwalk.operators.paths import changed_distances
from arcwalk.operators.piece_search import search_from_all_vertices, search_from_sources
from arcwalk.plans.adjacency import replace_state
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.scratch import (
    SizedFrame,
    MaterializedTable,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from arcwalk.sources.tables import EDGES_SCHEMA
from arcwalk.stores.batch_tables import AppendTable, UpsertTable

_INITIAL_BATCH = "graph"
_DISTANCES_SCHEMA = f"{EDGES_SCHEMA}, distance INT"


class DistanceStore:
    """A simple graph and its distances, stored sorted by source and again by target. Distances never increase."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._edges = AppendTable(spark, f"{path}/edges", EDGES_SCHEMA)
        self._distances = UpsertTable(
            spark, f"{path}/distances", _DISTANCES_SCHEMA, EDGE_KEY
        )
        self._by_target = UpsertTable(
            spark, f"{path}/distances-by-target", _DISTANCES_SCHEMA, EDGE_KEY[::-1]
        )

    def load_graph(self, edges: DataFrame) -> None:
        """Store the initial graph and its distances, unless they are already loaded."""
        if all(
            table.has(_INITIAL_BATCH)
            for table in (self._edges, self._distances, self._by_target)
        ):
            return
        if set(self._distances.batch_names()) - {_INITIAL_BATCH}:
            raise ValueError("the starting graph must be loaded before any additions")
        with scratch_scope():
            graph = materialize(simple_edges(edges))
            distances = search_from_all_vertices(graph).pairs()
            run_concurrently(
                edges.sparkSession,
                lambda: self._edges.append(graph.frame, _INITIAL_BATCH),
                lambda: self._distances.upsert(distances, _INITIAL_BATCH),
                lambda: self._by_target.upsert(distances, _INITIAL_BATCH),
            )

    def add_edges(self, additions: DataFrame, batch_name: str) -> MaterializedTable:
        """Add edges and upsert the pairs that are newly reachable or have a shorter distance.

        Only sources for which a new edge is a shortcut are recomputed, over the subgraph they can reach.
        Returns the changed pairs with ``old_distance`` and ``new_distance``; the result's ``rows`` is their count.
        Existing edges and replayed batches have no effect.
        """
        incoming = materialize(
            simple_edges(
                additions.limit(0) if self._edges.has(batch_name) else additions
            )
        )
        added = replace_state(incoming, self._edges.unseen(incoming))
        if not added.rows:
            return materialize(changed_distances(self.read(), self.read()).limit(0))
        changes = materialize_with_cleanup(lambda: self._changes(added))
        # This write order ensures that a retry after a failure computes the same changes for any table missing them.
        for table in (self._by_target, self._distances):
            table.upsert(
                changes.frame.withColumnRenamed("new_distance", "distance"), batch_name
            )
        self._edges.append(added.frame, batch_name)
        return changes

    def read(self) -> DataFrame:
        """Return the current distance table."""
        return self._distances.read()

    def _changes(self, added: SizedFrame) -> DataFrame:
        endpoints = SizedFrame(
            added.frame.selectExpr("explode(array(src, dst)) AS dst").distinct(),
            2 * added.rows,
        )
        affected = materialize(
            _find_affected_sources(
                materialize(self._by_target.rows_for(endpoints)).frame, added
            )
        )
        sources = union_by_name(
            affected.frame.selectExpr("id AS src"), added.frame.selectExpr("dst AS src")
        ).distinct()
        old_distances = materialize(
            self._distances.rows_for(SizedFrame(sources, affected.rows + added.rows))
        ).frame
        reachable = materialize(sources.union(old_distances.select("dst")).distinct())
        graph = materialize(
            union_by_name(
                lookup(self._edges.near(reachable), reachable, ["src"], "semi"),
                added.frame,
            )
        )
        return changed_distances(
            old_distances, search_from_sources(graph, affected.frame, "via").pairs()
        )


def _find_affected_sources(
    endpoint_distances: DataFrame, added: SizedFrame
) -> DataFrame:
    """Return each ``id`` whose distance to an added edge's target is matched or improved by using that edge.

    ``via`` is one such target. ``endpoint_distances`` holds the distances to the endpoints of the added edges. Ties
    are included because it may already contain the changes.
    """
    # Stored pairs compress so well that Spark would otherwise broadcast millions of them.
    endpoint_distances = endpoint_distances.hint("merge")
    path_prefixes = endpoint_distances.selectExpr(
        "src", "dst AS middle", "distance AS lead"
    )
    candidate_paths = skew_join(
        path_prefixes, added.select("src AS middle", "dst"), ["middle"]
    )
    affected_pairs = (
        candidate_paths.where("src <> dst")
        .groupBy(*EDGE_KEY)
        .agg(F.min("lead").alias("lead"))
        .join(endpoint_distances, EDGE_KEY, "left")
        .where("distance IS NULL OR lead < distance")
    )
    return (
        affected_pairs.select(*EDGE_KEY)
        .union(added.frame)
        .groupBy("src")
        .agg(F.min("dst"))
        .toDF("id", "via")
    )
