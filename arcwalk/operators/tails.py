"""Find the small subgraphs downstream of hubs, so that a hub's predecessors need not share one component.

A hub is a vertex with high in-degree, and its tail is the set of edges reachable from it. No path leaves a tail, so a
small tail can be replicated to every component that points into it, and those components can be searched independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from arcwalk.functions.rows import union_by_name
from arcwalk.plans.adjacency import replace_state
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.scratch import SizedFrame, materialize

MIN_HUB_IN_DEGREE = 256
MAX_TAIL_EDGES = 64

TAIL_CANDIDATE_PREDICATE = (
    f"in_degree >= {MIN_HUB_IN_DEGREE} AND out_degree <= {MAX_TAIL_EDGES}"
)


@dataclass(frozen=True)
class HubTails:
    """The hub tails of a simple graph that have at most ``MAX_TAIL_EDGES`` edges. Tails may overlap.

    Attributes:
        edges: ``src`` and ``dst`` of all edges in the tail of each ``hub``.
        members: Each ``id`` with an out-edge in a tail, the ``hub`` of one such tail, and that tail's ``size``.
    """

    edges: SizedFrame
    members: SizedFrame

    @classmethod
    def of(cls, edges: DataFrame, source_degrees: SizedFrame) -> HubTails:
        """Traverse from each hub until its tail is complete or exceeds the size limit.

        ``source_degrees`` holds the degrees of each ``src``.
        """
        high_fanout_vertices = materialize(
            source_degrees.frame.where(col("out_degree") > MAX_TAIL_EDGES).selectExpr(
                "id AS dst", "true AS wide"
            )
        )
        hubs = source_degrees.frame.where(TAIL_CANDIDATE_PREDICATE)
        initial_state = hubs.selectExpr(
            "id AS hub", "bigint(NULL) AS src", "id AS dst", "true AS new"
        )
        visited = materialize(initial_state, new=count_if("new"))
        hub_window = Window.partitionBy("hub")
        tail_stats = {
            "size": count("src").over(hub_window),
            "wide": count("wide").over(hub_window),
        }
        while visited.metrics["new"]:
            frontier = (
                visited.frame.where("new")
                .selectExpr("hub", "dst AS src")
                .subtract(visited.frame.select("hub", "src"))
            )
            next_edges = skew_join(edges, visited.derive(frontier), ["src"]).withColumn(
                "new", lit(True)
            )
            expanded = lookup(
                union_by_name(visited.frame.withColumn("new", lit(False)), next_edges),
                high_fanout_vertices,
                ["dst"],
                "left",
            )
            within_limit = expanded.withColumns(tail_stats).where(
                f"size <= {MAX_TAIL_EDGES} AND wide = 0"
            )
            visited = replace_state(
                visited, within_limit.drop(*tail_stats), new=count_if("new")
            )
        tail_edges = visited.where("src IS NOT NULL").select("hub", "src", "dst")
        memberships = tail_edges.frame.selectExpr(
            "src AS id", "struct(count(*) OVER (PARTITION BY hub) AS size, hub) AS tail"
        )
        return cls(
            tail_edges,
            materialize(
                memberships.groupBy("id")
                .agg(F.min("tail").alias("tail"))
                .select("id", "tail.*")
            ),
        )

    def outside(self, vertices: SizedFrame) -> SizedFrame:
        """Return the rows whose ``id`` is not a member of any tail."""
        return vertices.derive(
            lookup(vertices.frame, self.members.select("id"), ["id"], "anti")
        )

    def copies(self, component_edges: DataFrame) -> SizedFrame:
        """For each component (``piece``), return the deduplicated edges of the tails that it points into."""
        entry_edges = lookup(
            component_edges, self.members.select("id AS dst", "hub", "size"), ["dst"]
        )
        component_tails = materialize(
            entry_edges.select("piece", "hub", "size").distinct(), edges=F.sum("size")
        )
        replicated_edges = (
            skew_join(component_tails.frame, self.edges, ["hub"])
            .select("src", "dst", "piece")
            .distinct()
        )
        return SizedFrame(replicated_edges, component_tails.metrics["edges"] or 0)
