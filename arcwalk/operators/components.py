"""Connected components. Each component is identified by its smallest vertex id."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, least, lit, struct, when

from arcwalk.functions.hashing import hash_vertex_id
from arcwalk.functions.rows import union_by_name
from arcwalk.operators.degrees import degree_table
from arcwalk.operators.edges import (
    symmetrize_edges,
    simple_edges,
    reverse_sized_edges,
    undirected_edges,
    vertices,
)
from arcwalk.operators.search import SourceBatches, search, search_forward_and_backward
from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.joins import lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

_MIN_LONG = -(1 << 63)
_STEPS_BETWEEN_CONTRACTIONS = 4


def weak_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``id``, ``component`` and ``component_size`` for every vertex.

    Each phase assigns every vertex the minimum random label within a few hops, then contracts vertices with the
    same label. The graph shrinks by a constant factor per phase, so even a long chain needs only a logarithmic
    number of phases (Boegeholz, Brand and Todor, ICDE 2020).
    """
    return _with_singletons(
        edges, undirected_components(materialize(undirected_edges(edges)))
    )


def undirected_components(
    graph: MaterializedTable, *, merge_early: bool = False
) -> SizedFrame:
    """Return the components of a simple undirected graph, with the same schema as :func:`weak_components`.

    With ``merge_early``, each phase contracts after a single hop while the graph is too large to broadcast, so later
    hops shuffle less data. This affects only the execution plan, not the result.
    """
    phase_labels: list[MaterializedTable] = []
    while graph.rows:
        phase_labels.append(
            _propagate_min_labels(
                graph, seed=len(phase_labels), merge_early=merge_early
            )
        )
        contracted = with_ends(graph.frame, phase_labels[-1]).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        graph = materialize(undirected_edges(contracted))
    # Resolve roots from the last phase backwards. Labels can collide across phases, so the group key is (root, phase).
    groups = _empty_groups(graph)
    for phase, labels in reversed(list(enumerate(phase_labels))):
        with_roots = lookup(
            labels.frame,
            groups.select("id AS label", "root", "phase"),
            ["label"],
            "left",
        )
        resolved = with_roots.selectExpr(
            "id", "coalesce(root, label) AS root", f"coalesce(phase, {phase}) AS phase"
        )
        groups = materialize(resolved) if phase == 0 else labels.derive(resolved)
    return _assign_component_ids(groups)


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``id``, ``component`` and ``component_size`` for every vertex."""
    return _with_singletons(
        edges, _nontrivial_strong_components(materialize(simple_edges(edges)))
    )


def component_diameters(edges: DataFrame) -> DataFrame:
    """Return the size, diameter, radius and ``center`` of each strong component with at least two vertices."""
    graph = materialize(simple_edges(edges))
    members = materialize(
        _nontrivial_strong_components(graph).frame.select("id", "component")
    )
    internal_edges = (
        with_ends(graph.frame, members)
        .where("src_component = dst_component")
        .select("src", "dst")
    )
    # On the reversed graph, the maximum distance from any source to a vertex is that vertex's eccentricity.
    bfs_result = search(
        reverse_sized_edges(materialize(internal_edges)),
        SourceBatches.of(members.frame, "component"),
    )
    eccentricities = bfs_result.arrivals.groupBy("id").agg(
        F.max("distance").alias("eccentricity")
    )
    return (
        eccentricities.join(members.hinted, "id")
        .groupBy("component")
        .agg(
            F.count("*").alias("vertices"),
            F.max("eccentricity").alias("diameter"),
            F.min("eccentricity").alias("radius"),
            F.min(struct("eccentricity", "id"))["id"].alias("center"),
        )
    )


def bow_tie(edges: DataFrame) -> DataFrame:
    """Assign every vertex a bow-tie ``region`` relative to the largest strong component (Broder et al., 2000).

    The regions are ``core``, ``in`` (can reach the core), ``out`` (reachable from the core), ``tendril`` (otherwise
    weakly connected to the core) and ``disconnected``. Ties for the largest component go to the smallest id.
    """
    graph = materialize(simple_edges(edges))
    all_vertices = materialize(vertices(edges), first=F.min("id"))
    if not all_vertices.rows:
        return all_vertices.frame.withColumn("region", lit("core"))
    core = PivotComponent.find(graph) or PivotComponent.around(
        graph, all_vertices.metrics["first"]
    )
    # Contract the core, in and out regions into the pivot; the rest of the pivot's weak component is the tendrils.
    tagged = with_ends(
        graph.frame, core.distances.select("id", f"{core.pivot}L AS pivot"), "left"
    )
    contracted = simple_edges(
        tagged.selectExpr(
            "coalesce(src_pivot, src) AS src", "coalesce(dst_pivot, dst) AS dst"
        )
    )
    components = weak_components(materialize(contracted).frame)
    pivot_component = SizedFrame(
        components.where(col("id") == core.pivot).select("component"), 1
    )
    connected = lookup(components, pivot_component, ["component"], "semi")
    region = (
        when((F.count("to_pivot") > 0) & (F.count("from_pivot") > 0), "core")
        .when(F.count("to_pivot") > 0, "in")
        .when(F.count("from_pivot") > 0, "out")
        .when(F.count("component") > 0, "tendril")
        .otherwise("disconnected")
    )
    return (
        union_by_name(all_vertices.frame, core.distances.frame, connected)
        .groupBy("id")
        .agg(region.alias("region"))
    )


@dataclass(frozen=True)
class PivotComponent:
    """A strongly connected component, represented by distances to and from a pivot vertex.

    Attributes:
        pivot: The member from which distances are measured.
        distances: ``from_pivot`` and ``to_pivot`` for every ``id`` that has at least one. Members have both.
    """

    pivot: int
    distances: MaterializedTable

    @classmethod
    def around(cls, graph: SizedFrame, pivot: int) -> PivotComponent:
        """Compute the strong component containing ``pivot`` in a simple graph."""
        source = graph.frame.sparkSession.range(1, numPartitions=1).select(
            lit(pivot).cast("long").alias("id")
        )
        outbound, inbound = search_forward_and_backward(graph, SourceBatches.of(source))
        visits = union_by_name(
            source.selectExpr("id", "0 AS from_pivot", "0 AS to_pivot"),
            outbound.arrivals.selectExpr("id", "distance AS from_pivot"),
            inbound.arrivals.selectExpr("id", "distance AS to_pivot"),
        )
        distances = visits.groupBy("id").agg(
            *(F.min(column).alias(column) for column in ("from_pivot", "to_pivot"))
        )
        return cls(
            pivot,
            materialize(
                distances, reached=F.count("from_pivot"), reaching=F.count("to_pivot")
            ),
        )

    @classmethod
    def find(cls, graph: SizedFrame) -> PivotComponent | None:
        """Return the largest strong component of a simple graph, or None if the graph is acyclic.

        The vertex with the highest product of in- and out-degree almost always belongs to it. Its component is
        provably the largest if it is bigger than each of the upstream, downstream and unreached vertex sets.
        Otherwise, this falls back to computing all components.
        """
        degrees = _degrees_with_pivot(graph)
        if not degrees.rows:
            return None
        candidate = cls.around(graph, degrees.metrics["pivot"])
        visited = candidate.distances
        num_out = visited.metrics["reached"] - candidate.size
        num_in = visited.metrics["reaching"] - candidate.size
        if candidate.size > max(1, num_out, num_in, degrees.rows - visited.rows):
            return candidate
        largest = (
            _nontrivial_strong_components(graph)
            .frame.orderBy(desc("component_size"), "component")
            .first()
        )
        return None if largest is None else cls.around(graph, largest["component"])

    @property
    def size(self) -> int:
        """The number of vertices in the component."""
        return (
            self.distances.metrics["reached"]
            + self.distances.metrics["reaching"]
            - self.distances.rows
        )

    @property
    def members(self) -> DataFrame:
        """The rows of ``distances`` for vertices in the component."""
        return self.distances.frame.dropna()


def _propagate_min_labels(
    graph: SizedFrame, seed: int, merge_early: bool
) -> MaterializedTable:
    """Return the minimum random ``label`` within a few hops of each ``id`` in an undirected graph."""
    arcs = symmetrize_edges(graph)
    min_label = F.min(
        least(hash_vertex_id("src", seed), hash_vertex_id("dst", seed))
    ).alias("label")
    initial_state = arcs.frame.groupBy(col("src").alias("id")).agg(min_label)
    if merge_early and not arcs.fits_broadcast:
        return materialize(initial_state)
    with Adjacency.of(arcs) as adjacency:

        def propagate_labels(state: DataFrame) -> DataFrame:
            return (
                adjacency.spread(state).groupBy("id").agg(F.min("label").alias("label"))
            )

        return materialize(
            adjacency.repeat(
                initial_state, propagate_labels, _STEPS_BETWEEN_CONTRACTIONS - 1
            )
        )


def _nontrivial_strong_components(graph: MaterializedTable) -> SizedFrame:
    """Return ``id``, ``component`` and ``component_size`` for strong components with at least two vertices.

    Each phase computes, per vertex, the minimum random label among its ancestors and among its descendants. If
    the two match, the vertex belongs to that label's component. An edge whose endpoints differ in either label
    cannot be on a cycle and is dropped, which splits the remaining graph for the next phase.
    """
    members = _empty_groups(graph)
    for phase in count():
        if (
            not graph.rows
            or not (degrees := _degrees_with_pivot(graph)).metrics["passable"]
        ):
            break
        labels = _min_ancestor_descendant_labels(graph, degrees, seed=phase)
        resolved = labels.frame.where("ancestor = descendant").selectExpr(
            "id", "ancestor AS root", f"{phase} AS phase"
        )
        members = SizedFrame(
            union_by_name(members.frame, resolved), max(members.rows, labels.rows)
        )
        labels_match = "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        unresolved = labels.where("ancestor <> descendant")
        graph = materialize(
            with_ends(graph.frame, unresolved).where(labels_match).select("src", "dst")
        )
    return _assign_component_ids(members).where("component_size > 1")


def _degrees_with_pivot(graph: SizedFrame) -> MaterializedTable:
    degree_product = col("in_degree").cast("double") * col("out_degree")
    pivot = F.max(struct(degree_product, "id"))["id"]
    return materialize(
        degree_table(graph.frame), pivot=pivot, passable=count_if(degree_product > 0)
    )


def _min_ancestor_descendant_labels(
    graph: SizedFrame, degrees: MaterializedTable, seed: int
) -> SizedFrame:
    """Return the minimum ``ancestor`` and ``descendant`` labels of each vertex with both in- and out-edges.

    The pivot is assigned the smallest possible label.
    """
    pivot = lit(degrees.metrics["pivot"]).cast("long")
    label = (
        hash_vertex_id("id", seed)
        .bitwiseXOR(hash_vertex_id(pivot, seed))
        .bitwiseXOR(lit(_MIN_LONG))
    )
    initial = degrees.frame.where("in_degree > 0 AND out_degree > 0").select(
        "id", label.alias("ancestor")
    )
    initial = initial.selectExpr(
        "*", "ancestor AS descendant", "true AS new_ancestor", "true AS new_descendant"
    )
    # Forward messages (went_on) contribute their ancestor label; backward messages (moved) their descendant label.
    label_aggs = [
        expr("min(IF(moved, NULL, ancestor)) AS ancestor"),
        expr("min(IF(went_on, NULL, descendant)) AS descendant"),
        expr("min(IF(moved OR went_on, NULL, ancestor)) AS old_ancestor"),
        expr("min(IF(moved OR went_on, NULL, descendant)) AS old_descendant"),
    ]
    with Adjacency.of(graph) as forward, Adjacency.of(
        reverse_sized_edges(graph)
    ) as backward:

        def propagate_labels(state: DataFrame) -> DataFrame:
            after_forward = forward.spread(state, "new_ancestor").withColumnRenamed(
                "moved", "went_on"
            )
            merged = (
                backward.spread(after_forward, "new_descendant AND NOT went_on")
                .groupBy("id")
                .agg(*label_aggs)
            )
            return merged.where("old_ancestor IS NOT NULL").selectExpr(
                "id",
                "ancestor",
                "descendant",
                "ancestor < old_ancestor AS new_ancestor",
                "descendant < old_descendant AS new_descendant",
            )

        converged = forward.converge(
            initial, propagate_labels, "new_ancestor OR new_descendant"
        )
    return converged.select("id", "ancestor", "descendant")


def _empty_groups(graph: SizedFrame) -> SizedFrame:
    return SizedFrame(
        graph.frame.selectExpr("src AS id", "src AS root", "0 AS phase").limit(0), 0
    )


def _assign_component_ids(members: SizedFrame) -> SizedFrame:
    """Return ``id``, ``component`` and ``component_size``, treating each (``root``, ``phase``) group as a component."""
    keys = ["root", "phase"]
    stats = members.frame.groupBy(*keys).agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return members.derive(
        lookup(members.frame, members.derive(stats), keys).drop(*keys)
    )


def _with_singletons(edges: DataFrame, members: SizedFrame) -> DataFrame:
    """Add each vertex missing from ``members`` as a singleton component."""
    all_vertices = vertices(edges).join(members.hinted, "id", "left")
    return all_vertices.selectExpr(
        "id",
        "coalesce(component, id) AS component",
        "coalesce(component_size, 1) AS component_size",
    )
