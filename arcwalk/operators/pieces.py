"""Split a graph into components closed under reachability, so all-pairs algorithms avoid a shuffle per hop.

Paths end at sinks (vertices without out-edges), so sinks do not connect components. The components are the weakly
connected components of the non-sink vertices, together with all their out-edges. Small components are assigned to
tasks in groups. Edges of large components are kept separate for a plan that distributes a component across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.components import undirected_components
from arcwalk.operators.edges import EDGE_KEY, undirected_edges
from arcwalk.operators.tails import TAIL_CANDIDATE_PREDICATE, HubTails
from arcwalk.plans.joins import lookup, with_ends
from arcwalk.plans.scratch import SizedFrame, materialize, materialize_with_cleanup
from arcwalk.plans.settings import hot_key_rows, task_count

MAX_SMALL_COMPONENT_EDGES = 30_000

_MAX_EDGE_REPLICATION_FACTOR = 4
_EDGES_PER_COMPONENT_GROUP = 100_000
_TYPICAL_WORK_PER_EDGE = 16
_STEPS_PER_SLICE = 2_000_000


@dataclass(frozen=True)
class ComponentSplit:
    """Edges split into ``small`` components, with the component ID in ``piece``, and ``large`` components."""

    small: SizedFrame
    large: SizedFrame

    @classmethod
    def of(cls, graph: SizedFrame, *, copy_tails: bool = False) -> ComponentSplit:
        """Split a simple graph. A broadcastable graph already avoids per-hop shuffles and is treated as large.

        With ``copy_tails``, a hub that reaches only a few edges does not connect components either. Those edges are
        treated as large and replicated into each small component that reaches them, with ``copied`` set to non-null.
        """
        if graph.fits_broadcast or not graph.rows:
            return cls(
                SizedFrame(graph.frame.selectExpr("*", "0L AS piece").limit(0), 0),
                graph,
            )
        labeled_edges = materialize_with_cleanup(
            lambda: _split_into_components(graph, copy_tails),
            compact=True,
            small=count("piece"),
        )
        small = labeled_edges.frame.where("piece IS NOT NULL")
        large = labeled_edges.frame.where("piece IS NULL").select(graph.frame.columns)
        return cls(
            SizedFrame(small, labeled_edges.metrics["small"]),
            SizedFrame(large, labeled_edges.rows - labeled_edges.metrics["small"]),
        )

    def map(
        self,
        func: Callable[..., Iterator[tuple[np.ndarray, ...]]],
        *columns: str,
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each group of small components and to any ``rows`` co-partitioned with it by ``piece``.

        ``func`` yields tuples of arrays. Their names and types come from ``columns``, SQL expressions over the edges.
        """
        schema = StructType.fromDDL(
            self.small.frame.selectExpr(*columns).schema.toNullable().toDDL()
        )
        arrow_schema = to_arrow_schema(schema)
        num_tasks = task_count(
            self.small.frame.sparkSession, _TYPICAL_WORK_PER_EDGE * self.small.rows
        )
        num_groups = max(
            num_tasks, math.ceil(self.small.rows / _EDGES_PER_COMPONENT_GROUP)
        )
        edge_columns = self.small.frame.columns
        row_columns = None if rows is None else rows.columns

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches)
                group = ComponentGroup(
                    table.filter(table["src"].is_valid()).select(edge_columns)
                )
                extra_args = (
                    [table.filter(table["src"].is_null()).select(row_columns)]
                    if row_columns
                    else []
                )
                for arrays in func(group, *extra_args):
                    yield pa.record_batch(list(arrays), arrow_schema.names).cast(
                        arrow_schema
                    )

        input_df = (
            self.small.frame
            if rows is None
            else self.small.frame.unionByName(rows, allowMissingColumns=True)
        )
        partition_id = pmod(xxhash64("piece"), lit(num_groups)).cast("int")
        return input_df.repartitionById(num_groups, partition_id).mapInArrow(
            process_partition, schema
        )


class ComponentGroup:
    """Whole components with vertices indexed contiguously per component. A sink has an index in each of its components."""

    def __init__(self, edges: pa.Table) -> None:
        self.edges = edges.sort_by([("piece", "ascending"), ("src", "ascending")])
        component_ids, src, dst = (
            self.edges[name].to_numpy() for name in ("piece", *EDGE_KEY)
        )
        self._pieces = np.unique(component_ids)
        self._ids = np.unique(np.r_[src, dst])
        self._keys, endpoints = np.unique(
            self._key(np.r_[component_ids, component_ids], np.r_[src, dst]),
            return_inverse=True,
        )
        src_indices, dst_indices = endpoints.reshape(2, -1)
        component_indices = self._keys // len(self._ids)
        self.ids = self._ids[self._keys % len(self._ids)]
        self.out_degree = np.bincount(src_indices, minlength=len(component_indices))
        self.senders = np.flatnonzero(self.out_degree)
        self.first_edge = np.cumsum(self.out_degree) - self.out_degree
        self.jump = dst_indices - src_indices
        self.piece_start = np.searchsorted(component_indices, component_indices)
        self.piece_size = np.bincount(component_indices)[component_indices]
        self._piece_edges = np.bincount(component_indices[src_indices])[
            component_indices
        ]

    def number(self, component_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the local vertex index for each (component ID, vertex ID) pair."""
        return np.searchsorted(self._keys, self._key(component_ids, ids))

    def slices(self, sources: np.ndarray) -> Iterator[SearchCells]:
        """Yield the cells for a search from each of ``sources``, in chunks that bound memory use per hop."""
        chunk_ids = np.cumsum(self._piece_edges[sources]) // _STEPS_PER_SLICE
        for search_indices in np.split(
            np.arange(len(sources)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            if len(search_indices):
                yield SearchCells(self, search_indices, sources[search_indices])

    def _key(self, component_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._pieces, component_ids) * len(
            self._ids
        ) + np.searchsorted(self._ids, ids)


class SearchCells:
    """One cell per ``search`` and ``vertex`` in the component of its ``source``; ``home`` indexes the source cells."""

    def __init__(
        self, group: ComponentGroup, search_indices: np.ndarray, sources: np.ndarray
    ) -> None:
        self._bundle = group
        range_indices, self.vertex = _expand_ranges(
            group.piece_start[sources], group.piece_size[sources]
        )
        self.search = search_indices[range_indices]
        self.source = sources[range_indices]
        self.count = len(range_indices)
        self.home = np.flatnonzero(self.source == self.vertex)

    def onward(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the origin cell, destination cell and edge row index for each out-edge of ``cells``."""
        vertices = self.vertex[cells]
        range_indices, edge_indices = _expand_ranges(
            self._bundle.first_edge[vertices], self._bundle.out_degree[vertices]
        )
        from_cells = cells[range_indices]
        return from_cells, from_cells + self._bundle.jump[edge_indices], edge_indices

    def distinct(self, cells: np.ndarray) -> np.ndarray:
        """Deduplicate ``cells`` without sorting."""
        position_by_cell = np.empty(self.count, np.intp)
        positions = np.arange(len(cells))
        position_by_cell[cells] = positions
        return cells[position_by_cell[cells] == positions]

    def pairs(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source IDs and vertex IDs of ``cells``."""
        return (
            self._bundle.ids[self.source[cells]],
            self._bundle.ids[self.vertex[cells]],
        )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def _split_into_components(graph: SizedFrame, copy_tails: bool) -> DataFrame:
    """Label edges with a component ID in ``piece``. Tails are copied only if they fit within the replication limit."""
    pairs = graph.frame.select(*EDGE_KEY)
    non_sinks = materialize(
        _group_non_sink_vertices(pairs),
        compact=True,
        hubs=count_if(expr(TAIL_CANDIDATE_PREDICATE)),
    )
    if (
        copy_tails
        and non_sinks.metrics["hubs"]
        and (tails := HubTails.of(pairs, non_sinks)).members.rows
    ):
        labeled_edges = materialize(
            _assign_component_ids(graph, tails.outside(non_sinks)), compact=True
        ).frame
        replicated_edges = tails.copies(labeled_edges.where("piece IS NOT NULL"))
        if replicated_edges.rows <= _MAX_EDGE_REPLICATION_FACTOR * graph.rows:
            return union_by_name(
                labeled_edges, replicated_edges.frame.withColumn("copied", lit(True))
            )
    return _assign_component_ids(graph, non_sinks)


def _assign_component_ids(graph: SizedFrame, non_sinks: SizedFrame) -> DataFrame:
    """Add each edge's component ID as ``piece``, null for large components. Rows are sorted for better compression.

    Only ``non_sinks`` form components; out-edges of any other vertex are treated as large.
    """
    edges = graph.frame
    pairs = graph.frame.select(*EDGE_KEY)
    leader_edges = with_ends(pairs, non_sinks.select("id", "leader")).selectExpr(
        "src_leader AS src", "dst_leader AS dst"
    )
    leader_components = undirected_components(
        materialize(undirected_edges(leader_edges)), merge_early=True
    )
    joined = lookup(
        non_sinks.frame,
        leader_components.select("id AS leader", "component"),
        ["leader"],
        "left",
    )
    members = materialize(
        joined.selectExpr(
            "id AS src", "out_degree", "coalesce(component, leader) AS component"
        )
    )
    max_edges = min(MAX_SMALL_COMPONENT_EDGES, hot_key_rows(edges.sparkSession))
    small_components = (
        members.frame.groupBy("component")
        .agg(F.sum("out_degree").alias("edges"))
        .where(col("edges") <= max_edges)
    )
    component_ids = materialize(
        small_components.select(
            "component", monotonically_increasing_id().alias("piece")
        )
    )
    vertex_components = members.derive(
        lookup(members.frame, component_ids, ["component"]).select("src", "piece")
    )
    return (
        lookup(edges, vertex_components, ["src"], "left")
        .select(*edges.columns, "piece")
        .sortWithinPartitions("piece", "src")
    )


def _group_non_sink_vertices(edges: DataFrame) -> DataFrame:
    """Return each non-sink ``id`` with its degrees and ``leader``, the minimum ID among itself and its predecessors.

    A predecessor is never a sink, so it belongs to the same component. The aggregation that identifies sinks can
    therefore also contract vertices, leaving only the edges between different leaders to traverse.
    """
    endpoints = edges.selectExpr(unpivot_sql(id=EDGE_KEY, leaves=(1, 0)), "src")
    degrees = F.sum("leaves").alias("out_degree"), count_if(col("leaves") == 0).alias(
        "in_degree"
    )
    vertices = endpoints.groupBy("id").agg(*degrees, F.min("src").alias("leader"))
    return vertices.where("out_degree > 0")
