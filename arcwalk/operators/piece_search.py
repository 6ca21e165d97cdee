"""Multi-source BFS on a simple graph: task-local for small components, distributed hop by hop for large ones."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr

from arcwalk.functions.rows import union_by_name
from arcwalk.operators.edges import reverse_sized_edges
from arcwalk.operators.pieces import (
    MAX_SMALL_COMPONENT_EDGES,
    ComponentGroup,
    ComponentSplit,
)
from arcwalk.operators.search import (
    BATCH_SIZE,
    SearchResult,
    SourceBatches,
    search,
    starting_state,
    iter_search_results,
)
from arcwalk.plans.scratch import SizedFrame, materialize

_BATCHES_PER_COMPONENT = MAX_SMALL_COMPONENT_EDGES // BATCH_SIZE + 1
_DISTANCE_LEVELS_PER_CHUNK = 8
_VISIT_COLUMN_EXPRS = "0L AS batch", "src AS id", "0 AS distance", "0L AS mask"


def search_from_all_vertices(
    edges: SizedFrame, *, max_hops: int | None = None, backward: bool = False
) -> SearchResult:
    """Run BFS from every vertex. With ``backward``, edges are reversed and a sink is a source in each of its components."""
    if max_hops is not None and max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    components = ComponentSplit.of(edges, copy_tails=not backward)
    if backward:
        components = ComponentSplit(
            components.small.select("dst AS src", "src AS dst", "piece"),
            reverse_sized_edges(components.large),
        )
    if not components.small.rows:
        return search(components.large, max_hops=max_hops)
    small_result = _search_small_components_all_pairs(components, max_hops)
    return (
        _union_search_results(small_result, search(components.large, max_hops=max_hops))
        if components.large.rows
        else small_result
    )


def search_from_sources(
    edges: SizedFrame, sources: DataFrame, *order_by: str
) -> SearchResult:
    """Run BFS from each distinct ``id`` in ``sources``. Sources in large components are batched in ``order_by`` order."""
    components = ComponentSplit.of(edges)
    if not components.small.rows:
        return search(edges, SourceBatches.of(sources, *order_by))
    small_result = _search_small_components(components, sources)
    if not components.large.rows:
        return small_result
    remaining_sources = sources.join(small_result.seating.table.frame, "id", "anti")
    return _union_search_results(
        small_result,
        search(components.large, SourceBatches.of(remaining_sources, *order_by)),
    )


def iter_all_pairs_results(
    edges: SizedFrame,
    *,
    max_hops: int | None = None,
    known: DataFrame | None = None,
    depth: int = 0,
) -> Iterator[SearchResult]:
    """Run BFS from every vertex, yielding results in chunks of complete distance levels.

    To resume an earlier search, pass all its pairs up to distance ``depth`` as ``known``.
    """
    if max_hops is not None and max_hops <= depth:
        return
    components = ComponentSplit.of(edges)
    search_kwargs = {"max_hops": max_hops, "known": known, "depth": depth}
    if not components.small.rows:
        yield from iter_search_results(
            edges, SourceBatches.by_neighborhood(edges), **search_kwargs
        )
        return
    small_result = result = _search_small_components(components, **search_kwargs)
    if components.large.rows:
        large_batches = SourceBatches.by_neighborhood(components.large)
        all_batches = _union_source_batches(small_result.seating, large_batches)
        for job_result in iter_search_results(
            components.large, large_batches, **search_kwargs
        ):
            result = _union_search_results(small_result, job_result, all_batches)
            if not job_result.exhausted:
                yield _filter_distance_range(result, depth, job_result.depth)
                depth = job_result.depth
    while result.depth > depth + _DISTANCE_LEVELS_PER_CHUNK:
        yield _filter_distance_range(result, depth, depth + _DISTANCE_LEVELS_PER_CHUNK)
        depth += _DISTANCE_LEVELS_PER_CHUNK
    if result.exhausted or result.depth > depth:
        yield replace(
            _filter_distance_range(result, depth, result.depth),
            exhausted=result.exhausted,
        )


def _search_small_components(
    components: ComponentSplit,
    sources: DataFrame | None = None,
    *,
    max_hops: int | None = None,
    known: DataFrame | None = None,
    depth: int = 0,
) -> SearchResult:
    """Search the small components. Their batch IDs encode the component and are negative to avoid colliding with others."""
    non_sinks = components.small.frame.selectExpr("piece", "src AS id").distinct()
    selected_sources = (
        non_sinks if sources is None else non_sinks.join(sources, "id", "semi")
    )
    assignments = selected_sources.selectExpr(
        "*", "row_number() OVER (PARTITION BY piece ORDER BY id) - 1 AS seat"
    ).selectExpr(
        "id",
        f"~(piece * {_BATCHES_PER_COMPONENT} + seat DIV {BATCH_SIZE}) AS batch",
        f"shiftleft(1L, seat % {BATCH_SIZE}) AS bit",
    )
    source_batches = _materialize_source_batches(assignments)
    state = starting_state(source_batches, known, depth).frame.selectExpr(
        "*", f"(~batch) DIV {_BATCHES_PER_COMPONENT} AS piece"
    )
    visits = materialize(
        components.map(
            partial(_iter_visits, depth=depth, max_hops=max_hops),
            *_VISIT_COLUMN_EXPRS,
            rows=state,
        )
    ).frame
    return _build_search_result(source_batches, visits, max_hops)


def _search_small_components_all_pairs(
    components: ComponentSplit, max_hops: int | None
) -> SearchResult:
    """Search the small components from every vertex. Tasks derive their sources locally, so only edges are shuffled."""
    visits = materialize(
        components.map(
            partial(_iter_sources_and_visits, max_hops=max_hops), *_VISIT_COLUMN_EXPRS
        ),
        compact=True,
    ).frame
    source_batches = _materialize_source_batches(
        visits.where("distance = 0").selectExpr("id", "batch", "mask AS bit")
    )
    return _build_search_result(source_batches, visits.where("distance > 0"), max_hops)


def _materialize_source_batches(assignments: DataFrame) -> SourceBatches:
    table = materialize(assignments, batches=expr("count_if(bit = 1)"))
    return SourceBatches(table, table.metrics["batches"])


def _build_search_result(
    source_batches: SourceBatches, visits: DataFrame, max_hops: int | None
) -> SearchResult:
    pair_counts = dict(
        visits.groupBy("distance").agg(F.sum(bit_count("mask"))).collect()
    )
    return SearchResult(
        source_batches, visits, pair_counts, exhausted=max_hops not in pair_counts
    )


def _iter_sources_and_visits(
    bundle: ComponentGroup, max_hops: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each non-sink vertex's batch and bit as a visit at distance 0, followed by its BFS visits.

    Replicated tail vertices are traversed but not used as sources; their searches run with the large components.
    """
    sources = bundle.edges.take(bundle.first_edge[bundle.senders])
    if "copied" in sources.column_names:
        sources = sources.filter(sources["copied"].is_null())
    component_ids = sources["piece"].to_numpy()
    ids = sources["src"].to_numpy()
    source_index = np.arange(len(component_ids)) - np.searchsorted(
        component_ids, component_ids
    )
    batch = ~(component_ids * _BATCHES_PER_COMPONENT + source_index // BATCH_SIZE)
    bit = 1 << (source_index % BATCH_SIZE)
    yield batch, ids, np.zeros_like(source_index), bit
    state = pa.table(
        {"piece": component_ids, "batch": batch, "id": ids, "seen": bit, "new_0": bit}
    )
    yield from _iter_visits(bundle, state, 0, max_hops)


def _iter_visits(
    bundle: ComponentGroup, state: pa.Table, depth: int, max_hops: int | None
) -> Iterator[tuple[np.ndarray, ...]]:
    state = state.sort_by("batch")
    visited = bundle.number(state["piece"].to_numpy(), state["id"].to_numpy())
    batches, first_rows, search_indices = np.unique(
        state["batch"].to_numpy(), return_index=True, return_inverse=True
    )
    initial_seen = state["seen"].to_numpy()
    initial_new = state["new_0"].to_numpy()
    for cells in bundle.slices(visited[first_rows]):
        rows = slice(
            *np.searchsorted(search_indices, [cells.search[0], cells.search[-1] + 1])
        )
        source_cells = cells.home[search_indices[rows] - cells.search[0]]
        visited_cells = source_cells + visited[rows] - cells.vertex[source_cells]
        seen, new = np.zeros((2, cells.count), np.int64)
        seen[visited_cells], new[visited_cells] = initial_seen[rows], initial_new[rows]
        frontier, distance = np.flatnonzero(new), depth
        while len(frontier) and distance != max_hops:
            from_cells, to_cells, _ = cells.onward(frontier)
            incoming_masks = new[from_cells] & ~seen[to_cells]
            new[frontier] = 0
            np.bitwise_or.at(new, to_cells, incoming_masks)
            frontier = np.sort(cells.distinct(to_cells[incoming_masks != 0]))
            distance = distance + 1
            seen[frontier] |= new[frontier]
            ids = bundle.ids[cells.vertex[frontier]]
            yield batches[cells.search[frontier]], ids, np.full(
                len(ids), distance
            ), new[frontier]


def _union_source_batches(left: SourceBatches, right: SourceBatches) -> SourceBatches:
    return SourceBatches(
        materialize(union_by_name(left.table.frame, right.table.frame)),
        left.batches + right.batches,
    )


def _union_search_results(
    left: SearchResult, right: SearchResult, source_batches: SourceBatches | None = None
) -> SearchResult:
    """Combine search results from different components."""
    return SearchResult(
        source_batches or _union_source_batches(left.seating, right.seating),
        union_by_name(left.arrivals, right.arrivals),
        dict(Counter(left.pairs_at) + Counter(right.pairs_at)),
        left.exhausted and right.exhausted,
    )


def _filter_distance_range(
    result: SearchResult, min_exclusive: int, max_inclusive: int
) -> SearchResult:
    pair_counts = {
        distance: count
        for distance, count in result.pairs_at.items()
        if min_exclusive < distance <= max_inclusive
    }
    return SearchResult(
        result.seating,
        result.arrivals.where(
            col("distance").between(min_exclusive + 1, max_inclusive)
        ),
        pair_counts,
        False,
    )
