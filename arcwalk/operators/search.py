"""Breadth-first search from many sources at once, 64 to a machine word.

Sources are seated in batches, each source on one bit. The state has a row per batch and visited vertex with a
mask of the sources that have been there, so one shuffled row and one ``bit_or`` advance up to 64 searches
(Then et al., "The More the Merrier", VLDB 2014). Counts come from the masks directly; pairs are only spelled
out for those who ask for them.

All functions here take the edges of a simple graph with 64-bit ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from arcwalk.functions.hashing import hash_vertex_id
from arcwalk.functions.rows import union_by_name, unpivot_sql
from arcwalk.operators.edges import reverse_sized_edges
from arcwalk.plans.adjacency import Adjacency, Step
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import colocate, lookup
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize
from arcwalk.plans.settings import shuffle_partitions, task_count

BATCH_SIZE = 64

_NEIGHBORHOOD_HOPS = 5
_MAX_VISITED_LAYERS = 6
_STATE_KEY = ["batch", "id"]


@dataclass(frozen=True)
class SourceBatches:
    """The sources of a search: ``table`` gives each ``id`` its ``batch`` and, in ``bit``, its one-bit mask."""

    table: MaterializedTable
    batches: int

    @classmethod
    def of(cls, sources: DataFrame, *order: str) -> SourceBatches:
        """Seat distinct ids side by side in the given order."""
        numbered = sources.orderBy(*order, "id").select(
            "id", monotonically_increasing_id().alias("seat")
        )
        seats = numbered.selectExpr(
            "id",
            f"seat DIV {BATCH_SIZE} AS batch",
            f"shiftleft(1L, int(seat % {BATCH_SIZE})) AS bit",
        )
        table = materialize(seats, batches=expr("count_if(bit = 1)"))
        return cls(table, table.metrics["batches"])

    @classmethod
    def by_neighborhood(
        cls, edges: SizedFrame, sources: SizedFrame | None = None
    ) -> SourceBatches:
        """Seat sources together that reach the same vertices, so that their searches share rows.

        The order is by a MinHash of what lies within a few hops. Without ``sources``, every vertex with an
        out-edge is one.
        """
        start = (
            edges.frame.selectExpr("src AS id")
            .distinct()
            .select("id", hash_vertex_id("id").alias("minhash"))
        )
        with Adjacency.of(reverse_sized_edges(edges)) as backward:

            def widen(state: DataFrame) -> DataFrame:
                return (
                    backward.spread(state)
                    .groupBy("id")
                    .agg(F.min("minhash").alias("minhash"))
                )

            hashed = backward.repeat(start, widen, _NEIGHBORHOOD_HOPS)
            return cls.of(
                hashed if sources is None else hashed.join(sources.hinted, "id"),
                "minhash",
            )

    @classmethod
    def sharing_bits(cls, sources: DataFrame) -> SourceBatches:
        """Hash distinct ids to the bits of one batch. The masks of such a search cannot be spelled out as pairs."""
        return cls(
            materialize(
                sources.selectExpr(
                    "id", "0L AS batch", "shiftleft(1L, hash(id)) AS bit"
                )
            ),
            1,
        )


@dataclass(frozen=True)
class SearchResult:
    """What a search found.

    Attributes:
        seating: The sources.
        arrivals: ``batch``, ``id``, ``distance`` and the ``mask`` of the sources at that distance from ``id``.
        pairs_at: The number of pairs at each distance that occurs.
        exhausted: Whether the search has shown that nothing lies farther.
    """

    seating: SourceBatches
    arrivals: DataFrame
    pairs_at: dict[int, int]
    exhausted: bool

    @property
    def depth(self) -> int:
        """The greatest distance, 0 if nothing was reached."""
        return max(self.pairs_at, default=0)

    def pairs(
        self, min_distance: int = 1, labels: SizedFrame | None = None
    ) -> DataFrame:
        """Spell the masks out as rows of ``src``, ``dst`` and ``distance``.

        With ``labels``, each ``id`` gives way to its ``label`` beforehand, so that the pairs need no shuffle.
        """
        seats = self.seating.table
        arrivals = wanted = self.arrivals.where(col("distance") >= min_distance)
        if min_distance > 1:
            # Few batches get far, and the seats of the others need not be shuffled or broadcast.
            far = SizedFrame(wanted.select("batch").distinct(), self.seating.batches)
            seats = materialize(lookup(seats.frame, far, ["batch"], "semi"))
        if labels is not None:
            seats = materialize(
                seats.frame.join(labels.hinted, "id").selectExpr(
                    "label AS id", "batch", "bit"
                )
            )
            arrivals = lookup(wanted, labels, ["id"]).selectExpr(
                "batch", "label AS id", "distance", "mask"
            )
        # The last seat's bit is the sign bit, so it would otherwise sort first.
        listed = seats.frame.groupBy("batch").agg(
            expr("sort_array(collect_list(struct(bit < 0, bit, id))).id").alias(
                "roster"
            )
        )
        rosters = SizedFrame(
            listed, self.seating.batches, payload=8 * seats.rows + seats.payload
        )
        return (
            lookup(arrivals, rosters, ["batch"], keys_from=wanted)
            .selectExpr(
                "posexplode(roster) AS (seat, src)", "id AS dst", "distance", "mask"
            )
            .where("bit_get(mask, seat) = 1")
            .select("src", "dst", "distance")
        )

    def merged(self, later: SearchResult) -> SearchResult:
        """This result together with a later wave of the same search."""
        arrivals = self.arrivals.union(later.arrivals)
        return SearchResult(
            self.seating, arrivals, self.pairs_at | later.pairs_at, later.exhausted
        )


def search(
    edges: SizedFrame,
    seating: SourceBatches | None = None,
    *,
    max_hops: int | None = None,
) -> SearchResult:
    """Find the distance from each source to every other vertex that it reaches within ``max_hops``."""
    if max_hops is not None and max_hops < 1:
        raise ValueError("max_hops must be at least 1")
    return reduce(
        SearchResult.merged,
        iter_search_results(
            edges, seating or SourceBatches.by_neighborhood(edges), max_hops=max_hops
        ),
    )


def search_forward_and_backward(
    edges: SizedFrame, seating: SourceBatches
) -> list[SearchResult]:
    """Search along the edges and against them, side by side: distances from the sources, then to them."""
    return run_concurrently(
        edges.frame.sparkSession,
        lambda: search(edges, seating),
        lambda: search(reverse_sized_edges(edges), seating),
    )


def iter_search_results(
    edges: SizedFrame,
    seating: SourceBatches,
    *,
    max_hops: int | None = None,
    known: DataFrame | None = None,
    depth: int = 0,
) -> Iterator[SearchResult]:
    """Run a search job by job, yielding what each job adds.

    To pick up an earlier search, pass all its pairs up to the distance ``depth`` as ``known``.
    """
    state = starting_state(seating, known, depth)
    with Adjacency.of(edges, crowded=seating.batches > 1) as graph:
        yield from (_chained_waves if edges.fits_broadcast else _frontier_waves)(
            graph, seating, state, depth, max_hops
        )


def _chained_waves(
    graph: Adjacency,
    seating: SourceBatches,
    state: SizedFrame,
    depth: int,
    max_hops: int | None,
) -> Iterator[SearchResult]:
    """The plan for broadcast edges: each job takes the whole state through several hops."""
    steps = [_make_hop_step(graph, done) for done in range(graph.steps_per_job)]
    while max_hops is None or depth < max_hops:
        hops = (
            graph.steps_per_job
            if max_hops is None
            else min(graph.steps_per_job, max_hops - depth)
        )
        depth += hops
        moved = _partition_state(state, seating, graph.edges)
        for step in steps[:hops]:
            moved = step(moved)
        # The column new_k holds the sources that arrived k hops before the end of the job.
        masks = {depth - age: f"new_{age}" for age in range(hops)}
        stored = materialize(
            moved, **{mask: expr(f"sum(bit_count({mask}))") for mask in masks.values()}
        )
        wave = _build_job_result(seating, stored, masks)
        yield wave
        if wave.exhausted:
            return
        state = stored.derive(_prune_finished_batches(stored, seating))


def _frontier_waves(
    graph: Adjacency,
    seating: SourceBatches,
    state: SizedFrame,
    depth: int,
    max_hops: int | None,
) -> Iterator[SearchResult]:
    """The plan for large edge tables: a hop shuffles only its frontier and writes only its arrivals."""
    frontier = state.frame.where("new_0 <> 0").selectExpr(*_STATE_KEY, "new_0 AS mask")
    with closing(_VisitedSet()) as visits:
        visits.add(state.frame.selectExpr(*_STATE_KEY, "seen AS mask"))
        while max_hops is None or depth < max_hops:
            depth += 1
            offered = (
                graph.spread(frontier)
                .where("moved")
                .groupBy(*_STATE_KEY)
                .agg(bit_or("mask").alias("offered"))
            )
            new = offered.join(visits.merged(), _STATE_KEY, "left").selectExpr(
                *_STATE_KEY, "offered & ~nvl(mask, 0) AS mask"
            )
            arrivals = materialize(
                new.where("mask <> 0"), pairs=expr("sum(bit_count(mask))")
            )
            pairs_at = {depth: arrivals.metrics["pairs"]} if arrivals.rows else {}
            found = arrivals.frame.selectExpr(
                *_STATE_KEY, f"{depth} AS distance", "mask"
            )
            yield SearchResult(seating, found, pairs_at, exhausted=not pairs_at)
            if not pairs_at:
                return
            visits.fold(SizedFrame(found.select("batch").distinct(), seating.batches))
            frontier = visits.add(arrivals.frame)


class _VisitedSet:
    """Where the sources have been: layers that are cached with one partitioning, and so merge without a shuffle."""

    def __init__(self) -> None:
        self._layers: list[DataFrame] = []
        self._folded: MaterializedTable | None = None

    def add(self, stored: DataFrame) -> DataFrame:
        partitions = shuffle_partitions(stored.sparkSession)
        self._layers.append(stored.repartition(partitions, *_STATE_KEY).persist())
        return self._layers[-1]

    def merged(self) -> DataFrame:
        return (
            reduce(DataFrame.union, self._layers)
            .groupBy(*_STATE_KEY)
            .agg(bit_or("mask").alias("mask"))
        )

    def fold(self, searching: SizedFrame) -> None:
        """Once there are many layers, make them one, without the batches that have finished."""
        if len(self._layers) >= _MAX_VISITED_LAYERS:
            folded = materialize(lookup(self.merged(), searching, ["batch"], "semi"))
            self.close()
            self._folded = folded
            self.add(folded.frame)

    def close(self) -> None:
        while self._layers:
            self._layers.pop().unpersist()
        if self._folded is not None:
            self._folded.discard()


def starting_state(
    seating: SourceBatches, known: DataFrame | None, depth: int
) -> SizedFrame:
    """``batch``, ``id``, the sources that have ``seen`` it, and in ``new_0`` those that only just have."""
    seats = seating.table
    if known is None:
        return seats.select("batch", "id", "bit AS seen", "bit AS new_0")
    visits = union_by_name(
        lookup(
            known, seats.select("id AS src", "batch", "bit"), ["src"]
        ).withColumnRenamed("dst", "id"),
        seats.frame.withColumn("distance", lit(0)),
    )
    latest = when(col("distance") == depth, col("bit")).otherwise(0)
    masks = [bit_or("bit").alias("seen"), bit_or(latest).alias("new_0")]
    return materialize(visits.groupBy("batch", "id").agg(*masks))


def _partition_state(
    state: SizedFrame, seating: SourceBatches, edges: SizedFrame
) -> DataFrame:
    """Keep each batch in one task, which makes hops free of shuffles, if there are batches enough to go around."""
    if seating.batches < task_count(state.frame.sparkSession, edges.rows):
        return state.frame
    return colocate(state, ["batch"], edges, work=seating.batches * edges.rows)


def _make_hop_step(graph: Adjacency, done: int) -> Step:
    """The step that follows ``done`` earlier hops of a job, whose masks it ages by one."""
    merge = [
        expr("bit_or(IF(moved, 0, seen)) | bit_or(IF(moved, new_0, 0)) AS seen"),
        expr("~bit_or(IF(moved, 0, seen)) & bit_or(IF(moved, new_0, 0)) AS new_0"),
        *(
            expr(f"bit_or(IF(moved, 0, new_{age})) AS new_{age + 1}")
            for age in range(done)
        ),
    ]
    return (
        lambda state: graph.spread(state, "new_0 <> 0")
        .groupBy("batch", "id")
        .agg(*merge)
    )


def _build_job_result(
    seating: SourceBatches, stored: MaterializedTable, masks: dict[int, str]
) -> SearchResult:
    arrivals = stored.frame.selectExpr(
        "batch", "id", unpivot_sql(distance=list(masks), mask=list(masks.values()))
    )
    counts = {
        distance: stored.metrics[mask]
        for distance, mask in masks.items()
        if stored.metrics[mask]
    }
    return SearchResult(
        seating,
        arrivals.where("mask <> 0"),
        counts,
        exhausted=not stored.metrics["new_0"],
    )


def _prune_finished_batches(
    stored: MaterializedTable, seating: SourceBatches
) -> DataFrame:
    """The state to go on with. Once the frontier is small next to a sizeable state, finished batches stay behind."""
    state = stored.frame.select("batch", "id", "seen", "new_0")
    sizeable = seating.batches > 1 and task_count(state.sparkSession, stored.rows) > 1
    if not sizeable or stored.metrics["new_0"] > stored.rows:
        return state
    searching = SizedFrame(
        state.where("new_0 <> 0").select("batch").distinct(), seating.batches
    )
    return lookup(state, searching, ["batch"], "semi")
