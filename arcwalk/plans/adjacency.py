"""Edge tables prepared for traversal, with helpers for iterative message passing.

The iteration state is a DataFrame with an ``id`` column. Each step sends copies of the active rows along the
out-edges of their ``id``, then aggregates these messages with the existing rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, expr, lit

from arcwalk.plans.joins import HotKeys, lookup
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize
from arcwalk.plans.settings import shuffle_partitions, task_count

Step = Callable[[DataFrame], DataFrame]


class Adjacency(ABC):
    """Edges prepared for traversal. Use as a context manager to keep a large edge table cached while iterating."""

    steps_per_job: int

    def __init__(self, edges: SizedFrame) -> None:
        self.edges = edges

    @staticmethod
    def of(edges: SizedFrame, *, crowded: bool = False) -> Adjacency:
        """Broadcast ``edges`` if they are small enough, otherwise partition them.

        Set ``crowded`` if the state may be skewed on ``id``, so that each step checks for hot keys.
        """
        return (
            _BroadcastAdjacency(edges)
            if edges.fits_broadcast
            else _PartitionedAdjacency(edges, crowded)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        return None

    @abstractmethod
    def spread(self, state: DataFrame, active_predicate: str = "true") -> DataFrame:
        """Return all rows of ``state``, plus a copy of each active row at every out-neighbour of its ``id``.

        The copies are flagged by a new ``moved`` column and carry any additional edge columns.
        """

    @abstractmethod
    def with_totals(
        self, state: DataFrame, by: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add ``aggregates``, grouped on the ``by`` columns, to each row. A group has at most one row per vertex."""

    def advance(self, state: DataFrame, step: Step, num_steps: int) -> DataFrame:
        """Chain ``num_steps`` steps into one plan. With broadcast edges, first coalesce to suit the edge count."""
        if self.edges.fits_broadcast:
            state = state.coalesce(task_count(state.sparkSession, self.edges.rows))
        for _ in range(num_steps):
            state = step(state)
        return state

    def repeat(self, state: DataFrame, step: Step, num_steps: int) -> DataFrame:
        """Apply ``step`` a fixed number of times, truncating the lineage between jobs."""
        checkpoint = None
        while num_steps > self.steps_per_job:
            checkpoint = replace_state(
                checkpoint, self.advance(state, step, self.steps_per_job)
            )
            state = checkpoint.frame
            num_steps = num_steps - self.steps_per_job
        return self.advance(state, step, num_steps)

    def converge(
        self, state: DataFrame, step: Step, active_predicate: str
    ) -> MaterializedTable:
        """Apply ``step`` until no row matches ``active_predicate``. There is no iteration limit."""
        checkpoint = None
        while checkpoint is None or checkpoint.metrics["active"]:
            checkpoint = replace_state(
                checkpoint,
                self.advance(state, step, self.steps_per_job),
                active=count_if(expr(active_predicate)),
            )
            state = checkpoint.frame
        return checkpoint


class _BroadcastAdjacency(Adjacency):
    """Edges small enough to broadcast. Each step reads its state only once, so steps are cheap to chain."""

    steps_per_job = 6

    def __init__(self, edges: SizedFrame) -> None:
        super().__init__(edges)
        self._table = broadcast(
            edges.frame.withColumnsRenamed({"src": "_from", "dst": "_to"})
        )
        self._leaves = expr("IF(moved, id, NULL) = _from")

    def spread(self, state: DataFrame, active_predicate: str = "true") -> DataFrame:
        return (
            state.selectExpr(
                "*",
                f"explode(IF({active_predicate}, array(false, true), array(false))) AS moved",
            )
            .join(self._table, self._leaves, "left")
            .where("NOT moved OR _to IS NOT NULL")
            .selectExpr("coalesce(_to, id) AS id", "* EXCEPT (id, _from, _to)")
        )

    def with_totals(
        self, state: DataFrame, by: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        window = Window.partitionBy(*by)
        return state.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )


class _PartitionedAdjacency(Adjacency):
    """Edges shuffled and sorted once and then cached, with hub edges salted across partitions."""

    steps_per_job = 1

    def __init__(self, edges: SizedFrame, crowded: bool) -> None:
        super().__init__(edges)
        keyed_edges = edges.frame.withColumnsRenamed({"src": "id", "dst": "_to"})
        self._crowded = crowded
        self._hubs = HotKeys.find(keyed_edges, ["id"], salt="_hub_piece")
        partition_keys = ["id", *self._hubs.salts]
        num_partitions = shuffle_partitions(edges.frame.sparkSession)
        self._table = (
            self._hubs.split(keyed_edges)
            .repartition(num_partitions, *partition_keys)
            .sortWithinPartitions(*partition_keys)
        )

    def __enter__(self) -> Self:
        self._table.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self._table.unpersist()

    def spread(self, state: DataFrame, active_predicate: str = "true") -> DataFrame:
        frontier = state.where(active_predicate)
        edges = self._table
        salt_columns = self._hubs.salts
        if self._crowded:
            hot_keys = HotKeys.find(frontier, ["id"], partners=edges)
            frontier = hot_keys.split(frontier)
            edges = hot_keys.replicate(edges)
            salt_columns = salt_columns + hot_keys.salts
        messages = (
            self._hubs.replicate(frontier)
            .join(edges, ["id", *salt_columns])
            .withColumns({"id": col("_to"), "moved": lit(True)})
            .drop("_to", *salt_columns)
        )
        return state.withColumn("moved", lit(False)).unionByName(
            messages, allowMissingColumns=True
        )

    def with_totals(
        self, state: DataFrame, by: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        materialized_state = materialize(state).frame
        group_totals = materialize(
            materialized_state.groupBy(*by).agg(
                *(aggregate.alias(name) for name, aggregate in aggregates.items())
            )
        )
        return lookup(materialized_state, group_totals, by)


def replace_state(
    previous: MaterializedTable | None, state: DataFrame, **metrics: Column
) -> MaterializedTable:
    """Materialize the next iteration state and discard the previous one."""
    checkpoint = materialize(state, **metrics)
    if previous is not None:
        previous.discard()
    return checkpoint
