"""Persistent distances from landmark vertices, updated incrementally from follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.operators.edges import EDGE_KEY, drop_self_pairs
from arcwalk.operators.paths import distances_from
from arcwalk.plans.joins import skew_join, lookup
from arcwalk.plans.scratch import (
    SizedFrame,
    MaterializedTable,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)
from arcwalk.stores.batch_tables import UpsertTable
from arcwalk.stores.follows import SNAPSHOT_BATCH, FollowStore

_KEY = ["landmark", "id"]
_SCHEMA = "landmark BIGINT, id BIGINT, distance INT"


class LandmarkStore:
    """The follow graph and the ``distance`` from each ``landmark`` to each ``id``, null if no longer reachable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._follows = FollowStore(spark, path)
        self._distances = UpsertTable(
            spark, f"{path}/distances", _SCHEMA, ["id", "landmark"]
        )

    def load_snapshot(self, edges: DataFrame, landmarks: DataFrame) -> None:
        """Store the graph and its distances from each ``id`` in ``landmarks``, unless they are already loaded."""
        self._follows.load_snapshot(edges)
        if not self._distances.has(SNAPSHOT_BATCH):
            self_distances = (
                landmarks.selectExpr("id AS landmark", "id", "0 AS distance")
                .dropna()
                .distinct()
            )
            with scratch_scope():
                self._distances.upsert(
                    self_distances.union(distances_from(edges, landmarks)),
                    SNAPSHOT_BATCH,
                )

    def merge(self, events: DataFrame, batch_name: str) -> MaterializedTable:
        """Apply a batch of events, and return the pairs whose ``old_distance`` and ``new_distance`` differ.

        A landmark is recomputed only if it gained a shortcut or lost an edge on a shortest path. Events that were
        already merged, under any batch name, have no effect.
        """
        updates = materialize(
            self._follows.changes(
                events.limit(0) if self._follows.has(batch_name) else events
            )
        )
        toggled = updates.where("present <> was_present AND src <> dst").select(
            *EDGE_KEY, "present"
        )
        changes = materialize_with_cleanup(lambda: self._changes(toggled))
        # Commit the follows last: until they are written, a retry of this batch recomputes the changes.
        self._distances.upsert(
            changes.frame.withColumnRenamed("new_distance", "distance"), batch_name
        )
        self._follows.commit(events, updates.frame, batch_name)
        updates.discard()
        return changes

    def read(self) -> DataFrame:
        """Return the distance from each landmark to every other reachable vertex."""
        return self._distances.read().where("distance > 0")

    def _changes(self, toggled: SizedFrame) -> DataFrame:
        endpoints = SizedFrame(
            toggled.frame.selectExpr("explode(array(src, dst)) AS id").distinct(),
            2 * toggled.rows,
        )
        endpoint_distances = materialize(
            self._distances.rows_for(endpoints).dropna()
        ).frame
        affected = materialize(
            skew_join(
                endpoint_distances.toDF("landmark", "src", "lead"), toggled, ["src"]
            )
            .join(
                endpoint_distances.withColumnRenamed("id", "dst"),
                ["landmark", "dst"],
                "left",
            )
            .where(
                "IF(present, distance IS NULL OR distance > lead + 1, distance = lead + 1)"
            )
            .select("landmark")
            .distinct()
        )
        unchanged_edges = lookup(
            drop_self_pairs(self._follows.read()).select(*EDGE_KEY),
            toggled,
            EDGE_KEY,
            "anti",
        )
        graph = unchanged_edges.union(toggled.frame.where("present").select(*EDGE_KEY))
        new = distances_from(
            graph if affected.rows else graph.limit(0), affected.frame.toDF("id")
        )
        old = lookup(self.read(), affected, ["landmark"], "semi").withColumnRenamed(
            "distance", "old_distance"
        )
        return old.join(new.toDF(*_KEY, "new_distance"), _KEY, "full").where(
            "NOT old_distance <=> new_distance"
        )
