"""A persistent edge table maintained from the log of follow and unfollow events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from arcwalk.functions.events import FOLLOW, is_valid_event
from arcwalk.operators.edges import EDGE_KEY, distinct_edges
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import materialize
from arcwalk.sources.tables import EVENTS_SCHEMA
from arcwalk.stores.batch_tables import UpsertTable

SNAPSHOT_BATCH = "snapshot"

_SCHEMA = (
    "src BIGINT, dst BIGINT, present BOOLEAN, event_time TIMESTAMP, event_id BIGINT"
)


class FollowStore:
    """The state of each edge, from its latest valid event by ``event_time``. The highest ``event_id`` breaks ties.

    An unfollowed edge is kept as a tombstone so that an older, late-arriving follow cannot restore it.
    The result is therefore independent of batch order and duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._edges = UpsertTable(spark, f"{path}/edges", _SCHEMA, EDGE_KEY)
        self._quarantine = UpsertTable(
            spark, f"{path}/quarantine", EVENTS_SCHEMA, ["event_id"]
        )

    def load_snapshot(self, edges: DataFrame) -> bool:
        """Load the initial edges, which predate all events. Return False if the snapshot is already loaded."""
        committed_batches = self._edges.batch_names()
        if committed_batches and SNAPSHOT_BATCH not in committed_batches:
            raise ValueError("the snapshot must be loaded before any events")
        snapshot = distinct_edges(edges).selectExpr(
            "*", "true AS present", "NULL AS event_time", "NULL AS event_id"
        )
        return self._edges.upsert(snapshot, SNAPSHOT_BATCH)

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been fully merged."""
        return self._edges.has(batch_name) and self._quarantine.has(batch_name)

    def merge(self, events: DataFrame, batch_name: str) -> None:
        """Merge a batch of events: inserts, updates and deletes."""
        if not self.has(batch_name):
            self.commit(events, self.changes(events), batch_name)

    def changes(self, events: DataFrame) -> DataFrame:
        """Return the rows to upsert for these events, with each edge's previous state in ``was_present``."""
        edge_state = struct(
            "event_time", "event_id", (col("event_kind") == FOLLOW).alias("present")
        )
        latest = (
            events.where(is_valid_event())
            .groupBy(*EDGE_KEY)
            .agg(F.max(edge_state).alias("latest"))
        )
        incoming = materialize(latest.select(*EDGE_KEY, "latest.*"))
        existing = self._edges.rows_for(incoming).selectExpr(
            *EDGE_KEY,
            "present AS was_present",
            "struct(event_time, event_id) AS decided_by",
        )
        return (
            incoming.frame.join(existing, EDGE_KEY, "left")
            .where(
                "decided_by.event_id IS NULL OR struct(event_time, event_id) > decided_by"
            )
            .fillna({"was_present": False})
            .drop("decided_by")
        )

    def commit(self, events: DataFrame, changes: DataFrame, batch_name: str) -> None:
        """Write the :meth:`changes` of a batch and quarantine its invalid events."""
        run_concurrently(
            self._edges.spark,
            lambda: self._quarantine.upsert(
                events.where(~is_valid_event()).distinct(), batch_name
            ),
            lambda: self._edges.upsert(changes, batch_name),
        )

    def read(self) -> DataFrame:
        """Return the active edges. ``followed_at`` is the time of the latest event, or null for snapshot edges."""
        return (
            self._edges.read()
            .where("present")
            .selectExpr(*EDGE_KEY, "event_time AS followed_at")
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid events."""
        return self._quarantine.read()
