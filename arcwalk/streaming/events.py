"""Streaming jobs on the follow and unfollow log, which may contain late or duplicate events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from arcwalk.functions.events import (
    FOLLOW,
    UNFOLLOW,
    is_valid_event,
    to_micros,
    micros_between,
    utc_date,
)
from arcwalk.functions.rows import union_by_name
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import skew_join
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize
from arcwalk.sources.tables import EVENTS_SCHEMA
from arcwalk.stores.batch_tables import AppendTable, UpsertTable
from arcwalk.stores.follows import SNAPSHOT_BATCH, FollowStore
from arcwalk.streaming.base import StreamJob


class FollowerCountStream(StreamJob):
    """Maintains the ``followers`` count for each ``id``, handling duplicate and arbitrarily late events."""

    input_schema = EVENTS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, starting_edges: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._follows = FollowStore(spark, folder)
        self._counts = UpsertTable(
            spark, f"{folder}/counts", "id BIGINT, followers BIGINT", ["id"]
        )
        self._follows.load_snapshot(starting_edges)
        self._counts.upsert(
            self._follows.read().groupBy("dst").count().toDF("id", "followers"),
            SNAPSHOT_BATCH,
        )

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        changes = materialize(self._follows.changes(batch.frame))
        deltas = changes.where("present <> was_present").select(
            "dst AS id", "IF(present, 1, -1) AS followers"
        )
        self._counts.increment(deltas, batch_name)
        self._follows.commit(batch.frame, changes.frame, batch_name)

    def result(self) -> DataFrame:
        return self._counts.read().where("followers > 0")


class DailyFollowerStream(StreamJob):
    """Counts follows and unfollows per UTC date and ``dst``.

    Events received more than ``late_after`` after their event time go to a side table instead. Events are deduplicated
    by ``event_id``. The log may arrive in any order, so IDs stay in state indefinitely and no watermark is set.
    """

    input_schema = EVENTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        late_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self._late_after = late_after
        self._late = AppendTable(spark, f"{folder}/late", EVENTS_SCHEMA)
        schema = "event_date DATE, dst BIGINT, n_follows BIGINT, n_unfollows BIGINT"
        self._counts = UpsertTable(
            spark, f"{folder}/counts", schema, ["event_date", "dst"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_valid_event()).dropDuplicates(["event_id"])

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        is_late = micros_between("event_time", "received_at") > to_micros(
            self._late_after
        )
        deltas = batch.frame.where(~is_late).select(
            utc_date("event_time").alias("event_date"),
            "dst",
            (col("event_kind") == FOLLOW).cast("long").alias("n_follows"),
            (col("event_kind") == UNFOLLOW).cast("long").alias("n_unfollows"),
        )
        run_concurrently(
            self.spark,
            lambda: self._late.append(batch.frame.where(is_late), batch_name),
            lambda: self._counts.increment(batch.derive(deltas), batch_name),
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def late_events(self) -> DataFrame:
        """Return the deduplicated valid events that arrived too late to be counted."""
        return self._late.read()


class FollowBackStream(StreamJob):
    """Appends each follow that is reciprocated ``within`` a time limit, once both events have arrived.

    Events can be arbitrarily late, so past follows are kept in a table instead of watermarked state. The join key is
    the vertex pair plus a time bucket, which avoids joining against a pair's entire history.
    """

    input_schema = EVENTS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, *, within: timedelta = timedelta(days=7)
    ) -> None:
        super().__init__(spark, folder)
        self._within = to_micros(within)
        self._follows = AppendTable(
            spark,
            f"{folder}/follows",
            "src BIGINT, dst BIGINT, event_id BIGINT, at BIGINT",
        )
        schema = "event_id BIGINT, back_event_id BIGINT, src BIGINT, dst BIGINT, delay_seconds BIGINT"
        self._matches = AppendTable(spark, f"{folder}/matches", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        follows = stream.where(is_valid_event() & (col("event_kind") == FOLLOW)).where(
            "src <> dst"
        )
        return follows.select(
            "event_id", "src", "dst", unix_micros("event_time").alias("at")
        )

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        new_follows = materialize(
            self._follows.unseen(batch.derive(batch.frame.distinct()))
        )
        if new_follows.rows:
            self._matches.append(self._match(new_follows), batch_name)
            self._follows.append(new_follows.frame, batch_name)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, new_follows: SizedFrame) -> DataFrame:
        """Return the matches with at least one new event. If both are new, only the earlier one emits the match."""
        bucket_expr = f"at DIV {self._within}"
        join_keys = ["src", "dst", "period"]
        probes = new_follows.frame.selectExpr(
            "*", f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS period"
        )
        existing = self._follows.near(new_follows.select("dst AS src")).withColumn(
            "old", lit(True)
        )
        all_follows = union_by_name(existing, new_follows.frame).fillna({"old": False})
        reversed_follows = all_follows.selectExpr(
            "dst AS src",
            "src AS dst",
            f"{bucket_expr} AS period",
            "event_id AS other_id",
            "at AS other_at",
            "old",
        )
        forward_match = "struct(event_id, other_id AS back_event_id, src, dst)"
        reverse_match = "struct(other_id AS event_id, event_id AS back_event_id, dst AS src, src AS dst)"
        return (
            skew_join(
                reversed_follows, SizedFrame(probes, 3 * new_follows.rows), join_keys
            )
            .where(
                f"abs(other_at - at) BETWEEN 1 AND {self._within} AND (old OR at < other_at)"
            )
            .selectExpr(
                f"IF(at < other_at, {forward_match}, {reverse_match}) AS match",
                "abs(other_at - at) AS delay",
            )
            .selectExpr("match.*", "delay DIV 1000000 AS delay_seconds")
        )
