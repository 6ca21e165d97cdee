"""Queries that incrementally update a stored table, in batches or from a stream, and return the result."""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession

from arcwalk.plans.scratch import scratch_path
from arcwalk.queries import common
from arcwalk.queries.common import (
    ALL_CIRCLE_EDGES,
    read_circle_edges,
    read_follow_edges,
    read_landmark_ids,
)
from arcwalk.sources.tables import read_table
from arcwalk.stores.degrees import DegreeStore
from arcwalk.stores.distances import DistanceStore
from arcwalk.stores.follows import FollowStore
from arcwalk.stores.friend_lists import FriendListStore
from arcwalk.stores.landmarks import LandmarkStore
from arcwalk.streaming.edges import (
    ClosedCycleStream,
    DegreeStream,
    EdgeIngestStream,
    ShortestPathStream,
)
from arcwalk.streaming.events import (
    DailyFollowerStream,
    FollowBackStream,
    FollowerCountStream,
)
from arcwalk.streaming.replay import assign_micro_batch, replay

_LOG = logging.getLogger(__name__)

CRAWL_BATCHES = 3

_VALID_EVENTS = """
    valid AS (
        SELECT DISTINCT * FROM follow_events
        WHERE src IS NOT NULL AND dst IS NOT NULL AND event_time IS NOT NULL
            AND event_kind IN ('follow', 'unfollow'))"""

_NEW_DISTANCES = (
    f"WITH RECURSIVE {common.simple_graph_cte(ALL_CIRCLE_EDGES)}, {common.distances()}"
)

CHANGED_DISTANCES_SQL = f"""
    {_NEW_DISTANCES}, old_edges AS (SELECT DISTINCT src, dst FROM circle_edges WHERE src <> dst),
    {common.distances("old", "old_edges")}
    SELECT src, dst, old.distance AS old_distance, d.distance AS new_distance
    FROM d LEFT JOIN old USING (src, dst) WHERE old.distance IS DISTINCT FROM d.distance"""


def changed_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the circle graph's distances, add the new edges, and return the newly reachable or closer pairs."""
    store = DistanceStore(spark, scratch_path(spark, "distance-store"))
    store.load_graph(read_circle_edges(spark, data_dir))
    changes = store.add_edges(
        read_table(spark, data_dir, "circle_additions"), "additions"
    )
    _LOG.info("%d pairs are new or got closer", changes.rows)
    return changes.frame


MERGE_FOLLOW_EVENTS_SQL = f"""
    WITH {common.all_edges_cte("follow_edges")}, {_VALID_EVENTS},
    deciding AS (SELECT DISTINCT ON (src, dst) * FROM valid ORDER BY event_time DESC, event_id DESC)
    SELECT src, dst, event_time AS followed_at
    FROM (SELECT DISTINCT * FROM e) FULL JOIN deciding USING (src, dst) WHERE event_kind IS DISTINCT FROM 'unfollow'"""


def merge_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the follow snapshot, merge the event log into it, and return the active follows."""
    store = FollowStore(spark, scratch_path(spark, "follow-store"))
    store.load_snapshot(read_follow_edges(spark, data_dir))
    store.merge(read_table(spark, data_dir, "follow_events"), "log")
    return store.read()


_FROM_LANDMARKS = "WHERE src IN (SELECT account_id FROM landmarks)"

REPAIR_DISTANCES_SQL = f"""
    WITH RECURSIVE before AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
    after AS (SELECT src, dst FROM ({MERGE_FOLLOW_EVENTS_SQL}) WHERE src <> dst),
    {common.distances("old", "before", f"before {_FROM_LANDMARKS}")},
    {common.distances("new", "after", f"after {_FROM_LANDMARKS}")}
    SELECT src AS landmark, dst AS id, old.distance AS old_distance, new.distance AS new_distance
    FROM old FULL JOIN new USING (src, dst) WHERE old.distance IS DISTINCT FROM new.distance"""


def repair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landmark distances, update them from the event log, and return those that changed."""
    store = LandmarkStore(spark, scratch_path(spark, "landmark-store"))
    store.load_snapshot(
        read_follow_edges(spark, data_dir), read_landmark_ids(spark, data_dir)
    )
    return store.merge(read_table(spark, data_dir, "follow_events"), "log").frame


UPSERT_DEGREE_TABLE_SQL = f"""
    WITH {common.all_edges_cte(ALL_CIRCLE_EDGES)}, {common.DEGREES_CTE},
    old AS (SELECT unnest([src, dst]) FROM circle_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    added AS (SELECT unnest([src, dst]) FROM circle_additions WHERE src IS NOT NULL AND dst IS NOT NULL)
    SELECT *, CASE WHEN id NOT IN (FROM old) THEN 'inserted' WHEN id IN (FROM added) THEN 'updated'
        ELSE 'unchanged' END AS outcome
    FROM deg"""


def upsert_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the circle graph's degrees, add the new edges, and return each row with its upsert outcome."""
    store = DegreeStore(spark, scratch_path(spark, "degree-store"))
    store.add_edges(read_circle_edges(spark, data_dir), "circles")
    store.add_edges(read_table(spark, data_dir, "circle_additions"), "additions")
    return store.read_with_outcome()


UPSERT_FRIEND_LISTS_SQL = """
    SELECT DISTINCT ON (src) src, fetch_id, fetched_at, list_sort(list_distinct(neighbors)) AS neighbors
    FROM friend_lists WHERE src IS NOT NULL AND neighbors IS NOT NULL ORDER BY fetched_at DESC, fetch_id DESC"""


def upsert_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled friend lists in out-of-order batches, and return the latest list for each account."""
    store = FriendListStore(spark, scratch_path(spark, "friend-list-store"))
    fetches = read_table(spark, data_dir, "friend_lists")
    batch_id_col = assign_micro_batch(fetches, CRAWL_BATCHES)
    for batch_id in range(CRAWL_BATCHES):
        store.add_fetches(fetches.where(batch_id_col == batch_id), f"crawl-{batch_id}")
    return store.read()


STREAM_EDGE_INGEST_SQL = f"WITH {common.tokens('dump_lines')}, {common.PARSED_CTE} SELECT DISTINCT src, dst FROM parsed"


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump as a stream of text files, and return the deduplicated edge table."""
    lines = read_table(spark, data_dir, "dump_lines")
    return replay(EdgeIngestStream(spark, scratch_path(spark, "edge-ingest")), lines)


STREAM_DEGREE_TABLE_SQL = f"{common.FOLLOW_DEGREES_CTE} SELECT * FROM deg"


def stream_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the follow edges, and return the incrementally maintained degree table."""
    return replay(
        DegreeStream(spark, scratch_path(spark, "degree-stream")),
        read_follow_edges(spark, data_dir),
    )


STREAM_FOLLOWER_COUNTS_SQL = f"SELECT dst AS id, count(*) AS followers FROM ({MERGE_FOLLOW_EVENTS_SQL}) GROUP BY dst"


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event stream to the snapshot, and return each account's follower count."""
    job = FollowerCountStream(
        spark,
        scratch_path(spark, "follower-counts"),
        read_follow_edges(spark, data_dir),
    )
    return replay(
        job, read_table(spark, data_dir, "follow_events"), arrival="received_at"
    )


STREAM_DAILY_FOLLOWERS_SQL = f"""
    WITH {_VALID_EVENTS}
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, dst,
        count(*) FILTER (event_kind = 'follow') AS n_follows, count(*) FILTER (event_kind = 'unfollow') AS n_unfollows
    FROM valid WHERE epoch_us(received_at) - epoch_us(event_time) <= epoch_us(INTERVAL 24 HOURS) GROUP BY ALL"""


def stream_daily_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log, and return each account's daily follow and unfollow counts."""
    job = DailyFollowerStream(spark, scratch_path(spark, "daily-followers"))
    return replay(
        job, read_table(spark, data_dir, "follow_events"), arrival="received_at"
    )


STREAM_FOLLOW_BACKS_SQL = f"""
    WITH {_VALID_EVENTS},
    f AS (SELECT *, epoch_us(event_time) AS micros FROM valid WHERE event_kind = 'follow' AND src <> dst)
    SELECT f.event_id, back.event_id AS back_event_id, f.src, f.dst,
        (back.micros - f.micros) // 1000000 AS delay_seconds
    FROM f JOIN f back ON back.src = f.dst AND back.dst = f.src
    WHERE back.micros > f.micros AND back.micros - f.micros <= epoch_us(INTERVAL 168 HOURS)"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log, and return the follows that were reciprocated within a week."""
    job = FollowBackStream(spark, scratch_path(spark, "follow-backs"))
    return replay(
        job, read_table(spark, data_dir, "follow_events"), arrival="received_at"
    )


STREAM_SHORTEST_PATHS_SQL = f"{_NEW_DISTANCES} SELECT * FROM d"


def stream_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new circle edges, and return the incrementally maintained distance table."""
    job = ShortestPathStream(
        spark, scratch_path(spark, "path-stream"), read_circle_edges(spark, data_dir)
    )
    return replay(
        job, read_table(spark, data_dir, "circle_additions"), arrival="added_at"
    )


STREAM_CLOSED_CYCLES_SQL = """
    WITH e AS (
        SELECT src, dst, bool_and(added) AS added
        FROM (SELECT src, dst, false AS added FROM circle_edges UNION ALL SELECT src, dst, true FROM circle_additions)
        WHERE src <> dst GROUP BY src, dst)
    SELECT a.src AS v1, b.src AS v2, c.src AS v3
    FROM e a JOIN e b ON a.dst = b.src JOIN e c ON b.dst = c.src AND c.dst = a.src
    WHERE a.src < least(b.src, c.src) AND (a.added OR b.added OR c.added)"""


def stream_closed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new circle edges, and return the directed 3-cycles they close."""
    job = ClosedCycleStream(
        spark, scratch_path(spark, "closed-cycles"), read_circle_edges(spark, data_dir)
    )
    return replay(
        job, read_table(spark, data_dir, "circle_additions"), arrival="added_at"
    )
