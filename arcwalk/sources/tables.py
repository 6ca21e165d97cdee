"""Schemas and a reader for the Parquet tables in a follower network's data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGES_SCHEMA = "src BIGINT, dst BIGINT"
LINES_SCHEMA = "file_name STRING, line_no BIGINT, line_text STRING"
ADDITIONS_SCHEMA = "src BIGINT, dst BIGINT, added_at TIMESTAMP"
EVENTS_SCHEMA = "event_id BIGINT, src BIGINT, dst BIGINT, event_kind STRING, event_time TIMESTAMP, received_at TIMESTAMP"
FETCHES_SCHEMA = (
    "fetch_id BIGINT, src BIGINT, neighbors ARRAY<BIGINT>, fetched_at TIMESTAMP"
)

SCHEMAS = {
    "dump_lines": LINES_SCHEMA,
    "packed_lines": LINES_SCHEMA,
    "circle_lines": LINES_SCHEMA,
    "handle_lines": LINES_SCHEMA,
    "follow_edges": EDGES_SCHEMA,
    "follow_events": EVENTS_SCHEMA,
    "suggestions": "suggestion_id BIGINT, src BIGINT, dst BIGINT, accepted INT",
    "pair_requests": "request_id BIGINT, src BIGINT, dst BIGINT",
    "landmarks": "account_id BIGINT, remark STRING",
    "circle_edges": EDGES_SCHEMA,
    "circle_additions": ADDITIONS_SCHEMA,
    "friend_lists": FETCHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
