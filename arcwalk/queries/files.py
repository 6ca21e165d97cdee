"""Queries that read edge files or export a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.jobs.export import write_ego_networks, write_gexf_edges, write_gexf_graph
from arcwalk.jobs.ingest import audit_dump, ingest_dump
from arcwalk.plans.scratch import scratch_path
from arcwalk.queries import common
from arcwalk.queries.common import (
    read_follow_edges,
    read_landmark_ids,
    unpack_text_files,
)
from arcwalk.sources.edge_files import parse_packed_edges, read_edges
from arcwalk.sources.tables import read_table, table_path
from arcwalk.sources.text_lines import read_lines

_DUMP = f"WITH {common.tokens('dump_lines')}, {common.PARSED_CTE}"

READ_EDGE_LIST_SQL = f"WITH {common.tokens('circle_lines')}, {common.PARSED_CTE} SELECT src, dst FROM parsed"


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain text files with one edge per line, skipping malformed lines."""
    return read_edges(
        spark, unpack_text_files(spark, data_dir, "circle_lines"), strict=False
    )


READ_GZIP_EDGES_SQL = f"{_DUMP} SELECT src, dst FROM parsed"


def read_gzip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read edges from gzip files with ``#`` header lines, the usual format for published graph datasets."""
    return read_edges(
        spark, unpack_text_files(spark, data_dir, "dump_lines", "gzip"), strict=False
    )


READ_PACKED_EDGES_SQL = (
    f"WITH {common.PACKED_TOKENS_CTE}, {common.PARSED_CTE} SELECT * FROM parsed"
)


def read_packed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with multiple edges per line, and return each edge with its source file name."""
    return parse_packed_edges(
        read_lines(spark, unpack_text_files(spark, data_dir, "packed_lines")),
        strict=False,
    )


INGEST_EDGE_DUMP_SQL = f"{_DUMP} SELECT * FROM parsed"


def ingest_edge_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gzip dump into an edge table, quarantining malformed lines, and return the table."""
    return ingest_dump(
        spark,
        unpack_text_files(spark, data_dir, "dump_lines", "gzip"),
        scratch_path(spark, "ingested"),
    )


AUDIT_EDGE_DUMP_SQL = f"""
    WITH {common.tokens("dump_lines")},
    classed AS (
        SELECT file_name, line_no, try_cast(token[1] AS BIGINT) AS src, try_cast(token[2] AS BIGINT) AS dst,
            CASE WHEN starts_with(line_text, '#') THEN 'comment' WHEN len(token) = 0 THEN 'blank'
                WHEN len(token) = 1 THEN 'short' WHEN {common.IS_EDGE_LINE} THEN 'edge' ELSE 'bad' END AS kind
        FROM tokens),
    counted AS (
        SELECT *, row_number() OVER (PARTITION BY kind, src, dst ORDER BY file_name, line_no) AS nth FROM classed)
    SELECT file_name,
        count(*) FILTER (kind = 'comment') AS comment_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'bad') AS bad_id_lines,
        count(*) FILTER (kind = 'edge') AS edge_lines, count(*) FILTER (kind = 'edge' AND src = dst) AS self_loops,
        count(*) FILTER (kind = 'edge' AND nth > 1) AS repeated_edges,
        min(line_no) FILTER (kind IN ('blank', 'short', 'bad')) AS first_bad_line
    FROM counted GROUP BY file_name"""


def audit_edge_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line counts by type, self-loops, duplicate edges and the first malformed line for each dump file."""
    return audit_dump(read_table(spark, data_dir, "dump_lines"))


_GEXF_LINES = """
    lines(part, place, line_text) AS (
        VALUES (1, 1, '<?xml version="1.0" encoding="UTF-8"?>'),
            (1, 2, '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">'),
            (1, 3, '  <graph mode="static" defaultedgetype="directed">'), (1, 4, '    <nodes>'),
            (3, 1, '    </nodes>'), (3, 2, '    <edges>'),
            (5, 1, '    </edges>'), (5, 2, '  </graph>'), (5, 3, '</gexf>')
        UNION ALL
        SELECT 2, row_number() OVER (ORDER BY id::VARCHAR),
            format('     <node id="{0}" label="{0}" in_edges="{1}" out_edges="{2}" />', id, in_degree, out_degree)
        FROM listed
        UNION ALL
        SELECT 4, row_number() OVER (ORDER BY src, dst), format('      <edge source="{}" target="{}" />', src, dst)
        FROM e)
    SELECT row_number() OVER (ORDER BY part, place) AS line_no, line_text FROM lines"""

GEXF_GRAPH_SQL = f"{_DUMP}, {common.all_edges_cte('parsed')}, {common.DEGREES_CTE}, listed AS (FROM deg), {_GEXF_LINES}"


def gexf_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump as a GEXF document with vertices, degrees and edges, and return its lines."""
    input_dir = unpack_text_files(spark, data_dir, "dump_lines")
    return write_gexf_graph(
        spark, input_dir, scratch_path(spark, "export"), strict=False
    )


GEXF_EDGES_SQL = f"""
    WITH {common.all_edges_cte("(SELECT src, unnest(neighbors) AS dst FROM friend_lists)")}, {common.DEGREES_CTE},
    listed AS (FROM deg WHERE false), {_GEXF_LINES}"""


def gexf_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the crawled friend lists as a GEXF document with edges only, and return its lines."""
    return write_gexf_edges(
        spark, table_path(data_dir, "friend_lists"), scratch_path(spark, "export")
    )


EGO_NETWORKS_SQL = f"""
    WITH {common.simple_graph_cte("follow_edges")},
    members AS (
        SELECT DISTINCT account_id AS landmark, unnest([src, dst]) AS id
        FROM landmarks JOIN e ON account_id IN (src, dst))
    SELECT a.landmark, src, dst
    FROM e JOIN members a ON a.id = src JOIN members b ON b.id = dst AND b.landmark = a.landmark"""


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subgraph induced by each landmark and its neighbors to its own directory, and return the edges."""
    return write_ego_networks(
        read_follow_edges(spark, data_dir),
        read_landmark_ids(spark, data_dir),
        scratch_path(spark, "egos"),
    )
