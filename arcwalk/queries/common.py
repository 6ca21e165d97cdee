"""Shared query inputs, as DataFrame readers and SQL fragments.

The SQL fragments are common table expressions (CTEs). By convention ``e`` is the edge table, ``v`` the vertex
table, ``deg`` the degree table and ``d`` the distance table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.plans.scratch import scratch_path
from arcwalk.sources.tables import read_table
from arcwalk.sources.text_lines import unpack_lines


def read_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the public follow graph (who follows whom)."""
    return read_table(spark, data_dir, "follow_edges")


def read_circle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the circle graph (who reads whose private posts)."""
    return read_table(spark, data_dir, "circle_edges")


def read_landmark_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landmark accounts, used as source vertices in analyses, as an ``id`` column."""
    return read_table(spark, data_dir, "landmarks").selectExpr("account_id AS id")


def unpack_text_files(
    spark: SparkSession, data_dir: str, table: str, compression: str = "none"
) -> str:
    """Extract text files from a table that stores one row per line, and return the output directory."""
    path = scratch_path(spark, table)
    unpack_lines(read_table(spark, data_dir, table), path, compression=compression)
    return path


def all_edges_cte(table: str) -> str:
    """Build the CTE ``e``, containing all rows with non-null ``src`` and ``dst``."""
    return (
        f"e AS (SELECT src, dst FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL)"
    )


def simple_graph_cte(table: str) -> str:
    """Build the CTEs ``e`` (distinct edges, no self-loops) and ``v`` (vertices, even those with only self-loops)."""
    return f"""
    e AS (SELECT DISTINCT src, dst FROM {table} WHERE src <> dst),
    v AS (SELECT DISTINCT unnest([src, dst]) AS id FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL)"""


def tokens(table: str) -> str:
    """Build the CTE ``tokens``, which splits each line on spaces and tabs into the list column ``token``."""
    return rf"tokens AS (SELECT *, regexp_extract_all(line_text, '[^ \t]+') AS token FROM {table})"


IS_EDGE_LINE = "regexp_full_match(token[1], '[0-9]{1,18}') AND regexp_full_match(token[2], '[0-9]{1,18}')"

PARSED_CTE = f"""
    parsed AS (
        SELECT file_name, try_cast(token[1] AS BIGINT) AS src, try_cast(token[2] AS BIGINT) AS dst
        FROM tokens WHERE {IS_EDGE_LINE})"""

PACKED_TOKENS_CTE = """
    tokens AS (
        SELECT file_name, string_split(record, chr(9)) AS token
        FROM (SELECT file_name, unnest(string_split(line_text, ' ')) AS record FROM packed_lines))"""

DEGREES_CTE = """
    deg AS (
        SELECT id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
        FROM (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1) i
        FULL JOIN (SELECT src AS id, count(*) AS n FROM e GROUP BY 1) o USING (id))"""

FOLLOW_DEGREES_CTE = f"WITH {all_edges_cte('follow_edges')}, {DEGREES_CTE}"

ALL_CIRCLE_EDGES = "(SELECT src, dst FROM circle_edges UNION ALL SELECT src, dst FROM circle_additions)"


def distances(
    cte_name: str = "d", edges: str = "e", seed_edges: str | None = None
) -> str:
    """Build a recursive CTE of shortest-path distances from all sources, or only those in ``seed_edges``."""
    return f"""
    {cte_name}(src, dst, distance) USING KEY (src, dst) AS (
        SELECT src, dst, 1 FROM {seed_edges or edges}
        UNION ALL
        SELECT DISTINCT p.src, step.dst, p.distance + 1
        FROM {cte_name} p JOIN {edges} step ON p.dst = step.src
        ANTI JOIN recurring.{cte_name} known ON known.src = p.src AND known.dst = step.dst
        WHERE p.src <> step.dst)"""


CIRCLE_DISTANCES_CTE = (
    f"WITH RECURSIVE {simple_graph_cte('circle_edges')}, {distances()}"
)
