"""Queries on closed walks and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.jobs.cycles import write_cycle_report
from arcwalk.jobs.export import write_cycle_edges
from arcwalk.operators import cycles, walks
from arcwalk.plans.scratch import scratch_path
from arcwalk.queries import common
from arcwalk.queries.common import (
    CIRCLE_DISTANCES_CTE,
    read_circle_edges,
    read_follow_edges,
    unpack_text_files,
)

WALK_LENGTH = 4
LONGEST_COUNTED_CYCLE = 6

_WALKS = f"""
    walks(src, dst, steps) AS (
        SELECT src, dst, 1 FROM e
        UNION
        SELECT w.src, e.dst, steps + 1 FROM walks w JOIN e ON w.dst = e.src
        WHERE steps < {WALK_LENGTH} AND (steps = 1 OR w.src <> w.dst)),
    returns AS (
        SELECT walk_length::INT AS walk_length, count(src) AS vertices
        FROM generate_series(2, {WALK_LENGTH}) lengths(walk_length)
        LEFT JOIN (FROM walks WHERE src = dst) ON steps = walk_length GROUP BY 1)"""

_SUMMARY = f"""
    SELECT {WALK_LENGTH} AS cycle_length,
        coalesce(arg_max(vertices, walk_length) // {WALK_LENGTH}, 0) AS total_cycles,
        coalesce(max(walk_length), 0) AS max_cycle_size,
        'Total Cycles with length {WALK_LENGTH} is: ' || total_cycles || chr(10)
            || 'Max Cycle Size is: ' || max_cycle_size AS report
    FROM returns WHERE vertices > 0"""


def _cycles_cte(table: str, max_length: int) -> str:
    """Build the CTEs ``rings`` (each cycle as a vertex list, smallest ID first) and ``counts`` (cycles per length)."""
    return f"""
    WITH RECURSIVE {common.simple_graph_cte(table)},
    trails(first, last, ring) AS (
        SELECT src, dst, [src, dst] FROM e WHERE src < dst
        UNION ALL
        SELECT first, dst, list_append(ring, dst) FROM trails JOIN e ON last = src
        WHERE len(ring) < {max_length} AND first < dst AND NOT list_contains(ring, dst)),
    rings AS (SELECT ring FROM trails JOIN e ON last = src AND first = dst),
    counts AS (
        SELECT cycle_length::INT AS cycle_length, count(ring) AS cycles
        FROM generate_series(2, {max_length}) lengths(cycle_length)
        LEFT JOIN rings ON len(ring) = cycle_length GROUP BY 1)"""


CYCLE_REPORT_SQL = f"""
    WITH RECURSIVE {common.tokens("dump_lines")}, {common.PARSED_CTE}, {common.all_edges_cte("parsed")}, {_WALKS} {_SUMMARY}"""


def cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cycle job on the dump's edge files, and return its report."""
    input_dir = unpack_text_files(spark, data_dir, "dump_lines")
    return write_cycle_report(
        spark,
        input_dir,
        scratch_path(spark, "cycles"),
        cycle_length=WALK_LENGTH,
        strict=False,
    )


RETURNING_VERTICES_SQL = f"WITH RECURSIVE {common.all_edges_cte('follow_edges')}, {_WALKS} SELECT * FROM returns"


def returning_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that start a closed walk in the follow graph, for each length from 2 to 4."""
    return walks.returning_vertices(read_follow_edges(spark, data_dir), WALK_LENGTH)


CYCLE_SUMMARY_SQL = (
    f"WITH RECURSIVE {common.all_edges_cte('follow_edges')}, {_WALKS} {_SUMMARY}"
)


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cycle report metrics for the stored follow graph."""
    return walks.cycle_summary(returning_vertices(spark, data_dir), WALK_LENGTH)


K_HOP_PAIRS_SQL = f"""
    WITH RECURSIVE {common.all_edges_cte("circle_edges")}, {_WALKS}
    SELECT src, dst FROM walks WHERE steps = {WALK_LENGTH}"""


def k_hop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex pairs in the circle graph connected by a walk of exactly four edges."""
    return walks.k_hop_pairs(read_circle_edges(spark, data_dir), WALK_LENGTH)


SIMPLE_CYCLE_COUNTS_SQL = f"{_cycles_cte('follow_edges', 4)} SELECT * FROM counts"


def simple_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count simple directed cycles in the follow graph, for each length from 2 to 4."""
    return cycles.cycle_counts(read_follow_edges(spark, data_dir))


LONGER_CYCLE_COUNTS_SQL = (
    f"{_cycles_cte('circle_edges', LONGEST_COUNTED_CYCLE)} SELECT * FROM counts"
)


def longer_cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count simple directed cycles in the circle graph, for each length from 2 to 6."""
    return cycles.cycle_counts(
        read_circle_edges(spark, data_dir), LONGEST_COUNTED_CYCLE
    )


LIST_SHORT_CYCLES_SQL = f"""
    {_cycles_cte("circle_edges", 4)}
    SELECT len(ring)::INT AS cycle_length, ring[1] AS v1, ring[2] AS v2, ring[3] AS v3, ring[4] AS v4 FROM rings"""


def list_short_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertices of each directed cycle of length at most 4 in the circle graph."""
    return cycles.list_cycles(read_circle_edges(spark, data_dir))


SHORTEST_CYCLE_PER_VERTEX_SQL = f"""
    {CIRCLE_DISTANCES_CTE}
    SELECT id, min(distance) + 1 AS cycle_length
    FROM v LEFT JOIN (SELECT d.* FROM d JOIN e ON e.src = d.dst AND e.dst = d.src) ON src = id GROUP BY id"""


def shortest_cycle_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of the shortest cycle through each account in the circle graph."""
    return cycles.shortest_cycle_per_vertex(read_circle_edges(spark, data_dir))


_TAB_SEPARATED = f"""(
    WITH tokens AS (SELECT file_name, string_split(line_text, chr(9)) AS token FROM dump_lines), {common.PARSED_CTE}
    FROM parsed)"""

EXPORT_CYCLE_EDGES_SQL = f"""
    {_cycles_cte(_TAB_SEPARATED, 4)}
    SELECT src, dst, count(*) FILTER (size = 2) AS cycles_2, count(*) FILTER (size = 3) AS cycles_3,
        count(*) FILTER (size = 4) AS cycles_4
    FROM (SELECT len(ring) AS size, unnest(ring) AS src, unnest(ring[2:] || [ring[1]]) AS dst FROM rings)
    GROUP BY ALL"""


def export_cycle_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edges on short cycles from the tab-separated dump, and return them with their cycle counts."""
    input_dir = unpack_text_files(spark, data_dir, "dump_lines")
    return write_cycle_edges(
        spark,
        input_dir,
        scratch_path(spark, "cycle-edges"),
        separator="\t",
        strict=False,
    )
