"""Queries that clean, filter and reshape an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.operators import edges, peeling
from arcwalk.queries import common
from arcwalk.queries.common import read_circle_edges, read_follow_edges
from arcwalk.sources.tables import read_table

ID_CAP = 30_000
ID_THRESHOLD = 10_000
CHUNK_SIZE = 64
SAMPLE_FRACTION = 0.1

_FOLLOWS = f"WITH {common.all_edges_cte('follow_edges')}"

SUBGRAPH_BELOW_SQL = (
    f"SELECT src, dst FROM follow_edges WHERE src < {ID_CAP} AND dst < {ID_CAP}"
)


def subgraph_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow edges with both endpoint IDs strictly below ``ID_CAP``."""
    return edges.subgraph_below(read_follow_edges(spark, data_dir), ID_CAP)


SUBGRAPH_UP_TO_SQL = f"""
    SELECT src, list(dst ORDER BY dst) AS neighbors FROM follow_edges
    WHERE src <= {ID_THRESHOLD} AND dst <= {ID_THRESHOLD} GROUP BY src"""


def subgraph_up_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency lists for the follow edges with both endpoint IDs at most ``ID_THRESHOLD``."""
    return edges.adjacency_lists(
        edges.subgraph_up_to(read_follow_edges(spark, data_dir), ID_THRESHOLD)
    )


REVERSE_EDGES_SQL = f"{_FOLLOWS} SELECT e.dst AS src, e.src AS dst FROM e"


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow edges with source and destination swapped."""
    return edges.reverse_edges(read_follow_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = (
    f"{_FOLLOWS} SELECT src, list(dst ORDER BY dst) AS neighbors FROM e GROUP BY src"
)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of followed accounts for each follower."""
    return edges.adjacency_lists(read_follow_edges(spark, data_dir))


ADJACENCY_CHUNKS_SQL = f"""
    {_FOLLOWS} SELECT src, chunk, list(dst ORDER BY dst) AS neighbors
    FROM (SELECT *, (row_number() OVER (PARTITION BY src ORDER BY dst) - 1) // {CHUNK_SIZE} AS chunk FROM e)
    GROUP BY src, chunk"""


def adjacency_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split adjacency lists into numbered chunks of at most ``CHUNK_SIZE`` neighbors to avoid oversized rows."""
    return edges.adjacency_chunks(read_follow_edges(spark, data_dir), CHUNK_SIZE)


ADJACENCY_TO_EDGES_SQL = f"""
    WITH {common.all_edges_cte("(SELECT src, unnest(neighbors) AS dst FROM friend_lists)")} SELECT * FROM e"""


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the crawled friend lists into one row per edge."""
    return edges.adjacency_to_edges(read_table(spark, data_dir, "friend_lists"))


DISTINCT_EDGES_SQL = f"{_FOLLOWS} SELECT DISTINCT src, dst FROM e"


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the follow edges, keeping self-loops."""
    return edges.distinct_edges(read_follow_edges(spark, data_dir))


DROP_SELF_PAIRS_SQL = "SELECT src, dst FROM follow_edges WHERE src <> dst"


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove self-loops from the follow edges, keeping duplicates."""
    return edges.drop_self_pairs(read_follow_edges(spark, data_dir))


SIMPLE_EDGES_SQL = "SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst"


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates and self-loops from the follow edges."""
    return edges.simple_edges(read_follow_edges(spark, data_dir))


EDGES_BY_SOURCE_SQL = f"{_FOLLOWS} SELECT src, dst FROM e ORDER BY src, dst"


def edges_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the follow edges numerically by source, then destination."""
    return edges.edges_by_source(read_follow_edges(spark, data_dir))


PRUNE_DEAD_ENDS_SQL = (
    f"{_FOLLOWS} SELECT DISTINCT src, dst FROM e WHERE dst IN (SELECT src FROM e)"
)


def prune_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct follow edges whose destination has at least one outgoing edge."""
    return edges.prune_dead_ends(read_follow_edges(spark, data_dir))


PRUNE_TO_FIXPOINT_SQL = f"""
    WITH RECURSIVE {common.all_edges_cte("circle_edges")},
    reach AS (SELECT src, dst FROM e UNION SELECT reach.src, e.dst FROM reach JOIN e ON reach.dst = e.src)
    SELECT DISTINCT src, dst FROM e
    WHERE dst IN (SELECT src FROM reach WHERE dst IN (SELECT src FROM reach WHERE src = dst))"""


def prune_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune dead-end chains of any length from the circle graph, keeping the edges that can reach a cycle."""
    return peeling.prune_to_fixpoint(read_circle_edges(spark, data_dir))


def sample_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow subgraph induced by a reproducible 10% random sample of accounts."""
    return edges.sample_subgraph(read_follow_edges(spark, data_dir), SAMPLE_FRACTION)
