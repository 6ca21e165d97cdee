"""Shortest-path and degrees-of-separation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.functions.formats import PAIR_KEYED
from arcwalk.jobs.paths import (
    write_diameter_pair,
    write_labelled_paths,
    write_shortest_paths,
    write_weighted_paths,
)
from arcwalk.jobs.resumable import ResumablePaths
from arcwalk.operators import paths, routes
from arcwalk.operators.paths import AllPairsShortestPaths
from arcwalk.plans.scratch import scratch_path
from arcwalk.queries import common
from arcwalk.queries.common import (
    CIRCLE_DISTANCES_CTE,
    read_circle_edges,
    read_follow_edges,
    read_landmark_ids,
    unpack_text_files,
)
from arcwalk.sources.distance_files import read_distances, write_distances
from arcwalk.sources.tables import read_table

BOUNDED_HOPS = 3
FIRST_RUN_HOPS = 3
LOOKUP_HOPS = 4
FARTHEST_PAIRS = 100

SHORTEST_PATHS_SQL = f"""
    WITH RECURSIVE {common.tokens("circle_lines")}, {common.PARSED_CTE}, {common.simple_graph_cte("parsed")},
    {common.distances()} SELECT * FROM d"""


def shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the all-pairs job on the circle edge files, and return the distance of every reachable pair."""
    input_path = unpack_text_files(spark, data_dir, "circle_lines")
    return write_shortest_paths(
        spark, input_path, scratch_path(spark, "paths"), strict=False
    )


WEIGHTED_SHORTEST_PATHS_SQL = f"""
    WITH RECURSIVE {common.tokens("circle_lines")}, {common.PARSED_CTE}, {common.simple_graph_cte("parsed")},
    ties AS (
        SELECT e.*, IF(back.src IS NULL, 3, 1) AS weight
        FROM e LEFT JOIN e back ON back.src = e.dst AND back.dst = e.src),
    d(src, dst, distance) USING KEY (src, dst) AS (
        FROM ties
        UNION ALL
        SELECT p.src, step.dst, min(p.distance + weight)
        FROM d p JOIN ties step ON p.dst = step.src
        LEFT JOIN recurring.d known ON known.src = p.src AND known.dst = step.dst
        WHERE p.src <> step.dst AND coalesce(p.distance + weight < known.distance, true) GROUP BY 1, 2)
    SELECT * FROM d"""


def weighted_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weighted all-pairs job on the circle edge files, with weight 1 for mutual edges and 3 for one-way."""
    input_path = unpack_text_files(spark, data_dir, "circle_lines")
    output_path = scratch_path(spark, "weighted-paths")
    return write_weighted_paths(
        spark, input_path, output_path, mutual_weight=1, one_way_weight=3, strict=False
    )


LABELLED_SHORTEST_PATHS_SQL = f"""
    WITH RECURSIVE {common.tokens("handle_lines")},
    {common.simple_graph_cte("(SELECT token[1] AS src, token[2] AS dst FROM tokens)")}, {common.distances()}
    SELECT *, '((' || dst || ',' || src || '),' || distance || ')' AS line_text FROM d"""


def labelled_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the all-pairs job on edge files of account handles, and return each pair with its output line."""
    input_path = unpack_text_files(spark, data_dir, "handle_lines")
    return write_labelled_paths(
        spark, input_path, scratch_path(spark, "labelled-paths"), strict=False
    )


DIAMETER_PAIR_SQL = (
    f"{LABELLED_SHORTEST_PATHS_SQL} ORDER BY distance DESC, src, dst LIMIT 1"
)


def diameter_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the diameter job on edge files of account handles, and return the most distant pair."""
    input_path = unpack_text_files(spark, data_dir, "handle_lines")
    return write_diameter_pair(
        spark, input_path, scratch_path(spark, "diameter"), strict=False
    )


SHORTEST_PATHS_RESUMED_SQL = f"{CIRCLE_DISTANCES_CTE} SELECT *, IF(distance <= {FIRST_RUN_HOPS}, 1, 2) AS run_no FROM d"


def shortest_paths_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs distances in the circle graph, stopping after distance 3 and resuming from saved state."""
    state_dir = scratch_path(spark, "resumable-paths")
    ResumablePaths(spark, state_dir).run(
        read_circle_edges(spark, data_dir), stop_after=FIRST_RUN_HOPS
    )
    resumed_job = ResumablePaths(spark, state_dir)
    resumed_job.run(read_circle_edges(spark, data_dir))
    return resumed_job.read()


SHORTEST_PATHS_BOUNDED_SQL = (
    f"{CIRCLE_DISTANCES_CTE} SELECT * FROM d WHERE distance <= {BOUNDED_HOPS}"
)


def shortest_paths_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the circle graph that are at most three hops apart."""
    return paths.shortest_paths(
        read_circle_edges(spark, data_dir), max_hops=BOUNDED_HOPS
    )


SAVED_DISTANCES_SQL = f"{CIRCLE_DISTANCES_CTE} SELECT * FROM d"


def saved_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the circle graph's distance table as text, and read it back."""
    path = scratch_path(spark, "distances")
    write_distances(paths.shortest_paths(read_circle_edges(spark, data_dir)), path)
    return read_distances(spark, path)


PAIRS_PER_DISTANCE_SQL = f"{CIRCLE_DISTANCES_CTE} SELECT distance, count(*) AS pairs FROM d GROUP BY distance"


def pairs_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs at each distance in the circle graph."""
    return AllPairsShortestPaths.of(
        read_circle_edges(spark, data_dir)
    ).pairs_per_distance()


DIAMETER_SQL = f"""
    {CIRCLE_DISTANCES_CTE}
    SELECT count(*) AS pairs, coalesce(max(distance), 0) AS diameter,
        coalesce(min(distance) FILTER (10 * covered >= 9 * total), 0) AS effective_diameter,
        avg(distance) AS mean_distance
    FROM (SELECT distance, count(*) OVER (ORDER BY distance) AS covered, count(*) OVER () AS total FROM d)"""


def diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diameter, effective diameter and mean distance of the circle graph."""
    return AllPairsShortestPaths.of(read_circle_edges(spark, data_dir)).width()


FARTHEST_PAIRS_SQL = f"""
    {CIRCLE_DISTANCES_CTE}
    SELECT row_number() OVER (ORDER BY distance DESC, src, dst)::INT AS place, * FROM d
    QUALIFY place <= {FARTHEST_PAIRS}"""


def farthest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most distant pairs in the circle graph."""
    return AllPairsShortestPaths.of(read_circle_edges(spark, data_dir)).farthest(
        FARTHEST_PAIRS
    )


SAVED_FARTHEST_PAIRS_SQL = f"SELECT src, dst, distance FROM ({FARTHEST_PAIRS_SQL})"


def saved_farthest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the farthest pairs to a single text file for easy sharing, and read it back."""
    path = scratch_path(spark, "farthest-pairs")
    write_distances(farthest_pairs(spark, data_dir), path, PAIR_KEYED, single_file=True)
    return read_distances(spark, path)


SEED_DISTANCES_SQL = (
    f"WITH {common.all_edges_cte('follow_edges')} SELECT src, dst, 1 AS distance FROM e"
)


def seed_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every follow edge as a pair at distance 1."""
    return paths.seed_distances(read_follow_edges(spark, data_dir))


_WITHIN_TWO_EDGES = """
    SELECT src, dst, 1 AS distance FROM e UNION ALL SELECT a.src, b.dst, 2 FROM e a JOIN e b ON a.dst = b.src"""

DISTANCE_CANDIDATES_SQL = (
    f"WITH {common.all_edges_cte('circle_edges')} {_WITHIN_TWO_EDGES}"
)


def distance_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per walk of length 1 or 2 in the circle graph, including duplicate edges and self-loops."""
    edges = read_circle_edges(spark, data_dir)
    return paths.distance_candidates(paths.seed_distances(edges), edges)


MIN_DISTANCE_SQL = f"SELECT src, dst, min(distance) AS distance FROM ({DISTANCE_CANDIDATES_SQL}) GROUP BY ALL"


def min_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum candidate distance for each pair, including pairs where ``src`` equals ``dst``."""
    return paths.min_distance(distance_candidates(spark, data_dir))


RELAX_DISTANCES_SQL = f"""
    WITH {common.all_edges_cte("follow_edges")}
    SELECT src, dst, min(distance) AS distance FROM ({_WITHIN_TWO_EDGES}) WHERE src <> dst GROUP BY ALL"""


def relax_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one relaxation step on the follow graph, and return all pairs of distinct accounts within two hops."""
    return paths.relax_distances(
        seed_distances(spark, data_dir), read_follow_edges(spark, data_dir)
    )


_LANDMARK_SEARCHES = f"""
    WITH RECURSIVE {common.simple_graph_cte("follow_edges")}, back AS (SELECT e.dst AS src, e.src AS dst FROM e),
    {common.distances("outbound", "e", "e WHERE src IN (SELECT account_id FROM landmarks)")},
    {common.distances("inbound", "back", "back WHERE src IN (SELECT account_id FROM landmarks)")}"""

LANDMARK_DISTANCES_SQL = (
    f"{_LANDMARK_SEARCHES} SELECT src AS landmark, dst AS id, distance FROM outbound"
)


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each landmark to every reachable account in the follow graph."""
    distances = paths.distances_from(
        read_follow_edges(spark, data_dir), read_landmark_ids(spark, data_dir)
    )
    return distances.toDF("landmark", "id", "distance")


LANDMARK_DISTANCE_BOUNDS_SQL = f"""
    {_LANDMARK_SEARCHES}, own AS (SELECT account_id, account_id, 0 FROM landmarks),
    detours AS (
        SELECT DISTINCT ON (request_id) request_id, a.distance + b.distance AS upper_bound, a.src AS landmark
        FROM pair_requests r JOIN (FROM inbound UNION FROM own) a ON a.dst = r.src
        JOIN (FROM outbound UNION FROM own) b ON b.dst = r.dst AND b.src = a.src
        WHERE r.src <> r.dst ORDER BY upper_bound, landmark)
    SELECT request_id, upper_bound, landmark FROM pair_requests LEFT JOIN detours USING (request_id)"""


def landmark_distance_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upper bound on each requested distance, using the shortest path through any landmark."""
    requests = read_table(spark, data_dir, "pair_requests")
    bounds = routes.landmark_distance_bounds(
        read_follow_edges(spark, data_dir), requests, read_landmark_ids(spark, data_dir)
    )
    return bounds.drop("src", "dst")


SEPARATION_LOOKUP_SQL = f"""
    WITH near AS ({RELAX_DISTANCES_SQL}),
    ways AS (
        SELECT request_id, distance FROM pair_requests JOIN near USING (src, dst)
        UNION ALL
        SELECT request_id, a.distance + b.distance FROM pair_requests r
        JOIN near a ON a.src = r.src JOIN near b ON b.src = a.dst AND b.dst = r.dst WHERE r.src <> r.dst)
    SELECT request_id, src, dst, min(distance) AS distance
    FROM pair_requests LEFT JOIN ways USING (request_id) GROUP BY ALL"""


def separation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance of each requested pair in the follow graph, if it is at most four hops."""
    requests = read_table(spark, data_dir, "pair_requests")
    return routes.pair_distances(
        read_follow_edges(spark, data_dir), requests, max_hops=LOOKUP_HOPS
    )


def shortest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts along a shortest path in the circle graph for each requested pair."""
    requests = read_table(spark, data_dir, "pair_requests")
    return routes.shortest_routes(read_circle_edges(spark, data_dir), requests).drop(
        "src", "dst"
    )
