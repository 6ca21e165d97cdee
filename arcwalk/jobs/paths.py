"""All-pairs shortest path jobs. Distance is the total path weight: by default, hop count times ``edge_weight``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.functions.formats import PAIR_KEYED, TARGET_KEYED, format_distance_line
from arcwalk.functions.parsing import LineFormat
from arcwalk.operators.edges import subgraph_below
from arcwalk.operators.paths import AllPairsShortestPaths, weighted_distance
from arcwalk.operators.weighted_paths import (
    weighted_shortest_paths,
    weight_edges_by_reciprocity,
)
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import materialize_with_cleanup
from arcwalk.sources.distance_files import write_distances
from arcwalk.sources.edge_files import read_edges
from arcwalk.sources.sinks import check_output_paths, write_number, write_text


def write_shortest_paths(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    id_cap: int | None = None,
    edge_weight: int = 1,
    separator: str | None = None,
    pair_keyed: bool = False,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write all-pairs distances between numeric ids to ``convergedDistances`` and their maximum to ``diameter``.

    Each reachable pair is written as ``(dst,(src,distance))``, or ``((dst,src),distance)`` if ``pair_keyed``. If
    ``id_cap`` is set, only ids below it are included. Returns the distance table.
    """
    distances_path = f"{output_dir}/convergedDistances"
    diameter_path = f"{output_dir}/diameter"
    check_output_paths(spark, distances_path, diameter_path, overwrite=overwrite)
    edges = read_edges(
        spark, input_path, LineFormat(separator=separator), strict=strict
    )
    distance_expr = weighted_distance(edge_weight)
    paths = AllPairsShortestPaths.of(subgraph_below(edges, id_cap))
    distances = paths.distances().withColumn("distance", distance_expr)
    template = PAIR_KEYED if pair_keyed else TARGET_KEYED
    run_concurrently(
        spark,
        lambda: write_distances(
            distances, distances_path, template, overwrite=overwrite
        ),
        lambda: write_number(
            spark, paths.diameter * edge_weight, diameter_path, overwrite=overwrite
        ),
    )
    return distances


def write_weighted_paths(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    mutual_weight: int = 1,
    one_way_weight: int = 3,
    edge_weight: int | None = None,
    separator: str | None = None,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write weighted all-pairs distances to ``convergedDistances`` and their maximum to ``diameter``.

    Reciprocal edges get ``mutual_weight`` and all others get ``one_way_weight``; ``edge_weight`` overrides both.
    Each reachable pair is written as ``(dst,(src,distance))``. Returns the distance table.
    """
    distances_path = f"{output_dir}/convergedDistances"
    diameter_path = f"{output_dir}/diameter"
    check_output_paths(spark, distances_path, diameter_path, overwrite=overwrite)
    edges = read_edges(
        spark, input_path, LineFormat(separator=separator), strict=strict
    )
    weights = (
        (mutual_weight, one_way_weight)
        if edge_weight is None
        else (edge_weight, edge_weight)
    )
    distances = weighted_shortest_paths(weight_edges_by_reciprocity(edges, *weights))
    write_distances(distances, distances_path, TARGET_KEYED, overwrite=overwrite)
    write_number(
        spark,
        distances.selectExpr("nvl(max(distance), 0)").first()[0],
        diameter_path,
        overwrite=overwrite,
    )
    return distances


def write_labelled_paths(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    edge_weight: int = 1,
    separator: str | None = None,
    strict: bool = True,
    single_file: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write all-pairs distances between string labels to ``distances`` as ``((dst,src),distance)``.

    Disable ``single_file`` if the result is too large for one task. Returns the reachable pairs with their
    formatted lines.
    """
    path = f"{output_dir}/distances"
    check_output_paths(spark, path, overwrite=overwrite)
    distance_expr = weighted_distance(edge_weight)
    distances = (
        _compute_labeled_paths(spark, input_path, separator, strict)
        .distances()
        .withColumn("distance", distance_expr)
    )
    write_distances(
        distances, path, PAIR_KEYED, single_file=single_file, overwrite=overwrite
    )
    return distances.withColumn("line_text", format_distance_line(PAIR_KEYED))


def write_diameter_pair(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    edge_weight: int = 1,
    separator: str | None = None,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write the longest shortest path between string labels to ``diameter`` as ``((dst,src),distance)``.

    Ties are broken by smallest ``src``, then ``dst``. Returns that pair with its formatted line, or an empty
    DataFrame if there are no reachable pairs.
    """
    path = f"{output_dir}/diameter"
    check_output_paths(spark, path, overwrite=overwrite)
    distance_expr = weighted_distance(edge_weight)
    farthest = materialize_with_cleanup(
        lambda: _compute_labeled_paths(spark, input_path, separator, strict)
        .farthest(1)
        .drop("place")
    )
    pair = farthest.frame.withColumn("distance", distance_expr).withColumn(
        "line_text", format_distance_line(PAIR_KEYED)
    )
    write_text(pair.select("line_text"), path, single_file=True, overwrite=overwrite)
    return pair


def _compute_labeled_paths(
    spark: SparkSession, input_path: str, separator: str | None, strict: bool
) -> AllPairsShortestPaths:
    return AllPairsShortestPaths.of(
        read_edges(
            spark,
            input_path,
            LineFormat(labels=True, separator=separator),
            strict=strict,
        )
    )
