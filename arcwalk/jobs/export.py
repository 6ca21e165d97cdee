"""Export jobs for graph visualization and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.functions.parsing import LineFormat
from arcwalk.operators.cycles import cycles_per_edge
from arcwalk.operators.degrees import degree_table
from arcwalk.operators.edges import adjacency_to_edges, ego_networks, subgraph_up_to
from arcwalk.plans.scratch import materialize, scratch_scope
from arcwalk.sources.edge_files import read_edges
from arcwalk.sources.gexf import write_gexf
from arcwalk.sources.sinks import check_output_paths, write_parquet
from arcwalk.sources.tables import EDGES_SCHEMA
from arcwalk.sources.text_lines import read_document


def write_gexf_graph(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    max_id: int | None = None,
    swap_degrees: bool = False,
    separator: str | None = None,
    strict: bool = True,
    single_file: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Export edge files to ``gexf`` as a GEXF document with all vertices, their degrees and all edges.

    If ``max_id`` is set, only ids up to and including it are exported. ``swap_degrees`` writes out-degrees to
    ``in_edges`` and vice versa, for visualizations that expect that. Returns the written lines with line numbers.
    """
    path = f"{output_dir}/gexf"
    check_output_paths(spark, path, overwrite=overwrite)
    parsed_edges = read_edges(
        spark, input_path, LineFormat(separator=separator), strict=strict
    )
    edges = materialize(subgraph_up_to(parsed_edges, max_id))
    degrees = degree_table(edges.frame)
    if swap_degrees:
        degrees = degrees.toDF("id", "out_degree", "in_degree")
    write_gexf(
        edges.frame, path, degrees=degrees, single_file=single_file, overwrite=overwrite
    )
    edges.discard()
    return read_document(spark, path)


def write_gexf_edges(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    single_file: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Export a Parquet adjacency list (``src``, ``neighbors``) to ``gexf`` as an edges-only GEXF document.

    Returns the written lines with line numbers.
    """
    path = f"{output_dir}/gexf"
    check_output_paths(spark, path, overwrite=overwrite)
    adjacency_lists = spark.read.schema("src BIGINT, neighbors ARRAY<BIGINT>").parquet(
        input_path
    )
    write_gexf(
        adjacency_to_edges(adjacency_lists),
        path,
        single_file=single_file,
        overwrite=overwrite,
    )
    return read_document(spark, path)


def write_cycle_edges(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    separator: str | None = None,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write the edges on cycles of up to four vertices to the ``edges`` table and the ``gexf`` document.

    The table contains each edge's cycle counts by cycle length. Returns the written table.
    """
    table_path = f"{output_dir}/edges"
    gexf_path = f"{output_dir}/gexf"
    check_output_paths(spark, table_path, gexf_path, overwrite=overwrite)
    with scratch_scope():
        edges = read_edges(
            spark, input_path, LineFormat(separator=separator), strict=strict
        )
        write_parquet(cycles_per_edge(edges), table_path, overwrite=overwrite)
    cycle_edges = spark.read.parquet(table_path)
    write_gexf(
        cycle_edges, gexf_path, degrees=degree_table(cycle_edges), overwrite=overwrite
    )
    return cycle_edges


def write_ego_networks(
    edges: DataFrame, landmarks: DataFrame, path: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the ego network of each ``id`` in ``landmarks`` as Parquet, partitioned by ``landmark``.

    Returns the written ``landmark``, ``src`` and ``dst`` columns.
    """
    check_output_paths(edges.sparkSession, path, overwrite=overwrite)
    networks = ego_networks(edges, landmarks).withColumnRenamed("center", "landmark")
    write_parquet(networks, path, "landmark", overwrite=overwrite)
    return (
        edges.sparkSession.read.schema(f"landmark BIGINT, {EDGES_SCHEMA}")
        .parquet(path)
        .select(*networks.columns)
    )
