"""Batch job for the cycle report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.functions.parsing import LineFormat
from arcwalk.operators.edges import subgraph_below
from arcwalk.operators.walks import cycle_summary, returning_vertices
from arcwalk.plans.scratch import materialize_with_cleanup
from arcwalk.sources.edge_files import read_edges
from arcwalk.sources.sinks import check_output_paths, write_text


def write_cycle_report(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    cycle_length: int = 4,
    id_cap: int | None = None,
    separator: str | None = None,
    strict: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Write a two-line report on closed walks of up to ``cycle_length`` edges to a single text file.

    If ``id_cap`` is set, only ids below it are included. Returns the row from ``walks.cycle_summary``; see that
    function for why the reported total is not a count of true cycles.
    """
    check_output_paths(spark, output_dir, overwrite=overwrite)
    edges = subgraph_below(
        read_edges(spark, input_path, LineFormat(separator=separator), strict=strict),
        id_cap,
    )
    summary = materialize_with_cleanup(
        lambda: cycle_summary(returning_vertices(edges, cycle_length), cycle_length)
    ).frame
    write_text(
        summary.select("report"), output_dir, single_file=True, overwrite=overwrite
    )
    return summary
