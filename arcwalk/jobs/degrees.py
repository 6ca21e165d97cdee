"""Batch jobs for degree statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from arcwalk.operators.degree_statistics import (
    degree_histogram,
    degree_profile,
    degree_series,
)
from arcwalk.operators.degrees import degree_table, graph_totals
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import materialize
from arcwalk.sources.degree_files import (
    read_degree_csv,
    write_degree_csv,
    write_one_sided_csv,
)
from arcwalk.sources.edge_files import parse_packed_edges
from arcwalk.sources.sinks import check_output_paths, write_number, write_parquet
from arcwalk.sources.text_lines import read_lines

# Output directories under "stats", mapped to the column written to each.
TOTAL_FOLDERS = {
    "numTotalEdges": "edges",
    "numNodesWithInEdges": "vertices_with_in_edges",
    "numNodesWithOutEdges": "vertices_with_out_edges",
}
ONE_SIDED_FOLDERS = {
    "countsNodeInEdges": "in_degree",
    "countsNodeOutEdges": "out_degree",
}
TABLE_FOLDER = "nodeStatsDf"


def write_graph_stats(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = True,
    single_file: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Write edge and vertex counts, in-degrees, out-degrees and the degree table for tab-separated edge files.

    A line may contain multiple space-separated edges. The input is scanned once. Returns the written degree table.
    """
    paths = {
        name: f"{output_dir}/stats/{name}"
        for name in (*TOTAL_FOLDERS, *ONE_SIDED_FOLDERS, TABLE_FOLDER)
    }
    check_output_paths(spark, *paths.values(), overwrite=overwrite)
    degrees = materialize(
        degree_table(parse_packed_edges(read_lines(spark, input_path), strict=strict))
    ).frame
    totals = graph_totals(degrees).first()
    csv_options = {"single_file": single_file, "overwrite": overwrite}
    write_tasks = [
        partial(write_degree_csv, degrees, paths[TABLE_FOLDER], **csv_options)
    ]
    for folder, degree_col in ONE_SIDED_FOLDERS.items():
        write_tasks.append(
            partial(
                write_one_sided_csv, degrees, degree_col, paths[folder], **csv_options
            )
        )
    for folder, total_col in TOTAL_FOLDERS.items():
        write_tasks.append(
            partial(
                write_number,
                spark,
                totals[total_col],
                paths[folder],
                overwrite=overwrite,
            )
        )
    run_concurrently(spark, *write_tasks)
    return read_degree_csv(spark, paths[TABLE_FOLDER])


def write_degree_report(
    spark: SparkSession, input_path: str, output_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Summarize a CSV degree table into the Parquet tables ``profile``, ``histogram`` and ``series``.

    The histogram and series are intended for plotting. Returns the written profile.
    """
    reports = {
        "profile": degree_profile,
        "histogram": degree_histogram,
        "series": degree_series,
    }
    check_output_paths(
        spark, *(f"{output_dir}/{name}" for name in reports), overwrite=overwrite
    )
    degrees = materialize(read_degree_csv(spark, input_path)).frame

    def write_report(name: str) -> None:
        write_parquet(
            reports[name](degrees), f"{output_dir}/{name}", overwrite=overwrite
        )

    run_concurrently(spark, *(partial(write_report, name) for name in reports))
    return spark.read.parquet(f"{output_dir}/profile")
