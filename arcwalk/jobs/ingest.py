"""Ingestion and data quality audit of raw edge dumps, which may contain headers and malformed lines."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from arcwalk.functions.parsing import NUMERIC_FORMAT, classify_line
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import materialize
from arcwalk.sources.edge_files import classify_lines, split_edges_and_malformed
from arcwalk.sources.sinks import check_output_paths, write_parquet
from arcwalk.sources.text_lines import read_lines, read_numbered_lines

_LOG = logging.getLogger(__name__)
_INVALID_LINE_CLASSES = ("blank", "short", "bad_id")


def ingest_dump(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest text or gzip files, writing valid edges to ``edges`` and malformed lines to ``quarantine``.

    Lines starting with ``#`` are dropped. With ``strict``, a malformed line fails the job before anything is
    written. Each file is decompressed and parsed once. Returns the written ``file_name``, ``src`` and ``dst``.
    """
    edges_path = f"{output_dir}/edges"
    quarantine_path = f"{output_dir}/quarantine"
    check_output_paths(spark, edges_path, quarantine_path, overwrite=overwrite)
    classified = materialize(
        classify_lines(read_lines(spark, input_path), strict=strict), edges=count("src")
    )
    edges, malformed = split_edges_and_malformed(classified.frame)
    run_concurrently(
        spark,
        lambda: write_parquet(edges, edges_path, overwrite=overwrite),
        lambda: write_parquet(malformed, quarantine_path, overwrite=overwrite),
    )
    classified.discard()
    edge_count = classified.metrics["edges"]
    _LOG.info(
        "stored %d edges and quarantined %d lines",
        edge_count,
        classified.rows - edge_count,
    )
    return spark.read.schema(edges.schema).parquet(edges_path)


def write_audit(
    spark: SparkSession, input_path: str, output_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Audit the text or gzip files of a dump and write one row per file to the Parquet table ``audit``.

    See :func:`audit_dump` for the columns. Returns the written table.
    """
    path = f"{output_dir}/audit"
    check_output_paths(spark, path, overwrite=overwrite)
    write_parquet(
        audit_dump(read_numbered_lines(spark, input_path)), path, overwrite=overwrite
    )
    return spark.read.parquet(path)


def audit_dump(lines: DataFrame) -> DataFrame:
    """Compute per-file data quality metrics from ``file_name``, ``line_no`` and ``line_text``.

    Run this before graph jobs. It counts lines by class, self-loops, and duplicates of earlier edges in the dump
    (ordered by file name, then line). ``first_bad_line`` is the first line that is neither an edge nor a comment.
    """
    kind = col("kind")
    line_counts = (
        NUMERIC_FORMAT.with_ends(lines)
        .withColumn(
            "kind",
            when(isnotnull("src"), "edge").otherwise(classify_line(col("line_text"))),
        )
        .groupBy("file_name", "kind", "src", "dst")
        .agg(count("*").alias("lines"), F.min("line_no").alias("first_line"))
    )
    line_counts = materialize(line_counts).frame
    # Attribute each edge's first occurrence to the first file that contains it. All other occurrences are duplicates.
    first_occurrences = (
        line_counts.where(kind == "edge")
        .groupBy("src", "dst")
        .agg(F.min("file_name").alias("file_name"))
        .selectExpr("file_name", "'debut' AS kind", "1 AS lines")
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    return (
        line_counts.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                count_lines_if(kind == name).alias(f"{name}_lines")
                for name in ("comment", *_INVALID_LINE_CLASSES, "edge")
            ),
            count_lines_if(col("src") == col("dst")).alias("self_loops"),
            (count_lines_if(kind == "edge") - count_lines_if(kind == "debut")).alias(
                "repeated_edges"
            ),
            F.min(when(kind.isin(*_INVALID_LINE_CLASSES), col("first_line"))).alias(
                "first_bad_line"
            ),
        )
    )
