"""Read and parse edge lists from text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    raise_error,
    split,
    when,
)

from arcwalk.functions.parsing import NUMERIC_FORMAT, LineFormat
from arcwalk.sources.text_lines import read_lines

_PACKED_RECORD_FORMAT = LineFormat(separator="\t")


def parse_edges(
    lines: DataFrame, line_format: LineFormat = NUMERIC_FORMAT, *, strict: bool = True
) -> DataFrame:
    """Parse each edge line into a row of ``file_name``, ``src`` and ``dst``.

    Comments are skipped. Malformed lines fail the job if ``strict``, and are skipped otherwise.
    """
    return _parse_edge_lines(
        lines, line_format, line_format.is_comment(col("line_text")), strict
    )


def parse_packed_edges(lines: DataFrame, *, strict: bool = True) -> DataFrame:
    """Like :func:`parse_edges`, for lines containing multiple space-separated ``src<TAB>dst`` records."""
    records = lines.select(
        "file_name", explode(split("line_text", " ")).alias("line_text")
    )
    return _parse_edge_lines(
        records, _PACKED_RECORD_FORMAT, col("line_text") == "", strict
    )


def classify_lines(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Drop comments, then populate ``src`` and ``dst`` for valid edges and ``line_text`` for malformed lines.

    This lets a single pass over the files feed both an edge table and a quarantine table.
    """
    line = col("line_text")
    malformed = when(
        isnull("src"), _malformed_edge_error().cast("string") if strict else line
    )
    parsed = NUMERIC_FORMAT.with_ends(lines.where(~NUMERIC_FORMAT.is_comment(line)))
    return parsed.select("file_name", "src", "dst", malformed.alias("line_text"))


def split_edges_and_malformed(
    classified_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`classify_lines` into edges and malformed lines."""
    edges = classified_lines.where("line_text IS NULL").select(
        "file_name", "src", "dst"
    )
    malformed = classified_lines.where("line_text IS NOT NULL").select(
        "file_name", "line_text"
    )
    return edges, malformed


def read_edges(
    spark: SparkSession,
    path: str,
    line_format: LineFormat = NUMERIC_FORMAT,
    *,
    strict: bool = True,
) -> DataFrame:
    """Read text files with one edge per line into ``src`` and ``dst``."""
    return parse_edges(read_lines(spark, path), line_format, strict=strict).select(
        "src", "dst"
    )


def _parse_edge_lines(
    lines: DataFrame, line_format: LineFormat, is_ignorable: Column, strict: bool
) -> DataFrame:
    predicate = isnotnull("src")
    if strict:
        predicate = (
            when(predicate, True)
            .when(is_ignorable, False)
            .otherwise(_malformed_edge_error())
        )
    return (
        line_format.with_ends(lines).where(predicate).select("file_name", "src", "dst")
    )


def _malformed_edge_error() -> Column:
    return raise_error(
        concat(lit("malformed edge in "), "file_name", lit(": "), "line_text")
    )
