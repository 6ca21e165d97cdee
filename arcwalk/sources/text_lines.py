"""Read and write plain or compressed text files as DataFrames with one row per line.

A large file may be stored as part files in a ``file_name=<name>`` partition directory. :func:`read_lines` treats that
directory as one file with that name, which allows parallel reads and writes even with gzip compression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from arcwalk.plans.scratch import materialize

# Extensions of unsplittable compression formats, where a single task must decompress the whole file.
_UNSPLITTABLE_EXTENSIONS = (".gz", ".deflate", ".lz4", ".snappy", ".zst")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 lines from a file, directory or glob into ``file_name`` (base name) and ``line_text``.

    Lines are rebalanced if the input has unsplittable files and they number at most half the default parallelism.
    """
    lines = spark.read.text(path)
    if "file_name" in lines.columns:
        lines = spark.read.schema("value STRING, file_name STRING").text(path)
    else:
        lines = lines.withColumn(
            "file_name", _url_decode_file_name("_metadata.file_name")
        )
    lines = lines.selectExpr("file_name", "value AS line_text")
    unsplittable_count = sum(
        name.endswith(_UNSPLITTABLE_EXTENSIONS) for name in lines.inputFiles()
    )
    needs_rebalance = (
        0 < unsplittable_count <= spark.sparkContext.defaultParallelism // 2
    )
    return lines.hint("rebalance", "line_text") if needs_rebalance else lines


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unpartitioned files into ``file_name``, ``line_no`` (1-based within each file) and ``line_text``."""
    numbered_lines = _read_with_line_numbers(
        spark, path, Window.partitionBy("file_path").orderBy("file_block_start")
    )
    return numbered_lines.select(
        _url_decode_file_name("file_name").alias("file_name"), "line_no", "line_text"
    )


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Read part files in file name order as one document with ``line_no`` (1-based) and ``line_text``."""
    return _read_with_line_numbers(
        spark, path, Window.orderBy("file_path", "file_block_start")
    ).drop("file_name")


def unpack_lines(lines: DataFrame, path: str, *, compression: str = "none") -> None:
    """Write ``line_text`` as text files partitioned by ``file_name``. Line order is not guaranteed."""
    lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        path, compression=compression
    )


def _read_with_line_numbers(
    spark: SparkSession, path: str, window: WindowSpec
) -> DataFrame:
    """Number the lines within each input split, then add a per-split offset from the cumulative line count."""
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        *(f"_metadata.{name}" for name in (*split_keys, "file_name")),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets = materialize(
        split_stats.select(
            *split_keys, (F.sum("lines").over(window) - col("last")).alias("shift")
        )
    )
    return lines.join(offsets.hinted, split_keys).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def _url_decode_file_name(column_name: str) -> Column:
    """Decode the URL-encoded file name reported by Spark, preserving literal plus signs."""
    return url_decode(replace(column_name, lit("+"), lit("%2B")))
