"""Output sinks for text, single numbers and Parquet.

By default, a sink fails if the path exists. With ``overwrite``, it writes to a sibling staging directory and swaps
it in once the write succeeds. The previous output is kept as ``_<name>.replaced-<id>``; nothing is deleted.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from arcwalk import filesystem


def check_output_paths(
    spark: SparkSession, *paths: str, overwrite: bool = False
) -> None:
    """Raise ``FileExistsError`` if any path exists, unless ``overwrite`` is set. Jobs call this to fail fast."""
    if overwrite:
        return
    for path in paths:
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} already exists; choose another output or ask to overwrite it"
            )


def publish(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], None],
    *,
    overwrite: bool = False,
) -> None:
    """Write a directory to ``path`` using ``write_fn``, staging it first when replacing existing output."""
    check_output_paths(spark, path, overwrite=overwrite)
    if not overwrite or not filesystem.exists(spark, path):
        write_fn(path)
        return
    parent, name = posixpath.split(path.rstrip("/"))
    write_id = uuid.uuid4().hex[:12]
    staging_path = posixpath.join(parent, f"_{name}.pending-{write_id}")
    write_fn(staging_path)
    filesystem.rename(
        spark, path, posixpath.join(parent, f"_{name}.replaced-{write_id}")
    )
    filesystem.rename(spark, staging_path, path)


def sort_for_output(
    df: DataFrame, *sort_columns: Column | str, single_file: bool = False
) -> DataFrame:
    """Sort rows so that the output is globally ordered when part files are read in file name order."""
    return (
        df.repartition(1).sortWithinPartitions(*sort_columns)
        if single_file
        else df.orderBy(*sort_columns)
    )


def write_text(
    lines: DataFrame, path: str, *, single_file: bool = False, overwrite: bool = False
) -> None:
    """Write one string column as text. ``single_file`` shuffles to one partition, so use it only for small results."""
    output_df = lines.repartition(1) if single_file else lines
    publish(lines.sparkSession, path, output_df.write.text, overwrite=overwrite)


def write_parquet(
    df: DataFrame, path: str, *partition_columns: str, overwrite: bool = False
) -> None:
    """Write a DataFrame as Parquet, partitioned by ``partition_columns`` if given."""
    writer = df.write.partitionBy(*partition_columns) if partition_columns else df.write
    publish(df.sparkSession, path, writer.parquet, overwrite=overwrite)


def write_number(
    spark: SparkSession, number: int, path: str, *, overwrite: bool = False
) -> None:
    """Write a number as a single line of text in the output directory."""
    write_text(
        spark.range(1, numPartitions=1).select(lit(str(number))),
        path,
        overwrite=overwrite,
    )


def read_number(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_number` as a single row with a ``value`` column."""
    return spark.read.text(path).select(col("value").cast("long"))
