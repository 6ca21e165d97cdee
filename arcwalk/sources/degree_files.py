"""Read and write degree tables as CSV files sorted by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from arcwalk.sources.sinks import publish, sort_for_output

# Maps each degree table column to its CSV header name.
HEADER = {
    "id": "id",
    "in_degree": "in_edges_(num_followers)",
    "out_degree": "out_edges_(num_following)",
}


def write_degree_csv(
    degrees: DataFrame, path: str, *, single_file: bool = False, overwrite: bool = False
) -> None:
    """Write a degree table, with a header row in every part file."""
    renamed_degrees = degrees.select(*HEADER).toDF(*HEADER.values())
    writer = sort_for_output(
        renamed_degrees, "id", single_file=single_file
    ).write.option("header", True)
    publish(degrees.sparkSession, path, writer.csv, overwrite=overwrite)


def write_one_sided_csv(
    degrees: DataFrame,
    side: str,
    path: str,
    *,
    single_file: bool = False,
    overwrite: bool = False,
) -> None:
    """Write ``id`` and the degree column ``side`` without a header, for vertices where that degree is positive."""
    positive_degrees = degrees.select("id", side).where(col(side) > 0)
    writer = sort_for_output(positive_degrees, "id", single_file=single_file).write
    publish(degrees.sparkSession, path, writer.csv, overwrite=overwrite)


def read_degree_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved degree table, failing on a header mismatch or a non-integer value."""
    schema = ", ".join(f"`{column_name}` BIGINT" for column_name in HEADER.values())
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    ).toDF(*HEADER)
