"""Run NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from arcwalk import filesystem
from arcwalk.llm.arrays import run_offsets
from arcwalk.plans.scratch import scratch_path

Columns = Mapping[str, Any]

# Kernels allocate tens of bytes per byte of text, so this limit keeps their working set small and cache-friendly.
_SLICE_BYTES = 1 << 19
_ROW_BYTES = 64


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Return a batch's columns keyed by name."""
    return dict(zip(batch.column_names, batch.columns))


def slices(batch: pa.RecordBatch, size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about ``size`` bytes of string data each. Oversized rows are never split."""
    row_bytes = np.full(batch.num_rows, _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(run_offsets(np.cumsum(row_bytes) // size)):
        yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns keyed by name that match ``schema``."""
    _distribute_library(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of ``df``, one non-empty slice at a time."""
    return map_partitions(
        df,
        lambda batches: (func(chunk) for batch in batches for chunk in slices(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and call ``func`` with slices of complete groups and their group offsets.

    Unlike ``applyInArrow``, this handles many small groups in one call. The caller must bound the group size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_group = None
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            rows = (
                chunk
                if pending_group is None
                else pa.concat_batches([pending_group, chunk])
            )
            offsets = run_offsets(rows[key].to_numpy())[:-1]
            if offsets[-1]:
                yield func(rows.slice(0, offsets[-1]), offsets)
            pending_group = rows.slice(offsets[-1])
        if pending_group is not None:
            yield func(pending_group, np.array([0, pending_group.num_rows]))

    return map_partitions(df.repartition(key).sortWithinPartitions(key), run, schema)


def apply_arrow_udf(
    func: Callable[..., Any],
    result_type: str,
    *columns: Column | str,
    size: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing it slices of ``columns`` as Arrow arrays."""
    _distribute_library(SparkSession.active().sparkContext)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        results = [
            pa.array(func(*chunk.columns), arrow_type) for chunk in slices(batch, size)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, result_type)(*columns)


@functools.cache
def _distribute_library(context: SparkContext) -> None:
    """Ship the library's source files to the executors via shared storage, so they do not need it installed."""
    spark = SparkSession.active()
    package = __name__.partition(".")[0]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(resources.files(package), package):
            zip_file.writestr(name, source)
    fs, path = filesystem.resolve_hadoop_path(
        spark, f"{scratch_path(spark, package)}.zip"
    )
    stream = fs.create(path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(path).toString())


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
