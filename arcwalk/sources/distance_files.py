"""Read and write distance tables as text files."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split, translate

from arcwalk.functions.formats import TARGET_KEYED, format_distance_line
from arcwalk.sources.sinks import publish, write_text

_FIELDS = ("dst", "src", "distance")
_PAIRS_PER_CHUNK = 500_000
_LINES_PER_ROW = 10_000


def write_distances(
    distances: DataFrame,
    path: str,
    layout: str = TARGET_KEYED,
    *,
    single_file: bool = False,
    overwrite: bool = False,
) -> None:
    """Write one line per pair, target first: ``(dst,(src,distance))`` or ``((dst,src),distance)``.

    With ``single_file``, each task packs its pairs into dictionary-encoded chunks that are shuffled to one writer.
    """
    if not single_file:
        write_text(
            distances.select(format_distance_line(layout)), path, overwrite=overwrite
        )
        return
    fields = distances.select(
        *(col(name).cast("string").cast("binary") for name in _FIELDS)
    )
    chunks = fields.mapInArrow(_pack_pairs, "chunk BINARY").repartition(1)
    lines = chunks.mapInArrow(partial(_format_lines, layout), "lines BINARY").select(
        col("lines").cast("string")
    )
    publish(distances.sparkSession, path, lines.write.text, overwrite=overwrite)


def read_distances(spark: SparkSession, path: str) -> DataFrame:
    """Read distances between numeric ids, in either layout."""
    fields = spark.read.text(path).select(
        split(translate("value", "()", ""), ",").alias("field")
    )
    return fields.selectExpr(
        "bigint(field[1]) AS src",
        "bigint(field[0]) AS dst",
        "int(field[2]) AS distance",
    )


def _pack_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_batches, pair_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        pair_count += batch.num_rows
        if pair_count >= _PAIRS_PER_CHUNK:
            yield _encode_chunk(buffered_batches)
            buffered_batches, pair_count = [], 0
    if pair_count:
        yield _encode_chunk(buffered_batches)


def _encode_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Serialize batches into one compressed row containing each field's dictionary and delta-encoded indices."""
    table = pa.Table.from_batches(batches)
    fields = [
        column.combine_chunks().dictionary_encode(null_encoding="encode")
        for column in table.columns
    ]
    field_indices = [field.indices.to_numpy() for field in fields]
    sort_order = np.argsort(field_indices[0].astype(np.int64) << 32 | field_indices[1])
    deltas = [
        np.diff(indices[sort_order], prepend=np.int32(0)) for indices in field_indices
    ]
    # Zigzag-encode the deltas and split them into byte planes. The result is mostly zero runs, which compress well.
    byte_planes = [
        ((delta << 1) ^ (delta >> 31)).view(np.uint8).reshape(-1, 4).T.ravel()
        for delta in deltas
    ]
    arrays = [
        pa.ListArray.from_arrays([0, len(arr)], arr)
        for arr in (*(f.dictionary for f in fields), *byte_planes)
    ]
    encoded = pa.record_batch(
        arrays, [*_FIELDS, *(f"{name}_steps" for name in _FIELDS)]
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
        writer.write_batch(encoded)
    return pa.record_batch({"chunk": [sink.getvalue().to_pybytes()]})


def _format_lines(
    layout: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode chunks into rows of newline-separated output lines. The writer adds each row's trailing newline."""
    prefix, *separators = layout.encode().split(b"%s")
    for chunk in (chunk for batch in batches for chunk in batch["chunk"]):
        encoded = pa.ipc.open_stream(chunk.as_buffer()).read_next_batch()
        parts = [
            part
            for name, sep in zip(_FIELDS, separators, strict=True)
            for part in (_decode_field(encoded, name), sep)
        ]
        lines = pc.binary_join_element_wise(prefix, *parts, b"").fill_null(b"")
        rows = pa.ListArray.from_arrays(
            [*range(0, len(lines), _LINES_PER_ROW), len(lines)], lines
        )
        yield pa.record_batch({"lines": pc.binary_join(rows, b"\n")})


def _decode_field(encoded: pa.RecordBatch, name: str) -> pa.Array:
    zigzag_deltas = (
        np.stack(encoded[f"{name}_steps"].values.to_numpy().reshape(4, -1), axis=1)
        .ravel()
        .view(np.int32)
    )
    return (
        encoded[name]
        .values.cast(pa.binary())
        .take(np.cumsum((zigzag_deltas >> 1) ^ -(zigzag_deltas & 1)))
    )
