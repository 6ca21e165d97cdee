"""Pack documents by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into chunks of the maximum sequence length, and the remainder into one chunk per set bit of its
length. Every chunk is its own sequence, so sequences need no padding and never cross document boundaries. Sequences of
equal length form a bucket, which is divided into batches with a fixed number of tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from arcwalk.llm.arrays import to_binary_array, lengths_to_offsets
from arcwalk.llm.tasks import Columns, map_partitions, slices
from arcwalk.llm.tokens import SLICE_BYTES, encoder
from arcwalk.plans.joins import lookup
from arcwalk.plans.ordering import with_offset
from arcwalk.plans.scratch import materialize

_CHUNK_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY, place_in_task BIGINT"
_POSITION_BITS = 48


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``, ``batch`` and ``ids``.
    ``end_id`` is appended to each document's tokens. ``ids`` holds the sequence's tokens, beginning at ``start``, as
    little-endian unsigned 32-bit integers. ``sequence_id`` is log2(length) * 2**48 plus the sequence's contiguous,
    zero-based index in its bucket. Every ``batch`` except a bucket's last has exactly ``batch_tokens`` tokens.

    All rows are packed, including duplicates and rows with a null id. A null or empty text produces one sequence
    containing only ``end_id``. Tokens are materialized once, and assigning sequence ids does not shuffle them. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_sizes: Counter[int] = Counter()
        for rows in (
            batch_slice
            for batch in batches
            for batch_slice in slices(batch, SLICE_BYTES)
        ):
            token_ids, token_counts = encoder(tokenizer_path).encode(rows["text"])
            token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            doc_indices, lengths = _split_into_chunks(token_counts, max_length)
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(token_ids.astype("<u4", copy=False), offsets),
                "place_in_task": _assign_bucket_positions(lengths, bucket_sizes),
            }

    chunks = map_partitions(
        docs.select("doc_id", "text"), tokenize_and_chunk, _CHUNK_SCHEMA
    ).withColumn("task", spark_partition_id())
    materialized_chunks = materialize(chunks).frame
    partition_counts = materialize(
        materialized_chunks.groupBy("length", "task").count()
    )
    partition_offsets = materialize(
        with_offset(
            partition_counts.frame, ["task"], by=["length"], weight="count"
        ).drop("count")
    )
    return lookup(
        materialized_chunks, partition_offsets, ["length", "task"]
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        f"shiftleft(bigint(bit_count(length - 1)), {_POSITION_BITS}) + offset + place_in_task AS sequence_id",
        f"(offset + place_in_task) * length div {batch_tokens} AS batch",
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the result of :func:`pack` to a new Parquet table partitioned by ``length``."""
    sequences.write.partitionBy("length").parquet(path)


def _split_into_chunks(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk, ordered longest first within each document."""
    sizes = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // sizes
    chunk_counts[:, 1:] &= 1
    doc_idx, size_idx = np.nonzero(chunk_counts)
    return np.repeat(doc_idx, chunk_counts[doc_idx, size_idx]), np.repeat(
        sizes[size_idx], chunk_counts[doc_idx, size_idx]
    )


def _assign_bucket_positions(
    lengths: np.ndarray, bucket_sizes: Counter[int]
) -> np.ndarray:
    """Assign each chunk the next position in the bucket for its length, updating ``bucket_sizes`` in place."""
    positions = np.empty_like(lengths)
    for length, count in zip(*np.unique_counts(lengths)):
        positions[lengths == length] = bucket_sizes[length] + np.arange(count)
        bucket_sizes[length] += count
    return positions
