"""Exact substring deduplication, using a suffix radix sort whose depth is limited to the minimum passage length.

Shuffling one record per suffix would move many times the size of the corpus. Instead, the most significant digit of
a suffix is its anchor (minimizer): the substring of its window with the smallest hash, plus that substring's offset
in the window. Equal windows have equal anchors, and adjacent suffixes usually share an anchor, so they are shuffled
together as one text segment.

1. The first pass counts anchors without shuffling text. A suffix with a unique anchor cannot have a duplicate.
2. The remaining segments are partitioned by anchor, and their suffixes are sorted bytewise to the full depth.
3. A bucket too large for one task is salted and sorted in pieces. Its distinct segments are then split into shorter
   ones for another pass, where the bytes shared by all suffixes of a segment form a longer key and a smaller bucket.

Hashes only determine which suffixes are compared. Window equality is always checked on the bytes themselves.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from arcwalk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from arcwalk.llm.documents import ROW_KEY, join_on_row_key, row_key
from arcwalk.llm.suffixes import ngram_hashes, minimizers, find_duplicate_suffixes
from arcwalk.llm.tasks import (
    Columns,
    apply_arrow_udf,
    batch_to_columns,
    map_groups,
    map_partitions,
    slices,
)
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import MaterializedTable, materialize

# A segment holds `suffixes` consecutive suffixes from byte `start`; `lead` is the anchor's offset in the first one.
_SEGMENT_SCHEMA = "key_id BIGINT, key_hash BIGINT, start BIGINT, suffixes INT, lead INT"
_WINDOWS_PER_STEP = 1 << 17
_SEGMENTS_PER_BATCH = 4096
_NARROWING_FACTOR = 8


def remove_repeats(
    docs: DataFrame, *, min_bytes: int = 400, bucket_rows: int = 1024
) -> DataFrame:
    """Remove duplicate passages, returning each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position in any row. All occurrences are removed, including overlapping ones. ``spans`` are the maximal removed
    ranges, end exclusive. ``kept`` is binary because a span boundary may split a multibyte character. ``bucket_rows``
    roughly limits how many segments of a bucket one task sorts; it affects the execution plan, not the result.

    Null text is treated as empty. Rows are treated as separate documents regardless of ID, so duplicate rows count as
    repeats of each other. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or bucket_rows < 4:
        raise ValueError("min_bytes must be positive and bucket_rows at least 4")
    texts = docs.select(
        *row_key(),
        "doc_id",
        coalesce(col("text"), lit("")).cast("binary").alias("text"),
    )
    spans_table = _SuffixSort(min_bytes, bucket_rows).repeated_spans(
        texts.drop("doc_id")
    )
    spans = coalesce("spans", array().cast(spans_table.frame.schema["spans"].dataType))
    return join_on_row_key(texts, spans_table, "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        apply_arrow_udf(_remove_spans, "BINARY", "text", spans).alias("kept"),
    )


@dataclass(frozen=True)
class _SuffixSort:
    depth: int
    bucket_rows: int

    @property
    def anchor_bytes(self) -> int:
        """The anchor length: long enough to rarely match unrelated text, short enough to keep segments long."""
        return max(1, self.depth // 4)

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.depth - self.anchor_bytes + 1

    def repeated_spans(self, texts: DataFrame) -> MaterializedTable:
        """Return the merged duplicate ``spans`` for each row key that has any."""
        anchored = materialize(
            map_partitions(texts, self._anchor, f"{_SEGMENT_SCHEMA}, bucket BIGINT")
        )
        segments = collect_set(
            struct("start", "suffixes", "lead", "bucket", "pieces")
        ).alias("segments")
        candidates = materialize(self._shared(anchored).groupBy(*ROW_KEY).agg(segments))
        anchored.discard()
        schema = f"{_SEGMENT_SCHEMA}, bucket BIGINT, pieces BIGINT, bytes BINARY, copy BIGINT"
        segments_df = map_partitions(
            join_on_row_key(texts, candidates), self._cut, schema
        )
        passes = [
            self._sort(
                segments_df.withColumn("copy", xxhash64("copy", spark_partition_id()))
            )
        ]
        band_width = self.leads
        while passes[-1].metrics["unsettled"]:
            band_width = max(1, band_width // _NARROWING_FACTOR)
            narrowed = materialize(
                self._narrow(passes[-1].frame.where("bytes IS NOT NULL"), band_width)
            )
            passes.append(self._sort(self._shared(narrowed)))
            narrowed.discard()
        duplicates_df = functools.reduce(
            DataFrame.union, (result.frame.where("bytes IS NULL") for result in passes)
        )
        spans = materialize(self._merge(duplicates_df))
        for table in (candidates, *passes):
            table.discard()
        return spans

    def _anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Group the suffixes of each text into segments, using the anchor hash as ``bucket``."""
        for rows in (chunk for batch in batches for chunk in slices(batch)):
            data, offsets = flatten_bytes(rows["text"])
            text_bounds = np.concatenate([offsets, offsets - self.depth + 1])
            for base in range(0, len(data) - self.depth + 1, _WINDOWS_PER_STEP):
                hashes = ngram_hashes(
                    data[base : base + _WINDOWS_PER_STEP + self.depth - 1],
                    self.anchor_bytes,
                )
                anchors = minimizers(hashes, self.leads)
                splits = np.union1d(
                    run_offsets(anchors), np.clip(text_bounds - base, 0, len(anchors))
                )
                row_idx = np.searchsorted(offsets, base + splits[:-1], side="right") - 1
                in_bounds = base + splits[:-1] + self.depth <= offsets[row_idx + 1]
                starts, row_idx = splits[:-1][in_bounds], row_idx[in_bounds]
                yield {
                    **{name: rows[name].take(row_idx) for name in ROW_KEY},
                    "start": base + starts - offsets[row_idx],
                    "suffixes": np.diff(splits)[in_bounds],
                    "lead": anchors[starts] - starts,
                    "bucket": hashes[anchors[starts]].view(np.int64),
                }

    def _shared(self, segments: MaterializedTable) -> DataFrame:
        """Keep segments that share a bucket with another, adding the number of ``pieces`` to split the bucket into."""
        sizes = segments.frame.groupBy("bucket").count().where("count > 1")
        buckets = materialize(
            sizes.select(
                "bucket", ceil(col("count") / self.bucket_rows).alias("pieces")
            )
        )
        return lookup(segments.frame, buckets, ["bucket"])

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract each segment's ``bytes``. ``copy`` numbers duplicate rows, as a salt to spread them across pieces."""
        key_counts: Counter[int] = Counter()
        for rows in (chunk for batch in batches for chunk in slices(batch)):
            copy_numbers = np.zeros(rows.num_rows, np.int64)
            for i, key in enumerate(rows["key_hash"].to_pylist()):
                copy_numbers[i] = key_counts[key] = key_counts[key] + 1
            data, offsets = flatten_bytes(rows["text"])
            segments = pa.RecordBatch.from_struct_array(rows["segments"].flatten())
            parent_idx = segment_ids(pc.list_value_length(rows["segments"]).to_numpy())
            for base in range(0, len(parent_idx), _SEGMENTS_PER_BATCH):
                segment_batch, row_idx = (
                    segments.slice(base, _SEGMENTS_PER_BATCH),
                    parent_idx[base : base + _SEGMENTS_PER_BATCH],
                )
                lengths = segment_batch["suffixes"].to_numpy() + self.depth - 1
                segment_bytes = data[
                    concat_ranges(
                        offsets[row_idx] + segment_batch["start"].to_numpy(), lengths
                    )
                ]
                yield {
                    **{name: rows[name].take(row_idx) for name in ROW_KEY},
                    **batch_to_columns(segment_batch),
                    "bytes": to_binary_array(
                        segment_bytes, lengths_to_offsets(lengths)
                    ),
                    "copy": copy_numbers[row_idx],
                }

    def _sort(self, segments: DataFrame) -> MaterializedTable:
        """Return runs of duplicate suffixes (null ``bytes``) and segments needing another pass (non-null ``bytes``)."""
        salt = pmod(xxhash64(*ROW_KEY, "start", "copy"), col("pieces"))
        salted_df = segments.withColumn("cell", xxhash64("bucket", salt)).drop(
            "bucket", "copy"
        )
        result_df = map_groups(
            salted_df,
            "cell",
            self._sort_cells,
            f"{_SEGMENT_SCHEMA}, bytes BINARY, copy BIGINT",
        )
        return materialize(result_df, unsettled=F.count("bytes"))

    def _sort_cells(self, rows: pa.RecordBatch, cell_offsets: np.ndarray) -> Columns:
        start, count, lead = (
            rows[name].to_numpy() for name in ("start", "suffixes", "lead")
        )
        cell_ids = segment_ids(np.diff(cell_offsets))
        # Identical segments are full duplicates of each other, so only one representative needs to be sorted.
        uniques = np.unique_all(
            cell_ids * rows.num_rows
            + rows["bytes"].dictionary_encode().indices.to_numpy()
        )
        is_duplicate = uniques.counts[uniques.inverse_indices] > 1
        distinct_idx = uniques.indices
        needs_sort = (segment_sums(~is_duplicate, cell_offsets) > 0) & (
            np.bincount(cell_ids[distinct_idx]) > 1
        )
        sort_idx = distinct_idx[needs_sort[cell_ids[distinct_idx]]]

        data, offsets = flatten_bytes(rows["bytes"].take(sort_idx))
        first_digits = concat_ranges(
            cell_ids[sort_idx] * self.leads - lead[sort_idx], count[sort_idx]
        )
        matches = np.sort(
            find_duplicate_suffixes(
                data,
                concat_ranges(offsets[:-1], count[sort_idx]),
                first_digits,
                self.depth,
            )
        )
        runs = run_offsets(matches - np.arange(len(matches)))
        segment_idx = np.searchsorted(offsets, matches[runs[:-1]], side="right") - 1

        pending_idx = distinct_idx[rows["pieces"].to_numpy()[distinct_idx] > 1]
        full_segment_idx = np.concatenate([np.flatnonzero(is_duplicate), pending_idx])
        row_idx = np.concatenate([sort_idx[segment_idx], full_segment_idx])
        next_pass_idx = pa.array(
            row_idx, mask=np.arange(len(row_idx)) < len(row_idx) - len(pending_idx)
        )
        return {
            **{name: rows[name].take(row_idx) for name in ROW_KEY},
            "start": np.concatenate(
                [
                    start[sort_idx[segment_idx]]
                    + matches[runs[:-1]]
                    - offsets[segment_idx],
                    start[full_segment_idx],
                ]
            ),
            "suffixes": np.concatenate([np.diff(runs), count[full_segment_idx]]),
            "lead": rows["lead"].take(next_pass_idx),
            "bytes": rows["bytes"].take(next_pass_idx),
            "copy": rows["cell"].take(next_pass_idx),
        }

    def _narrow(self, segments: DataFrame, band_width: int) -> DataFrame:
        """Split segments where ``lead`` crosses a multiple of ``band_width``, and rebucket them by shared substring."""
        bands = expr(
            f"explode(sequence((lead - suffixes + 1) div {band_width} * {band_width}, lead, {band_width}))"
        )
        banded_df = segments.withColumn("low", bands).selectExpr(
            "*",
            f"least(low + {band_width}, {self.leads}) - 1 AS high",
            "least(lead, high) AS first_lead",
            "first_lead - greatest(lead - suffixes + 1, low) + 1 AS kept",
        )
        return banded_df.selectExpr(
            *ROW_KEY,
            "start + lead - first_lead AS start",
            "int(kept) AS suffixes",
            "int(first_lead) AS lead",
            f"substring(bytes, lead - first_lead + 1, kept + {self.depth} - 1) AS bytes",
            f"xxhash64(low, substring(bytes, lead - low + 1, {self.depth} + low - high)) AS bucket",
            "copy",
        )

    def _merge(self, runs: DataFrame) -> DataFrame:
        intervals = runs.groupBy(*ROW_KEY, "start").agg(
            expr(f"start + max(suffixes) + {self.depth} - 1 AS end")
        )
        window = Window.partitionBy(*ROW_KEY).orderBy("start")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn("after_gap", col("start") > prev_max_end)
            .withColumn("span", count_if("after_gap").over(window))
            .groupBy(*ROW_KEY, "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    counts = pc.list_value_length(spans).to_numpy()
    flat_spans = spans.flatten()
    starts, ends = (
        flat_spans.field(name).to_numpy() + np.repeat(offsets[:-1], counts)
        for name in ("start", "end")
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return to_binary_array(
        data[keep_mask],
        offsets
        - lengths_to_offsets(segment_sums(ends - starts, lengths_to_offsets(counts))),
    )
