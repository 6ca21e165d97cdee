"""Helpers for joining results back to document rows and sampling labelled examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from arcwalk.plans.scratch import SizedFrame, materialize

# Ids may be null or duplicated, so the join key combines the id with a content hash. Duplicate rows share a key.
ROW_KEY = ("key_id", "key_hash")
_HASH_RANGE = 1 << 40
# The Bloom filter uses about 32 bits per key, capped at this many 64-bit words.
_MAX_FILTER_WORDS = 1 << 21


def row_key(*extra_cols: str) -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns for a corpus, including any ``extra_cols`` in the content hash."""
    content_hash = xxhash64(
        *(
            expr
            for name in ("doc_id", "text", *extra_cols)
            for expr in (isnull(name), name)
        )
    )
    return [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("key_id"),
        content_hash.alias("key_hash"),
    ]


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct so that their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def join_on_row_key(
    df: DataFrame, results: SizedFrame, how: str = "inner"
) -> DataFrame:
    """Join large rows to the ``results`` for a subset of them on ``ROW_KEY``, with an inner, left, semi or anti join.

    A size-capped, single-hash Bloom filter built from the keys of ``results`` lets most unmatched rows skip the shuffle.
    """
    bit_position = pmod(
        "key_hash", lit(64 * min(results.rows // 2 + 1, _MAX_FILTER_WORDS))
    )
    word_idx = shiftright(bit_position, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_position % 64).cast("int")
    )
    filter_df = results.frame.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(broadcast(filter_df), word_idx == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    joined_df = (
        probed_df.where(may_match)
        .drop(*filter_df.columns)
        .join(results.frame.hint("merge"), list(ROW_KEY), how)
    )
    if how in ("inner", "semi"):
        return joined_df
    return joined_df.unionByName(
        probed_df.where(~may_match).drop(*filter_df.columns), allowMissingColumns=True
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` documents, sampled by a hash of their id.

    Labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the minimum text.
    """
    valid_labels = materialize(
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_hash = pmod(xxhash64("doc_id"), lit(_HASH_RANGE))
    # Prefilter by hash to keep the final sort small regardless of the number of input partitions.
    is_candidate = sample_hash < _HASH_RANGE * (2 * max_examples + 100) / max(
        valid_labels.rows, 1
    )
    sampled_df = (
        valid_labels.frame.where(is_candidate)
        .orderBy(sample_hash, "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
