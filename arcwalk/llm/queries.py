"""Queries that run the text operators with production settings on the tables in a data directory.

Each query is a function of ``(spark, data_dir)``. When an operator outputs text or tokens, its query returns counts
and digests of that output. Constants ending in ``_SQL`` are DuckDB reference queries for the columns that must match
exactly.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size

from arcwalk.llm import chat
from arcwalk.llm.credentials import STRONG_KINDS, find_secrets
from arcwalk.llm.mixing import Mixture
from arcwalk.llm.near_duplicates import group_near_duplicates
from arcwalk.llm.packing import pack
from arcwalk.llm.personal_data import SEED_KINDS, PersonalData
from arcwalk.llm.quality import assess_quality, fit_quality_model
from arcwalk.llm.repeats import remove_repeats
from arcwalk.llm.spans import format_spans, filter_spans_by_kind
from arcwalk.llm.tasks import Columns, map_partitions, slices
from arcwalk.llm.tokens import token_count
from arcwalk.llm.toxicity import ToxicityModel
from arcwalk.llm.vector_search import quantize, top_inner_products
from arcwalk.sources.tables import table_path

END_OF_DOCUMENT_ID = 2
_DIGESTS_PER_BATCH = 1024


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the vocabulary file used for packing. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def build_balanced_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture with the corpus's token count, near-uniform source weights and at most two epochs per source."""
    return Mixture.plan(
        docs,
        target_entropy=0.999,
        max_epochs=2.0,
        tokens=token_count(vocabulary_path()),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS place, vec_id,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.place, q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.place <> c.place
)
SELECT query_id, (row_number() OVER (PARTITION BY place ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantized inner product for each vector whose ID is a multiple of 50."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors, col("vec_id") % 50 == 0, k=5)


DOCUMENT_QUALITY_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT place, unnest(range(1, len(words) - 3)) AS first,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM texts
), repeats AS (
    SELECT place, count(DISTINCT first + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1), range(5) AS steps(step)
    GROUP BY place
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (place)
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and a model fitted to ``labels.quality``."""
    docs = read(spark, data_dir, "documents")
    quality_df = assess_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, "labels"))
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


LEAKED_SECRETS_SQL = r"""
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(body, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([\w+/.=-]+)', 1),
           lambda value: length(value) >= 8)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 16)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 32)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and credential fragments detected in each document."""
    return _build_span_report(
        find_secrets(read(spark, data_dir, "documents")), STRONG_KINDS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 400 bytes or more that are duplicated in the corpus."""
    return remove_repeats(read(spark, data_dir, "documents"), min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return chat.format_conversations(
        read(spark, data_dir, "conversations"), chat.build_instruction_template()
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training schedule for :func:`build_balanced_mixture`, with one row each time a document is sampled."""
    return build_balanced_mixture(read(spark, data_dir, "documents")).schedule()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking documents that share 80% of their word bigrams."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored_df = ToxicityModel.fit(docs, labels.where(~is_held_out)).score(docs)
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "evidence",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into sequences whose lengths are powers of two, up to 4,096 tokens."""
    sequences = pack(
        read(spark, data_dir, "documents"), vocabulary_path(), end_id=END_OF_DOCUMENT_ID
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's addresses, card and phone numbers, and the identifiers inferred from their patterns."""
    return _build_span_report(
        PersonalData.find(read(spark, data_dir, "documents")).spans(), SEED_KINDS
    )


def audit_formatting(turns: DataFrame, *, turns_per_part: int = 2048) -> DataFrame:
    """Format conversations, then parse the output to compute digests of all turns and of the text in loss spans.

    Hashing is sequential, so the parts of a long conversation are streamed in order through a single task.
    """
    formatted_df = chat.format_conversations(
        turns, chat.build_instruction_template(), turns_per_part=turns_per_part
    )
    multipart_df = (
        formatted_df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_partitions(
        formatted_df.where("whole").union(multipart_df),
        _digest_batches,
        "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
        " formatted_chars BIGINT",
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parts = (
        row for batch in batches for rows in slices(batch) for row in rows.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield {name: [row[name] for row in chunk] for name in chunk[0]}


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in chat.parse_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = chat.unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _build_span_report(spans_df: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """Return each document's span count per base kind, a digest of those spans, and all spans as a string."""
    spans = col("spans")
    counts = (
        size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256)
    return spans_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
