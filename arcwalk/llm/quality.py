"""Filter documents by quality using two heuristic rules and gradient-boosted trees over full-text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from arcwalk.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from arcwalk.llm.boosting import Forest, fit_forest
from arcwalk.llm.documents import sample_labelled_docs
from arcwalk.llm.tasks import Columns, apply_arrow_udf, map_slices
from arcwalk.llm.words import Words, byte_isin

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_REPEAT_WINDOW = 5

# Maps each statistic to the characters it counts.
_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in STATISTICS)

# Each feature is (numerator, denominator, monotonic constraint). With -1, a higher value never increases the score.
# Order matters: when two features give equally good splits, the trees choose the earlier one.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 50_000,
) -> Forest:
    """Train a classifier on at most ``max_examples`` documents whose ``label`` is 1 (high quality) or 0 (low quality).

    Only their statistics are collected to the driver. If either class is missing, the model accepts every text.
    """
    examples = map_slices(
        sample_labelled_docs(docs, labels, label, max_examples),
        lambda rows: {
            "doc_id": rows["doc_id"],
            "label": rows["label"],
            **_compute_text_statistics(rows["text"]),
        },
        f"doc_id BIGINT, label INT, {_STATISTICS_SCHEMA}",
    )
    table = examples.toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        return Forest.constant(np.inf)
    features = _build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    return fit_forest(features, targets, [constraint for *_, constraint in FEATURES])


def assess_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, the model's ``score`` and ``kept`` for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a 5-gram that repeats within the text. A text fails the base rules if it
    has fewer than ten words or over 20% repeated words. It is kept if it passes them and scores at least ``min_score``.

    Rows are scored independently, regardless of id. A null or empty text gets 0 for every statistic and is not kept.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _assessment_column(model, min_score).alias("found")
    ).select("doc_id", "found.*")


def filter_by_quality(
    docs: DataFrame, model: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`assess_quality` marks as ``kept``, with all their columns."""
    return docs.where(_assessment_column(model, min_score)["kept"])


def _assessment_column(model: Forest, min_score: float) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        stats = _compute_text_statistics(texts)
        word_counts = stats["n_words"]
        base_failed = (word_counts < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * word_counts
        )
        score = model.predict(_build_feature_matrix(stats))
        assessment = {
            "base_failed": base_failed,
            "score": score,
            "kept": ~base_failed & (score >= min_score),
        }
        return pa.record_batch({**stats, **assessment}).to_struct_array()

    result_type = (
        f"STRUCT<{_STATISTICS_SCHEMA}, base_failed BOOLEAN, score DOUBLE, kept BOOLEAN>"
    )
    return apply_arrow_udf(assess, result_type, "text")


def _build_feature_matrix(stats: Columns) -> np.ndarray:
    return np.column_stack(
        [
            stats[name] / np.maximum(stats[denom] if denom else 1, 1)
            for name, denom, _ in FEATURES
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    continuation_bytes = segment_sums(words.data & 0xC0 == 0x80, words.text_bounds)
    line_counts, distinct_line_counts = _count_lines(words)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.bounds) - continuation_bytes,
        "n_distinct_words": _count_distinct_per_text(
            words.hashes(), segment_ids(words.counts), len(texts)
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": line_counts,
        "n_dup_lines": line_counts - distinct_line_counts,
        **{
            name: segment_sums(byte_isin(words.data, chars.encode()), words.text_bounds)
            for name, chars in _CHARACTER_COUNTS.items()
        },
    }


def _count_distinct_per_text(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the distinct values in each text, comparing only their low 40 bits."""
    keys = np.sort(text_indices << 40 | values.astype(np.int64) & ((1 << 40) - 1))
    return np.bincount(keys[run_start_mask(keys)] >> 40, minlength=num_texts)


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    has_words = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_codes = (
        to_binary_array(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[has_words]
    )
    text_indices = (
        np.searchsorted(words.text_bounds, line_offsets[:-1][has_words], side="right")
        - 1
    )
    return np.bincount(
        text_indices, minlength=len(words.counts)
    ), _count_distinct_per_text(line_codes, text_indices, len(words.counts))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, window_counts = words.windows(_REPEAT_WINDOW)
    keys = hashes + segment_ids(window_counts).astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_start_mask(keys[order]))
    window_starts = concat_ranges(words.bounds[:-1], window_counts)[
        order[np.concatenate([duplicates - 1, duplicates])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[window_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.bounds)
