"""Vectorized word splitting and n-gram hashing, with 64-bit hashes that are deterministic across tasks."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from arcwalk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    uint64_windows,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation.encode()
_ALL_BITS = np.uint64(2**64 - 1)


def byte_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Words:
    """The UTF-8 ``data`` of a batch of newline-terminated texts, and the byte ranges of their words.

    Text ``i`` spans the bytes ``text_bounds[i]:text_bounds[i + 1]`` and the words ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, *, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts on ``separators``, which must include the newline. ``lower`` lowercases ASCII letters only."""
        data, text_bounds = flatten_bytes(texts)
        data = np.insert(data, text_bounds[1:], ord("\n"))
        text_bounds = text_bounds + np.arange(len(text_bounds))
        if lower:
            data = np.frombuffer(data.tobytes().lower(), np.uint8)
        boundaries = np.flatnonzero(np.diff(byte_isin(data, separators), prepend=True))
        starts = boundaries[::2].copy()
        return cls(
            data,
            text_bounds,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        chunks = uint64_windows(self.data)
        word_hashes = (
            mix64(_keep_leading_bytes(chunks[self.starts], lengths))
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = _keep_leading_bytes(
            chunks[self.starts[word_idx] + byte_offsets],
            lengths[word_idx] - byte_offsets,
        )
        word_hashes[long_words] += segment_sums(
            mix64(mix64(tails) + byte_offsets.astype(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return word_hashes

    def windows(
        self, size: int, *, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of ``size`` words in text order, and the n-gram count per text.

        With ``keep_short``, a text with at least one but fewer than ``size`` words gives one n-gram of all its words.
        """
        counts = self.counts
        padded_starts = self.bounds[:-1] + size * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + size * (len(counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes()
        ngram_hashes = np.zeros(len(padded) - size, np.uint64)
        for offset in range(size):
            ngram_hashes = mix64(
                ngram_hashes + padded[offset : offset + len(ngram_hashes)]
            )
        ngram_counts = np.maximum(counts - size + 1, (counts > 0) & keep_short)
        return ngram_hashes[concat_ranges(padded_starts, ngram_counts)], ngram_counts


def _keep_leading_bytes(chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return chunks & (_ALL_BITS >> (8 * np.maximum(8 - lengths, 0)).astype(np.uint64))
