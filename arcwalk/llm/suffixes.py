"""Kernels for finding duplicate byte windows: content-defined anchors (minimizers) and a depth-limited radix sort."""

from __future__ import annotations

import numpy as np

from arcwalk.llm.arrays import GOLDEN_GAMMA, mix64, uint64_windows, run_start_mask

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete window of ``ngram_size`` bytes in ``data``."""
    covered = min(ngram_size, 8)
    hashes = mix64(
        uint64_windows(data)[: len(data) - covered + 1] << np.uint64(64 - 8 * covered)
    )
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, by high 32 bits; leftmost on ties."""
    minima = hashes & ~_POSITION_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the positions in ``suffixes`` whose first ``depth`` bytes match another suffix in the same bucket.

    Uses a most-significant-digit radix sort with eight-byte digits that stops at ``depth``. Each pass splits the
    groups by their next digit and drops singletons, so the remaining groups are the duplicate windows.
    """
    all_digits = np.ascontiguousarray(uint64_windows(data)).byteswap()
    order = np.argsort(buckets, kind="stable")
    suffixes, is_group_start = _drop_singletons(
        suffixes[order], run_start_mask(buckets[order])
    )
    for offset in range(0, depth, 8):
        if not len(suffixes):
            break
        digits = all_digits[offset:][suffixes]
        if depth - offset < 8:
            digits >>= np.uint64(8 * (8 - depth + offset))
        mismatch_idx = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if not len(mismatch_idx):
            continue
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(group_ids[-1] + 1, bool)
        needs_split[group_ids[mismatch_idx]] = True
        split_idx = np.flatnonzero(needs_split[group_ids])
        sorted_idx = split_idx[np.lexsort((digits[split_idx], group_ids[split_idx]))]
        suffixes[split_idx], digits[split_idx] = (
            suffixes[sorted_idx],
            digits[sorted_idx],
        )
        suffixes, is_group_start = _drop_singletons(
            suffixes, is_group_start | run_start_mask(digits)
        )
    return suffixes


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = ~is_group_start
    keep_mask[:-1] |= ~is_group_start[1:]
    return suffixes[keep_mask], is_group_start[keep_mask]
