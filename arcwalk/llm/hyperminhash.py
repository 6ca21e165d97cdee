"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020).

The top bits of a shingle's hash select a bucket. Each bucket has a 16-bit register that encodes its minimum hash as
the number of leading zeros and the ten bits after the first set bit. A register value of 0 marks an empty bucket.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from arcwalk.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    run_start_mask,
    segment_sums,
)
from arcwalk.llm.words import Words

_BUCKET_BITS = 8
BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_FLOAT_BITS = 53
# Maximum probability that LSH banding misses a pair whose similarity is exactly the threshold.
_FALSE_NEGATIVE_RATE = 1e-5
_STANDARD_ERRORS = 5
# Row i is the fixed probe sequence that empty bucket i follows to find a non-empty register to copy.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA).reshape(
        BUCKETS, BUCKETS
    )
)
_INVERSE_POWERS_OF_TWO = 0.5 ** np.arange(25)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated word-shingle hashes in one flat array, and the size of each set."""
    hashes, counts = Words.of(texts, lower=True).windows(shingle_size, keep_short=True)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes, segment_ids(counts))
    return hashes[is_first], segment_sums(is_first, offsets)


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return one row of registers for each sorted hash set."""
    register_idx = segment_ids(sizes) * BUCKETS + (hashes >> (64 - _BUCKET_BITS)).view(
        np.int64
    )
    is_bucket_min = run_start_mask(register_idx)
    fraction, exponent = np.frexp(
        (hashes[is_bucket_min] << _BUCKET_BITS >> (64 - _FLOAT_BITS) | 1).astype(float)
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(int)
    registers = np.zeros(len(sizes) * BUCKETS, np.uint16)
    registers[register_idx[is_bucket_min]] = (
        _FLOAT_BITS - exponent + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest number of registers per band that meets the target false negative rate at ``threshold``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= _FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each non-empty sketch. The key modulo ``BUCKETS`` is the band index.

    Sketches are densified first (Shrivastava, 2017) so that short texts do not collide on their empty buckets.
    """
    source_buckets = np.tile(np.arange(BUCKETS), (len(registers), 1))
    row, bucket = np.nonzero(registers == 0)
    for probe in _DENSIFICATION_ORDER.T:
        if not len(row):
            break
        source_buckets[row, bucket] = probe[bucket]
        still_empty = registers[row, probe[bucket]] == 0
        row = row[still_empty]
        bucket = bucket[still_empty]
    num_bands = BUCKETS // width
    densified = (
        source_buckets << 16 | np.take_along_axis(registers, source_buckets, 1)
    ).view(np.uint64)
    keys = np.zeros((len(registers), num_bands), np.uint64)
    for position in range(width):
        keys = mix64(
            keys + densified[:, position * num_bands : (position + 1) * num_bands]
        )
    return keys.view(np.int64) << _BUCKET_BITS | np.arange(num_bands)


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of ``sketch`` to each of ``other_sketches``, correcting for chance collisions."""
    num_occupied = np.count_nonzero(sketch | other_sketches, axis=1)
    num_matching = num_occupied - np.count_nonzero(sketch != other_sketches, axis=1)
    return (num_matching - expected_collisions(size, other_sizes)) / num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between sketches of disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed, and a register quantizes each power-of-two interval into
    2**10 equal parts.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    weighted_mass = (
        np.diff(np.exp(-np.outer(rate + other_rates, _INVERSE_POWERS_OF_TWO)), axis=1)
        @ _INVERSE_POWERS_OF_TWO[1:]
    )
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * weighted_mass
        / (1 << _MANTISSA_BITS)
    )


def min_candidate_estimate(threshold: float) -> float:
    """Return the lowest estimate that needs verification: five standard errors and one bucket below ``threshold``."""
    return (
        threshold
        - _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / BUCKETS)
        - 1 / BUCKETS
    )
