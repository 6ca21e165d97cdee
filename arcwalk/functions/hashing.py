"""Deterministic pseudo-randomness from values and a seed, independent of row order, partitioning and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def hash_vertex_id(vertex: Column | str, seed: int = 0) -> Column:
    """Hash a 64-bit id to a pseudo-random sort key. XXH64 permutes 8-byte inputs, so distinct ids never collide."""
    return xxhash64(lit(seed), vertex)


def hash_to_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
