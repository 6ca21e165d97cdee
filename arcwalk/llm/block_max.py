"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from arcwalk.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

_BLOCK_SIZE = 128
_QUERY_BATCH_SIZE = 64
# Round similarities to this many decimals so that ties do not depend on summation order.
_DECIMALS = 9


class SparseRows(NamedTuple):
    """CSR vectors with positive weights: row ``i`` has the ``terms`` and ``weights`` in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def slice(self, start: int, end: int) -> SparseRows:
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.bounds[start : end + 1]
        return SparseRows(
            offsets - offsets[0],
            self.terms[offsets[0] : offsets[-1]],
            self.weights[offsets[0] : offsets[-1]],
        )


class Neighbors(NamedTuple):
    """Each query's nearest ``rows`` in rank order, padded with similarity 0, and the total number of blocks read."""

    rows: np.ndarray
    similarities: np.ndarray
    blocks_read: int


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists partitioned into fixed-size row blocks, with the maximum weight per term and block."""

    row_in_slot: np.ndarray
    maxima: np.ndarray
    posting_bounds: np.ndarray
    posting_slots: np.ndarray
    posting_weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, num_terms: int, max_k: int) -> BlockMaxIndex:
        """Build an index over a vocabulary of ``num_terms`` terms that supports top-k queries up to ``max_k``.

        Ties are broken by lowest row index, so only the first ``max_k + 1`` copies of a vector can ever be returned.
        Vectors are sorted by their highest-weighted term and its weight to tighten the upper bounds.
        """
        sizes = np.diff(vectors.bounds)
        copy_counts = Counter()
        retained_rows = []
        for row in np.flatnonzero(sizes):
            vector_key = tuple(array.tobytes() for array in vectors.slice(row, row + 1))
            copy_counts[vector_key] += 1
            if copy_counts[vector_key] <= max_k + 1:
                retained_rows.append(row)
        indexed_rows = np.array(retained_rows, np.int64)
        top_entries = np.lexsort((-vectors.weights, segment_ids(sizes)))[
            vectors.bounds[indexed_rows]
        ]
        row_in_slot = indexed_rows[
            np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        entries = concat_ranges(vectors.bounds[row_in_slot], sizes[row_in_slot])
        slots = segment_ids(sizes[row_in_slot])
        maxima = np.zeros((num_terms, -(-len(indexed_rows) // _BLOCK_SIZE)))
        list_ids = vectors.terms[entries] * maxima.shape[1] + slots // _BLOCK_SIZE
        np.maximum.at(maxima.ravel(), list_ids, vectors.weights[entries])
        order = np.argsort(list_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(list_ids, minlength=maxima.size))
        return cls(
            row_in_slot,
            maxima,
            offsets,
            slots[order] % _BLOCK_SIZE,
            vectors.weights[entries[order]],
        )

    def nearest(
        self, queries: SparseRows, k: int, excluded: np.ndarray | None = None
    ) -> Neighbors:
        """Return the ``k`` rows with the largest positive dot product for each query, skipping its ``excluded`` row.

        Ties are broken by lowest row index. Queries scan blocks in rounds, highest upper bound first, and prune any
        block whose upper bound is below their current kth-best similarity.
        """
        num_queries = len(queries.bounds) - 1
        excluded = np.full(num_queries, -1) if excluded is None else excluded
        batches = pairwise(
            [0, *range(_QUERY_BATCH_SIZE, num_queries, _QUERY_BATCH_SIZE), num_queries]
        )
        rows, similarities, blocks_read = zip(
            *(self._search(queries.slice(a, b), k, excluded[a:b]) for a, b in batches)
        )
        return Neighbors(
            np.concatenate(rows), np.concatenate(similarities), sum(blocks_read)
        )

    def _search(self, queries: SparseRows, k: int, excluded: np.ndarray) -> Neighbors:
        sizes = np.diff(queries.bounds)
        upper_bounds = np.zeros((len(sizes), self.maxima.shape[1]))
        for query_idx, (start, end) in enumerate(pairwise(queries.bounds)):
            upper_bounds[query_idx] = (
                queries.weights[start:end] @ self.maxima[queries.terms[start:end]]
            )
        block_order = np.argsort(-upper_bounds, axis=1)
        upper_bounds = np.take_along_axis(upper_bounds, block_order, 1)
        rows = np.zeros((len(sizes), k), np.int64)
        similarities = np.zeros((len(sizes), k))
        cursor = 0
        blocks_read = 0
        while True:
            round_bounds = upper_bounds[:, cursor : 2 * cursor + 1]
            query_idx, position = np.nonzero(
                (round_bounds > 0)
                & (round_bounds + 10.0**-_DECIMALS >= similarities[:, -1:])
            )
            if not len(query_idx):
                return Neighbors(rows, similarities, blocks_read)
            block_idx = block_order[query_idx, cursor + position]
            block_scores = self._score_blocks(queries, query_idx, block_idx)
            pair_idx, slot = np.nonzero(
                (block_scores > 0) & (block_scores >= similarities[query_idx, -1:])
            )
            candidates = self.row_in_slot[block_idx[pair_idx] * _BLOCK_SIZE + slot]
            scores = block_scores[pair_idx, slot] * (
                candidates != excluded[query_idx[pair_idx]]
            )
            candidate_queries = np.concatenate(
                [segment_ids(np.full(len(sizes), k)), query_idx[pair_idx]]
            )
            candidates = np.concatenate([rows.ravel(), candidates])
            scores = np.concatenate([similarities.ravel(), scores])
            top_k = np.lexsort((candidates, -scores, candidate_queries))[
                lengths_to_offsets(np.bincount(candidate_queries))[:-1, None]
                + np.arange(k)
            ]
            rows = candidates[top_k]
            similarities = scores[top_k]
            cursor = 2 * cursor + 1
            blocks_read = blocks_read + len(query_idx)

    def _score_blocks(
        self, queries: SparseRows, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(queries.bounds)[query_idx]
        entries = concat_ranges(queries.bounds[query_idx], sizes)
        pair_idx = segment_ids(sizes)
        list_ids = queries.terms[entries] * self.maxima.shape[1] + block_idx[pair_idx]
        lengths = self.posting_bounds[list_ids + 1] - self.posting_bounds[list_ids]
        postings = concat_ranges(self.posting_bounds[list_ids], lengths)
        flat_idx = (
            np.repeat(pair_idx * _BLOCK_SIZE, lengths) + self.posting_slots[postings]
        )
        products = (
            np.repeat(queries.weights[entries], lengths)
            * self.posting_weights[postings]
        )
        return (
            np.bincount(flat_idx, products, len(query_idx) * _BLOCK_SIZE)
            .round(_DECIMALS)
            .reshape(-1, _BLOCK_SIZE)
        )
