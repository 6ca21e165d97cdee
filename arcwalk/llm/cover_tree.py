"""Cover trees and exact maximum inner-product search by dual-tree traversal (Curtin and Ram, 2014)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from arcwalk.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

NO_SCORE = np.iinfo(np.int64).min
# Relative tolerance added to upper bounds to absorb floating-point error.
ROUNDING_TOLERANCE = 1e-9
_LEAF_SIZE = 64
_MAX_CHILDREN = 12
_POINTS_PER_SCAN = 4096


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def select_farthest_points(
    points: np.ndarray, max_centres: int, radius_ratio: float = 0.0
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-point sampling; return their indices and each point's nearest centre and distance.

    Sampling starts at the first point and stops once there are ``max_centres`` centres or the covering radius has
    fallen to ``radius_ratio`` times its initial value. The centres are at least the final covering radius apart.
    """
    centres = [0]
    assignments = np.zeros(len(points), int)
    distances = lengths(points - points[0])
    target_radius = radius_ratio * distances.max()
    while len(centres) < max_centres and distances.max() > target_radius:
        centres.append(int(distances.argmax()))
        new_distances = lengths(points - points[centres[-1]])
        assignments[new_distances < distances] = len(centres) - 1
        np.minimum(distances, new_distances, out=distances)
    return centres, assignments, distances


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored as flat node arrays, with node 0 as the root.

    A node covers the points ``order[start : start + size]``. The first is its centre, and all lie within ``radius``
    of it. The child centres form an epsilon-net of those points at half the radius, or at the finest scale that the
    fan-out limit allows. The first child shares its parent's centre.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> CoverTree:
        """Build a cover tree over the rows of a non-empty matrix."""
        points, order = points.astype(float), np.arange(len(points))
        nodes = [(0, len(points), lengths(points - points[0]).max())]
        child_ranges = []
        for start, size, radius in nodes:
            if size <= _LEAF_SIZE or not radius:
                child_ranges.append((0, 0))
                continue
            node_rows = order[start : start + size]
            centres, assignments, distances = select_farthest_points(
                points[node_rows], min(_MAX_CHILDREN, 1 + size // _LEAF_SIZE), 0.5
            )
            sort_idx = np.lexsort((distances, assignments))
            node_rows[:] = node_rows[sort_idx]
            offsets = lengths_to_offsets(np.bincount(assignments))
            child_ranges.append((len(nodes), len(centres)))
            nodes.extend(
                zip(
                    start + offsets[:-1],
                    np.diff(offsets),
                    distances[sort_idx[offsets[1:] - 1]],
                )
            )
        return cls(
            points,
            order,
            *map(np.array, zip(*nodes)),
            *map(np.array, zip(*child_ranges)),
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each node."""
        return self.points[self.order[self.start[nodes]]]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row indices of all points in the subtrees rooted at ``nodes``."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]


def score_upper_bounds(
    queries: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Upper-bound the inner product between any point within ``query_radius`` of each query and any in each ball."""
    query_norms = lengths(queries)[:, None]
    centre_norms = lengths(centres)
    max_norm_products = (query_norms + query_radius) * (centre_norms + radii)
    return (
        queries @ centres.T
        + max_norm_products * (1 + ROUNDING_TOLERANCE)
        - query_norms * centre_norms
    )


class DualTreeSearch:
    """Top-``k`` inner-product search over integer vectors, with ties broken by lowest row index in ``data``.

    Each query skips scores below its entry in ``min_scores``, and its ``excluded`` row (-1 for none). After
    :meth:`run`, ``rows`` and ``scores`` hold the ranked results, padded with ``NO_SCORE``, and ``scored`` is the
    number of pairs evaluated.
    """

    def __init__(
        self,
        queries: np.ndarray,
        data: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded: np.ndarray,
    ) -> None:
        self._query_tree = CoverTree.of(queries)
        self._data_tree = CoverTree.of(data)
        float_points = self._query_tree.points, self._data_tree.points
        floats_are_exact = (
            lengths(float_points[0]).max() * lengths(float_points[1]).max() < 2.0**52
        )
        self._queries, self._data = (
            float_points if floats_are_exact else (queries, data)
        )
        self._floors = min_scores.copy()
        self._excluded = excluded
        self.rows = np.full((len(queries), k), len(data))
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.scored = 0

    def run(self) -> DualTreeSearch:
        """Traverse both trees, splitting the larger-radius node of each pair, and scan the unpruned leaves."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        stack = [(0, np.array([0]))]
        while stack:
            query_node, data_nodes = stack.pop()
            data_nodes = self._prune(query_node, data_nodes)
            if not len(data_nodes):
                continue
            is_leaf = not query_tree.children[query_node]
            split_mask = (data_tree.children[data_nodes] > 0) & (
                is_leaf
                | (data_tree.radius[data_nodes] >= query_tree.radius[query_node])
            )
            if split_mask.any():
                child_nodes = concat_ranges(
                    data_tree.first_child[data_nodes[split_mask]],
                    data_tree.children[data_nodes[split_mask]],
                )
                stack.append(
                    (query_node, np.concatenate([data_nodes[~split_mask], child_nodes]))
                )
            elif not is_leaf:
                stack += [
                    (query_tree.first_child[query_node] + child, data_nodes)
                    for child in range(query_tree.children[query_node])
                ]
            else:
                self._scan_leaves(query_node, data_nodes)
        return self

    def _prune(self, query_node: int, data_nodes: np.ndarray) -> np.ndarray:
        """Return the data nodes whose upper bound meets the query node's lowest score threshold, highest bound first."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        query_nodes = np.array([query_node])
        bounds = score_upper_bounds(
            query_tree.centres(query_nodes),
            query_tree.radius[query_node],
            data_tree.centres(data_nodes),
            data_tree.radius[data_nodes],
        )[0]
        candidates = np.flatnonzero(
            bounds >= self._floors[query_tree.members(query_nodes)].min()
        )
        return data_nodes[candidates[np.argsort(-bounds[candidates])]]

    def _scan_leaves(self, query_node: int, leaves: np.ndarray) -> None:
        """Scan leaves in exponentially growing batches, pruning the remainder as the kth-best scores rise."""
        query_rows = self._query_tree.members(np.array([query_node]))
        batch_size = 2
        while len(leaves):
            data_rows = self._data_tree.members(leaves[:batch_size])
            for query_start, data_start in product(
                range(0, len(query_rows), _LEAF_SIZE),
                range(0, len(data_rows), _POINTS_PER_SCAN),
            ):
                self._scan(
                    query_rows[query_start : query_start + _LEAF_SIZE],
                    data_rows[data_start : data_start + _POINTS_PER_SCAN],
                )
            leaves = self._prune(query_node, leaves[batch_size:])
            batch_size = 8 * batch_size

    def _scan(self, query_rows: np.ndarray, data_rows: np.ndarray) -> None:
        products = self._queries[query_rows] @ self._data[data_rows].T
        k = self.rows.shape[1]
        self.scored += products.size
        query_idx, data_idx = np.nonzero(
            products >= self._floors[query_rows, None].astype(products.dtype)
        )
        not_excluded = data_rows[data_idx] != self._excluded[query_rows[query_idx]]
        query_idx = query_idx[not_excluded]
        data_idx = data_idx[not_excluded]
        candidate_queries = np.concatenate(
            [segment_ids(np.full(len(query_rows), k)), query_idx]
        )
        candidates = np.concatenate(
            [self.rows[query_rows].ravel(), data_rows[data_idx]]
        )
        scores = np.concatenate(
            [
                self.scores[query_rows].ravel(),
                products[query_idx, data_idx].astype(np.int64),
            ]
        )
        top_k = np.lexsort((candidates, ~scores, candidate_queries))[
            lengths_to_offsets(np.bincount(candidate_queries))[:-1, None] + np.arange(k)
        ]
        self.rows[query_rows], self.scores[query_rows] = (
            candidates[top_k],
            scores[top_k],
        )
        self._floors[query_rows] = np.maximum(
            self._floors[query_rows], self.scores[query_rows, -1]
        )
