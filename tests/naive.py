"""Brute-force reference implementations of the operators, written directly from their definitions."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


def valid_edges(edges: Iterable[tuple]) -> list[tuple]:
    return [(src, dst) for src, dst in edges if src is not None and dst is not None]


def simple_edge_set(edges: Iterable[tuple]) -> set[tuple]:
    return {(src, dst) for src, dst in valid_edges(edges) if src != dst}


def symmetrize_edges(edges: Iterable[tuple]) -> list[tuple]:
    return [
        edge for src, dst in valid_edges(edges) for edge in ((src, dst), (dst, src))
    ]


def vertices(edges: Iterable[tuple]) -> list:
    return sorted({endpoint for edge in valid_edges(edges) for endpoint in edge})


def successors(edges: Iterable[tuple]) -> dict[object, set]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def followers(edges: Iterable[tuple]) -> dict[object, set]:
    return successors((dst, src) for src, dst in simple_edge_set(edges))


def degrees(edges: Iterable[tuple]) -> list[tuple]:
    """Return ``(id, in_degree, out_degree)`` for each vertex, counting duplicate edges."""
    rows = valid_edges(edges)
    in_degrees = Counter(dst for _, dst in rows)
    out_degrees = Counter(src for src, _ in rows)
    return [
        (vertex, in_degrees[vertex], out_degrees[vertex]) for vertex in vertices(rows)
    ]


def path_counts(edges: Iterable[tuple]) -> dict[tuple, tuple[int, int]]:
    """Return the distance and the number of shortest paths for every reachable pair."""
    adjacency = successors(simple_edge_set(edges))
    result = {}
    for source in list(adjacency):
        visited, frontier, distance = {source}, {source: 1}, 0
        while frontier:
            distance += 1
            next_frontier = Counter()
            for vertex, num_paths in frontier.items():
                for target in adjacency[vertex] - visited:
                    next_frontier[target] += num_paths
            frontier = next_frontier
            visited |= frontier.keys()
            result |= {
                (source, target): (distance, num_paths)
                for target, num_paths in frontier.items()
            }
    return result


def distances(edges: Iterable[tuple]) -> dict[tuple, int]:
    return {pair: distance for pair, (distance, _) in path_counts(edges).items()}


def distance_rows(edges: Iterable[tuple]) -> list[tuple]:
    return [(*pair, distance) for pair, distance in distances(edges).items()]


def betweenness(edges: list[tuple]) -> dict[int, float]:
    """Return each vertex's betweenness: the fraction of shortest paths through it, summed over all pairs."""
    index = {vertex: position for position, vertex in enumerate(vertices(edges))}
    hops = np.full((len(index),) * 2, np.nan)
    num_paths = np.ones((len(index),) * 2)
    for (src, dst), path_stats in path_counts(edges).items():
        hops[index[src], index[dst]], num_paths[index[src], index[dst]] = path_stats
    scores = {}
    for vertex, via in index.items():
        ancestors = np.flatnonzero(np.isfinite(hops[:, via]))
        descendants = np.flatnonzero(np.isfinite(hops[via]))
        rows, columns = np.nonzero(
            hops[ancestors, via, None] + hops[via, descendants]
            == hops[np.ix_(ancestors, descendants)]
        )
        sources = ancestors[rows]
        targets = descendants[columns]
        scores[vertex] = float(
            np.sum(
                num_paths[sources, via]
                * num_paths[via, targets]
                / num_paths[sources, targets]
            )
        )
    return scores


def walk_endpoints(edges: Iterable[tuple], length: int) -> set[tuple]:
    """Return the endpoints of ``length``-edge walks that are not at their source after steps 2 to ``length - 1``."""
    endpoints = set(valid_edges(edges))
    adjacency = successors(endpoints)
    for step in range(1, length):
        endpoints = {
            (src, dst)
            for src, via in endpoints
            if step == 1 or src != via
            for dst in adjacency[via]
        }
    return endpoints


def cycles(edges: Iterable[tuple], max_length: int) -> Iterator[tuple]:
    """Yield every simple cycle of up to ``max_length`` edges, starting at its smallest vertex."""
    adjacency = successors(simple_edge_set(edges))
    stack = [(vertex,) for vertex in adjacency]
    while stack:
        path = stack.pop()
        for target in adjacency[path[-1]]:
            if target == path[0]:
                yield path
            elif target > path[0] and target not in path and len(path) < max_length:
                stack.append((*path, target))


def strong_components(edges: list[tuple]) -> list[tuple]:
    """Return each vertex's strongly connected component as ``(id, component, component_size)``."""
    reachable = distances(edges)
    components = {vertex: {vertex} for vertex in vertices(edges)}
    for src, dst in reachable:
        if (dst, src) in reachable:
            components[src].add(dst)
    return [
        (vertex, min(members), len(members)) for vertex, members in components.items()
    ]


def bow_tie(edges: list[tuple]) -> dict[int, str]:
    pivot = min(strong_components(edges), key=lambda row: (-row[2], row[1]))[1]
    reachable = {*distances(edges), (pivot, pivot)}
    weakly_connected = distances(symmetrize_edges(edges))
    region_names = {(True, True): "core", (True, False): "in", (False, True): "out"}
    return {
        vertex: region_names.get(
            ((vertex, pivot) in reachable, (pivot, vertex) in reachable),
            "tendril" if (vertex, pivot) in weakly_connected else "disconnected",
        )
        for vertex in vertices(edges)
    }


def k_core(edges: list[tuple], k: int) -> list[tuple]:
    adjacency = dict(successors(simple_edge_set(symmetrize_edges(edges))))
    while low_degree := {
        vertex for vertex, neighbors in adjacency.items() if len(neighbors) < k
    }:
        adjacency = {
            vertex: neighbors - low_degree
            for vertex, neighbors in adjacency.items()
            if vertex not in low_degree
        }
    return [(vertex, len(neighbors)) for vertex, neighbors in adjacency.items()]


def pagerank(
    edges: list[tuple], seeds: Iterable[int] | None = None, damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank scores by solving the linear system."""
    ids = vertices(edges)
    restart = (
        np.ones(len(ids)) if seeds is None else np.isin(ids, list(seeds)).astype(float)
    )
    restart /= restart.sum()
    adjacency = successors(simple_edge_set(edges))
    transition_matrix = np.column_stack(
        [
            (
                np.isin(ids, list(adjacency[vertex])) / len(adjacency[vertex])
                if adjacency[vertex]
                else restart
            )
            for vertex in ids
        ]
    )
    return dict(
        zip(
            ids,
            np.linalg.solve(
                np.eye(len(ids)) - damping * transition_matrix, (1 - damping) * restart
            ),
        )
    )
