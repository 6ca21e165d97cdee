"""Small test graphs, represented as lists of ``(src, dst)`` edges."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import pairwise, permutations

Edge = tuple[int | None, int | None]


def parse_edges(text: str) -> list[Edge]:
    """Parse whitespace-separated edges of the form ``src>dst``."""
    return [tuple(map(int, edge.split(">"))) for edge in text.split()]


def clique_edges(size: int) -> list[Edge]:
    return list(permutations(range(size), 2))


def path_edges(ids: Iterable[int]) -> list[Edge]:
    return list(pairwise(ids))


def random_edges(num_vertices: int, num_edges: int, seed: int) -> list[Edge]:
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices))
        for _ in range(num_edges)
    ]


def side_by_side(graphs: Iterable[list[Edge]]) -> list[Edge]:
    """Return the disjoint union of the graphs, so one Spark run checks them all. Input ids must be below 100."""
    return [
        (100 * index + src, 100 * index + dst)
        for index, graph in enumerate(graphs)
        for src, dst in graph
    ]


# Two weakly connected components, each with a cycle and a sink.
TWO_COMPONENT_GRAPH = parse_edges("0>1 0>2 1>2 1>3 2>1 2>3 4>5 5>6 6>4 6>7")

# Null endpoints, an id only ever paired with a null, an isolated self-loop, duplicate edges, and extreme ids.
EDGE_CASE_ROWS: list[Edge] = [
    (None, 1),
    (777, None),
    (None, None),
    (888, 888),
    *[(2, 3)] * 12,
    (-5, 2),
    (3, 2**62),
    (2**62, -5),
]

# A random core, a hub incident to a third of the edges, inbound and outbound paths, a bow-tie tendril,
# a disconnected component, and the edge-case rows.
RANDOM_HUB_GRAPH = [
    *random_edges(30, 60, seed=1),
    *((follower, 0) for follower in range(1, 30)),
    *((0, target) for target in range(1, 30, 2)),
    *parse_edges("41>40 40>4 5>50 50>51 41>60 61>60 70>71 71>72 72>70 72>73"),
    *EDGE_CASE_ROWS,
]
