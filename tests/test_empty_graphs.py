"""Tests that operators return well-defined results for graphs with no edges between distinct vertices."""

import pytest
from arcwalk.operators import cohesion, cycles, estimates, weighted_paths
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.parametrize(
    "graph", [[], [(7, 7), (None, 1)]], ids=["empty", "self_loop"]
)


def test_counts_are_zero(table, graph):
    assert_rows_equal(
        cycles.cycle_counts(table(graph), 6), [(length, 0) for length in range(2, 7)]
    )
    assert_rows_equal(estimates.approx_cycle_counts(table(graph)), [(3, 0.0), (4, 0.0)])
    assert_rows_equal(
        cohesion.triad_census(table(graph)), [(name, 0) for name in cohesion.TRIADS]
    )
    assert_rows_equal(
        weighted_paths.weighted_shortest_paths(
            weighted_paths.weight_edges_by_reciprocity(table(graph), 1, 3)
        ),
        [],
    )
