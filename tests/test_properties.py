"""Property-based tests on generated multigraphs. Each example is a disjoint union of many graphs."""

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from arcwalk.operators import cycles, degrees, edges, paths
from tests import naive
from tests.compare import assert_rows_equal
from tests.graphs import side_by_side

vertex = st.integers(0, 6)
graph_strategy = st.lists(
    st.lists(st.tuples(vertex, vertex), max_size=16), min_size=20, max_size=20
).map(side_by_side)
property_test_settings = settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@property_test_settings
@given(graph=graph_strategy)
def test_reversing_edges_transposes_distances(table, graph):
    transposed_df = paths.shortest_paths(edges.reverse_edges(table(graph))).select(
        "dst", "src", "distance"
    )
    assert_rows_equal(transposed_df, naive.distance_rows(graph))


@property_test_settings
@given(graph=graph_strategy)
def test_reversing_and_duplicating_edges_preserves_cycle_counts(table, graph):
    counts = Counter(map(len, naive.cycles(graph, 4)))
    assert_rows_equal(
        cycles.cycle_counts(edges.reverse_edges(table(graph * 2))),
        [(n, counts[n]) for n in (2, 3, 4)],
    )


@property_test_settings
@given(graph=graph_strategy)
def test_in_and_out_degrees_each_sum_to_edge_count(table, graph):
    rows = degrees.degree_table(table(graph)).collect()
    assert (
        sum(row.in_degree for row in rows)
        == sum(row.out_degree for row in rows)
        == len(graph)
    )
