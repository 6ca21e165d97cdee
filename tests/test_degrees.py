"""Tests for vertex degrees and degree statistics."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from arcwalk.operators import degree_statistics, degrees
from arcwalk.queries import degrees as queries
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import (
    RANDOM_HUB_GRAPH,
    TWO_COMPONENT_GRAPH,
    clique_edges,
    parse_edges,
    random_edges,
)

DEGREES_SCHEMA = "id BIGINT, in_degree BIGINT, out_degree BIGINT"


def test_degrees_count_duplicate_edges_and_self_loops(table):
    assert_rows_equal(
        degrees.degree_table(table(RANDOM_HUB_GRAPH)), naive.degrees(RANDOM_HUB_GRAPH)
    )


@pytest.mark.parametrize(
    ("graph", "totals"),
    [(TWO_COMPONENT_GRAPH, (10, 8, 7, 6, 7)), ([(9, None)], (0, 0, 0, 0, None))],
)
def test_graph_totals(table, graph, totals):
    assert collect_rows(degrees.graph_totals(degrees.degree_table(table(graph)))) == [
        totals
    ]


@pytest.mark.parametrize(
    "graph",
    [TWO_COMPONENT_GRAPH, RANDOM_HUB_GRAPH, [(2**62 + 2**40 * n, 1) for n in range(9)]],
)
def test_degree_profile_matches_pandas(table, graph):
    degrees_pdf = pd.DataFrame(
        naive.degrees(graph), columns=["id", "in_degree", "out_degree"]
    )
    expected = []
    for name, values in degrees_pdf.items():
        five_number_summary = (
            values.min(),
            *values.quantile([0.25, 0.5, 0.75]),
            values.max(),
        )
        expected.append(
            (
                name,
                len(values),
                values.mean(),
                values.std(),
                *five_number_summary,
                None if name == "id" else values.sum(),
            )
        )
    assert_rows_equal(
        degree_statistics.degree_profile(table(naive.degrees(graph), DEGREES_SCHEMA)),
        expected,
    )


def test_degree_profile_handles_single_vertex_and_empty_input(table):
    single_profile_df = degree_statistics.degree_profile(
        table([(5, 1, 1)], DEGREES_SCHEMA)
    ).where("metric = 'id'")
    assert_rows_equal(
        single_profile_df, [("id", 1, 5.0, None, 5, 5.0, 5.0, 5.0, 5, None)]
    )
    empty_profile_df = degree_statistics.degree_profile(table([], DEGREES_SCHEMA))
    assert_rows_equal(
        empty_profile_df,
        [(metric, 0, *[None] * 8) for metric in ("id", "in_degree", "out_degree")],
    )


def test_histogram_bins_are_shared_and_last_bin_is_inclusive(table):
    bins = (
        degree_statistics.degree_histogram(
            degrees.degree_table(table(TWO_COMPONENT_GRAPH))
        )
        .orderBy("bin")
        .collect()
    )
    bin_counts = {
        metric: [
            row.vertices
            for row in bins
            if (row.chart, row.metric) == ("in_out", metric)
        ]
        for metric in degrees.SIDES
    }
    assert len(bins) == 50
    assert bin_counts == {
        "in_degree": [1, 0, 0, 0, 0, 4, 0, 0, 0, 3],
        "out_degree": [2, 0, 0, 0, 0, 2, 0, 0, 0, 4],
    }


def test_equal_degrees_fall_in_first_bin(table):
    bins_df = degree_statistics.degree_histogram(
        degrees.degree_table(table(clique_edges(3)))
    )
    nonempty_bins_df = bins_df.where("chart = 'in_out' AND vertices > 0").select(
        "bin", "bin_low", "bin_high", "vertices"
    )
    assert_rows_equal(nonempty_bins_df, [(0, 2.0, 2.0, 3)] * 2)


def test_degree_series_keeps_max_per_segment(table):
    series_df = degree_statistics.degree_series(
        degrees.degree_table(table(TWO_COMPONENT_GRAPH)), segments=3
    )
    assert_rows_equal(
        series_df, [(0, 0, 2, 3, 2, 2, 4), (1, 3, 5, 3, 2, 1, 2), (2, 6, 7, 2, 1, 2, 3)]
    )


def test_power_law_fit_matches_exhaustive_search_when_tails_span_multiple_blocks(table):
    values = (np.random.default_rng(3).pareto(0.6, 20_000) * 3 + 1).astype(int)
    distinct_degrees, counts = map(
        np.array, zip(*sorted(Counter(values.tolist()).items()))
    )
    tail_counts = counts[::-1].cumsum()[::-1]
    fits = []
    for start, x_min in enumerate(distinct_degrees[:-9]):
        if tail_counts[start] >= 50:
            alpha = 1 + tail_counts[start] / np.sum(
                counts[start:] * np.log(distinct_degrees[start:] / (x_min - 0.5))
            )
            fitted_ccdf = ((distinct_degrees[start:] - 0.5) / (x_min - 0.5)) ** (
                1 - alpha
            )
            fits.append(
                (
                    np.abs(
                        tail_counts[start:] / tail_counts[start] - fitted_ccdf
                    ).max(),
                    x_min,
                    tail_counts[start],
                    alpha,
                )
            )
    ks_distance, *best_fit = min(fits)
    assert len(distinct_degrees) > 1024
    degrees_df = table(
        [(vertex, int(value), 1) for vertex, value in enumerate(values)], DEGREES_SCHEMA
    )
    assert_rows_equal(
        degree_statistics.degree_power_law(degrees_df),
        [("in_degree", *best_fit, ks_distance)],
    )


def test_assortativity_matches_endpoint_degree_correlation(table, both_plan_forms):
    graph = sorted(naive.simple_edge_set(RANDOM_HUB_GRAPH))
    degrees_by_id = pd.DataFrame(
        naive.degrees(graph), columns=["id", *degrees.SIDES]
    ).set_index("id")
    src_degrees, dst_degrees = (
        degrees_by_id.loc[list(endpoints)] for endpoints in zip(*graph)
    )
    expected = [
        (a, b, np.corrcoef(src_degrees[a], dst_degrees[b])[0, 1])
        for a in degrees.SIDES
        for b in degrees.SIDES
    ]
    assert_rows_equal(
        degree_statistics.degree_assortativity(table(RANDOM_HUB_GRAPH)), expected
    )


def test_assortativity_is_null_for_constant_degrees(table):
    unique_src_edges = [
        (src, 50 + dst) for src, (_, dst) in enumerate(random_edges(9, 40, seed=2))
    ]
    for row in degree_statistics.degree_assortativity(
        table(unique_src_edges)
    ).collect():
        assert row.correlation is None


def test_top_vertices_break_ties_by_id(table):
    top_df = degrees.top_vertices(
        degrees.degree_table(table(TWO_COMPONENT_GRAPH)), 2
    ).where("metric = 'out_degree'")
    assert_rows_equal(top_df, [("out_degree", 1, 0, 2), ("out_degree", 2, 1, 2)])


def test_tail_share_is_one_at_degree_zero(table):
    zero_degree_df = degree_statistics.degree_distribution(
        degrees.degree_table(table(TWO_COMPONENT_GRAPH))
    ).where("degree = 0")
    assert all(math.isclose(row.tail_share, 1) for row in zero_degree_df.collect())


def test_degree_queries_sort_numerically_or_lexicographically(spark, table, tmp_path):
    table(parse_edges("10>2 2>100 9>10")).write.parquet(
        f"{tmp_path}/follow_edges.parquet"
    )
    assert [
        row.id for row in queries.degrees_by_id(spark, str(tmp_path)).collect()
    ] == [2, 9, 10, 100]
    assert [
        row.id for row in queries.degrees_by_label(spark, str(tmp_path)).collect()
    ] == [10, 100, 2, 9]
