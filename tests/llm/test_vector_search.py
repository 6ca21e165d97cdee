from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import col, lit

from arcwalk.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch, lengths
from arcwalk.llm.vector_search import quantize, top_inner_products
from tests.compare import assert_rows_equal, collect_rows

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(-200, 200, (12, 6))[rng.integers(0, 12, count)] + rng.integers(
        -3, 4, (count, 6)
    )


def brute_force(rows, is_query, k):
    for index, (query_id, query) in enumerate(rows):
        if is_query(query_id):
            candidates = rows[:index] + rows[index + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.of(generate_clustered_vectors(3000))
    assert sorted(tree.order) == list(range(3000))
    for node in np.arange(len(tree.size))[:, None]:
        assert (
            lengths(tree.points[tree.members(node)] - tree.centres(node)).max()
            <= tree.radius[node]
        )
        if num_children := tree.children[node[0]]:
            children = tree.first_child[node] + np.arange(num_children)
            centres = tree.centres(children)
            min_distance = min(
                lengths(centres[:i] - centres[i]).min() for i in range(1, num_children)
            )
            assert (
                centres[0] == tree.centres(node)
            ).all() and min_distance >= tree.radius[children].max()


def test_dual_tree_search_is_exact_and_prunes_most_pairs():
    vectors = generate_clustered_vectors(6000)
    queries = vectors[::4]
    query_indices = np.arange(0, 6000, 4)
    result = DualTreeSearch(
        queries, vectors, 5, np.full(len(query_indices), NO_SCORE), query_indices
    ).run()
    inner_products = queries @ vectors.T
    inner_products[np.arange(len(query_indices)), query_indices] = -(10**9)
    assert (result.rows == np.argsort(-inner_products, kind="stable")[:, :5]).all()
    assert result.scored < inner_products.size / 3


def test_sharded_search_with_ties_and_skew_matches_brute_force(table, both_plan_forms):
    rows = list(
        enumerate(
            [
                *generate_clustered_vectors(300).tolist(),
                *[[90, 90, 90, 0, 0, 0]] * 150,
                [0] * 6,
            ]
        )
    )
    result_df = top_inner_products(
        table(rows, VECTORS_SCHEMA), col("vec_id") % 3 == 0, 4, block_rows=30
    )
    assert_rows_equal(result_df, brute_force(rows, lambda vec_id: vec_id % 3 == 0, 4))


def test_handles_edge_cases_and_fewer_than_k_candidates(table):
    valid_rows = [
        (1, [2**31 - 1, 1]),
        (1, [2**31 - 1, 1]),
        (2, [2**31 - 1, 2]),
        (3, []),
        (4, [-5]),
    ]
    invalid_rows = [(None, [1, 1]), (5, None), (6, [1, None]), (7, [2**40, 0])]
    vectors_df = table(
        [(*row, 0, 0) for row in valid_rows + invalid_rows],
        f"{VECTORS_SCHEMA}, row INT, shard INT",
    )
    assert_rows_equal(
        top_inner_products(vectors_df, lit(True), 9), brute_force(valid_rows, bool, 9)
    )
    assert collect_rows(top_inner_products(vectors_df, lit(False), 9)) == []
    assert (
        collect_rows(top_inner_products(table([], VECTORS_SCHEMA), lit(True), 9)) == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(table):
    embeddings_df = table(
        [([0.5, -0.001, math.nan, math.inf, 3e38, None],)], "embedding ARRAY<FLOAT>"
    )
    assert collect_rows(embeddings_df.select(quantize(col("embedding")))) == [
        ([128, -1, None, None, None, None],)
    ]
