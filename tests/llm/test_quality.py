from __future__ import annotations

from collections import Counter

import numpy as np

from arcwalk.llm.boosting import Forest, fit_forest, sigmoid
from arcwalk.llm.quality import assess_quality, fit_quality_model, filter_by_quality
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_statistics_match_brute_force(table):
    repeated_prefix = "a b c d e z a b c d e "
    texts = [
        "x\n\nx\n x\nx\r\n \n \nx",
        "a " * 9,
        repeated_prefix + generate_text(1, 39),
        repeated_prefix + generate_text(1, 38),
        "<b>#1</b> | 5$",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    quality_df = assess_quality(table(rows, DOCS_SCHEMA), Forest.constant(5.0))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [
        (doc_id, *stats, not stats[-1])
        for doc_id, text in rows
        for stats in [reference_statistics(text)]
    ]
    assert_rows_equal(quality_df.select("doc_id", *columns), expected)


def test_model_filters_unseen_low_quality_documents(table):
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "!! "),
    )
    rows = [
        (
            i,
            (
                generate_text(i, 40 + i % 90)
                if i % 4
                else corruptions[i % 3](generate_text(i, 40 + i % 90))
            ),
        )
        for i in range(400)
    ]
    docs_df = table(
        [(*row, *CONFLICTING_VALUES) for row in rows],
        f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    labels = [(i, int(i % 4 > 0)) for i in range(200)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (777, 0),
    ]
    filtered_df = filter_by_quality(
        docs_df,
        fit_quality_model(docs_df, table(labels, LABELS_SCHEMA), max_examples=150),
    )
    assert_rows_equal(
        filtered_df, [(*row, *CONFLICTING_VALUES) for row in rows if row[0] % 4]
    )


def test_falls_back_to_rules_when_a_label_class_is_missing(table):
    docs_df = table([(1, generate_text(1, 50)), (2, "short")], DOCS_SCHEMA)
    empty_df = table([], DOCS_SCHEMA)
    assert collect_rows(
        filter_by_quality(
            docs_df, fit_quality_model(docs_df, table([(1, 0)], LABELS_SCHEMA))
        ).select("doc_id")
    ) == [(1,)]
    assert (
        collect_rows(
            assess_quality(
                empty_df, fit_quality_model(empty_df, table([], LABELS_SCHEMA))
            )
        )
        == []
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.cos(9 * features[:, 1]) + features[:, 2] > 0.5
    ).astype(int)

    def compute_deltas(forest, feature):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(forest.predict(grid).reshape(40, 50))

    unconstrained = fit_forest(features, labels, [0, 0, 0])
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert (
        np.mean((unconstrained.predict(features) > 0.5) == labels) > 0.97
        and compute_deltas(unconstrained, 0).min() < -0.01
    )
    assert (
        compute_deltas(constrained, 0).min() >= -1e-12
        and compute_deltas(constrained, 1).max() <= 1e-12
        and compute_deltas(constrained, 1).min() < 0
    )


def test_vectorized_prediction_matches_recursive_tree_traversal():
    features = np.random.default_rng(1).random((300, 2))
    forest = fit_forest(
        features, (features.sum(axis=1) > 1).astype(int), [0, 1], trees=7
    )

    def traverse(node, row):
        if forest.left[node] == node:
            return forest.value[node]
        return traverse(
            forest.left[node] + (row[forest.feature[node]] > forest.threshold[node]),
            row,
        )

    margins = np.array(
        [
            forest.bias + sum(traverse(root, row) for root in forest.roots)
            for row in features
        ]
    )
    assert np.allclose(forest.predict(features), sigmoid(margins))
