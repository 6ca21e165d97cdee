from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from arcwalk.llm.mixing import Mixture, choose_exponent
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
)

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source STRING"
SIZES = np.array([10.0, 100.0, 9000.0])
SOURCES = np.array([2.0, 3.0, 1.0])
ROWS = [
    (i, "word " * (i % 9), "big" if i % 4 else ("small", "", None)[i % 3])
    for i in range(1200)
]


def expected_weights(exponent):
    weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return weights / weights.sum()


def test_exponent_meets_target_entropy_subject_to_epoch_limit():
    weights = expected_weights(choose_exponent(SIZES, SOURCES, 9320, 0.8, 1000))
    assert -(weights * np.log(weights)).sum() / np.log(6) == pytest.approx(0.8)
    assert 9320 * expected_weights(choose_exponent(SIZES, SOURCES, 9320, 0.8, 3))[
        0
    ] / 10 == pytest.approx(3)
    assert choose_exponent(SIZES, SOURCES, 9320, 0.01, 3) == 1
    assert choose_exponent(SIZES, SOURCES, 6, 1.0, 1) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, SOURCES, 30_000, 0.8, 3)


def test_fills_each_source_token_budget_with_full_epochs_first(table):
    mixture = Mixture.plan(
        table(ROWS, DOCS_WITH_SOURCE_SCHEMA),
        target_entropy=0.98,
        budget=6000,
        block_docs=16,
    )
    schedule = mixture.schedule().orderBy("position").collect()
    for source, _, _, weight, epochs in collect_rows(mixture.weights()):
        source_samples = [sample for sample in schedule if sample.source == source]
        assert sum(sample.tokens for sample in source_samples) == pytest.approx(
            6000 * weight, abs=5
        )
        first_half_tokens = sum(
            sample.tokens for sample in source_samples if sample.position < 0.5
        )
        assert first_half_tokens == pytest.approx(3000 * weight, rel=0.2)
        sample_counts = Counter(sample.doc_id for sample in source_samples)
        assert {
            sample_counts[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        } == {int(epochs), int(epochs) + 1}
    doc_counts = Counter(row.doc_id for row in mixture.documents().collect())
    assert doc_counts == Counter(sample.doc_id for sample in schedule)


def test_sampling_depends_on_seed_but_not_query_plan(table, request):
    def collect_schedule(docs_df, seed):
        return sorted(
            collect_rows(
                Mixture.plan(docs_df, target_entropy=0.9, seed=seed)
                .schedule()
                .select("doc_id", "epoch")
            )
        )

    baseline = collect_schedule(table(ROWS, DOCS_WITH_SOURCE_SCHEMA), 1)
    reseeded = collect_schedule(table(ROWS, DOCS_WITH_SOURCE_SCHEMA), 2)
    request.getfixturevalue("large_table_plans")
    assert (
        reseeded
        != baseline
        == collect_schedule(
            table(ROWS[::-1], DOCS_WITH_SOURCE_SCHEMA).repartition(3), 1
        )
    )


def test_proportional_weights_sample_each_edge_case_row_once(table):
    rows = [
        (*row, (None, "a")[index % 2], *CONFLICTING_VALUES)
        for index, row in enumerate(EDGE_CASE_ROWS * 2)
    ]
    assert_rows_equal(
        Mixture.plan(
            table(rows, f"{DOCS_WITH_SOURCE_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}"),
            target_entropy=0,
        ).documents(),
        rows,
    )
    assert (
        collect_rows(
            Mixture.plan(
                table([], DOCS_WITH_SOURCE_SCHEMA), target_entropy=0.9
            ).schedule()
        )
        == []
    )
