from __future__ import annotations

import random

import numpy as np
import pytest

from arcwalk.llm.arrays import lengths_to_offsets
from arcwalk.llm.block_max import BlockMaxIndex, SparseRows
from arcwalk.llm.toxicity import ToxicityModel
from tests.compare import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
# Synthetic insults.
INSULTS = ("grubworm", "Snarfle", "dolt!", "mudwit")


def to_sparse_rows(dense):
    row, term = np.nonzero(dense)
    return SparseRows(
        lengths_to_offsets(np.bincount(row, minlength=len(dense))),
        term,
        dense[row, term],
    )


def test_block_max_index_is_exact_and_skips_blocks():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.04)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex.of(to_sparse_rows(dense), 40, 6)
    result = index.nearest(to_sparse_rows(dense[:200]), 6, np.arange(200))
    similarities = (dense[:200] @ dense.T).round(9)
    np.fill_diagonal(similarities, 0)
    expected_top_k = np.argsort(-similarities, kind="stable")[:, :6]
    assert np.allclose(
        result.similarities, np.take_along_axis(similarities, expected_top_k, 1)
    )
    assert (result.rows == expected_top_k)[result.similarities > 0].all()
    assert result.blocks_read < 0.7 * np.count_nonzero(dense[:200] @ index.maxima)


def test_classifies_unseen_documents_with_evidence(table):
    rng = random.Random(0)
    rows = [
        (
            i,
            generate_text(i, 60)
            + ("" if i % 5 else " ".join(rng.choices(INSULTS, k=3))),
        )
        for i in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (9010, EDGE_CASE_ROWS[-1][1] + " ".join(INSULTS * 300))]
    docs_df = table(
        [(*row, *CONFLICTING_VALUES) for row in rows],
        f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1, None), (0, 1)]
    scored_rows = (
        ToxicityModel.fit(docs_df, table(labels, LABELS_SCHEMA), max_examples=300)
        .score(docs_df)
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    unseen_rows = [
        row for row in scored_rows if row.doc_id is None or row.doc_id >= 400
    ]
    toxic_rows = [row for row in unseen_rows if row.score >= 0.5]
    assert sorted(row.doc_id for row in toxic_rows) == [*range(400, 600, 5), 9010]
    assert all(
        row.evidence[0].label == 1 and row.evidence[0].doc_id < 400
        for row in toxic_rows
    )
    assert sum(row.score for row in unseen_rows) == pytest.approx(
        len(toxic_rows), rel=0.1
    )


def test_handles_empty_label_or_document_table(table):
    docs_df = table(EDGE_CASE_ROWS[:3], DOCS_SCHEMA)
    empty_df = table([], DOCS_SCHEMA)
    scored_df = ToxicityModel.fit(docs_df, table([], LABELS_SCHEMA)).score(docs_df)
    assert collect_rows(scored_df.drop("doc_id")) == [(pytest.approx(1 / 3), [])] * 3
    assert (
        collect_rows(
            ToxicityModel.fit(empty_df, table([(1, 1)], LABELS_SCHEMA)).score(empty_df)
        )
        == []
    )


@pytest.mark.parametrize(
    "texts", [(None, ""), ("", "kalo mitu"), ("grubworm grubworm", None)]
)
def test_empty_training_texts_produce_empty_vocabulary(table, texts):
    docs_df = table(enumerate(texts), DOCS_SCHEMA)
    model = ToxicityModel.fit(docs_df, table([(0, 1), (1, 0)], LABELS_SCHEMA))
    assert len(model.vocabulary) == 0
    assert [0 <= row.score <= 1 for row in model.score(docs_df).collect()] == [
        True,
        True,
    ]
