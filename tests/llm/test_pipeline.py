from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from arcwalk.llm.queries import read, vocabulary_path
from arcwalk.plans.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)

SCHEMA = f"{DOCS_SCHEMA}, lang STRING, source STRING, n_chars BIGINT, {CONFLICTING_COLUMNS_SCHEMA}"


def write_tables(table, data_dir, rows, labels):
    table(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, table, tmp_path):
    texts = [(i, generate_text(i, 150)) for i in range(80)] + [
        (100 + i, generate_text(100 + i, 150).upper()) for i in range(20)
    ]
    # The email address is synthetic.
    texts += [
        (200, generate_text(0, 150)),
        (201, replace_random_words(generate_text(1, 150), 1, 1)),
        (204, generate_text(204, 150) + "me@example.test"),
    ]
    texts += [texts[2], *EDGE_CASE_ROWS[:-1]]
    rows = [
        (i, text, None, "big" if i and i % 4 else None, None, *CONFLICTING_VALUES)
        for i, text in texts
    ]
    data_dir = write_tables(
        table, tmp_path, rows, [(i, int(i < 100)) for i in range(0, 120, 2)]
    )

    docs_df = read(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table([], SCHEMA).dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir)).frame
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*range(80), 2, 200, 201, 204]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*range(80), 204]
    [redacted_row] = set(redacted) - set(deduplicated)
    assert len(redacted) == len(deduplicated)
    assert (redacted_row.text, redacted_row.n_chars) == (
        generate_text(204, 150) + "[EMAIL]",
        len(redacted_row.text),
    )
    assert 0.45 < np.mean([row.source == "big" for row in mixed]) < 0.56
    tokenizer = Tokenizer.from_file(vocabulary_path())
    assert sum(row.length for row in packed) == sum(
        len(tokenizer.encode(row.text).ids) + 1 for row in mixed
    )


def test_empty_corpus_returns_no_sequences(spark, table, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_tables(table, tmp_path, [], [])))
        == []
    )
