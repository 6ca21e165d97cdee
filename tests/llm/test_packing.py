from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arcwalk.llm import tokens
from arcwalk.llm.packing import pack, write_buckets
from arcwalk.llm.queries import vocabulary_path
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)

TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "'s",
        "'",
        "É",
        "ß",
        "Σ",
        "é",
        "\x1f",
        "\xa0",
        "Word",
        ".",
        "<|endoftext|>",
    ]
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.Encoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_encodings_match()


def test_splits_documents_into_power_of_two_sequences(
    spark, table, tmp_path, both_plan_forms
):
    rows = [(i, generate_text(i, i)) for i in range(60)] + EDGE_CASE_ROWS
    docs_df = table(
        [(*row, *CONFLICTING_VALUES) for row in rows],
        f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    ).repartition(3)
    write_buckets(
        pack(docs_df, vocabulary_path(), end_id=2, max_length=64, batch_tokens=128),
        f"{tmp_path}/out",
    )
    sequences = spark.read.parquet(f"{tmp_path}/out").collect()

    expected = []
    tokenizer = Tokenizer.from_file(vocabulary_path())
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    actual = [
        (
            seq.doc_id,
            seq.start,
            seq.length,
            seq.doc_tokens,
            np.frombuffer(seq.ids, "<u4").tolist(),
        )
        for seq in sequences
    ]
    assert_rows_equal(actual, expected)

    buckets = defaultdict(list)
    for seq in sequences:
        buckets[seq.length].append(seq)
    for length, bucket in buckets.items():
        first_id = length.bit_length() - 1 << 48
        assert sorted(seq.sequence_id for seq in bucket) == list(
            range(first_id, first_id + len(bucket))
        )
        batch_sizes = Counter(seq.batch for seq in bucket)
        assert all(
            batch_sizes[batch] * length == 128 for batch in range(max(batch_sizes))
        )


def test_token_counts_empty_input_and_invalid_max_length(table):
    counts_df = table([(1, "Hello, world"), (2, None)], DOCS_SCHEMA).select(
        "doc_id", tokens.token_count(vocabulary_path())
    )
    assert_rows_equal(counts_df, [(1, 3), (2, 0)])
    assert collect_rows(pack(table([], DOCS_SCHEMA), vocabulary_path(), end_id=2)) == []
    with pytest.raises(ValueError, match="power of two"):
        pack(table([], DOCS_SCHEMA), vocabulary_path(), end_id=2, max_length=100)
