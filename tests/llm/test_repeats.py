from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arcwalk.llm.repeats import remove_repeats
from arcwalk.llm.suffixes import find_duplicate_suffixes
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
)


def brute_force(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[i : i + min_bytes])] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated


def assert_matches_brute_force(docs_df, rows, min_bytes, **options):
    actual = collect_rows(remove_repeats(docs_df, min_bytes=min_bytes, **options))
    assert_rows_equal(
        [(*row[:2], list(map(tuple, row[2])), bytes(row[3])) for row in actual],
        brute_force(rows, min_bytes),
    )


@given(st.lists(st.sampled_from([0, 1, 255]), max_size=120), st.integers(1, 19))
def test_radix_sort_returns_duplicate_windows_in_order(values, depth):
    windows = [tuple(values[i : i + depth]) for i in range(len(values) - depth + 1)]
    duplicate_offsets = find_duplicate_suffixes(
        np.array(values, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows), int),
        depth,
    )
    assert sorted(duplicate_offsets) == [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[i] for i in duplicate_offsets] == sorted(
        windows[i] for i in duplicate_offsets
    )


def test_length_boundaries_and_edge_cases_match_brute_force(table):
    passage = generate_text(0, 300).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
    ]
    texts += [
        passage[1000:1300],
        passage[1300:1600],
        passage[1000:1600],
        generate_text(1, 80) * 2,
        "ab" * 201,
        "cd" * 200,
    ]
    texts += [
        f"ä{'é' * 199}ö",
        f"Ĥ{'é' * 199}ü",
        EDGE_CASE_ROWS[-1][1][125_000:140_000],
    ]
    rows = [
        *enumerate(texts),
        (50, generate_text(2, 90)),
        (50, generate_text(2, 90)),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(
        table(
            [(*row, *CONFLICTING_VALUES) for row in rows],
            f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
        ),
        rows,
        400,
    )


def test_handles_skewed_buckets_in_multiple_passes(table, large_table_plans):
    base_text = generate_text(3, 60)
    rows = [(i, replace_random_words(base_text, i % 70, 3)) for i in range(80)] + [
        (99, generate_text(4, 30))
    ] * 30
    assert_matches_brute_force(table(rows, DOCS_SCHEMA), rows, 50, bucket_rows=8)


@pytest.mark.parametrize("size", [1, 13])
def test_random_binary_alphabet_texts_match_brute_force(table, size):
    rng = random.Random(size)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(150))) + chr(0x100 + i))
        for i in range(60)
    ]
    assert_matches_brute_force(table(rows, DOCS_SCHEMA), rows, size, bucket_rows=64)


def test_empty_input_returns_no_rows(table):
    assert collect_rows(remove_repeats(table([], DOCS_SCHEMA))) == []
