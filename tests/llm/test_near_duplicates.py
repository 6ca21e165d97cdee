from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from arcwalk.llm import hyperminhash, near_duplicates
from arcwalk.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    split_words,
)


def brute_force(rows, shingle_words):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, bool(words)))
            }
        )
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (
                row[0]
                for row, row_group in zip(rows, groups)
                if row_group == group and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def sketches(*hash_sets):
    return hyperminhash.build_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        np.array([len(hashes) for hashes in hash_sets]),
    )


def test_groups_near_similarity_threshold_match_brute_force(table, both_plan_forms):
    texts = [
        replace_random_words(generate_text(seed, 80), 100 * seed + i, 1 + i % 7)
        for seed in range(4)
        for i in range(30)
    ]
    edit_chain = [generate_text(7, 100)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 5))
    short_texts = [
        "one",
        "ONE",
        "Öne",
        "öne",
        "a b c d e",
        "a b c d e f",
        "a  b\nc d e f g h",
        "a row without an ID",
    ]
    rows = [*enumerate(reversed(texts + edit_chain + short_texts)), *EDGE_CASE_ROWS]
    assert_rows_equal(
        group_near_duplicates(table(rows, DOCS_SCHEMA), shingle_words=2, cell_rows=5),
        brute_force(rows, 2),
    )


def test_deduplication_keeps_one_row_per_group(table):
    text = generate_text(1, 300)
    unique_rows = [
        (1, text),
        (2, None),
        (3, ""),
        (4, generate_text(2, 50)),
        (4, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicate_rows = [
        (1, text),
        (2, None),
        (None, text),
        *((10 + i, replace_random_words(text, i, i % 3)) for i in range(600)),
    ]
    docs_df = table(
        [(*row, *CONFLICTING_VALUES) for row in duplicate_rows + unique_rows],
        f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_VALUES) for row in unique_rows],
    )


def test_skewed_buckets_of_nonmatching_texts_avoid_tiled_comparison(table, monkeypatch):
    boilerplate = generate_text(1, 150)
    base_text = generate_text(2, 200)
    original_tiles = near_duplicates._tiles
    tiled_row_counts = []
    rows = [
        (i, boilerplate + " ".join(f"own{i}x{word}" for word in range(30)))
        for i in range(1500)
    ]
    rows += [(2000 + i, replace_random_words(base_text, i, 8)) for i in range(1500)] + [
        (5000, base_text)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_tiles",
        lambda members: tiled_row_counts.append(members.count())
        or original_tiles(members),
    )
    groups_df = group_near_duplicates(
        table(rows, DOCS_SCHEMA), shingle_words=2, cell_rows=64
    ).select("doc_id", "component_id")
    assert_rows_equal(groups_df, [(doc_id, min(doc_id, 2000)) for doc_id, _ in rows])
    assert sum(tiled_row_counts) < 100


def test_empty_input_returns_no_rows(table):
    assert collect_rows(group_near_duplicates(table([], DOCS_SCHEMA))) == []


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = (3 << 56) | (0b1_0000000101 << 41)
    registers = sketches(np.array([min_hash + (1 << 55), min_hash], np.uint64))[0]
    assert np.flatnonzero(registers).tolist() == [3] and divmod(registers[3], 1024) == (
        4 + 1,
        0b101,
    )


def test_random_collision_rate_matches_expectation():
    rng = np.random.default_rng(0)
    registers = sketches(*rng.integers(0, 2**64, (200, 3000), np.uint64))
    mean_collisions = np.mean(
        [np.count_nonzero(a == b) for a, b in combinations(registers, 2)]
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(3000, np.array([3000]))[0], rel=0.15
    )


@pytest.mark.parametrize("union", [10, 100, 5000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(union):
    for hashes in np.random.default_rng(union).integers(
        0, 2**64, (300, union), np.uint64
    ):
        registers = sketches(hashes[union // 10 :], hashes[: -union // 10])
        set_size = union * 9 // 10
        left_keys, right_keys = hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(0.8)
        )
        estimate = hyperminhash.estimate_jaccard(
            registers[0], set_size, registers[1:], np.array([set_size])
        )
        assert (
            left_keys == right_keys
        ).any() and estimate >= hyperminhash.min_candidate_estimate(0.8)
