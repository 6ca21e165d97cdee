"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

from arcwalk.llm.personal_data import DISCOVERED_KIND, SEED_KINDS, PersonalData
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS_SCHEMA,
    CONFLICTING_VALUES,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
)


def reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card_number(candidate):
        luhn_terms = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            14 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in zip(SEED_KINDS, rules)
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_seed_spans_match_reference_regexes(table):
    rng = random.Random(0)
    fragments = [
        "1",
        "25",
        "0256",
        "4242",
        ".",
        ".1",
        ".7.",
        " ",
        "-",
        "+1",
        "(",
        "@",
        "@a.b",
        "_",
        "ab",
        "é😀",
        "٣",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=90))) for i in range(400)]
    rows += [(401, "4242 4242 4242 4242 a@b.c_d@e.f"), *EDGE_CASE_ROWS]
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind != DISCOVERED_KIND])
        for doc_id, spans in collect_rows(
            PersonalData.find(table(rows, DOCS_SCHEMA), iterations=2).spans()
        )
    ]
    assert_rows_equal(
        actual, [(doc_id, reference_spans(text)) for doc_id, text in rows]
    )
    assert {kind for _, spans in actual for *_, kind in spans} == set(SEED_KINDS)


def test_bootstrapping_learns_contexts_then_token_shapes(table):
    texts = [f"Please contact user{i}@example.test" for i in range(30)]
    texts += [f"Please contact MX-{7000 + i}-K" for i in range(12)]
    texts += [f"Built between {1900 + i}-{1950 + i}" for i in range(30)]
    texts += ["Badge MX-8123-Q was found", "Room 20240 is free"]
    docs_df = table(enumerate(texts), DOCS_SCHEMA)

    def discover_identifiers(iterations):
        span_rows = collect_rows(
            PersonalData.find(docs_df, iterations=iterations).spans()
        )
        return {
            texts[i][start:end]
            for i, spans in span_rows
            for start, end, kind in spans
            if kind == DISCOVERED_KIND
        }

    known_context_ids = {f"MX-{7000 + i}-K" for i in range(12)}
    assert discover_identifiers(1) == known_context_ids
    assert discover_identifiers(4) == known_context_ids | {"MX-8123-Q"}


def test_redaction_preserves_rows_and_columns(table, large_table_plans):
    rows = [
        (1, "é a@b.test, 10.0.0.1!"),
        (1, "é a@b.test, 10.0.0.1!"),
        (1, "clean"),
        (None, "1" * 9000),
        (2, None),
    ]
    docs_df = table(
        [(*row, *CONFLICTING_VALUES) for row in rows],
        f"{DOCS_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    expected = [(1, "é [EMAIL], [IP]!")] * 2 + rows[2:]
    assert_rows_equal(
        PersonalData.find(docs_df, iterations=2).redacted(),
        [(*row, *CONFLICTING_VALUES) for row in expected],
    )


def test_empty_input_returns_no_spans(table):
    assert (
        collect_rows(PersonalData.find(table([], DOCS_SCHEMA), iterations=2).spans())
        == []
    )
