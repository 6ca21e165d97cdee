"""Detect leaked credentials, including multipart ones that are only recognizable when their parts occur together.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported on their
own. Weak matches (a user name, a host or a high-entropy token) are reported only if an interval join finds a
corroborating part nearby in the same scope. All parts come from the same text, so the join needs no shuffle.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from arcwalk.llm.spans import (
    SPANS_SCHEMA,
    Intervals,
    Rule,
    Span,
    mask_spans,
    scan_texts,
)
from arcwalk.llm.tasks import apply_arrow_udf

_MIN_ENTROPY_BITS_PER_CHAR = 3.8
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
# Key names used for each part in configuration files and connection strings.
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_PASSWORD_NAMES = "password|passwd|passphrase|pass|pwd|secret|token|key"
_ACCOUNT_NAMES = "user(?:_?name|_?id)?|uid|login|account(?:_?name|_?sid)?|(?:client|app|key)_?id|access_?key"
_HOST_NAMES = "host(?:_?name)?|server|endpoint"
# A scope ends at a blank line, at a YAML document marker, or before an INI section.
_SCOPE_BREAK = regex.compile(
    r"\n(?=[ \t\r]*+\n|---[ \t\r]*+\n|\[[\w .-]++\][ \t\r]*+\n)"
)


def _has_high_entropy(match: regex.Match) -> bool:
    token = match[0]
    entropy = -sum(
        count / len(token) * math.log2(count / len(token))
        for count in Counter(token).values()
    )
    has_all_char_classes = all(
        any(map(predicate, token))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return has_all_char_classes and entropy >= _MIN_ENTROPY_BITS_PER_CHAR


def _build_assignment_rule(kind: str, key_pattern: str) -> Rule:
    """Build a rule for values assigned to ``key_pattern``, skipping placeholders such as ``${NAME}`` and ``<name>``."""
    pattern = rf"""(?ai)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT_PATTERN}([^\s"',;$<{{*][^\s"',;]{{2,}})"""
    return Rule(kind, pattern, f"(?i)(?:{key_pattern}){_ASSIGNMENT_PATTERN}", group=1)


STRONG_RULES = (
    Rule(
        "assign",
        rf"(?ai)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        f"(?i)(?:{_SECRET_NAMES}){_ASSIGNMENT_PATTERN}",
        lambda match: len(match[2]) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA", lambda match: len(match[0]) >= 16),
    Rule("hex", "[0-9a-f]{32,}", "[0-9a-f]{32}"),
)
WEAK_RULES = (
    _build_assignment_rule("account", _ACCOUNT_NAMES),
    _build_assignment_rule("password", _PASSWORD_NAMES),
    _build_assignment_rule("endpoint", _HOST_NAMES),
    Rule("account", r"://([^\s:/@]++):[^\s/@]++@", "://", group=1),
    Rule("password", r"://[^\s:/@]*+:([^\s/@]++)@", "://", group=1),
    Rule(
        "endpoint", r"://(?:[^\s/@]++@)?([A-Za-z0-9.-]++(?::[0-9]++)?)", "://", group=1
    ),
    Rule(
        "random",
        r"(?<![A-Za-z0-9+/_.-])(?!//)[A-Za-z0-9+/_-]{20,128}+(?![A-Za-z0-9+/_-])={0,2}",
        "[0-9][A-Za-z0-9+/_-]{9}|[A-Za-z0-9+/_-]{9}[0-9]",
        _has_high_entropy,
    ),
)
STRONG_KINDS = tuple(rule.kind for rule in STRONG_RULES)

_IDENTIFIERS = ("access", "account")
_SECRETS = ("assign", "hex", "password", "random")
# Kinds that corroborate each weak kind. URLs often appear near high-entropy ids, so those two need other evidence.
_CORROBORATING_KINDS = {
    "account": _SECRETS,
    "password": (*_IDENTIFIERS, "endpoint"),
    "random": _IDENTIFIERS,
    "endpoint": ("assign", "hex", "password", "access"),
}
_KINDS_BY_ROLE = {
    "identifiers": _IDENTIFIERS,
    "secrets": _SECRETS,
    "endpoints": ("endpoint",),
}


def find_secrets(docs: DataFrame, *, max_distance: int = 300) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` for each row, with spans sorted by start offset, then rule order.

    ``STRONG_KINDS`` are always reported. An ``account``, ``password``, ``random`` or ``endpoint`` is reported if it is
    fewer than ``max_distance`` characters from a corroborating span in the same scope and no strong span overlaps it.

    Each row is scanned independently and in full, regardless of its id. A null or empty text has no spans. Other
    columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _secret_spans(max_distance).alias("spans"))


def find_credentials(docs: DataFrame, *, max_distance: int = 300) -> DataFrame:
    """Return one row per multipart credential: ``doc_id`` and its ``identifiers``, ``secrets`` and ``endpoints`` spans.

    This links a leaked secret to the account or host it grants access to. Spans from :func:`find_secrets` are grouped
    when they are in the same scope and fewer than ``max_distance`` characters apart. A credential needs at least two of
    the three roles, so a standalone secret or a null or empty text produces no row. Input rows are not deduplicated.
    """

    def scan_batch(texts: pa.Array) -> list[Sequence[dict]]:
        credentials_by_row = {
            row: list(
                _group_credential_parts(
                    text, _link(text, spans, max_distance), max_distance
                )
            )
            for row, text, spans in scan_texts(texts, STRONG_RULES + WEAK_RULES)
        }
        return [credentials_by_row.get(row, ()) for row in range(len(texts))]

    fields = ", ".join(f"{role} {SPANS_SCHEMA}" for role in _KINDS_BY_ROLE)
    credentials_df = docs.select(
        "doc_id",
        apply_arrow_udf(scan_batch, f"ARRAY<STRUCT<{fields}>>", "text").alias(
            "credentials"
        ),
    )
    return credentials_df.select("doc_id", inline("credentials"))


def mask_secrets(docs: DataFrame, *, max_distance: int = 300) -> DataFrame:
    """Mask the spans reported by :func:`find_secrets` in ``text``, keeping all rows and columns. Nulls stay null."""
    return docs.withColumn("text", mask_spans(col("text"), _secret_spans(max_distance)))


def _secret_spans(max_distance: int) -> Column:
    def scan_batch(texts: pa.Array) -> list[Sequence[Span]]:
        spans_by_row = {
            row: _link(text, spans, max_distance)
            for row, text, spans in scan_texts(texts, STRONG_RULES + WEAK_RULES)
        }
        return [spans_by_row.get(row, ()) for row in range(len(texts))]

    return apply_arrow_udf(scan_batch, SPANS_SCHEMA, "text")


def _link(text: str, spans: list[Span], max_distance: int) -> list[Span]:
    """Return the strong spans, plus the weak spans that have a corroborating span nearby in the same scope."""
    strong_intervals = Intervals(span for span in spans if span.kind in STRONG_KINDS)
    spans = [
        span
        for span in dict.fromkeys(spans)
        if span.kind in STRONG_KINDS or not strong_intervals.overlap(*span[:2])
    ]
    evidence = {
        kind: Intervals(span for span in spans if span.kind in other_kinds)
        for kind, other_kinds in _CORROBORATING_KINDS.items()
    }
    scope_offsets = [
        0,
        *(match.end() for match in _SCOPE_BREAK.finditer(text)),
        len(text),
    ]

    def is_corroborated(span: Span) -> bool:
        scope = bisect_right(scope_offsets, span.start)
        left_window = (
            max(span.start - max_distance, scope_offsets[scope - 1]),
            span.start,
        )
        right_window = span.end, min(span.end + max_distance, scope_offsets[scope])
        return evidence[span.kind].overlap(*left_window) or evidence[span.kind].overlap(
            *right_window
        )

    return [
        span for span in spans if span.kind in STRONG_KINDS or is_corroborated(span)
    ]


def _group_credential_parts(
    text: str, spans: list[Span], max_distance: int
) -> Iterator[dict[str, list[Span]]]:
    """Group nearby spans within a scope, and yield the spans by role for each group with at least two roles."""
    scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
    groups: list[list[Span]] = []
    scope, end = None, 0
    for span in spans:
        if (
            bisect_right(scope_breaks, span.start) != scope
            or span.start - end >= max_distance
        ):
            groups.append([])
        groups[-1].append(span)
        scope = bisect_right(scope_breaks, span.start)
        end = max(end, span.end)
    for group in groups:
        spans_by_role = {
            role: [span for span in group if span.kind in kinds]
            for role, kinds in _KINDS_BY_ROLE.items()
        }
        if sum(map(bool, spans_by_role.values())) > 1:
            yield spans_by_role
