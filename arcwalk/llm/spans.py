"""Match, format and mask text spans. Offsets are in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

from arcwalk.llm.tasks import apply_arrow_udf

SPANS_SCHEMA = "ARRAY<STRUCT<start BIGINT, end BIGINT, kind STRING>>"


class Span(NamedTuple):
    """The offsets and kind of a match in a text."""

    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class Rule:
    """A rule that reports ``group`` for each leftmost non-overlapping match of ``pattern`` that passes ``accept``.

    ``hint`` is an RE2 prefilter that must match every text containing such a match. It skips most texts cheaply.
    """

    kind: str
    pattern: str
    hint: str
    accept: Callable[[regex.Match], bool] = bool
    group: int = 0


def scan_texts(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and spans for each text with a match. Spans are ordered by start, then by rule."""
    candidate_rules = defaultdict(list)
    for rule in rules:
        compiled = regex.compile(rule.pattern)
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            candidate_rules[row_idx].append((rule, compiled))
    for row_idx in sorted(candidate_rules):
        text = _decode_text(texts[row_idx])
        spans = [
            Span(*match.span(rule.group), rule.kind)
            for rule, compiled in candidate_rules[row_idx]
            for match in compiled.finditer(text)
            if rule.accept(match)
        ]
        if spans:
            yield row_idx, text, sorted(spans, key=lambda span: span.start)


class Intervals:
    """An index for overlap queries: spans sorted by start, with a running maximum of their end offsets."""

    def __init__(self, spans: Iterable[Span]) -> None:
        sorted_spans = sorted(spans)
        self._starts = [span.start for span in sorted_spans]
        self._furthest = list(accumulate((span.end for span in sorted_spans), max))

    def overlap(self, start: int, end: int) -> bool:
        """Return whether any span overlaps ``start:end``."""
        n_candidates = bisect_left(self._starts, end)
        return n_candidates > 0 and self._furthest[n_candidates - 1] > start


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Keep the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share the first's mask."""

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(span_lists), 0).fill_null(False)
        masked = map(
            _mask_text,
            map(_decode_text, texts.filter(has_spans)),
            span_lists.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(masked, texts.type))

    return apply_arrow_udf(mask_batch, "STRING", text, spans)


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _decode_text(text: pa.Scalar) -> str:
    return text.as_buffer().to_pybytes().decode(errors="replace")
