"""Detect personal data (PII) by bootstrapping: learn patterns from high-precision matches to find other identifiers.

Email addresses, IP addresses, card numbers and phone numbers that match a strict rule are the seeds. Seeds and all
other candidate identifiers are the instances of a bipartite graph that links each to its patterns in three views:
preceding words, following words and token shape. Patterns and instances are then scored alternately. An instance votes
for a pattern using only its scores in the other two views, so no pattern reinforces itself (Collins and Singer, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from arcwalk.llm.documents import ROW_KEY, join_on_row_key, row_key, row_as_struct
from arcwalk.llm.spans import (
    SPANS_SCHEMA,
    Intervals,
    Rule,
    Span,
    mask_spans,
    scan_texts,
)
from arcwalk.llm.tasks import Columns, map_slices
from arcwalk.plans.adjacency import replace_state
from arcwalk.plans.joins import lookup
from arcwalk.plans.scratch import SizedFrame, MaterializedTable, materialize

DISCOVERED_KIND = "identifier"
_VIEWS = ("before", "after", "shape")
# Confidence decays by this factor with each hop from the seeds.
_DECAY = 0.9
_CONTEXT_CHARACTERS = 60
_WORD = regex.compile(r"\w+")
_MENTION_SCHEMA = "STRUCT<start BIGINT, end BIGINT, kind STRING, instance STRING, patterns ARRAY<STRING>>"


def _extract_digits(match: regex.Match) -> list[int]:
    return [int(character) for character in match[0] if "0" <= character <= "9"]


def _is_ipv4_address(match: regex.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: regex.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_candidate_identifier(match: regex.Match) -> bool:
    return 6 <= len(match[0]) <= 100 and (
        "@" in match[0] or len(_extract_digits(match)) >= 4
    )


# The lookbehinds do not change the matches; they stop the regex engine from retrying at every character of a long run.
SEED_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]+\.[0-9]",
        _is_ipv4_address,
    ),
    Rule("card", r"[0-9](?:[ -]?[0-9])++", "(?:[0-9][ -]?){14}", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)
SEED_KINDS = tuple(rule.kind for rule in SEED_RULES)
_CANDIDATE_RULE = Rule(
    DISCOVERED_KIND,
    r"(?<![\w@.+/-])(?=[\w.+/-]{0,99}?[0-9@])[\w@]++(?:(?:[.+/-]|(?<=[0-9])[ ()]{1,2}(?=[0-9]))[\w@]++)*+",
    "[0-9@]",
    _is_candidate_identifier,
)


@dataclass(frozen=True)
class PersonalData:
    """PII detected in a corpus. ``patterns`` lists each ``pattern`` with its ``confidence`` and ``instances`` count."""

    docs: DataFrame
    patterns: DataFrame
    findings: SizedFrame

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        *,
        iterations: int = 4,
        min_instances: int = 3,
        min_confidence: float = 0.6,
    ) -> PersonalData:
        """Scan all texts in full, and score the patterns that occur with at least ``min_instances`` instances.

        If any of an instance's patterns reaches ``min_confidence``, all its occurrences are flagged. The graph holds
        distinct instances, so duplicate rows and texts add no evidence.
        """
        scanned = map_slices(
            docs.select(*row_key(), "text"),
            _extract_mentions,
            f"key_id BIGINT, key_hash BIGINT, found ARRAY<{_MENTION_SCHEMA}>",
        )
        mentions = materialize(scanned.select(*ROW_KEY, inline("found")))
        graph = _graph(mentions.frame, min_instances)
        pattern_scores = materialize(_score_patterns(graph.frame, lit(0.0)))
        for _ in range(iterations - 1):
            instance_scores = materialize(_score_instances(graph, pattern_scores))
            other_view_score = greatest(
                *(when(col("view") != view, col(view)) for view in _VIEWS)
            )
            edges = lookup(graph.frame, instance_scores, ["instance"])
            pattern_scores = replace_state(
                pattern_scores, _score_patterns(edges, _DECAY * other_view_score)
            )
            instance_scores.discard()
        confident_edges = lookup(
            graph.frame,
            pattern_scores.where(col("confidence") >= min_confidence),
            ["pattern"],
            "semi",
        )
        discovered = materialize(
            confident_edges.where("NOT seed").select("instance").distinct()
        )
        is_seed = col("kind") != DISCOVERED_KIND
        discovered_mentions = lookup(
            mentions.frame.where(~is_seed), discovered, ["instance"], "semi"
        )
        findings = materialize(
            _collect_spans_per_row(
                mentions.frame.where(is_seed).unionByName(discovered_mentions)
            )
        )
        for table in (mentions, graph, discovered):
            table.discard()
        return cls(docs, pattern_scores.frame, findings)

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for each row, including rows with null or duplicate ids.

        Spans are sorted by start, then by kind: the ``SEED_KINDS``, which may overlap, followed by ``identifier``. A
        null or empty text has no spans, other columns are ignored, and empty input returns no rows.
        """
        joined = self.docs.select(*row_key(), "doc_id").join(
            self.findings.hinted, list(ROW_KEY), "left"
        )
        return joined.select(
            "doc_id", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
        )

    def redacted(self, *, length_column: str = "n_chars") -> DataFrame:
        """Return all rows and columns with the detected spans masked in ``text``. Rows without spans are unchanged.

        If ``length_column`` exists, it is updated to the new character count of each redacted text.
        """
        masked_text = mask_spans(col("row.text"), col("spans"))
        redacted_row = col("row").withField("text", masked_text)
        if length_column in self.docs.columns:
            length = when(isnull("spans"), col("row")[length_column]).otherwise(
                F.length(masked_text)
            )
            redacted_row = redacted_row.withField(length_column, length)
        joined = join_on_row_key(
            self.docs.select(*row_key(), row_as_struct()), self.findings, "left"
        )
        return joined.select(redacted_row.alias("row")).select("row.*")


def _extract_mentions(rows: pa.RecordBatch) -> Columns:
    mentions_by_row = {}
    for row_index, text, spans in scan_texts(
        rows["text"], (*SEED_RULES, _CANDIDATE_RULE)
    ):
        seed_intervals = Intervals(
            span for span in spans if span.kind != DISCOVERED_KIND
        )
        mentions_by_row[row_index] = [
            (
                *span,
                text[span.start : span.end].lower(),
                list(_extract_patterns(text, span)),
            )
            for span in spans
            if span.kind != DISCOVERED_KIND
            or not seed_intervals.overlap(span.start, span.end)
        ]
    matched_indices = pa.array(mentions_by_row.keys(), pa.int64())
    return {
        **{name: rows[name].take(matched_indices) for name in ROW_KEY},
        "found": list(mentions_by_row.values()),
    }


def _extract_patterns(text: str, span: Span) -> Iterator[str]:
    """Yield ``view:phrase`` patterns: the unigram and bigram on each side of the span in its line, and its shape."""
    words_before = _WORD.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
        .rpartition("\n")[2]
        .lower()
    )
    words_after = _WORD.findall(
        text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    for ngram_size in (1, 2):
        if len(words_before) >= ngram_size:
            yield "before:" + " ".join(words_before[-ngram_size:])
        if len(words_after) >= ngram_size:
            yield "after:" + " ".join(words_after[:ngram_size])
    yield "shape:" + _WORD.sub(_word_shape, text[span.start : span.end])


def _word_shape(word: regex.Match) -> str:
    return (
        "a"
        if word[0].isalpha()
        else f"{'d' if word[0].isdigit() else 'x'}{len(word[0])}"
    )


def _graph(mentions: DataFrame, min_instances: int) -> MaterializedTable:
    """Build distinct ``pattern``, ``view``, ``instance``, ``seed`` edges, dropping patterns below ``min_instances``."""
    edges = materialize(
        mentions.select(explode("patterns").alias("pattern"), "instance", "kind")
        .groupBy("pattern", "instance")
        .agg(bool_or(col("kind") != DISCOVERED_KIND).alias("seed"))
        .withColumn("view", substring_index("pattern", ":", 1))
    )
    frequent_patterns = materialize(
        edges.frame.groupBy("pattern").count().where(col("count") >= min_instances)
    )
    return replace_state(
        edges, lookup(edges.frame, frequent_patterns, ["pattern"], "semi")
    )


def _score_patterns(edges: DataFrame, instance_score: Column) -> DataFrame:
    """Score each pattern by the smoothed mean score of its instances. Seeds score 1, and null scores are ignored."""
    vote = when(col("seed"), 1.0).otherwise(instance_score)
    confidence = coalesce(F.sum(vote), lit(0.0)) / (count(vote) + 1)
    return edges.groupBy("pattern").agg(
        F.round(confidence, 9).alias("confidence"), count("*").alias("instances")
    )


def _score_instances(graph: SizedFrame, pattern_scores: SizedFrame) -> DataFrame:
    """Return each instance's highest pattern confidence in each view."""
    max_per_view = (
        F.max(when(col("view") == view, col("confidence"))).alias(view)
        for view in _VIEWS
    )
    return (
        lookup(graph.frame, pattern_scores, ["pattern"])
        .groupBy("instance")
        .agg(*max_per_view)
    )


def _collect_spans_per_row(mentions: DataFrame) -> DataFrame:
    kind_rank = array_position(lit([*SEED_KINDS, DISCOVERED_KIND]), col("kind")).alias(
        "place"
    )
    sorted_spans = sort_array(collect_set(struct("start", kind_rank, "end", "kind")))
    return mentions.groupBy(*ROW_KEY).agg(
        transform(sorted_spans, lambda span: span.dropFields("place")).alias("spans")
    )
