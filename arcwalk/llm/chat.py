"""Render conversations into training text and loss spans using a compiled chat template."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from arcwalk.llm.tasks import apply_arrow_udf
from arcwalk.llm.templates import Rendered, ListWindow, Template
from arcwalk.plans.joins import lookup
from arcwalk.plans.ordering import with_offset
from arcwalk.plans.scratch import materialize

# Special tokens that delimit conversations and turns in the instruction template.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[SAYS]",
    "[/ROLE]",
)
INSTRUCTION_TEMPLATE_SOURCE = """
{{- begin -}}
{%- for message in messages -%}
    {%- if message.role == "user" -%}
        [INST]{{ message.text | escape }}[/INST]
    {%- elif message.role == "assistant" -%}
        [REPLY]{% generation %}{{ message.text | escape }}{% endgeneration %}{{ end }}
    {%- else -%}
        [ROLE]{{ message.role | escape }}[SAYS]{{ message.text | escape }}[/ROLE]
    {%- endif -%}
{%- endfor -%}
{%- if prompt_for_reply -%} [REPLY] {%- endif -%}
"""
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_ROLE_MARKERS = {"[INST]": "user", "[REPLY]": "assistant"}
_RENDERED_SCHEMA = (
    "STRUCT<text STRING, loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>>"
)


def escape(text: str) -> str:
    """Double each backslash, then insert a backslash after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def build_instruction_template(*, prompt_for_reply: bool = False) -> Template:
    """Build a template that escapes messages to prevent turn injection and puts the loss on assistant text only."""
    constants = {"begin": "<s>", "end": "</s>", "prompt_for_reply": prompt_for_reply}
    return Template(INSTRUCTION_TEMPLATE_SOURCE, constants, {"escape": escape})


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a string rendered with :func:`build_instruction_template`."""
    segments = _CONTROL_PATTERN.split(formatted)
    for preceding_text, marker, text in zip(
        segments[::2], segments[1:-2:2], segments[2::2]
    ):
        if marker in _ROLE_MARKERS or marker == "[SAYS]":
            yield _ROLE_MARKERS.get(marker) or unescape(preceding_text), unescape(text)


def format_conversations(
    turns: DataFrame, template: Template, *, turns_per_part: int = 2048
) -> DataFrame:
    """Render a DataFrame of turns (``conv_id``, ``turn``, ``role``, ``text``) with ``template``.

    Returns the columns ``conv_id``, ``part``, ``whole``, ``text`` and ``loss_spans``.

    The template receives ``messages``, each with ``role`` and ``text``. A conversation of up to ``turns_per_part``
    turns produces one row with ``whole`` set to true. Longer ones are rendered across tasks as parts that concatenate
    in order; to support this, the template may only iterate over ``messages`` once and read its length. Span offsets
    are in code points, relative to their part.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept. A null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are never truncated, other columns
    are ignored, and empty input returns no rows.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    message = struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias(
        "message"
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.select(struct("conv_id").alias("key"), message)
    messages = sort_array(collect_list("message")).alias("messages")
    long_convs = materialize(
        keyed_df.groupBy("key")
        .agg(count("*").alias("total"))
        .where(col("total") > turns_per_part)
    )
    short_df = (
        lookup(keyed_df, long_convs, ["key"], "anti") if long_convs.rows else keyed_df
    )
    parts_df = (
        short_df.groupBy("key")
        .agg(messages)
        .selectExpr("*", "0L AS part", "true AS whole", "0L AS total")
    )
    if long_convs.rows:
        # Duplicate rows are interchangeable, so break ties by partition id to let range partitioning split them.
        long_df = lookup(
            keyed_df.withColumn("origin", spark_partition_id()), long_convs, ["key"]
        )
        indexed_df = with_offset(long_df, ["message", "origin"], by=["key"])
        long_parts_df = indexed_df.groupBy(
            "key", "total", expr(f"offset div {turns_per_part} AS part")
        ).agg(messages)
        parts_df = parts_df.unionByName(long_parts_df.withColumn("whole", lit(False)))

    def render_batch(
        roles: pa.Array, texts: pa.Array, parts: pa.Array, totals: pa.Array
    ) -> Iterator[Rendered]:
        for part_roles, part_texts, part_idx, total_turns in zip(
            *(column.to_pylist() for column in (roles, texts, parts, totals))
        ):
            items = [
                {"role": role, "text": text}
                for role, text in zip(part_roles, part_texts)
            ]
            yield template.render(
                messages=(
                    ListWindow(items, part_idx * turns_per_part, total_turns)
                    if total_turns
                    else items
                )
            )

    rendered = apply_arrow_udf(
        render_batch,
        _RENDERED_SCHEMA,
        "messages.role",
        "messages.text",
        "part",
        "total",
    )
    return parts_df.withColumn("rendered", rendered).select(
        "key.conv_id", "part", "whole", "rendered.*"
    )
