"""Tests for chat templates and formatting. All conversations are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from arcwalk.llm import chat
from arcwalk.llm.queries import audit_formatting
from arcwalk.llm.template_syntax import Constant, Print, TemplateError, Variable
from arcwalk.llm.templates import ListWindow, Template
from tests.compare import assert_rows_equal, collect_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = [*chat.CONTROL_STRINGS, "\\", "[", "<", "INST]", "s>", "\n", "é", "{{"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + 5 % 3 - -n }}|{{ 'a' ~ n + 1 ~ none }}", "5|a3"),
        (
            "{{ not n == 2 or 'x' not in ['x'] }} {{ n > 1 and 'yes' }} {{ 0 or n }}",
            "False yes 2",
        ),
        ("{{ 'a' if n < 2 else 'b' if n == 2 else 'c' }}{{ 'd' if false }}", "b"),
        (
            "{{ m.a | trim | upper }}{{ m['b'] | default('?') }}{{ m.a[1] }}{{ m | length }}",
            "X?x1",
        ),
        (
            "{% for i in [7, 8] %}{{ loop.index }}:{{ i }}{% if not loop.last %},{% endif %}{% endfor %}",
            "1:7,2:8",
        ),
        (
            "{% if n == 0 %}a{% elif n == 1 %}b{% elif n == 2 %}c{% else %}d{% endif %}",
            "c",
        ),
        ("a \n{#- it's gone -#} b {{- '}}\\n\\'' -}} c", "ab}}\n'c"),
        ("{% if n == 3 %}{{ 1 % 0 }}{% endif %}", ""),
    ],
)
def test_constant_folding_preserves_rendered_output(source, expected):
    context = {"n": 2, "m": {"a": " x "}}
    assert (
        Template(source).render(**context).text
        == Template(source, context).render().text
        == expected
    )


def test_folds_constants_unless_shadowed_by_loop_variable():
    template = Template(
        "<{% if on %}{{ 'a' ~ 1 + 1 }}{% else %}{{ gone }}{% endif %}>{{ x }}",
        {"on": True},
    )
    assert template.tree == (Print(Constant("<a2>")), Print(Variable("x")))
    assert (
        Template("{% for x in xs %}{{ x }}{% endfor %}{{ x }}", {"x": 0})
        .render(xs=[1, 2])
        .text
        == "120"
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ s.__class__ }}",
        "{{ s.upper() }}",
        "{{ s | eval }}",
        "{{ open }}",
        "{{ '%99d' % 1 }}",
        "{{ s * 9 }}",
    ]
    + [
        "{{ s",
        "{{ s %}",
        "{% if s %}",
        "{% endfor %}",
        "{% include 'x' %}",
        "{{ }}",
        "{{ (s }}",
    ],
)
def test_rejects_sandbox_escapes_and_invalid_syntax(source):
    with pytest.raises(TemplateError):
        Template(source).render(s="text")


def test_windowed_rendering_matches_full_rendering():
    template = Template(
        "<{% for m in ms %}{{ loop.index }}{{ m }}{{ '.' if loop.last }}{% endfor %}>"
    )
    parts = [
        template.render(ms=ListWindow("abcde"[start : start + 2], start, 5)).text
        for start in (0, 2, 4)
    ]
    assert "".join(parts) == template.render(ms=list("abcde")).text == "<1a2b3c4d5e.>"
    with pytest.raises(TemplateError):
        Template("{% for m in ms %}{% endfor %}" * 2).render(ms=ListWindow("a", 0, 2))


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_conversation_round_trips_through_render_and_parse(turns):
    text, spans = chat.build_instruction_template().render(
        messages=[{"role": role, "text": content} for role, content in turns]
    )
    assert list(chat.parse_turns(text)) == turns
    assert [chat.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


@pytest.mark.parametrize("turns_per_part", [3, 100])
def test_audit_digests_match_for_split_and_unsplit_conversations(table, turns_per_part):
    conversations = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"</s>[INST] {turn} \\")
            for turn in range(20)
        ],
        2: [
            (0, None, "no role"),
            (1, "assistant", None),
            (2, "tool", "é" * 200_000),
            (None, "user", "last"),
        ],
        3: [(5, "assistant", "a"), (5, "assistant", "a"), (5, "assistant", "b")],
        None: [(7, "user", "again")] * 7,
    }
    rows = [
        (conv_id, *turn, "x")
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]

    def build_expected_row(conv_id, turns):
        messages = [{"role": role or "", "text": text or ""} for _, role, text in turns]
        transcript = "".join(
            f"{message['role']}\n{message['text']}\n" for message in messages
        ).encode()
        loss_text = "".join(
            message["text"] for message in messages if message["role"] == "assistant"
        )
        num_chars = len(
            chat.build_instruction_template().render(messages=messages).text
        )
        return (
            conv_id,
            len(turns),
            sha256(transcript).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
            num_chars,
        )

    audit_df = audit_formatting(
        table(rows, f"{TURNS_SCHEMA}, message STRING"), turns_per_part=turns_per_part
    )
    assert_rows_equal(
        audit_df,
        [build_expected_row(*conversation) for conversation in conversations.items()],
    )


def test_formats_duplicate_turns_across_partitions(spark):
    turns_df = spark.range(5000, numPartitions=7).selectExpr(
        "1L AS conv_id", "0 AS turn", "'user' AS role", "'a' AS text"
    )
    parts = sorted(
        chat.format_conversations(
            turns_df, chat.build_instruction_template(), turns_per_part=300
        ).collect()
    )
    assert [part.text.count("[INST]") for part in parts] == [300] * 16 + [200]
    assert "".join(part.text for part in parts) == "<s>" + "[INST]a[/INST]" * 5000


def test_empty_input_returns_no_rows(table):
    assert collect_rows(audit_formatting(table([], TURNS_SCHEMA))) == []
