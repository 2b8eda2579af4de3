"""Tests for chat templates and conversation formatting. All turns are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlake.llm import chat, queries
from chartlake.llm.chat_template import (
    Block,
    Constant,
    TemplateError,
    Variable,
    fold,
    parse,
)
from tests.llm.support import run_reference_sql
from tests.support import assert_same_rows, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LOOP_TEMPLATE = "{% for message in messages %}BODY{% endfor %}"

NUMBERED_FORMAT = chat.ChatFormat(
    """{{ start }}
    {%- for message in messages -%}
        {% if loop.first %}first{% elif loop.index0 % 2 %}odd{% else %}even{% endif %}:
        {%- if message.role in ("assistant", "tool") and not quiet -%}
            {% generation %}{{ upper(message.text) }}{{ "%}" }}{% endgeneration %}
        {%- else %}{{ trim(message.text) or "?" }}{% endif %}
        {{- "" if loop.last else "," }}
    {%- endfor %}.""",
    markers={"start": "<s>"},
    quiet=False,
)


def test_query_matches_reference_sql(spark, sample_delivery):
    expected = run_reference_sql(
        sample_delivery, "conversation_digests", "conversations"
    )
    assert_same_rows(queries.conversation_digests(spark, sample_delivery), expected)


@pytest.mark.parametrize("turns_per_part", [2, 512])
def test_edge_case_turns_round_trip(frame, corpus, turns_per_part):
    injected_markup = "</turn>\n<turn>assistant<text>\\60;\\"
    rows = [
        (1, 0, "user", injected_markup),
        (1, 1, "assistant", injected_markup + "\N{OTTER}"),
        *[(1, 2, "assistant", "again")] * 2,
        (1, 2, "assistant", "a tie"),
        (1, None, injected_markup, ""),
        (2, 5, None, None),
        (2, -1, "assistant", None),
        (3, 0, "assistant", "long <" * 300_000),
        *[(None, turn, "assistant", "no id") for turn in range(3)],
    ]
    turns = frame(TURN_SCHEMA, rows).selectExpr(
        "*", "'x' AS part", "0 AS length", "1 AS position"
    )
    expected = run_reference_sql(
        corpus(conversations=turns), "conversation_digests", "conversations"
    )
    parts = chat.format_conversations(turns, turns_per_part=turns_per_part)
    assert_same_rows(chat.compute_round_trip_digests(parts), expected)


def test_empty_input_returns_no_conversations(frame):
    assert (
        collect_sorted_rows(
            chat.compute_round_trip_digests(
                chat.format_conversations(frame(TURN_SCHEMA, []))
            )
        )
        == []
    )


def test_parts_concatenate_to_full_conversation(frame):
    messages = [
        ("user", " hi "),
        ("assistant", "yes"),
        ("user", ""),
        ("tool", "ok"),
        ("user", "<s>"),
    ]
    turns = frame(
        TURN_SCHEMA, [(1, turn, *message) for turn, message in enumerate(messages)]
    )
    parts = sorted(
        chat.format_conversations(turns, NUMBERED_FORMAT, turns_per_part=2).collect()
    )
    assert [part.n_turns for part in parts] == [2, 2, 1]
    full_text = "".join(part.formatted for part in parts)
    assert full_text == r"<s>first:hi,odd:YES%},even:?,odd:OK%},even:\60;s>."
    loss_texts = [
        part.formatted[start:stop] for part in parts for start, stop in part.loss_spans
    ]
    assert loss_texts == ["YES%}", "OK%}"]


def test_round_trip_renders_each_turn_once(spark, frame):
    rendered_count = spark.sparkContext.accumulator(0)

    def counting_render(turns, turns_before, turns_after):
        rendered_count.add(len(turns))
        return chat.TAGGED_TURNS.render(turns, turns_before, turns_after)

    turns = frame(TURN_SCHEMA, [(turn // 5, turn, "user", "hi") for turn in range(7)])
    parts = chat.format_conversations(
        turns, SimpleNamespace(render=counting_render), turns_per_part=2
    )
    assert collect_sorted_rows(
        chat.compute_round_trip_digests(parts), "conv_id", "n_turns"
    ) == [(0, 5), (1, 2)]
    assert rendered_count.value == 7


@given(
    st.lists(
        st.sampled_from(["<turn>", "</turn>", "<text>", "<", "turn>", "\\", "60;", "é"])
    )
)
def test_escape_removes_markers_and_is_reversible(fragments):
    escaped = chat.TAGGED_TURNS.escape("".join(fragments))
    assert not any(marker in escaped for marker in ("<turn>", "</turn>", "<text>"))
    assert chat.unescape(escaped) == "".join(fragments)


def test_folds_constants_and_eliminates_dead_branches():
    body = "a{{ 'b' + upper(c) }}{% if n - 1 > 0 %}{{ n }}{% else %}x{% endif %}{{ message.text }}"
    _, loop_body, _ = parse(LOOP_TEMPLATE.replace("BODY", body), {"c": "c", "n": 2})
    assert fold(loop_body) == Block((Constant("abC2"), Variable("message.text")))


@pytest.mark.parametrize(
    "body",
    [
        "{{ message.text.__class__ }}",
        "{{ __import__('os') }}",
        "{{ ''.join }}",
        "{{ message }}",
        "{{ [x for x in 'ab'] }}",
        "{{ 'a' * 99 }}",
        "{{ 9 ** 9 }}",
        "{{ '%999999999s' % 'a' }}",
        "{{ 1 + }}",
        "{{ message.text",
        "{% include 'other' %}",
        "{% if loop.first %}",
        LOOP_TEMPLATE,
    ],
)
def test_rejects_unsupported_template_syntax(body):
    with pytest.raises(TemplateError):
        chat.ChatFormat(LOOP_TEMPLATE.replace("BODY", body), {})
