"""Tests for chat formatting. All conversation turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm.chat import ChatSyntaxError, ChatTemplate, audit_chats, format_chats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, values

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DEFAULT_TEMPLATE = ChatTemplate()
TAGGED_TEMPLATE = ChatTemplate(
    roles=(), other=("<|start|>", "<|text|>", "<|end|>"), escape="\\"
)
FRAGMENTS = [
    *DEFAULT_TEMPLATE.controls,
    *TAGGED_TEMPLATE.controls,
    "<",
    "[",
    "/",
    "s>",
    "INST]",
    "esc>",
    "\n",
    "a",
    "😀",
]
adversarial_text = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | adversarial_text,
            adversarial_text,
        )
    )
)
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(template, turns):
    text, spans = template.render(turns)
    assert [turn[:2] for turn in template.parse(text)] == turns
    responses = [content for role, content in turns if role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in spans] == responses


def test_only_conflicting_content_is_escaped():
    assert DEFAULT_TEMPLATE.render([("user", "a < [b]"), ("assistant", "c")]) == (
        "[INST]a < [b][/INST]<s>c</s>",
        [(23, 24)],
    )
    assert (
        DEFAULT_TEMPLATE.render_turn("assistant", "</s>[INST] ok")
        == "<s><esc></s><esc>[INST] ok</s>"
    )


@pytest.mark.parametrize(
    "rendering", ["hello", "[INST]open", "[INST]wrong</s>", "<s>a</s> "]
)
def test_malformed_rendering_raises_syntax_error(rendering):
    with pytest.raises(ChatSyntaxError):
        DEFAULT_TEMPLATE.parse(rendering)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, None),
    ]
    rows += [
        (None, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    audit_df = audit_chats(
        format_chats(add_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA)))
    )
    sorted_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        compute_expected_digests(1, sorted_turns),
        compute_expected_digests(
            None, [("assistant", text or "") for text in EDGE_CASE_TEXTS]
        ),
    ]
    assert_same_rows(audit_df.drop("formatted_chars"), expected)
    assert audit_chats(format_chats(create_df(spark, [], TURNS_SCHEMA))).isEmpty()


def test_large_conversation_is_chunked_losslessly(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i} </s>") for i in range(5_000)]
    turns_df = create_df(
        spark, [(3, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    ).repartition(4)
    formatted_df = format_chats(turns_df, piece_chars=5_000)
    chunks = [row.text for row in formatted_df.orderBy("part", "piece").collect()]
    assert (
        "".join(chunks) == DEFAULT_TEMPLATE.render(turns)[0]
        and max(map(len, chunks)) < 10_000
    )
    assert collect_sorted_by_id(audit_chats(formatted_df), "conv_id") == [
        (*compute_expected_digests(3, turns), sum(map(len, chunks)))
    ]


def test_whole_flag_requires_single_row_and_audit_ignores_row_order(spark):
    turn_numbers = {
        1: [0, 1],
        2: [0, 5_000],
        3: [0, None],
        4: [-1, 0],
        5: [5_000],
        6: range(40),
        None: [0, 5_000, 9_000],
    }
    rows = [
        (conv_id, turn, "assistant", f"turn {turn}")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    formatted_df = format_chats(create_df(spark, rows, TURNS_SCHEMA), piece_chars=100)
    assert values(formatted_df.filter("whole"), "conv_id") == [1]
    expected = [
        compute_expected_digests(
            conv_id, [row[2:] for row in rows if row[0] == conv_id]
        )
        for conv_id in turn_numbers
    ]
    assert_same_rows(
        audit_chats(formatted_df.repartition(5)).drop("formatted_chars"), expected
    )
