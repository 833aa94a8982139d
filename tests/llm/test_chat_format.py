"""Tests for conversation formatting. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventloom.llm.chat_audit import audit_conversations
from eventloom.llm.chat_format import (
    ChatSyntaxError,
    ChatTemplate,
    EscapeLevel,
    format_conversations,
    unescape,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "<|said|>", "<|end|>", ""),
    ChatTemplate("[[", "::", "\n\n", ""),
]
TEXT_FRAGMENTS = [
    "### ",
    "#",
    "</turn>",
    "<",
    ": ",
    ":",
    "\\",
    "&",
    "\n",
    "[",
    "<|end|>",
    " ",
    "a",
    "😀",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)


@settings(deadline=None, max_examples=500, derandomize=True, database=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4),
)
def test_render_and_parse_round_trip(template, turns):
    rendered = "".join(template.render(role, text)[0] for role, text in turns)
    parsed = template.parse(rendered)
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert [unescape(rendered[turn.start : turn.end]) for turn in parsed] == [
        t for _, t in turns
    ]


@pytest.mark.parametrize(
    ("text", "body", "level"),
    [
        (r"C:\temp ## x", r"C:\temp ## x", EscapeLevel.NOTHING),
        (r"\### a: </turn>", r"\#\&## a: <\&/turn>", EscapeLevel.MARKERS),
        (r"a \& b", r"a \\& b", EscapeLevel.BACKSLASHES),
    ],
)
def test_render_escapes_only_conflicting_sequences(text, body, level):
    assert ChatTemplate().render("user", text) == (f"### user: {body}</turn>\n", level)


@pytest.mark.parametrize("text", ["x", "### user: a", "### user: ### b: c</turn>\n"])
def test_parse_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_null_and_duplicate_turns_are_ordered_deterministically(frame):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "😀 b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, -3, None, None),
        (None, 0, "assistant", ""),
    ]
    turns_df = frame(SCHEMA, rows).selectExpr("*", "1 as section", "2 as part")
    formatted_df = format_conversations(turns_df)
    audit_by_id = {
        row.conv_id: row for row in audit_conversations(formatted_df).collect()
    }
    transcript = "\n\nassistant\na\nassistant\na\nassistant\n😀 b\nuser\nlast\n"
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, "aa😀 b")]
    assert audit_by_id[1][1:5] == (5, digests[0], 5, digests[1])
    assert (audit_by_id[None].n_turns, audit_by_id[None].formatted_chars) == (1, 23)


def test_splitting_large_conversation_preserves_content(frame):
    rows = [
        (1, n, ("user", "assistant")[n % 2], f"</turn> {n} " * 50) for n in range(300)
    ]
    turns_df = frame(SCHEMA, [*rows, (1, 300, "assistant", "long " * 1_000_000)])
    split_df = format_conversations(
        turns_df, turns_per_section=64, chars_per_part=10_000
    )
    assert split_df.select("section").distinct().count() == 5 and split_df.count() > 15
    baseline_df = format_conversations(turns_df)
    assert (
        audit_conversations(split_df).collect()
        == audit_conversations(baseline_df).collect()
    )


def test_is_whole_is_set_only_for_single_row_conversations(frame):
    turn_numbers = {
        1: [0, 1],
        2: [0, 4],
        3: [5],
        4: [0, None],
        5: [0, 1, 2],
        None: [-1, 0],
    }
    rows = [
        (conv_id, n, "user", "hello")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    formatted_df = format_conversations(
        frame(SCHEMA, rows), turns_per_section=4, chars_per_part=20
    )
    assert [row.conv_id for row in formatted_df.filter("is_whole").collect()] == [1]
    turn_counts = (
        audit_conversations(formatted_df).select("conv_id", "n_turns").collect()
    )
    assert len(turn_counts) == len(turn_numbers)
    assert dict(turn_counts) == {
        conv_id: len(turns) for conv_id, turns in turn_numbers.items()
    }


def test_empty_input_returns_no_conversations(frame):
    assert audit_conversations(format_conversations(frame(SCHEMA, []))).isEmpty()
