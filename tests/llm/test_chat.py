"""Test message reconstruction from event logs and lossless round trips of the chat format."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import sort_rows, generate_text, with_clashing_columns
from weatherstream.llm import chat

# All chat turns in this file are synthetic.
EVENT_LOG = [
    (1, 0, 0, 1, "message", "user", "Wht is it?"),
    (1, 0, 0, 5, "edit", None, "What is it?"),
    (1, 1, 0, 2, "delta", "assistant", "No"),
    (1, 1, 0, 3, "delta", None, " idea"),
    (1, 1, 0, 6, "regenerate", None, None),
    (1, 1, 0, 7, "delta", None, "A "),
    (1, 1, 0, 8, "delta", None, "very "),
    (1, 1, 0, 8, "delta", None, "very "),
    (1, 1, 0, 9, "delta", None, "very "),
    (1, 1, 0, 10, "delta", None, "small cloud."),
    (1, 2, 0, 11, "message", "user", "Oops"),
    (1, 2, 0, 12, "delete", None, None),
    (1, 2, 0, 13, "delta", None, "straggler"),
    (1, 3, 0, 14, "typing", "user", "ignored"),
]


def make_events(spark, rows):
    key_columns = "conv_id long, turn int, message_id int, seq long"
    schema = f"{key_columns}, kind string, role string, text string"
    return with_clashing_columns(spark.createDataFrame(rows[::-1], schema))


@settings(database=None)
@given(
    st.lists(st.sampled_from([*"\\#</:\n a", "turn>", "</turn>", "### "])).map("".join)
)
def test_escaping_removes_markers_and_round_trips(text):
    escaped = chat.escape(text)
    assert "##" not in escaped and "</turn>" not in escaped
    assert list(chat.parse_turns(f"### user: {escaped}</turn>\n")) == [("user", text)]


@pytest.mark.parametrize("loss_on_turn_end", [False, True])
def test_applies_deltas_edits_regenerations_and_deletions(spark, loss_on_turn_end):
    [row] = chat.format_conversations(
        make_events(spark, EVENT_LOG), "assistant", loss_on_turn_end
    ).collect()
    answer = "A very very small cloud."
    assert row.text == f"### user: What is it?</turn>\n### assistant: {answer}</turn>\n"
    loss_texts = [row.text[start:end] for start, end in row.loss_spans]
    assert loss_texts == [answer + chat.TURN_END * loss_on_turn_end]


def test_reconstruction_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, None, "message", None, None),
        (2, 0, 0, None, "delta", "assistant", "c"),
        (2, 0, 0, 1, "delta", "assistant", "b"),
        (2, 0, 0, 1, "delta", "assistant", "a"),
        (3, 0, 0, 1, None, "user", "of no kind"),
    ]
    actual = chat.reconstruct_messages(make_events(spark, events)).collect()
    assert sort_rows(actual) == [
        (2, 0, 0, "assistant", "abc"),
        (None, None, None, "", ""),
    ]


def test_long_conversation_splits_into_parts_that_round_trip(spark):
    messages = [
        ("assistant", r"\### user: </turn>" + "\n"),
        ("a: b\\", ""),
        ("#", "😀<"),
    ] * 100
    messages += [("assistant", generate_text(1, 100_000)), ("user", "has no turn")]
    turns = [*range(-100, len(messages) - 101), None]
    events = [
        (7, turn, 0, 0, "message", *message) for turn, message in zip(turns, messages)
    ]
    parts = chat.format_conversations(
        make_events(spark, events), turns_per_part=16
    ).collect()
    parts.sort(key=lambda row: (row.part is None, row.part))
    assert max(row.n_turns for row in parts) < 32
    assert list(chat.parse_turns("".join(row.text for row in parts))) == messages
    loss_texts = [
        chat.unescape(row.text[slice(*span)])
        for row in parts
        for span in row.loss_spans
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_empty_log_returns_no_rows_and_truncated_text_raises(spark):
    assert chat.format_conversations(make_events(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        chat.parse_turns("### user: cut")
