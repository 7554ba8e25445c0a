"""Reconstruct conversations from a chat service's event log and format them for training.

Each event has `conv_id`, `turn`, `message_id`, `seq`, `kind`, `role` and `text`. The first three
form the message key, and messages are ordered by `turn` and `message_id`. Event kinds:

    message, edit, regenerate   replace the message text with the event text
    delta                       append the event text, as in a streamed response
    delete                      mark the message as deleted until its text is next replaced

The log is partitioned by conversation, sorted by sequence number and reduced in a single pass.
Long conversations are split into parts by turn range, which are distributed across tasks.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, make_valid_utf8

from weatherstream.llm.batches import Rows, map_rows

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

_RESET_EVENT_TYPES = ("message", "edit", "regenerate")
_SECOND_HASH = re.compile(r"#(?<=##)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_AND_TEXT = re.compile(rf"{TURN_START}((?:[^\\:]|\\.)*){ROLE_END}(.*)", re.DOTALL)
_MESSAGES_SCHEMA = (
    "conv_id long, part long, turn long, message_id long, role string, text string"
)
_FORMATTED_SCHEMA = (
    "conv_id long, part long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


def reconstruct_messages(events: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Replay events into final messages: `conv_id`, `turn`, `message_id`, `role` and `text`.

    Null text is treated as empty. Each message takes the last non-null role in its events, or an
    empty string. Null ids are valid key values and sort last. Duplicate events are applied once;
    distinct events with the same `seq` are ordered by kind, role and text. Events with a null or
    unknown kind are skipped. Other columns are ignored.
    """
    return map_rows(
        _partition_and_sort_events(events, turns_per_part),
        _reduce_events,
        _MESSAGES_SCHEMA,
    ).drop("part")


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    loss_on_turn_end: bool = False,
    turns_per_part: int = 64,
) -> DataFrame:
    """Render each message from `reconstruct_messages` as `### role: text</turn>` plus a newline.

    Returns `conv_id`, `part`, `n_turns`, `text` and `loss_spans`, the `start` and `end` code point
    offsets of each `loss_role` message's text. Concatenating the parts in order, nulls last, gives
    the full conversation; most have only part 0. Messages are never truncated. Delimiters in roles
    and texts are escaped, so `parse_turns` can recover the messages. An empty log or a
    conversation with no messages produces no rows.
    """
    render = partial(_render_conversations, loss_role, loss_on_turn_end)
    return map_rows(
        _partition_and_sort_events(events, turns_per_part),
        lambda log: render(_reduce_events(log)),
        _FORMATTED_SCHEMA,
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    *turns, remainder = formatted.split(TURN_END)
    matches = list(map(_ROLE_AND_TEXT.fullmatch, turns))
    if remainder or not all(matches):
        raise ValueError("the text is not a formatted conversation")
    return ((unescape(match[1]), unescape(match[2])) for match in matches)


def escape(text: str) -> str:
    """Backslash-escape backslashes, any `#` that follows another, and the slash in `</turn>`."""
    text = text.replace("\\", "\\\\").replace("</turn>", "<\\/turn>")
    return _SECOND_HASH.sub(r"\\#", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"\1", text)


def _partition_and_sort_events(events: DataFrame, turns_per_part: int) -> DataFrame:
    numeric_cols = [
        col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    string_cols = [
        make_valid_utf8(name).alias(name) for name in ("kind", "role", "text")
    ]
    log = events.select(*numeric_cols, *string_cols)
    part = expr(f"turn DIV {turns_per_part:d}").alias("part")
    log = log.select("conv_id", part, *log.columns[1:])
    sort_cols = map(asc_nulls_last, log.columns)
    return log.repartition("conv_id", "part").sortWithinPartitions(*sort_cols)


def _reduce_events(log: Rows) -> Rows:
    deduplicated = (event for event, _ in groupby(log))
    for message_key, events in groupby(deduplicated, itemgetter(0, 1, 2, 3)):
        final_state = _replay_message_events(event[5:] for event in events)
        if final_state is not None:
            yield *message_key, *final_state


def _replay_message_events(
    events: Iterable[tuple[str | None, ...]],
) -> tuple[str, str] | None:
    """Return a message's final role and text, or None if it was deleted or never created."""
    role, chunks, is_deleted = "", [], False
    for kind, event_role, text in events:
        if kind in _RESET_EVENT_TYPES:
            chunks, is_deleted = [text or ""], False
        elif kind == "delta":
            chunks.append(text or "")
        elif kind == "delete":
            is_deleted = True
        else:
            continue
        role = role if event_role is None else event_role
    return (role, "".join(chunks)) if chunks and not is_deleted else None


def _render_conversations(
    loss_role: str, loss_on_turn_end: bool, messages: Rows
) -> Rows:
    for part_key, part_messages in groupby(messages, itemgetter(0, 1)):
        turns, loss_spans, length = [], [], 0
        for *_, role, text in part_messages:
            header = TURN_START + escape(role).replace(":", "\\:") + ROLE_END
            turns.append(header + escape(text) + TURN_END)
            start = length + len(header)
            length = length + len(turns[-1])
            if role == loss_role:
                loss_spans.append(
                    (start, length if loss_on_turn_end else length - len(TURN_END))
                )
        yield *part_key, len(turns), "".join(turns), loss_spans
