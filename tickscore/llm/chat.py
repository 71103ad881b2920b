"""Format conversations for training, with a loss mask.

A ``Template`` declares how a turn is written and which role may follow which.
Walking a conversation's turns in order, a finite-state machine checks the role
order and emits text segments, each marked as counting for the loss or not.

Control strings that occur inside a turn's text get one more escape character,
so they never act as controls, and reading the output back restores the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

START = ""  # the state before the first turn


@dataclass(frozen=True)
class Template:
    """``<|role|>``, a line break, the text, ``<|end|>`` and a line break for every turn.

    ``follows`` maps a role (or ``START``) to the roles allowed next;
    ``learned`` are the roles whose text counts for the loss.
    """

    opening: str = "<|{role}|>\n"
    closing: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        START: frozenset({"system", "user"}),
        "system": frozenset({"user"}),
        "user": frozenset({"assistant"}),
        "assistant": frozenset({"user"}),
    })

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as text segments with their loss flags."""
        return [(self.opening.format(role=quote(role, safe="")), False), (escape(text), role in self.learned), (self.closing, False)]


def escape(text: str) -> str:
    """Add a backslash to every ``<|``, also to those that hold backslashes already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and original text of every turn in formatted output."""
    turns = re.findall(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", formatted, re.DOTALL)
    return [(unquote(role), unescape(text)) for role, text in turns]


SCHEMA = "turn long, in_order boolean, segments array<struct<text:string,loss:boolean>>"


def format_conversations(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    template: Template = Template(),
) -> DataFrame:
    """One row per turn, in order within its partition: ``key, turn, in_order, segments``.

    ``in_order`` is False where the role may not follow the one before.  Such
    turns are formatted all the same; whether to drop their conversation is the caller's
    choice.  NULL texts and roles count as empty; repeated turns stay, ordered
    by role and text.  A conversation is read turn by turn, so its length does not
    matter for memory.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), START
        for batch in batches:
            rows = []
            for conv, n, who, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != conversation:
                    conversation, state = conv, START
                who = who or ""
                parts = [{"text": t, "loss": loss} for t, loss in template.segments(who, said or "")]
                rows.append((n, who in template.follows.get(state, ()), parts))
                state = who
            columns = [list(c) for c in zip(*rows, strict=True)] or [[], [], []]
            kinds = (pa.int64(), pa.bool_(), pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]],
                [key, "turn", "in_order", "segments"])

    kind = turns.schema[key].dataType.simpleString()
    ordered = turns.select(key, turn, role, text).repartition(key).sortWithinPartitions(key, turn, role, text)
    return ordered.mapInArrow(walk, f"`{key}` {kind}, {SCHEMA}")
