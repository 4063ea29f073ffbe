"""Conversations as training texts: windows of whole turns within a token budget.

A conversation that exceeds the budget becomes several windows. Prefix sums of the
turns' tokens give each window's span: it goes on from where the last one ended, and
starts with the system turn and a limited number of earlier turns as context. The
loss mask covers each assistant text once, where its turn is new.

Marks start and end every turn. Where a role or text holds a control string of this
or another common template, a backslash breaks it; reading takes one away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.pretokens import library_encodings

START, ROLE_END, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
ROWS_AT_ONCE = 1000
MARK_TOKENS = 4  # of each turn: its three marks and the role
# What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] or [/INST].
_REST = r"(?:\||/?s>|</?SYS>>|/?INST\])"
_CONTROL = re.compile(rf"([<\[])(?=\\*{_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*{_REST})")

WINDOWS = "conv_id long, window int, repeated int, n_tokens long, text string, loss array<struct<start: long, end: long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window."""
    turns = (turn.removeprefix(START).split(ROLE_END) for turn in text.split(TURN_END)[:-1])
    return [(unescape(role), unescape(words)) for role, words in turns]


def format_windows(conversations: DataFrame, tokenizer_file: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """(conv_id, window, repeated, n_tokens, text, loss) for rows of (conv_id, turn, role, text).

    Windows are numbered from 0. The first `repeated` turns of a window were in earlier ones: the
    system turn, if a conversation starts with one, and turns of up to `history` tokens. `loss` lists
    the parts of `text`, in code points, to learn from. A window exceeds `budget` only where the system
    turn and one new turn do; then it repeats no others.

    Other columns are ignored. Null roles and texts count as empty. Turns of the same number follow
    each other by role, then text, and repeated rows are turns each; a null turn comes first. Rows with
    a null conv_id are one conversation. An empty table gives no windows.

    A conversation's turns pass through one task in order, which holds a window's turns at a time. Its
    windows come out together and in order, as `window_digests` needs them.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", *filled)
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return in_order.drop("turn").mapInArrow(lambda batches: _windows(batches, tokenizer_file, budget, history), WINDOWS)


def window_digests(windows: DataFrame) -> DataFrame:
    """(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars), read back from formatted windows.

    The first digest is of every turn's role and text, each with a line feed; the second of all text to learn
    from, one after the other. Both are of unescaped text. Each conversation's windows must follow each other
    in order, as `format_windows` returns them.
    """
    return windows.select("conv_id", "repeated", "text", "loss").mapInArrow(_digests, DIGESTS)


def _windows(batches: Iterator[pa.RecordBatch], tokenizer_file: str, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    tokens = library_encodings(tokenizer_file)
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("repeated", pa.int32()), ("n_tokens", pa.int64()),
                        ("text", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
    open_one = None
    for batch in batches:
        sizes = np.diff(tokens.encode(batch.column(2))[1], prepend=0) + MARK_TOKENS
        rows = zip(*(c.to_pylist() for c in batch.columns), sizes.tolist())
        ready = []
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            if open_one and open_one.conv_id != conv_id:
                ready += open_one.cut(last=True)
                open_one = None
            open_one = open_one or _Conversation(conv_id, budget, history)
            open_one.add([turn[1:] for turn in turns])
            ready += open_one.cut()
        yield pa.RecordBatch.from_pylist(ready, schema)
    if open_one:
        yield pa.RecordBatch.from_pylist(open_one.cut(last=True), schema)


class _Conversation:
    """The turns of a conversation that are not in a window yet, after those that the next window may repeat."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, str, int] | None = None
        self.turns: list[tuple[str, str, int]] = []
        self.next = 0  # the first turn that is not in a window yet
        self.window = 0

    def add(self, turns: list[tuple[str, str, int]]) -> None:
        if not self.turns and not self.system and not self.window and turns[0][0] == "system":
            self.system, turns = turns[0], turns[1:]
        self.turns += turns

    def cut(self, last: bool = False) -> list[dict]:
        """All windows that later turns can't change, or all there are after the `last` turn."""
        before = np.cumsum([0, *(size for _, _, size in self.turns)])
        room = self.budget - (self.system[2] if self.system else 0)
        made = []
        while self.next < len(self.turns) or (last and not self.window):
            start = self.next
            if start < len(self.turns):
                repeat = max(0, min(self.history, room - self.turns[start][2]))
                start = int(np.searchsorted(before, before[start] - repeat))
            end = max(self.next + 1, int(np.searchsorted(before, before[start] + room, "right")) - 1)
            if end >= len(self.turns) and not last:
                break
            made.append(self._formatted(start, min(end, len(self.turns))))
        kept = int(np.searchsorted(before, before[self.next] - self.history))
        self.turns, self.next = self.turns[kept:], self.next - kept
        return made

    def _formatted(self, start: int, end: int) -> dict:
        turns = [self.system] * bool(self.system) + self.turns[start:end]
        repeated = self.next - start + bool(self.system and self.window)
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(turns):
            head, body = START + escape(role) + ROLE_END, escape(text)
            if role == "assistant" and i >= repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            parts += head, body, TURN_END
            at += len(head) + len(body) + len(TURN_END)
        self.next, self.window = end, self.window + 1
        return {"conv_id": self.conv_id, "window": self.window - 1, "repeated": repeated,
                "n_tokens": sum(size for _, _, size in turns), "text": "".join(parts), "loss": loss}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = zip(*(c.split() for c in DIGESTS.split(", ")))
    types = [{"long": pa.int64(), "string": pa.string()}[t] for t in types]
    rows = (row for batch in batches for row in batch.to_pylist())
    made = (_digest(conv_id, windows) for conv_id, windows in groupby(rows, key=lambda row: row["conv_id"]))
    while some := list(islice(made, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*some), types)], names)


def _digest(conv_id: int | None, windows: Iterator[dict]) -> tuple:
    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for window in windows:
        text = window["text"]
        fresh = read_turns(text)[window["repeated"]:]
        turns_hash.update("".join(f"{role}\n{words}\n" for role, words in fresh).encode())
        learned = [unescape(text[part["start"]:part["end"]]) for part in window["loss"]]
        loss_hash.update("".join(learned).encode())
        n_turns, loss_chars = n_turns + len(fresh), loss_chars + sum(map(len, learned))
        formatted_chars += len(text)
    return conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
