"""Rebuild chat messages from event logs and format them for training.

A log has a row per event: conversation, turn, sequence number, kind, role and
text. ``message`` opens a message, ``delta`` appends streamed text, ``edit``
replaces the text, and ``regenerate`` drops it so that later deltas start anew.
Logs are partitioned, sorted by sequence and folded as a stream, so a task holds
one message at a time, however long its conversation is.

A formatted turn is ``### role``, a new line, the text and ``</turn>``. A
backslash precedes every ``###``, ``</turn>`` and backslash inside the text, and
every new line inside the role, so the original can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "### ", "</turn>"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|\n)")
_FORMATTED = re.compile(r"### ((?:\\[\s\S]|[^\\\n])*)\n((?:\\(?:\\|###|</turn>)|(?!</turn>)[^\\])*)</turn>\n")

_MESSAGES = "conv_id long, turn long, place long, formatted string"
_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 2048


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split(" ") for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)], [n for n, _ in fields])


def escape(text: str) -> str:
    """``text`` with a backslash before everything that has a meaning in the template."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> str:
    return f"{TURN}{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}{END}\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns; raises ValueError if anything else is in between."""
    turns, at = [], 0
    while at < len(formatted):
        found = _FORMATTED.match(formatted, at)
        if not found:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def render(events: DataFrame) -> DataFrame:
    """Formatted turns: ``conv_id, turn, place`` (among messages of one turn), ``formatted``.

    ``events`` has ``conv_id, turn, seq, kind, role, text``. Null roles and texts
    are empty; a null kind is ``message``. Events that follow no message of their
    turn open one. Events with one sequence number apply in order of kind
    (messages first), role and text; repeated messages are formatted each.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        key, place, role, parts = None, 0, "", []
        done = lambda: (*key, place, format_turn(role, "".join(parts)))
        for row in _rows(batches):
            at, text = (row["conv_id"], row["turn"]), row["text"] or ""
            opens = row["rank"] == 0
            if key is not None and (at != key or opens):
                out.append(done())
            if at != key or opens:
                place = place + 1 if at == key else 0
                key, role, parts = at, row["role"] or "", []
            if row["rank"] in (2, 3):  # an edit replaces, a regeneration starts anew
                parts = []
            if row["rank"] != 3:
                parts.append(text)
            if len(out) >= _ROWS_PER_BATCH:
                yield _batch(out, _MESSAGES)
                out = []
        if key is not None:
            yield _batch([*out, done()], _MESSAGES)

    rank = F.expr("case coalesce(kind, 'message') when 'message' then 0 when 'delta' then 1 when 'edit' then 2 when 'regenerate' then 3 end")
    log = events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("seq").cast("long"), rank.alias("rank"), "role", "text")
    return log.repartition("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "seq", "rank", "role", "text").mapInArrow(fold, _MESSAGES)


def digests(turns: DataFrame, learnt: str = "assistant") -> DataFrame:
    """Digest of every formatted conversation, read back turn by turn.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, new line, text,
    new line per turn), ``loss_chars`` and ``loss_sha256`` (of the texts whose
    role is ``learnt``, which training learns from) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        closed = lambda: (*state[:2], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])
        state: list | None = None
        for row in _rows(batches):
            if state is None or state[0] != row["conv_id"]:
                if state is not None:
                    out.append(closed())
                if len(out) >= _ROWS_PER_BATCH:
                    yield _batch(out, _DIGESTS)
                    out = []
                state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(row["formatted"]):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                if role == learnt:
                    state[3] += len(text)
                    state[4].update(text.encode())
            state[5] += len(row["formatted"])
        if state is not None:
            yield _batch([*out, closed()], _DIGESTS)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place")
    return ordered.mapInArrow(read, _DIGESTS)
