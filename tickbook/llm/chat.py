"""Chat formatting that is checked by parsing its own output.

Turns are rendered as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. A deterministic parser reads every rendered turn
back; where the result differs from the source, because a text or role holds a
control string, the conflicting content is escaped and the turn is read again.
The parser undoes escapes, so the formatted table alone is enough to recover all
turns and the characters that count for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_CODES = {"\\": "\\\\", "\n": "\\n"}
_DECODED = {v: k for k, v in _CODES.items()}


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class TurnParser:
    """Reads turns from formatted text that arrives in pieces of any length."""

    def __init__(self):
        self.rest = ""

    def feed(self, piece: str) -> Iterator[tuple[str, str, int]]:
        """Yield (role, text, formatted characters) of each turn that is complete."""
        self.rest += piece
        at = 0
        while (stop := self.rest.find(END + "\n", at)) >= 0:
            if not self.rest.startswith(START, at):
                raise ValueError("a turn doesn't begin with its control string")
            role, line, text = self.rest[at + len(START):stop].partition("\n")
            if not line or any(control in part for control in (START, END) for part in (role, text)):
                raise ValueError("a control string stands inside a turn")
            yield re.sub(r"\\[\\n]", lambda m: _DECODED[m[0]], unescape(role)), unescape(text), stop + len(END) + 1 - at
            at = stop + len(END) + 1
        self.rest = self.rest[at:]


def _reads_back(rendered: str, role: str, text: str) -> bool:
    parser = TurnParser()
    try:
        return [(r, t) for r, t, _ in parser.feed(rendered)] == [(role, text)] and not parser.rest
    except ValueError:
        return False


def render_turn(role: str, text: str) -> str:
    """One formatted turn, escaped only if it doesn't read back as it is."""
    rendered = f"{START}{role}\n{text}{END}\n"
    if not _reads_back(rendered, role, text):
        coded = escape("".join(_CODES.get(c, c) for c in role))
        rendered = f"{START}{coded}\n{escape(text)}{END}\n"
        if not _reads_back(rendered, role, text):
            raise ValueError("an escaped turn doesn't read back")
    return rendered


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rendered = [render_turn(r or "", t or "") for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rendered, pa.string())], names=["conv_id", "turn", "formatted"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``turn`` and ``formatted``; a conversation's formatted
    text is its rows by ``turn`` one after another. Null roles and texts count
    as empty; repeated rows are turns of their own; other columns are ignored.
    """
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        _render, "conv_id long, turn long, formatted string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, state = None, None

    def done() -> pa.RecordBatch:
        if state["parser"].rest:
            raise ValueError(f"conversation {now} ends inside a turn")
        values = [now, state["n"], state["all"].hexdigest(), state["loss"], state["trained"].hexdigest(), state["chars"]]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names=names)

    for batch in batches:
        out = []
        for conv_id, formatted in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if state is None or conv_id != now:
                if state is not None:
                    out.append(done())
                now, state = conv_id, {"parser": TurnParser(), "n": 0, "all": hashlib.sha256(), "loss": 0, "trained": hashlib.sha256(), "chars": 0}
            for role, text, chars in state["parser"].feed(formatted):
                state["n"] += 1
                state["chars"] += chars
                state["all"].update(f"{role}\n{text}\n".encode())
                if role == TRAINED_ROLE:
                    state["loss"] += len(text)
                    state["trained"].update(text.encode())
        if out:
            yield pa.Table.from_batches(out).combine_chunks().to_batches()[0]
    if state is not None:
        yield done()


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and describe what they hold.

    Returns per conversation ``n_turns``, ``turns_sha256`` (of role, line break,
    text, line break for each turn), ``loss_chars`` and ``loss_sha256`` (of the
    assistant's texts, which alone count for the loss) and ``formatted_chars``.
    Turns stream through the parser in order, so a conversation of any length
    needs no more memory than its longest turn. An empty table gives no rows.
    """
    return (formatted.select("conv_id", "turn", "formatted").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
