"""Conversations as training text that can be read back exactly.

Every turn stands between the marks of its role. A text may hold such marks
itself, so each rendered turn is parsed again: if the parser does not find the
turn that went in, the marks in its text are escaped and it is tried again.
Texts without a conflict stay as they are. A turn is parsed the same wherever
it stands, so turns are rendered apart and a conversation can have any length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.llm.turns import ORDER, batched, groups, ordered
from fianchetto.llm.words import by_size

# What opens and closes the text of each role.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
NAMED = ("[ROLE]", "[/ROLE]", "[/TURN]")  # any other role: its name, then its text
ESCAPE = "\u2060"  # after a mark's first character; it has no width
LEARNED = "assistant"

_ALL = [*(mark for pair in MARKS.values() for mark in pair), *NAMED]
_FIRST = "".join(sorted({re.escape(mark[0]) for mark in _ALL}))
_MARK = re.compile("|".join(
    f"{first}{ESCAPE}*(?={'|'.join(re.escape(mark[1:]) for mark in _ALL if re.escape(mark[0]) == first)})" for first in sorted({re.escape(mark[0]) for mark in _ALL})))
_TEXT = f"(?:[^{_FIRST}]++|(?!{'|'.join(map(re.escape, _ALL))})[{_FIRST}])*+"  # anything but a mark
_TURN = re.compile("|".join([*(f"{re.escape(opening)}(?P<{role}>{_TEXT}){re.escape(closing)}" for role, (opening, closing) in MARKS.items()),
                             "{0}(?P<name>{3}){1}(?P<text>{3}){2}".format(*map(re.escape, NAMED), _TEXT)]))


def _escaped(text: str) -> str:
    return _MARK.sub(lambda found: found[0] + ESCAPE, text)


def _plain(text: str) -> str:
    return _MARK.sub(lambda found: found[0].removesuffix(ESCAPE), text)


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """The turns of a rendered conversation: role, text, and the place of the
    text as rendered. Raises ``ValueError`` where no turn starts."""
    turns, at = [], 0
    while at < len(rendered):
        found = _TURN.match(rendered, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        part = found.lastgroup
        role = _plain(found["name"]) if part == "text" else part
        turns.append((role, _plain(found[part]), *found.span(part)))
        at = found.end()
    return turns


def _is_turn(rendered: str, role: str, text: str) -> bool:
    try:
        return [turn[:2] for turn in parse(rendered)] == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> str:
    """One turn between its marks, escaped as often as reading it back needs."""
    name, inside = role, text
    while True:
        if role in MARKS:
            rendered = inside.join(MARKS[role])
        else:
            rendered = f"{NAMED[0]}{name}{NAMED[1]}{inside}{NAMED[2]}"
        if _is_turn(rendered, role, text):
            return rendered
        if inside != text or name != role:
            raise ValueError("a turn cannot be read back")
        name, inside = _escaped(name), _escaped(inside)


def _render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        rendered, starts, ends = [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            rendered.append(render(role, text))
            start, end = parse(rendered[-1])[0][2:] if role == LEARNED else (None, None)
            starts.append(start)
            ends.append(end)
        kept = batch.drop_columns(["role", "text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(rendered, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                                         names=[*kept.schema.names, "formatted", "loss_start", "loss_end"])


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Training text of ``conversations`` (``conv_id long, turn long, role
    string, text string``), one piece per turn.

    Pieces of a conversation, joined in the order of ``order``, are its text.
    Returns ``conv_id, order, formatted, loss_start, loss_end``: a model learns
    the characters in between, which are an assistant's text; null for other
    roles. Null roles and texts are empty, repeated rows are turns of their
    own, rows without a ``conv_id`` are left out, and so are other columns.
    """
    turns = ordered(conversations).select("conv_id", F.struct(*ORDER).alias("order"), "role", "text")
    order = turns.schema["order"].dataType.simpleString()
    return turns.mapInArrow(_render, f"conv_id long, order {order}, formatted string, loss_start int, loss_end int")


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for (conv_id,), pieces in groups(batches, "formatted", "conv_id"):
            count = learned = length = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for piece in pieces:
                length += len(piece["formatted"])
                for role, text, _, _ in parse(piece["formatted"]):
                    count += 1
                    turns.update(f"{role}\n{text}\n".encode())
                if piece["loss_start"] is not None:
                    text = _plain(piece["formatted"][piece["loss_start"]:piece["loss_end"]])
                    learned += len(text)
                    loss.update(text.encode())
            yield {"conv_id": conv_id, "n_turns": count, "turns_sha256": turns.hexdigest(), "loss_chars": learned,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": length}

    return batched(rows(), DIGESTS)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What reading back the output of ``formatted_turns`` gives, as one row
    per conversation: the number of turns, digests of all turns and of all
    learned text, and lengths in characters.

    A digest takes its text in order, so one task reads a conversation, piece
    by piece; it never holds it.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "order")
            .mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
