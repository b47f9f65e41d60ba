"""Chat formatting by columnar byte assembly, and reading formatted chats back.

A turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. Control strings inside a role
or text are escaped with a backslash after the ``<``, which is undone exactly on
reading. A conversation is cut into parts of whole turns, so that no cell holds more
than a batch of one, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from postlens.llm.byte_text import flat_text, slots

START, END = "<|im_start|>", "<|im_end|>"
#: Bytes of text in one part of a conversation, unless a single turn has more.
PART_BYTES = 4 << 20

_FORMATTED = "conv_id long, part long, text string, loss array<struct<start: long, end: long>>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), r"<(\\*)\|", r"<\\\1|")


def _escape_role(column: pa.Array) -> pa.Array:
    """A role stays on its line: its line breaks are written as ``<\\n>``."""
    return pc.replace_substring_regex(
        pc.replace_substring_regex(_escape(column), r"<(\\*)n>", r"<\\\1n>"), r"\n", r"<n>")


def _unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _unescape_role(role: str) -> str:
    return _unescape(re.sub(r"<\\(\\*)n>", r"<\1n>", re.sub(r"<n>", "\n", role)))


def _assemble(pieces: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equally long string columns joined piece by piece into one buffer.

    Lengths give every piece its place by a running sum; each column's bytes are then
    scattered there at once. Returns the buffer and the places, rows by pieces.
    """
    flat = [flat_text(piece) for piece in pieces]
    lengths = np.stack([np.diff(offsets) for _, offsets in flat], axis=1)
    places = np.concatenate(([0], np.cumsum(lengths.ravel())))
    out = np.empty(places[-1], np.uint8)
    starts = places[:-1].reshape(lengths.shape)
    for k, (data, _) in enumerate(flat):
        out[np.repeat(starts[:, k], lengths[:, k]) + slots(lengths[:, k])] = data
    return out, np.append(starts.ravel(), places[-1])


def _format(loss_role: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        sizes = np.diff(flat_text(batch.column("text"))[1])
        row = 0
        while row < len(batch):
            taken = int(np.searchsorted(np.cumsum(sizes[row:]), PART_BYTES, side="right"))
            rows = batch.slice(row, max(1, taken))
            row += len(rows)
            yield _format_rows(rows, loss_role, part)
            part += len(rows)


def _format_rows(rows: pa.RecordBatch, loss_role: str, part: int) -> pa.RecordBatch:
    fixed = lambda text: pa.array([text]).take(pa.array(np.zeros(len(rows), np.int64)))
    pieces = [fixed(START), _escape_role(rows.column("role")), fixed("\n"), _escape(rows.column("text")),
              fixed(f"{END}\n")]
    data, places = _assemble(pieces)
    # positions in characters: bytes that begin one
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[places]
    ids = rows.column("conv_id")
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
    both_null = (pc.is_null(ids[1:]).to_numpy(zero_copy_only=False)
                 & pc.is_null(ids[:-1]).to_numpy(zero_copy_only=False))
    first = np.flatnonzero(np.concatenate(([True], ~(same | both_null))))
    width = len(pieces)
    learned = pc.fill_null(pc.equal(rows.column("role"), loss_role), False).to_numpy(zero_copy_only=False)
    turns = np.flatnonzero(learned)
    base = chars[first * width][np.searchsorted(first, turns, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [pa.array(chars[turns * width + 3] - base), pa.array(chars[turns * width + 4] - base)], ["start", "end"])
    text = pa.Array.from_buffers(pa.large_string(), len(first), [
        None, pa.py_buffer(np.append(places[first * width], len(data)).astype(np.int64)), pa.py_buffer(data)])
    return pa.record_batch({
        "conv_id": ids.take(pa.array(first)), "part": pa.array(part + first), "text": text.cast(pa.string()),
        "loss": pa.ListArray.from_arrays(
            pa.array(np.append(np.searchsorted(turns, first), len(turns)).astype(np.int32)), spans)})


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """``turns`` (conv_id, turn, role, text) as training text.

    Returns rows (conv_id, part, text, loss): the texts of a conversation's parts,
    joined in order of ``part``, are the formatted conversation; ``loss`` has the
    character spans of the part that are learned, the texts of ``loss_role``. A
    conversation's parts stay together and in order within one partition.

    Turns are ordered by turn, null first, then role and text; repeated rows stay.
    A null role or text counts as empty; rows with a null conv_id are one conversation.
    """
    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(partial(_format, loss_role), _FORMATTED))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text, as they were before formatting."""
    return [(_unescape_role(role), _unescape(body)) for role, body in _TURN.findall(text)]


class _Digest:
    """What a conversation's formatted parts say, folded one part at a time."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, loss: list[dict]) -> None:
        for role, body in read_turns(text):
            self.turns += 1
            self.said.update(f"{role}\n{body}\n".encode())
        for span in loss:
            body = _unescape(text[span["start"]:span["end"]])
            self.loss_chars += len(body)
            self.learned.update(body.encode())
        self.chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars,
                self.learned.hexdigest(), self.chars)


_DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
            "formatted_chars long")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    names = [field.split()[0] for field in _DIGESTS.split(", ")]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if "sha256" in name else pa.int64() for name in names]
        return pa.record_batch([pa.array(column, kind) for column, kind in
                                zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        done = []
        for conv_id, text, loss in zip(*(batch.column(c) for c in ("conv_id", "text", "loss")), strict=True):
            if now is None or now.conv_id != conv_id.as_py():
                done += [now.row()] if now else []
                now = _Digest(conv_id.as_py())
            now.add(text.as_py(), loss.as_py())
        if done:
            yield packed(done)
    if now:
        yield packed([now.row()])


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from ``format_chats``:
    all its turns (role, line break, text, line break), and the learned text."""
    return formatted.mapInArrow(_digest, _DIGESTS)
