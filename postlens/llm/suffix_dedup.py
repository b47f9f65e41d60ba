"""Removal of long repeated byte strings with suffix arrays.

A shard's suffixes are put in order of their first bytes by joining the ranks of
shorter prefixes. Suffixes that share a whole window then lie side by side as a group. A
window has a copy if its group has another member, and an earlier one if it is not
the group's least position.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from postlens.llm.byte_text import flat_text, runs
from postlens.llm.passages import Windows, rewrite_repeats


def prefix_ranks(units: np.ndarray, size: int) -> np.ndarray:
    """The rank of every ``units[i:i + size]`` in lexicographic order; equal runs get
    equal ranks. Runs that pass the end are left out."""
    _, rank = np.unique(units, return_inverse=True)
    known = 1
    while known < size:
        bits = max(1, int(rank.max(initial=0)).bit_length())
        parts = min(63 // bits, -(-size // known))
        reach = min(size, parts * known)
        offsets = [min(k * known, reach - known) for k in range(parts)]
        count = len(units) - reach + 1
        if count <= 0:
            return np.zeros(0, np.int64)
        joined = np.zeros(count, np.int64)
        for offset in offsets:
            joined = joined << bits | rank[offset:offset + count]
        _, rank = np.unique(joined, return_inverse=True)
        known = reach
    return rank


def _smaller_beside(order: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether a smaller position is in the same group of equal prefixes: whether a
    suffix has an earlier match that long."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    least = np.minimum.reduceat(order, starts)
    return order > np.repeat(least, np.diff(np.append(starts, len(order))))


def _shared(size: int, keep: str, segments: pa.Table) -> pa.Table:
    """Parts of the segments whose windows occur in other segments, or in earlier ones."""
    segments = segments.sort_by([(c, "ascending") for c in ("doc", "block", "row", "start")]).combine_chunks()
    data, offsets = flat_text(segments["units"])
    ranks = prefix_ranks(data, size)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, offsets[:-1], 1)
    np.add.at(inside, offsets[1:] - size + 1, -1)
    start = np.flatnonzero(np.cumsum(inside)[:len(ranks)] > 0)
    order = start[np.argsort(ranks[start], kind="stable")]
    group = ranks[order]
    if keep == "first":
        again = _smaller_beside(order, group)
    else:
        same = group[1:] == group[:-1]
        again = np.append(False, same) | np.append(same, False)
    flags = np.zeros(len(data) + 1, bool)
    flags[order[again]] = True
    low, high = runs(flags)
    of = np.searchsorted(offsets, low, side="right") - 1
    return pa.table({"block": segments["block"].take(pa.array(of)), "segment": segments["segment"].take(pa.array(of)),
                     "start": (low - offsets[of]).astype(np.int32),
                     "end": (high - offsets[of] + size - 1).astype(np.int32)})


def _cut(whole_characters: bool, docs: pa.Table, marks: list[np.ndarray]) -> pa.Table:
    data, offsets = flat_text(docs["text"])
    gone = np.concatenate([*marks, np.zeros(0, bool)])
    if whole_characters and len(data):
        begin = np.flatnonzero((data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, begin), np.diff(np.append(begin, len(data))))
        marks = np.split(gone, offsets[1:-1])
    removed = np.array([int(m.sum()) for m in marks], np.int64)
    kept = offsets - np.concatenate(([0], np.cumsum(removed)))
    text = pa.Array.from_buffers(pa.binary(), len(docs), [
        None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone])])
    return (docs.append_column("kept", text).append_column("n_bytes", pa.array(np.diff(offsets)))
            .append_column("n_removed", pa.array(removed))
            .append_column("n_spans", pa.array([len(runs(m)[0]) for m in marks], pa.int64())))


def remove_repeated_bytes(docs: DataFrame, size: int = 200, keep: str = "first", whole_characters: bool = False,
                          gram: int = 64) -> DataFrame:
    """``docs`` (doc_id, text, others) with every byte removed that lies in a string of
    ``size`` bytes which also starts elsewhere, in the same document or another.

    ``keep`` "first" leaves the first copy in order of doc_id, "none" leaves no copy.
    Adds ``kept``, the remaining bytes, ``n_bytes``, ``n_removed`` and ``n_spans``, the
    maximal runs removed. A run may begin or end inside a character, unless
    ``whole_characters`` leaves such characters whole. Null texts are empty.
    """
    added = [StructField("kept", BinaryType()),
             *(StructField(name, LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]
    docs = docs.drop(*(field.name for field in added))
    return rewrite_repeats(docs, Windows(size, gram), keep, lambda segments: _shared(size, keep, segments),
                           partial(_cut, whole_characters),
                           StructType([*docs.schema.fields, *added]))
