"""Removal of repeated word passages with a compressed FM-index per shard.

A shard's segments are indexed by the wavelet tree of their Burrows-Wheeler transform.
Every segment is then streamed against the index: backward search finds how far a
match reaches, and an interval counts if it holds a document with a smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from postlens.llm.byte_text import SPACED_WORDS, U64, flat_text, find_words, text_slices
from postlens.llm.passages import Windows, rewrite_repeats
from postlens.llm.suffix_dedup import prefix_ranks


class _Bits:
    """A bit vector in packed words, with the ones before every word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little").view(U64)
        self.packed = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """The number of ones before each position."""
        word = end >> 6
        mask = (U64(1) << (end & 63).astype(U64)) - U64(1)
        return self.before[word] + np.bitwise_count(self.packed[word] & mask)


class FMIndex:
    """Backward search over sequences of numbers, each owned by a document.

    Matches of up to ``depth`` symbols are exact; none crosses two sequences.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, docs: np.ndarray, depth: int):
        self.alphabet, codes = np.unique(symbols, return_inverse=True)
        # 0 separates the sequences
        text = np.zeros(len(codes) + len(offsets), np.int64)
        self.codes = codes + 1
        sequence = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        text[np.arange(len(codes)) + sequence + 1] = self.codes
        padded = np.append(text, np.zeros(depth, np.int64))
        order = np.argsort(prefix_ranks(padded, depth + 1)[:len(text)], kind="stable")
        transform = text[order - 1]
        self.first = np.searchsorted(text[order], np.arange(len(self.alphabet) + 2))
        owner = np.append(np.repeat(docs, np.diff(offsets) + 1), np.iinfo(np.int64).max)
        self.least = [owner[order]]
        while 2 << (len(self.least) - 1) <= len(text):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))
        self.levels = []
        for bit in range(int(len(self.alphabet)).bit_length() - 1, -1, -1):
            ones = (transform >> bit & 1).astype(bool)
            self.levels.append((bit, _Bits(ones)))
            transform = np.concatenate([transform[~ones], transform[ones]])
        self.origin = self._sink(np.arange(len(self.alphabet) + 1), np.zeros(len(self.alphabet) + 1, np.int64))

    def _sink(self, code: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Where a position arrives at the bottom of the tree on the path of a symbol."""
        for bit, bits in self.levels:
            ones = bits.ones(position)
            position = np.where(code >> bit & 1, bits.zeros + ones, position - ones)
        return position

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of matches with one more symbol in front."""
        ends = self._sink(np.tile(code, 2), np.concatenate([low, high])) - np.tile(self.origin[code], 2)
        ends = ends + np.tile(self.first[code], 2)
        return ends[:len(code)], ends[len(code):]

    def least_doc(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The smallest owner in each interval; the largest number for an empty one."""
        out = np.full(len(low), np.iinfo(np.int64).max)
        width = high - low
        level = np.frexp(np.maximum(width, 1).astype(float))[1] - 1
        for k in np.unique(level[width > 0]):
            at = np.flatnonzero((level == k) & (width > 0))
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out

    def reach(self, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """How far back from ``end`` the indexed symbols match in a document smaller
        than ``doc``: the first matching position, ``start`` at least."""
        at = end.copy()
        low, high = np.zeros(len(end), np.int64), np.full(len(end), len(self.least[0]))
        live = np.flatnonzero(at > start)
        while len(live):
            new_low, new_high = self.extend(self.codes[at[live] - 1], low[live], high[live])
            fits = self.least_doc(new_low, new_high) < doc[live]
            live = live[fits]
            low[live], high[live] = new_low[fits], new_high[fits]
            at[live] -= 1
            live = live[at[live] > start[live]]
        return at


def matching_parts(index: FMIndex, offsets: np.ndarray, docs: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, start, end) of the parts of each sequence whose windows of ``size``
    symbols all occur in a document with a smaller id.

    A window that fails at some symbol rules out all windows with that symbol and the
    window's end; one that matches is widened by halving steps.
    """
    sequence = np.flatnonzero(np.diff(offsets) >= size)
    begin, stop = offsets[:-1][sequence], offsets[1:][sequence]
    found = []
    while len(sequence):
        doc = docs[sequence]
        reached = index.reach(begin, begin + size, doc)
        match = reached == begin
        # the longest end up to which everything from ``begin`` on still matches
        good, bad = (begin + size)[match], stop[match] + 1
        while (open_ := good + 1 < bad).any():
            k = np.flatnonzero(open_)
            # the whole rest first: most matches have no further end
            middle = np.where(bad[k] > stop[match][k], bad[k] - 1, (good[k] + bad[k]) // 2)
            whole = index.reach(begin[match][k], middle, doc[match][k]) == begin[match][k]
            good[k[whole]], bad[k[~whole]] = middle[whole], middle[~whole]
        found.append((sequence[match], begin[match], good))
        begin = reached.copy()
        begin[match] = good - size + 1
        rest = begin + size <= stop
        sequence, begin, stop = sequence[rest], begin[rest], stop[rest]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _known_earlier(size: int, segments: pa.Table) -> pa.Table:
    segments = segments.combine_chunks()
    data, offsets = flat_text(segments["units"])
    offsets, docs = offsets // 8, segments["doc"].to_numpy()
    index = FMIndex(data.view(U64) if data.flags.aligned else np.frombuffer(data.tobytes(), U64), offsets, docs,
                    int(np.diff(offsets).max()))
    of, start, end = matching_parts(index, offsets, docs, size)
    take = lambda name: segments[name].take(pa.array(of))
    return pa.table({"block": take("block"), "segment": take("segment"),
                     "start": (start - offsets[of]).astype(np.int32), "end": (end - offsets[of]).astype(np.int32)})


def _keep_words(docs: pa.Table, marks: list[np.ndarray]) -> pa.Table:
    kept = []
    for part in text_slices(docs["text"]):
        raw, words = part.data.tobytes(), find_words(part, SPACED_WORDS)
        for row in range(len(part)):
            own = np.flatnonzero(~marks[part.first + row]) + words.first[row]
            kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[own].tolist(), words.ends[own].tolist(),
                                                            strict=True)]).decode())
    return (docs.append_column("kept", pa.array(kept, pa.string()))
            .append_column("n_words", pa.array([len(m) for m in marks], pa.int64()))
            .append_column("n_removed", pa.array([int(m.sum()) for m in marks], pa.int64())))


@dataclass(frozen=True)
class PassageSettings:
    """Passages of ``size`` words count; they meet in shards by a gram of ``gram`` words."""

    size: int = 50
    gram: int = 16


def remove_known_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """``docs`` (doc_id, text, others) with every word removed that lies in a passage
    which also starts in a document with a smaller doc_id.

    Words are runs without ASCII white space, compared as they are. Adds ``kept``, the
    remaining words joined by one space, ``n_words`` and ``n_removed``. Null texts have
    no words; documents with a null id come after all others.
    """
    added = [StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]
    docs = docs.drop(*(field.name for field in added))
    size = settings.size
    return rewrite_repeats(docs, Windows(size, settings.gram, words=True), "least id",
                           lambda segments: _known_earlier(size, segments), _keep_words,
                           StructType([*docs.schema.fields, *added]))
