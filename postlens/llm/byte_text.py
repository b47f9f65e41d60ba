"""Texts of an Arrow batch as flat byte arrays, and the words and hashes in them.

Batches are cut into slices of a few megabytes, so numpy's working arrays stay
small however large a batch is; one text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte -> is it part of a word: anything but ASCII white space.
SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[[9, 10, 11, 12, 13, 32]] = False

#: Byte -> is it part of a word: ASCII letters, digits and all of non-ASCII.
ALNUM_WORDS = np.zeros(256, bool)
ALNUM_WORDS[128:] = True
for _first, _last in ((48, 57), (65, 90), (97, 122)):
    ALNUM_WORDS[_first:_last + 1] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class TextSlice:
    """``data`` holds the UTF-8 bytes of consecutive rows; row ``i`` of the
    slice is ``data[offsets[i]:offsets[i + 1]]`` and row ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def flat_text(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system. Python workers live on between tasks, and
    what they keep is missing to the executor beside them."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(column, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string column, in slices of about ``limit`` bytes."""
    data, offsets = flat_text(column)
    rows, row = len(offsets) - 1, 0
    while row < rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield TextSlice(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last
    if offsets[-1] > 4 * limit:
        return_memory()


def bounded_batches(batches: Iterator[pa.RecordBatch], column: int,
                    limit: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text; one text is never cut."""
    for batch in batches:
        offsets = flat_text(batch.column(column))[1]
        row = 0
        while row < len(batch):
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield batch.slice(row, last - row)
            row = last
            return_memory()


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


@dataclass
class Words:
    """Byte spans of the words of a slice; ``first[i]:first[i + 1]`` are row i's."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(part: TextSlice, in_word: np.ndarray) -> Words:
    """Maximal runs of bytes marked in ``in_word``, never across rows."""
    inside = in_word[part.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, U64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that its bits look random."""
    for _ in range(2):
        values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


class PrefixHashes:
    """64-bit hashes of any spans of a sequence, from one running sum.

    Sums modulo 2^64 can't tell some regular sequences of 1,024 and more values apart,
    whatever the base. Spans over ``DIRECT`` values are therefore hashed in pieces, counted
    from their start, and the scrambled hashes of the pieces are hashed in turn.
    """

    DIRECT = 256

    def __init__(self, values: np.ndarray):
        size = 1 << max(16, int(len(values)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(values) + 1, U64)
        np.cumsum((values.astype(U64) + U64(1)) * powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every ``values[start:end]``."""
        hashes = self._direct(starts, np.minimum(ends, starts + self.DIRECT))
        longer = np.flatnonzero(ends - starts > self.DIRECT)
        at = starts[longer] + self.DIRECT
        while len(longer):
            to = np.minimum(at + self.DIRECT, ends[longer])
            hashes[longer] = mixed(hashes[longer] * U64(_BASE) + self._direct(at, to))
            more = to < ends[longer]
            longer, at = longer[more], to[more]
        return hashes

    def _direct(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mixed(spans + (ends - starts).astype(U64))

    def grams(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` values, by start."""
        runs = len(self._sums) - size
        if runs <= 0:
            return np.zeros(0, U64)
        if size > self.DIRECT:
            return self.of(np.arange(runs), np.arange(runs) + size)
        return mixed((self._sums[size:] - self._sums[:runs]) * self._inverse[:runs] + U64(size))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs of true values."""
    steps = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def slots(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive groups of the given sizes."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
