"""Exact token counts at every prefix, by dynamic programming over distinct pieces.

The last token of a prefix decides where the rest ends: it is the one token that ends
there, begins where a shorter prefix ends, and stays apart from that prefix's own last
token when the two are merged. So each prefix takes its count from a shorter one, and
truncation and budget questions need no further encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from postlens.llm.bpe import Vocabulary, distinct_pieces, fold_merges, gather
from postlens.llm.byte_text import PrefixHashes, bounded_batches, flat_text

#: Longer pieces are counted one by one.
_LONG = 64


class PrefixCounter:
    """Counts tokens of all prefixes of pieces; remembers which tokens stay apart."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        sizes = np.diff(vocab.offsets)
        ids = np.flatnonzero(sizes)
        folded, bounds = fold_merges(vocab, vocab.data, vocab.offsets)
        whole = ids[(np.diff(bounds)[ids] == 1) & (folded[bounds[ids]] == ids)]  # the others never occur
        keys = PrefixHashes(vocab.data).of(vocab.offsets[whole], vocab.offsets[whole + 1])
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], whole[order]
        self.longest = int(sizes[whole].max())
        self.pairs, self.apart = np.zeros(1, np.int64) - 1, np.zeros(1, bool)

    def _token(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ids[at], -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the two tokens' joined bytes encode to just these two."""
        pairs = left << 20 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        if (missing := self.pairs[at] != pairs).any():
            new = np.unique(pairs[missing])
            both = np.stack([new >> 20, new & 0xFFFFF], axis=1).ravel()
            data, bounds = gather(self.vocab.data, self.vocab.offsets, both)
            ids, ends = fold_merges(self.vocab, data, bounds[::2])
            two = np.diff(ends) == 2
            two[two] = (ids[ends[:-1][two]] == both[::2][two]) & (ids[ends[:-1][two] + 1] == both[1::2][two])
            order = np.argsort(keys := np.concatenate([self.pairs, new]))
            self.pairs, self.apart = keys[order], np.concatenate([self.apart, two])[order]
            at = np.searchsorted(self.pairs, pairs)
        return self.apart[at]

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For every byte of every piece, the tokens of the piece up to that byte."""
        spans = PrefixHashes(data)
        count, last = np.zeros(len(data), np.int64), np.full(len(data), -1)
        sizes = np.diff(offsets)
        for k in np.flatnonzero(sizes > _LONG):
            self._long(spans, offsets[k], offsets[k + 1], count, last)
        begin = offsets[:-1][sizes <= _LONG]
        sizes = sizes[sizes <= _LONG]
        for end in range(1, int(sizes.max(initial=0)) + 1):
            begin, sizes = begin[sizes >= end], sizes[sizes >= end]
            open_ = begin
            for size in range(min(end, self.longest), 0, -1):
                start, stop = open_ + end - size, open_ + end
                token = self._token(spans.of(start, stop))
                fits = token >= 0
                if size < end:
                    fits[fits] = self._stay_apart(last[start[fits] - 1], token[fits])
                at = stop[fits] - 1
                last[at] = token[fits]
                count[at] = 1 if size == end else count[start[fits] - 1] + 1
                open_ = open_[~fits]
                if not len(open_):
                    break
        return count

    def _long(self, spans: PrefixHashes, begin: int, end: int, count: np.ndarray, last: np.ndarray) -> None:
        for stop in range(begin + 1, end + 1):
            start = np.arange(max(begin, stop - self.longest), stop)
            token = self._token(spans.of(start, np.full(len(start), stop)))
            start, token = start[token >= 0], token[token >= 0]
            fits = start == begin
            fits[~fits] = self._stay_apart(last[start[~fits] - 1], token[~fits])
            k = int(np.argmax(fits))
            last[stop - 1] = token[k]
            count[stop - 1] = 1 + (count[start[k] - 1] if start[k] > begin else 0)


def _count(vocab: Broadcast, column: int, budget: int, every: bool,
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = PrefixCounter(vocab.value)
    for batch in bounded_batches(batches, column, (1 if every else 12) << 20):
        pieces = distinct_pieces(batch.column(column), vocab.value.special)
        prefix = counter.counts(pieces.data, pieces.offsets)
        for k in np.flatnonzero(pieces.special >= 0):  # one token, complete at its last byte
            prefix[pieces.offsets[k]:pieces.offsets[k + 1]] = 1
        total = np.concatenate(([0], np.cumsum(prefix[pieces.offsets[1:] - 1][pieces.index])))
        tokens = total[pieces.first[1:]] - total[pieces.first[:-1]]
        text_ends = flat_text(batch.column(column))[1]
        fitting = np.diff(text_ends)
        place = np.concatenate(([0], np.cumsum(np.diff(pieces.offsets)[pieces.index])))
        for row in np.flatnonzero(tokens > budget):
            room = total[pieces.first[row]] + budget
            k = int(np.searchsorted(total, room, side="right")) - 1  # the piece that passes the budget
            own = prefix[pieces.offsets[pieces.index[k]]:pieces.offsets[pieces.index[k] + 1]]
            inner = np.flatnonzero(own <= room - total[k])
            fitting[row] = place[k] - text_ends[row] + (inner[-1] + 1 if len(inner) else 0)
        out = batch.append_column("n_tokens", pa.array(tokens)).append_column("budget_bytes", pa.array(fitting))
        if every:
            inside, _ = gather(prefix, pieces.offsets, pieces.index)
            before = np.repeat(total[:-1], np.diff(place)) - np.repeat(total[pieces.first[:-1]], np.diff(text_ends))
            out = out.append_column("prefix_tokens", pa.ListArray.from_arrays(
                pa.array(text_ends.astype(np.int32)), pa.array((before + inside).astype(np.int32))))
        yield out


def count_tokens(docs: DataFrame, vocab: Vocabulary, budget: int = 512, column: str = "text",
                 every_prefix: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``budget_bytes``, the longest prefix of the text
    in bytes that takes at most ``budget`` tokens.

    ``every_prefix`` adds ``prefix_tokens``: element k counts the tokens of the first
    k + 1 bytes, cut within the pieces of the whole text. A null text counts as empty.
    """
    added = [StructField("n_tokens", LongType()), StructField("budget_bytes", LongType())]
    added += [StructField("prefix_tokens", ArrayType(IntegerType()))] * every_prefix
    docs = docs.drop(*(field.name for field in added))
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    return docs.mapInArrow(partial(_count, shared, docs.columns.index(column), budget, every_prefix),
                           StructType([*docs.schema.fields, *added]))
