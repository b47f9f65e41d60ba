"""Benchmark decontamination with a positional inverted index.

The index is cut by documents into segments. A segment has, for every word of its
texts, the sorted positions where it occurs. A search goes to all segments; in each,
the positions of a phrase's rarest word are shifted to where the phrase would begin
and intersected with those of its other words, from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postlens.llm.byte_text import (ALNUM_WORDS, U64, PrefixHashes, bounded_batches, find_words, lowered,
                                    slots, text_slices)
from postlens.session import cut_lineage, work_folder

#: Text in one segment, and in one block of searched items, in bytes.
SEGMENT_BYTES = 4 << 20
ITEM_BYTES = 4 << 20

_INDEX = ("doc_ids array<long>, text_hashes array<long>, first array<int>, "
          "words binary, ends binary, positions binary")
_SPANS = "doc_id long, text_hash long, item int, start int, end int"


def _hashed_words(column) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word of a column, and the first word of every row."""
    hashes, counts = [np.zeros(0, U64)], [np.zeros(1, np.int64)]
    for part in text_slices(column):
        words = find_words(part, ALNUM_WORDS)
        hashes.append(PrefixHashes(lowered(part.data)).of(words.starts, words.ends))
        counts.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, 2, SEGMENT_BYTES):
        hashes, first = _hashed_words(batch.column(2))
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        ends = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) + 1 if len(order) else order
        whole = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
        yield pa.record_batch({
            "doc_ids": whole(batch.column(0)), "text_hashes": whole(batch.column(1)),
            "first": whole(pa.array(first.astype(np.int32))),
            "words": pa.array([ordered[ends - 1].tobytes()], pa.binary()),
            "ends": pa.array([ends.astype(np.int32).tobytes()], pa.binary()),
            "positions": pa.array([order.astype(np.int32).tobytes()], pa.binary())})


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (doc_id, text), written to the shared folder.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case
    for A-Z. Documents with null or empty texts are in it, without words.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return cut_lineage(rows.mapInArrow(_index, _INDEX), "word-index")


@dataclass
class _Segment:
    words: np.ndarray
    ends: np.ndarray
    keys: np.ndarray  # place of the word, then position: sorted
    first: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> _Segment:
        numbers = lambda name, kind: np.frombuffer(batch.column(name)[row].as_py(), kind)
        ends = numbers("ends", np.int32).astype(np.int64)
        place = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        return cls(numbers("words", U64), ends, place << 32 | numbers("positions", np.int32),
                   np.asarray(batch.column("first")[row].values).astype(np.int64))

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the dictionary and the number of its positions, 0 if absent."""
        if not len(self.words):
            return np.zeros(words.shape, np.int64), np.zeros(words.shape, np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, np.where(self.words[at] == words, np.diff(self.ends, prepend=0)[at], 0)

    def positions(self, place: np.ndarray, count: np.ndarray) -> np.ndarray:
        """All positions of each of the words, one after another."""
        begin = self.ends[place] - count
        return self.keys[np.repeat(begin, count) + slots(count)] & 0xFFFFFFFF

    def has(self, place: np.ndarray, position: np.ndarray) -> np.ndarray:
        keys = place << 32 | position
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def row_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, position, side="right") - 1


@dataclass
class _Phrases:
    """Windows of the items: their words in a matrix, with a length each."""

    items: np.ndarray
    words: np.ndarray
    sizes: np.ndarray

    @classmethod
    def cut(cls, texts: list[str | None], size: int) -> _Phrases:
        hashes, first = _hashed_words(pa.array(texts, pa.string()))
        counts = np.diff(first)
        windows = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
        items = np.repeat(np.arange(len(texts)), windows)
        sizes = np.minimum(counts, size)[items]
        at = (first[:-1][items] + slots(windows))[:, None] + np.arange(size)
        inside = np.arange(size) < sizes[:, None]
        return cls(items, np.where(inside, hashes[np.where(inside, at, 0)] if len(hashes) else U64(0), U64(0)), sizes)


def _exact(segment: _Segment, phrases: _Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(window, first position) of all occurrences."""
    size = phrases.words.shape[1]
    place, count = segment.places(phrases.words)
    count = np.where(np.arange(size) < phrases.sizes[:, None], count, np.iinfo(np.int64).max)
    window = np.flatnonzero(count.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    order = np.argsort(count[window], axis=1, kind="stable")
    rarest = order[:, 0]
    many = count[window, rarest]
    start = segment.positions(place[window, rarest], many) - np.repeat(rarest, many)
    window, order = np.repeat(window, many), np.repeat(order, many, axis=0)
    fits = start >= 0
    for k in range(1, size):
        window, order, start = window[fits], order[fits], start[fits]
        word = order[:, k]
        fits = (k >= phrases.sizes[window]) | segment.has(place[window, word], start + word)
    window, start = window[fits], start[fits]
    same = segment.row_of(start) == segment.row_of(start + phrases.sizes[window] - 1)
    return window[same], start[same]


def _spans(batch: pa.RecordBatch, row: int, segment: _Segment, item, start, end) -> pa.RecordBatch:
    doc = segment.row_of(start)
    of = lambda name: batch.column(name)[row].values.take(pa.array(doc))
    number = lambda values: pa.array(values.astype(np.int32))
    base = segment.first[doc]
    return pa.record_batch({"doc_id": of("doc_ids"), "text_hash": of("text_hashes"), "item": number(item),
                            "start": number(start - base), "end": number(end - base)})


def _find_exact(phrases: _Phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment.read(batch, row)
            window, start = _exact(segment, phrases)
            item, end = phrases.items[window], start + phrases.sizes[window]
            order = np.lexsort((start, item))
            item, start, end = item[order], start[order], end[order]
            # neighbouring windows of an item in one document are one span
            doc = segment.row_of(start)
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
            last = np.append(np.flatnonzero(new)[1:], len(item)) - 1 if len(item) else np.flatnonzero(new)
            yield _spans(batch, row, segment, item[new], start[new], end[last])


def _find_near(within: int, phrases: _Phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            segment = _Segment.read(batch, row)
            place, count = segment.places(phrases.words)
            found = []
            for k, size in enumerate(phrases.sizes):
                if not size or not count[k, :size].all():
                    continue
                rarest = int(np.argmin(count[k, :size]))
                anchor = segment.positions(place[k, rarest:rarest + 1], count[k, rarest:rarest + 1])
                low, high = anchor.copy(), anchor.copy()
                near = np.ones(len(anchor), bool)
                for word in range(size):
                    keys = place[k, word] << 32 | anchor
                    at = np.searchsorted(segment.keys, keys)
                    options = np.stack([segment.keys[np.maximum(at - 1, 0)],
                                        segment.keys[np.minimum(at, len(segment.keys) - 1)]])
                    other = options & 0xFFFFFFFF
                    usable = (options >> 32 == place[k, word]) & (segment.row_of(other) == segment.row_of(anchor))
                    distance = np.where(usable, np.abs(other - anchor), np.iinfo(np.int64).max)
                    nearest = other[np.argmin(distance, axis=0), np.arange(len(anchor))]
                    near &= distance.min(axis=0) <= within
                    low, high = np.minimum(low, nearest), np.maximum(high, nearest)
                found.append((np.full(near.sum(), phrases.items[k]), low[near], high[near] + 1))
            if found:
                yield _spans(batch, row, segment, *(np.concatenate(x) for x in zip(*found, strict=True)))


def _search(index: DataFrame, items: DataFrame, size: int | None, find) -> DataFrame:
    """Search in blocks of items, so that what is held and goes to the tasks is bounded.

    The matches of a block are written to the shared folder before the next is read, so
    neither its windows nor its place in the plan outlast it.
    """
    spark = index.sparkSession
    path = work_folder(spark, "phrase-matches")
    none = spark.createDataFrame([], _SPANS).withColumn("item_id", F.lit(None).cast("string")).drop("item")
    none.write.parquet(path)

    def search(block: list[tuple]) -> None:
        texts = [text for _, text in block]
        longest = max((len(text or "") for text in texts), default=1)
        phrases = _Phrases.cut(texts, size or max(1, longest))
        ids = F.array(*(F.lit(None if k is None else str(k)).cast("string") for k, _ in block))
        found = index.mapInArrow(partial(find, phrases), _SPANS).withColumn("item_id", F.get(ids, F.col("item")))
        found.drop("item").write.mode("append").parquet(path)

    block, held = [], 0
    for row in items.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len((row.text or "").encode())
        if held >= ITEM_BYTES:
            search(block)
            block, held = [], 0
    if block:
        search(block)
    return spark.read.schema(none.schema).parquet(path)


def find_phrases(index: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Where ``size`` consecutive words of an item (item_id, text) occur in the index.

    An item of fewer words is looked for as a whole; one without words never occurs.
    Returns rows (doc_id, text_hash, item_id, start, end), the word spans of the
    documents; item_id is a string. Occurrences of an item that overlap are one span.
    """
    return _search(index, items, size, _find_exact)


def find_near(index: DataFrame, items: DataFrame, within: int = 20) -> DataFrame:
    """Where all words of an item, a short phrase, lie within ``within`` words of its
    rarest word, in any order. Returns rows as ``find_phrases`` does."""
    return _search(index, items, None, partial(_find_near, within))


def contamination(index: DataFrame, spans: DataFrame) -> DataFrame:
    """Of every indexed document: n_words, n_hit (words in any span) and item_ids."""
    docs = index.select(F.explode(F.arrays_zip("doc_ids", "text_hashes", F.transform(
        F.slice("first", 2, F.size("doc_ids")), lambda end, k: (end - F.get("first", k)).cast("long")).alias("n"))
    ).alias("d")).select(F.col("d.doc_ids").alias("doc_id"), F.col("d.text_hashes").alias("text_hash"),
                         F.col("d.n").alias("n_words"))
    union = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"]))).alias("n"),
                              F.greatest(a["to"], s["end"]).alias("to")), lambda a: a["n"].cast("long"))
    hits = (spans.withColumn("id", F.struct("doc_id", "text_hash")).groupBy("id")
            .agg(union.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (docs.join(hits, F.struct("doc_id", "text_hash").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
