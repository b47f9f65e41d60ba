"""Passages that a corpus repeats, found without comparing documents pairwise.

A text is a sequence of units, bytes or words. Every window of it is filed under its
least-hashed gram, so equal windows meet wherever they are. Windows in a row with the
same gram form a segment. Equal segments are counted, not sent: a gram's distinct
segments go to one shard, where an index finds the windows that they share.

Documents are dealt into blocks by a hash of their content. Counts, segments and
results name the block, and each block's texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlens.llm.byte_text import (SPACED_WORDS, U64, PrefixHashes, TextSlice, covered, find_words, slots,
                                    text_slices)
from postlens.session import cut_lineage

#: Text in one block, about.
BLOCK_BYTES = 8 << 20
_LAST = np.int64((1 << 63) - 1)


@dataclass(frozen=True)
class Windows:
    """``size`` consecutive units, filed under grams of ``gram`` units."""

    size: int
    gram: int
    words: bool = False

    def units(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The units of a slice as numbers, and the first of each row."""
        if not self.words:
            return part.data, part.offsets
        found = find_words(part, SPACED_WORDS)
        return PrefixHashes(part.data).of(found.starts, found.ends), found.first


@dataclass
class Segments:
    """Runs of windows with one gram: ``start`` and ``end`` are units of the slice."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    gram: np.ndarray
    key: np.ndarray


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row, from running minima of blocks."""
    padded = np.append(values, np.full(-len(values) % width, ~U64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def cut_segments(units: np.ndarray, first: np.ndarray, windows: Windows) -> Segments:
    """The segments of all rows that hold a window at all."""
    count = len(units) - windows.size + 1
    room = np.repeat(first[1:], np.diff(first))[:max(count, 0)] - np.arange(max(count, 0))
    start = np.flatnonzero(room >= windows.size)
    none = np.zeros(0, np.int64)
    if not len(start):
        return Segments(none, none, none, none.view(U64), none.view(U64))
    hashes = PrefixHashes(units)
    grams = hashes.grams(windows.gram)
    low = U64(int(len(grams)).bit_length())
    least = _sliding_least(grams >> low << low | np.arange(len(grams), dtype=U64), windows.size - windows.gram + 1)
    chosen = (least[start] & ((U64(1) << low) - U64(1))).astype(np.int64)
    new = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    begin = start[new]
    end = begin + np.diff(np.append(new, len(start))) + windows.size - 1
    return Segments(np.searchsorted(first, begin, side="right") - 1, begin, end, grams[chosen[new]],
                    hashes.of(begin, end))


def _count(windows: Windows, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = batch.column("__block").to_numpy()
        doc = pc.fill_null(batch.column("doc_id"), int(_LAST)).to_numpy()
        for part in text_slices(batch.column("text")):
            found = cut_segments(*windows.units(part), windows)
            row = part.first + found.row
            yield pa.record_batch({"gram": found.gram.view(np.int64), "segment": found.key.view(np.int64),
                                   "block": block[row], "doc": doc[row], "n": np.ones(len(row), np.int64)})


def _ordered(docs: pa.Table) -> pa.Table:
    """A block's documents by id, then text, whatever order they came in."""
    return docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()


def _doc_ids(docs: pa.Table) -> np.ndarray:
    return pc.fill_null(docs["doc_id"], int(_LAST)).to_numpy()


def _matched(docs: pa.Table, keys: np.ndarray, windows: Windows) -> Iterator[tuple]:
    """Slice by slice: units, segments, and the segments found in ``keys`` with their places there."""
    order = np.argsort(keys)
    for part in text_slices(docs["text"]):
        units, first = windows.units(part)
        found = cut_segments(units, first, windows)
        at = np.minimum(np.searchsorted(keys, found.key, sorter=order), max(len(keys) - 1, 0))
        hit = np.flatnonzero(keys[order[at]] == found.key) if len(keys) else np.zeros(0, np.int64)
        yield part.first, units, first, found, hit, order[at[hit]] if len(keys) else hit


def _unseen(places: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The first element of each place that was not seen so far; marks it as seen."""
    fresh = np.flatnonzero(~seen[places])
    fresh = np.sort(fresh[np.unique(places[fresh], return_index=True)[1]])
    seen[places[fresh]] = True
    return fresh


_SENT = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("segment", pa.int64()), ("doc", pa.int64()),
                   ("row", pa.int32()), ("start", pa.int32()), ("units", pa.binary())])
_SENT_SQL = "shard int, block int, segment long, doc long, row int, start int, units binary"


def _send(windows: Windows, shards: int, docs: pa.Table, fates: pa.Table) -> pa.Table:
    """The segments that this block has to show to the shards, once each."""
    fates = fates.filter(fates["sends"])
    if not len(docs) or not len(fates):
        return _SENT.empty_table()
    docs, keys, out = _ordered(docs), np.asarray(fates["segment"]).view(U64), []
    doc, seen = _doc_ids(docs), np.zeros(len(fates), bool)
    for before, units, first, found, hit, place in _matched(docs, keys, windows):
        k = hit[_unseen(place, seen)]
        row = before + found.row[k]
        out.append(pa.table({
            "shard": (found.gram[k] % U64(shards)).astype(np.int32),
            "block": np.full(len(k), fates["block"][0].as_py(), np.int32), "segment": found.key[k].view(np.int64),
            "doc": doc[row], "row": row.astype(np.int32),
            "start": (found.start[k] - first[found.row[k]]).astype(np.int32),
            "units": pa.array([units[a:b].tobytes() for a, b in zip(found.start[k], found.end[k], strict=True)],
                              pa.binary())}, schema=_SENT))
    return pa.concat_tables(out)


def _repeated_units(windows: Windows, keep: str, docs: pa.Table, found: pa.Table) -> list[np.ndarray]:
    """For each of a block's ordered documents, which of its units are repeated."""
    is_fate = found["copies"].is_valid()
    fates, spans = found.filter(is_fate), found.filter(pc.invert(is_fate)).sort_by("segment")
    span_key, span_start, span_end = (np.asarray(spans[c]) for c in ("segment", "start", "end"))
    copies, lead, leads = (np.asarray(fates[c]) for c in ("copies", "lead", "first"))
    doc, seen, marks = _doc_ids(docs), np.zeros(len(fates), bool), []
    for before, _, first, segments, hit, place in _matched(docs, np.asarray(fates["segment"]).view(U64), windows):
        if keep == "none":
            whole = copies[place] > 1
        elif keep == "least id":
            whole = doc[before + segments.row[hit]] > lead[place]
        else:
            whole = np.ones(len(hit), bool)
            fresh = _unseen(place, seen)
            whole[fresh] = ~leads[place[fresh]]
        start, end = segments.start[hit[whole]], segments.end[hit[whole]]
        rest = hit[~whole]
        key = segments.key[rest].view(np.int64)
        low, high = np.searchsorted(span_key, key), np.searchsorted(span_key, key, side="right")
        own = np.repeat(low, high - low) + slots(high - low)
        base = np.repeat(segments.start[rest], high - low)
        flags = covered(np.append(start, base + span_start[own]), np.append(end, base + span_end[own]), int(first[-1]))
        marks += np.split(flags, first[1:-1])
    return marks


def _rewrite(windows: Windows, keep: str, rewrite: Callable, schema: pa.Schema,
             docs: pa.Table, found: pa.Table) -> pa.Table:
    if not len(docs):
        return schema.empty_table()
    docs = _ordered(docs)
    return rewrite(docs, _repeated_units(windows, keep, docs, found)).select(schema.names).cast(schema)


def _cogrouped(function: Callable) -> Callable:
    """A function of exactly two tables, as Spark inspects its arguments."""
    return lambda left, right: function(left, right)


def rewrite_repeats(docs: DataFrame, windows: Windows, keep: str, resolve: Callable,
                    rewrite: Callable, schema: StructType) -> DataFrame:
    """``docs`` (doc_id, text and others) rewritten, given the repeated units of each text.

    Of equal windows in several places, ``keep`` leaves "none", the "first" place in
    order of ids, or those in the document with the "least id"; a null id is the last.
    ``resolve`` gets a shard's distinct segments (``_SENT``) and returns which of their
    parts are repeated, rows (block, segment, start, end). ``rewrite`` gets a table of
    documents and a flag array for each, and returns columns of ``schema``.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = docs.withColumn("__block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    occurring = (rows.select("__block", F.col("doc_id").cast("long"), "text")
                 .mapInArrow(partial(_count, windows), "gram long, segment long, block int, doc long, n long"))
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "segment")
    lead = F.col("lead.doc") == F.col("doc") if keep == "least id" else F.col("first")
    fates = cut_lineage(
        occurring.groupBy("gram", "segment", "block").agg(F.sum("n").alias("n"), F.min("doc").alias("doc"))
        .withColumns({"copies": F.sum("n").over(same), "lead": F.min(F.struct("doc", "block")).over(same),
                      "all": F.sum("n").over(gram), "least": F.min("segment").over(gram),
                      "most": F.max("segment").over(gram)})
        .where("all > 1").withColumn("first", F.col("lead.block") == F.col("block"))
        # a gram with one distinct segment has nothing left to compare
        .select("block", "segment", "copies", F.col("lead.doc").alias("lead"), "first",
                (lead & (F.col("least") != F.col("most"))).alias("sends")), "repeated-segments")
    by_block = rows.groupBy("__block")
    segments = by_block.cogroup(fates.groupBy("block")).applyInArrow(
        _cogrouped(partial(_send, windows, blocks)), _SENT_SQL)
    spans = segments.groupBy("shard").applyInArrow(resolve, "block int, segment long, start int, end int")
    found = fates.unionByName(spans, allowMissingColumns=True)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        _cogrouped(partial(_rewrite, windows, keep, rewrite, to_arrow_schema(schema))), schema)
