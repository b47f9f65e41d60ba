"""Byte-level BPE encoding and decoding by ranked merges over distinct words.

Texts are cut into pieces by the tokenizer's pattern. A batch's distinct pieces are
encoded once, all of them together: each round merges, in every piece, the leftmost
pair of lowest rank. Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from postlens.llm.byte_text import (SPACED_WORDS, PrefixHashes, TextSlice, bounded_batches, slots,
                                    text_slices)

_WIDE_SPACE = "\x85\xa0  -     　"
_S = rf"\t-\r {_WIDE_SPACE}"
#: The split pattern of byte-level vocabularies, with white space spelled out.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+"
                       rf"|[{_S}]+(?![^{_S}])|[{_S}]+")
_NO_RANK = np.int64(1 << 62)
#: Longer pieces are merged one by one with a heap.
_LONG = 256


def gather(data: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, concatenated, with their offsets."""
    sizes = np.diff(offsets)[index]
    out = data[np.repeat(offsets[index], sizes) + slots(sizes)]
    return out, np.concatenate(([0], np.cumsum(sizes)))


@dataclass
class Vocabulary:
    """Token bytes by id, and the pairs of ids that merge, sorted by key, with the
    rank and id of each merge."""

    data: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray
    special: dict[str, int]

    @classmethod
    def build(cls, tokens: dict[int, bytes], merges: dict[tuple[int, int], tuple[int, int]],
              special: dict[str, int] | None = None) -> Vocabulary:
        pieces = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        ids = {token: k for k, token in tokens.items()}
        pairs = np.array([a << 20 | b for a, b in merges], np.int64)
        order = np.argsort(pairs)
        rank, merged = np.array(list(merges.values()), np.int64).reshape(-1, 2)[order].T
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], np.cumsum([*map(len, pieces)]))),
                   pairs[order], rank, merged, np.array([ids[bytes([b])] for b in range(256)]), special or {})

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the merge of each pair; a huge rank where there is none."""
        keys = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_RANK), self.merged[at]


def read_ranks(path: str) -> Vocabulary:
    """A vocabulary from a file of base64 tokens and ranks: any two tokens merge
    whose concatenation is a token, in order of its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = {(ranks[token[:k]], ranks[token[k:]]): (rank, rank) for token, rank in ranks.items()
              for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks}
    return Vocabulary.build({rank: token for token, rank in ranks.items()}, merges)


def read_merges(path: str) -> Vocabulary:
    """A vocabulary from a JSON file with a list of merges and added special tokens,
    whose strings each stand for one token wherever a text has them."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # bytes are written as printable characters: themselves, or from U+0100 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(plain))}
    vocab = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {k: bytes(byte_of[c] for c in token) for token, k in vocab.items() if token not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
    return Vocabulary.build(tokens, merges, special)


def fold_merges(vocab: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every piece ``data[offsets[i]:offsets[i + 1]]``, with their offsets."""
    sizes = np.diff(offsets)
    done_of, done_ids = [], []
    for k in np.flatnonzero(sizes > _LONG):
        ids = _merge_long(vocab, data[offsets[k]:offsets[k + 1]])
        done_of.append(np.full(len(ids), k))
        done_ids.append(ids)
    short = np.flatnonzero(sizes <= _LONG)
    ids, _ = gather(vocab.of_byte[data] if len(data) else np.zeros(0, np.int64), offsets, short)
    piece = np.repeat(short, sizes[short])
    while len(ids):
        rank, merged = vocab.merge_of(ids[:-1], ids[1:])
        rank = np.append(np.where(piece[:-1] == piece[1:], rank, _NO_RANK), _NO_RANK)
        starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
        ended = lowest == _NO_RANK
        done_of.append(piece[ended])
        done_ids.append(ids[ended])
        at = np.flatnonzero((rank == lowest) & ~ended)
        at = at[np.concatenate(([True], piece[at[1:]] != piece[at[:-1]]))] if len(at) else at
        ids[at] = merged[at]
        ended[at + 1] = True
        ids, piece = ids[~ended], piece[~ended]
    if not done_ids:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    of = np.concatenate(done_of)
    order = np.argsort(of, kind="stable")
    return (np.concatenate(done_ids)[order],
            np.concatenate(([0], np.cumsum(np.bincount(of, minlength=len(sizes))))))


def _merge_long(vocab: Vocabulary, data: np.ndarray) -> np.ndarray:
    """The same merges for one long piece: a heap of pairs over a linked list."""
    ids = vocab.of_byte[data].tolist()
    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    ranks, merged = vocab.merge_of(np.array(ids[:-1]), np.array(ids[1:]))
    heap = [(r, k, ids[k], ids[k + 1], m) for k, (r, m) in
            enumerate(zip(ranks.tolist(), merged.tolist(), strict=True)) if r != _NO_RANK]
    heapq.heapify(heap)
    known: dict[tuple[int, int], tuple[int, int]] = {}

    def offer(k: int) -> None:
        pair = (ids[k], ids[after[k]])
        if pair not in known:
            r, m = vocab.merge_of(np.array(pair[:1]), np.array(pair[1:]))
            known[pair] = int(r[0]), int(m[0])
        if known[pair][0] != _NO_RANK:
            heapq.heappush(heap, (known[pair][0], k, *pair, known[pair][1]))

    while heap:
        _, k, left, right, new = heapq.heappop(heap)
        other = after[k]
        if ids[k] != left or other < 0 or ids[other] != right:
            continue
        ids[k], ids[other] = new, -1
        after[k] = after[other]
        if after[k] >= 0:
            before[after[k]] = k
            offer(k)
        if before[k] >= 0:
            offer(before[k])
    return np.array([k for k in ids if k >= 0], np.int64)


def _chunks(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans that the pattern never crosses, in order, and the first of each row.

    A run without ASCII white space takes one space before it along. The other white
    space before it is one span, but for a last character that is not a space.
    """
    inside = SPACED_WORDS[part.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[part.offsets] = True
    change = edge.copy()
    change[1:-1] |= inside[1:] != inside[:-1]
    cuts = np.flatnonzero(change)
    starts = cuts[:-1]
    word = inside[starts]
    # a white-space run followed by a word of the same row gives up its last character
    gives = np.zeros(len(starts), bool)
    gives[:-1] = ~word[:-1] & word[1:] & ~edge[starts[1:]]
    last = cuts[1:][gives] - 1
    spaced = part.data[last] == 32
    change[last] = True
    change[last[spaced] + 1] = False
    cuts = np.flatnonzero(change)
    return cuts[:-1], cuts[1:], np.searchsorted(cuts[:-1], part.offsets)


def _has_wide_space(part: TextSlice) -> np.ndarray:
    """Rows with white space beyond ASCII, which their chunks can't be cut at."""
    data = part.data
    found = np.zeros(len(data), bool)
    if len(data) > 1:
        a, b = data[:-1], data[1:]
        found[:-1] = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        found[:-1] |= ((a == 0xE1) & (b == 0x9A)) | ((a == 0xE2) & ((b == 0x80) | (b == 0x81))) | (
            (a == 0xE3) & (b == 0x80))
    total = np.concatenate(([0], np.cumsum(found)))
    return total[part.offsets[1:]] > total[part.offsets[:-1]]


def split_pieces(text: str, special: dict[str, int]) -> list[str]:
    """The pieces of a text; strings of special tokens are pieces of their own."""
    if not any(token in text for token in special):
        return PIECES.findall(text)
    found = []
    for k, part in enumerate(regex.split("(" + "|".join(map(regex.escape, special)) + ")", text)):
        found += [part] if k % 2 else PIECES.findall(part)
    return found


@dataclass
class Pieces:
    """A batch's texts as indexes into its distinct pieces."""

    data: np.ndarray
    offsets: np.ndarray
    index: np.ndarray
    first: np.ndarray
    special: np.ndarray


def distinct_pieces(column, special: dict[str, int]) -> Pieces:
    """The distinct pieces of all texts of a column and where each text has them."""
    hashes, texts, rows = [], {}, [np.zeros(1, np.int64)]
    for part in text_slices(column):
        raw = part.data.tobytes()
        starts, ends, first = _chunks(part)
        own = PrefixHashes(part.data).of(starts, ends)
        odd = _has_wide_space(part)
        if special:
            odd |= [any(s.encode() in raw[a:b] for s in special)
                    for a, b in zip(part.offsets[:-1], part.offsets[1:], strict=True)]
        plain = ~np.repeat(odd, np.diff(first))
        new, at = np.unique(own[plain], return_index=True)
        at = np.flatnonzero(plain)[at]
        texts.update((h, raw[a:b]) for h, a, b in zip(new.tolist(), starts[at].tolist(), ends[at].tolist(),
                                                      strict=True) if h not in texts)
        counts = np.diff(first)
        if odd.any():
            own = np.split(own, first[1:-1])
            for k in np.flatnonzero(odd):
                found = [p.encode() for p in split_pieces(raw[part.offsets[k]:part.offsets[k + 1]].decode(), special)]
                joined = np.frombuffer(b"".join(found), np.uint8)
                bounds = np.concatenate(([0], np.cumsum([*map(len, found)]))).astype(np.int64)
                own[k] = PrefixHashes(joined).of(bounds[:-1], bounds[1:])
                texts.update(zip(own[k].tolist(), found, strict=True))
                counts[k] = len(found)
            own = np.concatenate(own)
        hashes.append(own)
        rows.append(counts)
    first = np.cumsum(np.concatenate(rows))
    keys, index = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_inverse=True)
    # chunks to pieces
    chunks = [texts[h] for h in keys.tolist()]
    found = [[c] if special and c.decode() in special else [p.encode() for p in PIECES.findall(c.decode())]
             for c in chunks]
    inner = np.concatenate(([0], np.cumsum([*map(len, found)]))).astype(np.int64)
    at: dict[bytes, int] = {}
    of_chunk = np.array([at.setdefault(p, len(at)) for pieces in found for p in pieces], np.int64)
    index, bounds = gather(of_chunk, inner, index)
    return Pieces(np.frombuffer(b"".join(at), np.uint8), np.concatenate(([0], np.cumsum([*map(len, at)]))).astype(np.int64),
                  index, bounds[first], np.array([special.get(p.decode(), -1) for p in at] if special else [-1] * len(at)))


def _encode(vocab: Broadcast, column: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, column, 2 << 20):
        pieces = distinct_pieces(batch.column(column), vocab.value.special)
        ids, offsets = fold_merges(vocab.value, pieces.data, pieces.offsets)
        ids, bounds = gather(ids, offsets, pieces.index)
        yield batch.append_column("token_ids", pa.ListArray.from_arrays(
            pa.array(bounds[pieces.first].astype(np.int32)), pa.array(ids.astype(np.int32))))


def _decode(vocab: Broadcast, column: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(column)
        data, bounds = gather(vocab.value.data, vocab.value.offsets, ids.flatten().to_numpy(zero_copy_only=False))
        sizes = np.diff(np.asarray(ids.offsets))
        first = np.concatenate(([0], np.cumsum(sizes)))
        yield batch.append_column("decoded", pa.Array.from_buffers(pa.binary(), len(batch), [
            None, pa.py_buffer(bounds[first].astype(np.int32)), pa.py_buffer(data)]))


def _encode_and_decode(vocab: Broadcast, column: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _encode(vocab, column, batches):
        yield from _decode(vocab, batch.num_columns - 1, iter([batch]))


_IDS, _DECODED = StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())


def _with_columns(docs: DataFrame, added: list[StructField], source: str, function, vocab: Vocabulary) -> DataFrame:
    docs = docs.drop(*(field.name for field in added))
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    return docs.mapInArrow(partial(function, shared, docs.columns.index(source)),
                           StructType([*docs.schema.fields, *added]))


def encode_texts(docs: DataFrame, vocab: Vocabulary, column: str = "text") -> DataFrame:
    """``docs`` with the ids of every text in ``token_ids``; a null text has none."""
    return _with_columns(docs, [_IDS], column, _encode, vocab)


def decode_tokens(docs: DataFrame, vocab: Vocabulary, column: str = "token_ids") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for in ``decoded``."""
    filled = docs.withColumn(column, F.coalesce(column, F.array().cast("array<int>")))
    return _with_columns(filled, [_DECODED], column, _decode, vocab)


def round_trip(docs: DataFrame, vocab: Vocabulary, column: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` as above, from one pass over the texts."""
    return _with_columns(docs, [_IDS, _DECODED], column, _encode_and_decode, vocab)
