"""Near-duplicate texts: a Jaccard join of word shingles with signature trees.

Documents with equal shingle sets are folded into one. Those that might be similar are
gathered first: the rarest shingles of their sketches meet in shards, where sketches are
compared. Sets that meet by a shingle too common for one task are gathered as they are.
What hangs together is compared exactly, with whole sets, in one task or in bounded parts.
Both comparisons walk a signature tree against itself and skip what is already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from postlens.llm.byte_text import SPACED_WORDS, U64, PrefixHashes, find_words, lowered, mixed, text_slices
from postlens.llm.components import connected_components
from postlens.session import cut_lineage

#: Least-hashed shingles kept of every set, and how many of them similar sets share.
#: Sets with a Jaccard similarity of 0.8 share fewer than 28 of 64 less often than once
#: in 10^10 pairs: as rare as two shingles with one hash.
SKETCH, SHARED = 64, 28
#: Sets, and bytes of their texts, in a part of a group; larger groups are dealt out in parts.
TASK_SETS, TASK_BYTES = 20_000, 1 << 24

_FANOUT, _BITS = 8, 4096


class SignatureTree:
    """A tree over sets of hashed tokens. A node has the OR of its sets' bitmaps, the
    range of their sizes, and the most tokens of a set that share a bit with others."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        bits = np.zeros((len(sets), _BITS // 64), U64)
        row = np.repeat(np.arange(len(sets)), [*map(len, sets)])
        token = np.concatenate(sets) if sets else np.zeros(0, U64)
        slot = (mixed(token) % U64(_BITS)).astype(np.int64)
        np.bitwise_or.at(bits, (row, slot >> 6), U64(1) << (slot & 63).astype(U64))
        spill = np.array([*map(len, sets)], np.int64) - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, spill, sizes, sizes)]
        while len(self.levels[-1][0]) > 1:
            bits, spill, low, high = self.levels[-1]
            starts = np.arange(0, len(bits), _FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.maximum.reduceat(spill, starts),
                                np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def promising(self, level: int, a: np.ndarray, b: np.ndarray, needed: Callable) -> np.ndarray:
        """Which pairs of nodes may hold similar sets, by sizes and the largest possible overlap."""
        bits, spill, low, high = self.levels[level]
        fits = (5 * high[a] >= 4 * low[b]) & (5 * high[b] >= 4 * low[a])
        k = np.flatnonzero(fits)
        overlap = np.bitwise_count(bits[a[k]] & bits[b[k]]).sum(axis=1) + np.minimum(spill[a[k]], spill[b[k]])
        fits[k] = overlap >= needed(low[a[k]], low[b[k]])
        return fits


class _Groups:
    """Union-find whose roots are the least members."""

    def __init__(self, count: int):
        self.up = list(range(count))

    def root(self, k: int) -> int:
        while self.up[k] != k:
            self.up[k] = k = self.up[self.up[k]]
        return k

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def connect_similar(sets: list[np.ndarray], sizes: np.ndarray, members: np.ndarray, groups: _Groups,
                    needed: Callable) -> None:
    """Join all ``members`` whose sets share enough tokens, ``needed(size, size)``.

    Pairs of nodes are walked depth first, a node with itself before it meets others,
    and left out once all their members are in one group. So a group of copies takes
    steps in proportion to its size.
    """
    tree = SignatureTree(sets, sizes)
    top = len(tree.levels) - 1
    whole: list[dict[int, int]] = [{} for _ in tree.levels]  # nodes known to be in one group, with a member

    def one_group(level: int, node: int) -> int | None:
        """The group of all members below a node, if it is one."""
        if level == 0:
            return groups.root(int(members[node]))
        if node in whole[level]:
            return groups.root(whole[level][node])
        first = None
        for child in range(node * _FANOUT, min((node + 1) * _FANOUT, len(tree.levels[level - 1][0]))):
            group = one_group(level - 1, child)
            if group is None or first not in (None, group):
                return None
            first = group
        whole[level][node] = first
        return first

    pending = [(top, 0, 0)]
    while pending:
        level, a, b = pending.pop()
        if level == 0:
            if a != b and groups.root(int(members[a])) != groups.root(int(members[b])):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if shared >= needed(sizes[a], sizes[b]):
                    groups.join(int(members[a]), int(members[b]))
            continue
        if level < top or a != b:
            group = one_group(level, a)
            if group is not None and group == one_group(level, b):
                continue
        count = len(tree.levels[level - 1][0])
        left = np.arange(a * _FANOUT, min((a + 1) * _FANOUT, count))
        right = np.arange(b * _FANOUT, min((b + 1) * _FANOUT, count))
        x, y = np.repeat(left, len(right)), np.tile(right, len(left))
        if a == b:
            x, y = x[keep := x <= y], y[keep]
        fits = tree.promising(level - 1, x, y, needed)
        # the last is walked first
        found = sorted(zip(x[fits].tolist(), y[fits].tolist(), strict=True), key=lambda p: (p[0] == p[1], -p[1], -p[0]))
        pending += [(level - 1, *pair) for pair in found]


def _overlap_for(size_a, size_b):
    """Tokens that sets of these sizes share if 100 * intersection >= 80 * union."""
    return -(-4 * (size_a + size_b) // 9)


def _sketch_overlap_for(size_a, size_b):
    return np.minimum(SHARED, _overlap_for(size_a, size_b))


def shingle_sets(column, words: int = 5) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word shingles."""
    for part in text_slices(column):
        found = find_words(part, SPACED_WORDS)
        hashes = PrefixHashes(lowered(part.data)).of(found.starts, found.ends)
        runs = PrefixHashes(hashes)
        grams = runs.grams(words)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            else:
                yield runs.of(np.array([a]), np.array([b])) if b > a else np.zeros(0, U64)


def _set_key(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set."""
    return tuple(int(np.sum(mixed(tokens ^ U64(salt))).view(np.int64)) for salt in (1, 2)) if len(tokens) else (0, 0)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for tokens in shingle_sets(batch.column("text")):
            sizes.append(len(tokens))
            keys.append(_set_key(tokens))
            sketches.append((tokens[:SKETCH] >> U64(16)).astype(np.int64))
        first = np.concatenate(([0], np.cumsum([*map(len, sketches)]))).astype(np.int32)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
            "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()),
            "key_a": pa.array([a for a, _ in keys], pa.int64()), "key_b": pa.array([b for _, b in keys], pa.int64()),
            "sketch": pa.ListArray.from_arrays(first, pa.array(np.concatenate([*sketches, np.zeros(0, np.int64)])))})


_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _stars(ids: np.ndarray, groups: _Groups) -> pa.Table:
    root = np.array([groups.root(k) for k in range(len(ids))], np.int64)
    linked = root != np.arange(len(ids))
    return pa.table({"a": ids[root[linked]], "b": ids[linked]}, schema=_EDGES)


def _maybe_similar(rows: pa.Table) -> pa.Table:
    """Connects the sets of a shard that share a token and much of their sketches."""
    rows = rows.combine_chunks().sort_by([("token", "ascending"), ("n_shingles", "ascending"), ("rep", "ascending")])
    ids, member = np.unique(rows["rep"].to_numpy(), return_inverse=True)
    token, sizes = rows["token"].to_numpy(), rows["n_shingles"].to_numpy()
    sketch = rows["sketch"].combine_chunks()
    bounds, values = np.asarray(sketch.offsets), np.asarray(sketch.flatten()).astype(U64)
    bounds = bounds - bounds[0]
    groups = _Groups(len(ids))
    starts = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(token)], strict=True):
        if len({groups.root(k) for k in member[a:b].tolist()}) > 1:
            own = [values[x:y] for x, y in zip(bounds[a:b], bounds[a + 1:b + 1], strict=True)]
            connect_similar(own, sizes[a:b], member[a:b], groups, _sketch_overlap_for)
    return _stars(ids, groups)


def _similar(rows: pa.Table) -> pa.Table:
    """Connects texts whose whole shingle sets are similar."""
    rows = rows.combine_chunks()
    sets = [*shingle_sets(rows["text"])]
    ids = rows["rep"].to_numpy()
    right = [k for k, (s, a, b) in enumerate(zip(sets, rows["key_a"].to_pylist(), rows["key_b"].to_pylist(), strict=True))
             if _set_key(s) == (a, b)]
    right = [k for _, _, k in sorted({(int(ids[k]), 0): (len(sets[k]), int(ids[k]), k) for k in right}.values())]
    sets, ids = [sets[k] for k in right], ids[right]
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    groups = _Groups(len(ids))
    if len(ids) > 1:
        connect_similar(sets, np.array([*map(len, sets)]), place, groups, _overlap_for)
    return _stars(ids[order], groups)


def _candidates(reps: DataFrame) -> DataFrame:
    """(a, b): links between sets that may be similar, by the sketch tokens where they meet.

    Two sketches of L tokens that share k have one of their L - k + 1 rarest in common.
    Tokens of one set alone are the rarest and lead nowhere, so a set that has only a
    passage in common with others is not compared with them, however many they are.
    Sets that meet by a token of more than TASK_SETS sets are linked without a look at
    their sketches, through the first set that has it.
    """
    tokens = reps.select("rep", "n_shingles", F.size("sketch").alias("length"), F.explode("sketch").alias("token"))
    # a table of its own, so that Spark can split a token that very many sets have
    common = cut_lineage(tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("rep").alias("first"))
                         .where("n > 1"), "shared-shingles")
    # sets of up to 51 shingles and those like them are whole in their sketches
    rarest = F.when(F.col("n_shingles") * 5 <= SKETCH * 4, F.floor(F.col("n_shingles") / 5) + 1).otherwise(
        F.col("length") - SHARED + 1)
    own = Window.partitionBy("rep")
    routes = (tokens.join(common, "token")
              .withColumn("alone", F.col("length") - F.count("*").over(own))
              .withColumn("place", F.row_number().over(own.orderBy("n", "token")))
              .where(F.col("alone") + F.col("place") <= rarest).select("rep", "token", "n", "first"))
    crowded = F.col("n") > TASK_SETS
    crowds = not common.where(crowded).isEmpty()
    if crowds:
        routes = cut_lineage(routes, "shingle-routes")
    shards = reps.count() // 2_000 + 1
    links = (routes.where(~crowded).select("rep", "token").join(reps.select("rep", "n_shingles", "sketch"), "rep")
             .groupBy(F.pmod(F.xxhash64("token"), F.lit(shards)))
             .applyInArrow(lambda t: _maybe_similar(t), "a long, b long"))
    return links.union(routes.where(crowded).select("first", "rep")) if crowds else links


def _parts() -> Column:
    """Parts for a group of ``n`` sets with ``n_bytes`` of text."""
    return F.greatest(F.ceil(F.col("n") / TASK_SETS), F.ceil(F.col("n_bytes") / TASK_BYTES), F.lit(1))


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """(rep, component, x, y): ``members`` (rep, component, n_bytes) dealt out so that any
    two of a component that ``found`` has not connected meet in a pair of blocks x, y.

    A block has a part of one large group, or several small groups. Blocks of the same
    large group need not meet, so a family of copies is dealt out in proportion to its size.
    """
    groups = members.join(found.select(F.col("id").alias("rep"), F.col("component").alias("group")), "rep", "left") \
        .withColumn("group", F.coalesce("group", "rep"))
    measures = F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes")
    sizes = groups.groupBy("component", "group").agg(*measures)
    large = (F.col("n") * 2 > TASK_SETS) | (F.col("n_bytes") * 2 > TASK_BYTES)
    rest = sizes.where(~large).groupBy("component").agg(F.sum("n").alias("n"), F.sum("n_bytes").alias("n_bytes"))
    parts = sizes.where(large).select("component", "group", _parts().alias("parts"))
    shared = rest.select("component", _parts().alias("shared_parts"))
    block = F.when(F.col("parts").isNotNull(), F.struct(
        F.lit(True).alias("large"), F.col("group").alias("of"), F.pmod(F.xxhash64("rep"), "parts").alias("part"))).otherwise(
        F.struct(F.lit(False).alias("large"), F.lit(0).cast("long").alias("of"),
                 F.pmod(F.xxhash64("group"), "shared_parts").alias("part")))
    placed = cut_lineage(groups.join(parts, ["component", "group"], "left").join(shared, "component", "left")
                         .select("rep", "component", block.alias("block")), "text-blocks")
    blocks = placed.select("component", "block").distinct()
    pairs = (blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "component")
             .where("x <= y and not (x.large and y.large and x.of = y.of)")
             .withColumn("block", F.explode(F.array_distinct(F.array("x", "y")))))
    return placed.join(pairs, ["component", "block"]).select("rep", "component", "x", "y")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document (doc_id, text).

    Two texts are linked if their sets of lower-case five-word shingles have a Jaccard
    similarity of at least 0.8; component_id is the least doc_id that links lead to. A
    text of fewer words is one shingle; an empty or null one has none and no links. A
    null doc_id has no links and a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    key = ["n_shingles", "key_a", "key_b"]
    described = cut_lineage(docs.mapInArrow(
        _describe, "doc_id long, n_shingles long, n_bytes long, key_a long, key_b long, sketch array<long>"), "shingle-sketches")
    usable = described.where("n_shingles > 0 and doc_id is not null")
    reps = cut_lineage(usable.groupBy(*key).agg(F.min("doc_id").alias("rep"), F.max("n_bytes").alias("n_bytes"),
                                                F.first("sketch").alias("sketch")), "shingle-sets")

    def links(dealt: DataFrame, *task: str) -> DataFrame:
        texts = (dealt.select("rep", *task).join(reps.select("rep", "key_a", "key_b"), "rep")
                 .join(docs, F.col("rep") == F.col("doc_id")).drop("doc_id"))
        return texts.groupBy(*task).applyInArrow(lambda t: _similar(t), "a long, b long")

    clusters = connected_components(_candidates(reps)).withColumnRenamed("id", "rep").join(
        reps.select("rep", "n_bytes"), "rep")
    sizes = cut_lineage(clusters.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"))
                        .select("component", _parts().alias("parts")), "cluster-sizes")
    members = clusters.join(sizes, "component")
    # a large cluster is dealt out twice, in different ways, which connects most of what is similar
    ways = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array(
        F.pmod(F.xxhash64("rep"), "parts"), F.col("parts") + F.pmod(F.xxhash64("rep", F.lit(1)), "parts")))
    similar = links(members.withColumn("part", F.explode(ways)), "component", "part")
    if sizes.where("parts > 1").isEmpty():
        found = connected_components(similar)
    else:
        similar = cut_lineage(similar, "similar-texts")
        apart = _still_apart(members.where("parts > 1").drop("parts"), connected_components(similar))
        found = connected_components(similar.union(links(apart, "component", "x", "y")))
    labelled = reps.join(found, reps.rep == found.id, "left").select(
        *key, F.coalesce("component", "rep").alias("component_id"))
    return described.join(labelled, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
