"""The tree of common beginnings of conversations, built by truncation peeling.

Conversations are sorted by the digests of their turns, so every node of the tree is a
run of neighbours. A task peels its part from the deepest level up: conversations that
end at a level join the nodes that survived from below, then the last turn is stripped
and what became equal is merged. All figures of a node are sums or minima of what was
merged, so nodes are found and aggregated in the same pass.

Nodes on the first or last conversation of a part may go on in the neighbouring part.
There are at most two such nodes a level and part; they are merged in one last task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from postlens.session import cut_lineage

#: Turns of different conversations that a task peels at once.
PART_TURNS = 1 << 18
NO_ID = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256().hexdigest()

_FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([(name, pa.int64()) for name in _FIGURES] + [
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("turn_bytes", pa.int64())])
_NODES_DDL = (", ".join(f"{name} long" for name in _FIGURES)
              + ", ends_sha256 string, key binary, parent_key binary, turn_bytes long")


class _Sequences:
    """Different sequences of turns in sorted order, each with its conversations."""

    def __init__(self):
        self.paths, self.sizes, self.counts, self.least, self.ends = [], [], [], [], []
        self.turns = 0

    def add(self, path: bytes, sizes: np.ndarray, ids: list[int]) -> None:
        text = ",".join(map(str, ids)).encode()
        if self.paths and self.paths[-1] == path:
            self.counts[-1] += len(ids)
            self.ends[-1].update(b"," + text)
            return
        self.paths.append(path)
        self.sizes.append(sizes)
        self.counts.append(len(ids))
        self.least.append(ids[0])
        self.ends.append(hashlib.sha256(text))
        self.turns += len(sizes)


def _peel_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of conversations (path, sizes, conv_id) that come sorted by path, then id."""
    part = _Sequences()
    for batch in batches:
        paths, ids = batch.column("path"), batch.column("conv_id").to_pylist()
        sizes = batch.column("sizes")
        offsets, flat = sizes.offsets.to_numpy(), sizes.values.to_numpy()
        changes = np.flatnonzero(pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)) + 1
        bounds = [0, *changes.tolist(), len(batch)] if len(batch) else []
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            path = paths[first].as_py()
            if part.turns >= PART_TURNS and part.paths[-1] != path:
                yield from _peel(part)
                part = _Sequences()
            part.add(path, flat[offsets[first]:offsets[first + 1]].copy(), ids[first:last])
    if part.paths:
        yield from _peel(part)


def _shared_turns(digests: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many leading turns every sequence shares with the one before it."""
    shared = np.zeros(len(lengths), np.int64)
    live, depth = np.arange(1, len(lengths)), 0
    while len(live):
        live = live[np.minimum(lengths[live], lengths[live - 1]) > depth]
        live = live[(digests[first[live] + depth] == digests[first[live - 1] + depth]).all(axis=1)]
        depth += 1
        shared[live] = depth
    return shared


def _prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path, the empty one first."""
    running, keys = hashlib.md5(), []
    for turn in range(0, len(path) + 1, 16):
        keys.append(running.digest())
        running.update(path[turn:turn + 16])
    return keys


def _peel(part: _Sequences) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(path) // 16 for path in part.paths])
    first = np.cumsum(lengths) - lengths
    digests = np.frombuffer(b"".join(part.paths), np.uint64).reshape(-1, 2)
    sizes = np.concatenate(part.sizes)
    shared = _shared_turns(digests, first, lengths)
    counts, least = np.array(part.counts), np.array(part.least)
    ends = np.array([h.hexdigest() for h in part.ends], object)
    left, right = _prefix_keys(part.paths[0]), _prefix_keys(part.paths[-1])
    by_length = np.argsort(lengths, kind="stable")
    level_starts = np.searchsorted(lengths[by_length], np.arange(lengths.max() + 2))

    # nodes one level deeper: first sequence, conversations, least id, leaves, saved bytes, is it
    # a finished child; open nodes keep their place but hand nothing up before they are merged
    below = [np.zeros(0, np.int64) for _ in range(6)]
    waiting = None
    for depth in range(lengths.max(), -1, -1):
        ended = by_length[level_starts[depth]:level_starts[depth + 1]]
        none = np.zeros(len(ended), np.int64)
        new = [ended, counts[ended], least[ended], none, none, none]
        start, n, low, leaves, saved, children = (np.concatenate(pair) for pair in zip(new, below, strict=True))
        end_of = np.concatenate((ended, np.full(len(below[0]), -1)))
        order = np.argsort(start, kind="stable")
        heads = (shared[start[order]] < depth) | (start[order] == 0)
        groups = np.flatnonzero(heads)
        n, leaves, saved, children = (np.add.reduceat(x[order], groups) for x in (n, leaves, saved, children))
        low = np.minimum.reduceat(low[order], groups)
        end_of = np.maximum.reduceat(end_of[order], groups)
        group_of = np.empty(len(order), np.int64)
        group_of[order] = np.cumsum(heads) - 1
        start = start[order][groups]
        size = sizes[first[start] + depth - 1] if depth else np.zeros(len(start), np.int64)

        open_left = start == 0
        is_open = open_left.copy()
        is_open[-1] |= lengths[-1] >= depth
        keys = np.full(len(start), None, object)
        for node in np.flatnonzero(is_open):
            keys[node] = (left if open_left[node] else right)[depth]
        if waiting is not None and len(waiting["depth"]):
            parent = group_of[len(ended):][finished]
            waiting["parent_conv_id"] = pa.array(low[parent], mask=is_open[parent])
            waiting["parent_key"] = pa.array(keys[parent], pa.binary())
            yield _node_batch(waiting)

        above = np.flatnonzero(is_open)
        if len(above):
            yield _node_batch({
                "conv_id": low[above], "depth": np.full(len(above), depth), "n_convs": n[above],
                "n_children": children[above], "n_leaves": leaves[above], "saved_tokens": saved[above],
                "ends_sha256": pa.array([ends[k] if k >= 0 else None for k in end_of[above]], pa.string()),
                "key": pa.array(keys[above], pa.binary()), "turn_bytes": size[above],
                "parent_key": pa.array([(left if open_left[node] else right)[depth - 1] if depth else None
                                        for node in above], pa.binary())})
        done = finished = ~is_open
        leaves = np.where(children == 0, 1, leaves)
        saved = saved + (n - 1) * size
        below = [start, n * done, np.where(done, low, NO_ID), leaves * done, saved * done, done.astype(np.int64)]
        waiting = {"conv_id": low[done], "depth": np.full(int(done.sum()), depth), "n_convs": n[done],
                   "n_children": children[done], "n_leaves": leaves[done], "saved_tokens": saved[done],
                   "ends_sha256": pa.array([ends[k] if k >= 0 else NO_ENDS for k in end_of[done]], pa.string())}


def _node_batch(columns: dict) -> pa.RecordBatch:
    rows = len(columns["depth"])
    return pa.record_batch([pa.array(columns[field.name], field.type) if field.name in columns
                            else pa.nulls(rows, field.type) for field in _NODES], schema=_NODES)


def _merge_open(table: pa.Table) -> pa.Table:
    """Nodes that several parts found, peeled once more from their partial figures."""
    levels: dict[int, dict[bytes, dict]] = {}

    def add(depth: int, key: bytes, row: dict) -> None:
        node = levels.setdefault(depth, {}).setdefault(key, dict.fromkeys(
            ("n_convs", "n_children", "n_leaves", "saved_tokens"), 0) | {
            "conv_id": row["conv_id"], "ends_sha256": None, "depth": depth, "key": key})
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[name] += row[name]
        node["conv_id"] = min(node["conv_id"], row["conv_id"])
        for name in ("ends_sha256", "parent_key", "turn_bytes"):
            node[name] = row.get(name) if node.get(name) is None else node[name]

    for batch in table.to_batches():
        for row in batch.to_pylist():
            add(row["depth"], row["key"], row)
    for depth in range(max(levels, default=-1), -1, -1):
        for node in levels[depth].values():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["turn_bytes"]
            node["ends_sha256"] = node["ends_sha256"] or NO_ENDS
            if depth:
                add(depth - 1, node["parent_key"], {
                    "conv_id": node["conv_id"], "n_convs": node["n_convs"], "n_children": 1,
                    "n_leaves": node["n_leaves"], "saved_tokens": node["saved_tokens"]})
    for depth, nodes in levels.items():
        for node in nodes.values():
            node["parent_conv_id"] = levels[depth - 1][node["parent_key"]]["conv_id"] if depth else None
    return pa.Table.from_pylist([node for nodes in levels.values() for node in nodes.values()], _NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns``
    (conv_id, turn, role, text), from the empty one (depth 0) on.

    conv_id is the least conversation that begins so and parent_conv_id that of the
    node one turn shorter (null at the root); n_convs counts conversations that begin
    so, n_children the nodes one turn longer, n_leaves the nodes without children in
    the subtree, itself included. saved_tokens is what storing every common turn once
    saves in the subtree, in UTF-8 bytes. ends_sha256 is the digest of the ids that end
    here, ascending and joined by commas.

    Turns are ordered by turn, null first, then role, then in a fixed order of texts;
    repeated rows stay. A null role or text counts as empty. Rows without a conv_id
    belong to no conversation. ``conversations`` (conv_id) may name further ones, which
    have no turns. Without conversations there are no rows. Other columns are ignored.

    A conversation's turn digests (not its texts) fit in one row. All ids of equal
    conversations pass through one task, as their digest is sequential, but in a stream.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"),
                   F.md5(F.concat_ws("\n", F.length(role), role, text)).alias("digest"),
                   F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long"), one.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    listed = (rows.where("conv_id is not null").groupBy("conv_id")
              .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
              .select(F.unhex(F.array_join("turns.digest", "")).alias("path"),
                      F.col("turns.bytes").alias("sizes"), "conv_id"))
    found = cut_lineage(listed.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                        .mapInArrow(_peel_sorted, _NODES_DDL), "prefix-trie")
    # at most two open nodes for every level of every part
    merged = cut_lineage(found.where("key is not null").groupBy().applyInArrow(_merge_open, _NODES_DDL),
                         "prefix-trie-top")
    columns = [*_FIGURES, "ends_sha256"]
    inner = found.where("key is null")
    tops = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top"))
    hanging = (inner.where("parent_key is not null").join(tops, "parent_key")
               .withColumn("parent_conv_id", F.col("top")))
    return (inner.where("parent_key is null").select(columns)
            .unionByName(hanging.select(columns)).unionByName(merged.select(columns)))
