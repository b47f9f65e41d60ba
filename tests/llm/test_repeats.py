"""Repeated bytes, passages and near copies against direct comparisons."""

import re
from collections import Counter

import numpy as np
import pytest
from made_up import SCHEMA, corpus, plain

from postlens.llm import jaccard_join
from postlens.llm.jaccard_join import near_duplicate_groups
from postlens.llm.substring_dedup import FMIndex, PassageSettings, remove_known_passages
from postlens.llm.suffix_dedup import prefix_ranks, remove_repeated_bytes


def _without(items, size, is_removed):
    flags = [False] * len(items)
    for k in range(len(items) - size + 1):
        if is_removed(k, items[k:k + size]):
            flags[k:k + size] = [True] * size
    return [x for x, gone in zip(items, flags, strict=True) if not gone]


@pytest.mark.parametrize("keep", ["none", "first"])
def test_repeated_bytes(spark, keep):
    docs = corpus(spark)
    rows = [(i, t.encode()) for i, t in plain(docs)]
    seen, first = Counter(), {}
    for n, (_, text) in enumerate(rows):
        for k in range(len(text) - 199):
            seen[text[k:k + 200]] += 1
            first.setdefault(text[k:k + 200], (n, k))
    gone = lambda n: lambda k, w: seen[w] > 1 and (keep == "none" or first[w] != (n, k))
    want = Counter((i, bytes(_without(t, 200, gone(n)))) for n, (i, t) in enumerate(rows))
    found = remove_repeated_bytes(docs, 200, keep).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == want
    assert all(r.n_bytes - r.n_removed == len(r.kept) and r.source in ("s", None) for r in found)


def test_whole_characters_stay_readable(spark):
    for row in remove_repeated_bytes(corpus(spark), whole_characters=True).collect():
        bytes(row.kept).decode()


def test_known_passages(spark):
    docs = corpus(spark)
    rows = [(i, re.findall("[^\x20\x09-\x0D]+", t)) for i, t in plain(docs)]
    least = {}
    for i, words in rows:
        for k in range(len(words) - 19):
            least.setdefault(tuple(words[k:k + 20]), i)
    want = Counter((i, " ".join(_without(w, 20, lambda k, x, i=i: least[tuple(x)] != i))) for i, w in rows)
    found = remove_known_passages(docs, PassageSettings(size=20, gram=6)).collect()
    assert Counter((r.doc_id, r.kept) for r in found) == want


def test_index_finds_the_least_owner():
    draw = np.random.default_rng(3)
    symbols, offsets = draw.integers(0, 4, 400).astype(np.uint64), np.array([0, 100, 250, 400])
    index = FMIndex(symbols, offsets, np.array([5, 2, 9]), 150)
    parts = [symbols[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    for start in range(250, 390):
        got = index.reach(np.array([start]), np.array([start + 6]), np.array([9]))[0] == start
        word = symbols[start:start + 6].tolist()
        assert got == (start + 6 <= 400 and any(word == p[k:k + 6] for p in parts[:2] for k in range(len(p) - 5)))


def test_prefix_ranks_order_like_sorting():
    units = np.random.default_rng(1).integers(0, 3, 500)
    keys = [tuple(units[k:k + 11]) for k in range(490)]
    order = {key: rank for rank, key in enumerate(sorted(set(keys)))}
    assert prefix_ranks(units, 11).tolist() == [order[key] for key in keys]


@pytest.mark.parametrize(("sets", "size"), [(20_000, 1 << 24), (3, 1 << 24), (20_000, 2_000)])
def test_near_duplicate_groups(spark, monkeypatch, sets, size):
    monkeypatch.setattr(jaccard_join, "TASK_SETS", sets)
    monkeypatch.setattr(jaccard_join, "TASK_BYTES", size)
    docs = corpus(spark, words=200)
    sets = []
    for i, text in plain(docs):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        grams = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        sets.append((i, grams))
    known = [(i, s) for i, s in sets if i is not None]
    links = [(i, j) for i, a in known for j, b in known if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    group = {i: i for i, _ in known}
    while any(group[i] != group[j] for i, j in links):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert found == Counter((i, len(s), group.get(i)) for i, s in sets)


@pytest.mark.parametrize("limit", ["TASK_SETS", "TASK_BYTES"])
def test_a_family_of_near_copies_is_dealt_out(spark, monkeypatch, limit):
    # made-up texts: a family whose members differ in one word each, and two such texts with half the words
    words = [f"w{k}" for k in range(120)]
    family = [(k, " ".join([*words[:k % 120], f"x{k}", *words[k % 120 + 1:]])) for k in range(400)]
    docs = spark.createDataFrame([*family, (400, " ".join(words[:60])), (401, " ".join(["y", *words[1:60]]))],
                                 "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, limit, 50 if limit == "TASK_SETS" else 50 * len(family[0][1]))

    def bounded(compare, column):
        def checked(rows):
            most = max(Counter(rows[column].to_pylist()).values()) if column else rows.num_rows
            assert most <= 200, f"{most} sets in one task"
            return compare(rows)
        return checked

    if limit == "TASK_SETS":
        monkeypatch.setattr(jaccard_join, "_maybe_similar", bounded(jaccard_join._maybe_similar, "token"))
    monkeypatch.setattr(jaccard_join, "_similar", bounded(jaccard_join._similar, None))
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert found == dict.fromkeys(range(400), 0) | {400: 400, 401: 400}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(none).count() == 0
    assert remove_known_passages(none).count() == 0
    assert near_duplicate_groups(none).count() == 0
