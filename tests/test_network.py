"""Cascades and influence against plain-Python computations over the same tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import duckdb
import pytest

from postlens.operators.graph import connected_components, pagerank
from postlens.plans import entities, network


def _groups(links):
    """The least connected id of every id, by repeated merging."""
    parent = {x: x for link in links for x in link}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_random_links(spark, seed):
    draw = random.Random(seed)
    ids = draw.sample(range(10_000), 900)
    links = [tuple(draw.choices(ids, k=2)) for _ in range(500)]
    links += list(zip(ids[:200], ids[1:201], strict=True)) + [(ids[300], x) for x in ids[300:420]]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == _groups(links) and len(got) == len(_groups(links))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert pagerank(spark.createDataFrame([], "node string"),
                    spark.createDataFrame([], "src string, dst string, weight long"), 2).count() == 0


def _cascades(rows):
    """(root, reposts, direct reposts, authors, first, last) of every cascade in (post_id,
    original, author, created_at) rows."""
    originals, about = defaultdict(set), defaultdict(list)
    for post, original, author, at in rows:
        about[post].append((author, at))
        if original is not None:
            originals[post].add(original)
    links = [(post, original) for post, found in originals.items() for original in found]
    members = defaultdict(list)
    for x, least in _groups(links).items():
        members[least].append(x)
    for group in members.values():
        reposts = [x for x in group if x in originals]
        root = min([x for x in group if x not in originals] or group)
        seen = [pair for x in reposts for pair in about[x]]
        yield (root, len(reposts), sum(root in originals[x] for x in reposts),
               len({author for author, _ in seen if author is not None}),
               min(at for _, at in seen), max(at for _, at in seen))


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_cascades_of_all_posts(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.connect().execute(
        f"""SELECT post_id, retweeted_status.id, "user".screen_name, created_at AT TIME ZONE 'UTC'
            FROM read_parquet('{folder}/raw_posts.parquet')""").fetchall()
    got = network.repost_cascades(spark, folder).selectExpr(
        "root_id", "n_reposts", "n_direct", "n_authors", "string(first_repost)", "string(last_repost)").collect()
    want = [(*c[:4], *(str(at) for at in c[4:])) for c in _cascades(rows)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(r.n_reposts for r in got) == len({post for post, original, *_ in rows if original is not None})


def test_a_chain_of_reposts_is_one_cascade(spark, tmp_path):
    # posts made up for the test: a chain of 50 reposts, a circle without source, a post with two originals
    at = datetime(2026, 3, 1)
    links = [(k, k - 1) for k in range(101, 151)] + [(7, 8), (8, 7), (3, 7), (60, 61), (60, 62), (63, 62), (5, 5)]
    rows = [(k, (original,), (f"a{k % 9}",), at) for k, original in links] + [(100, None, ("a",), at), (61, None, (None,), at)]
    spark.createDataFrame(rows, "post_id long, retweeted_status struct<id: long>, user struct<screen_name: string>, "
                                "created_at timestamp").write.parquet(f"{tmp_path}/raw_posts.parquet")
    got = {r.root_id: (r.n_reposts, r.n_direct, r.n_authors) for r in network.repost_cascades(spark, str(tmp_path)).collect()}
    assert got == {100: (50, 1, 9), 3: (3, 0, 3), 61: (2, 1, 2), 5: (1, 1, 1)}


def _influence(nodes, links, rounds):
    total = defaultdict(int)
    for (a, _), w in links.items():
        total[a] += w
    n = len(nodes)
    score = dict.fromkeys(nodes, 1 / n)
    for _ in range(rounds):
        idle = sum(s for x, s in score.items() if x not in total)
        new = dict.fromkeys(nodes, 0.15 / n + 0.85 * idle / n)
        for (a, b), w in links.items():
            new[b] += 0.85 * score[a] * w / total[a]
        score = new
    return score


@pytest.mark.parametrize("which", ["small", "odd"])
def test_influence_of_all_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    links = defaultdict(int)
    mentioned = set()
    for author, handle, n in entities.mention_edges(spark, folder).collect():
        if author is not None:
            mentioned.add(handle[1:].lower())
            if author.lower() != handle[1:].lower():
                links[author.lower(), handle[1:].lower()] += n
    names = duckdb.connect().execute(
        f"""SELECT DISTINCT "user".screen_name FROM read_parquet('{folder}/raw_posts.parquet')""").fetchall()
    want = _influence({name.lower() for name, in names if name is not None} | mentioned, links, 30)
    got = {r.account: r for r in network.influential_accounts(spark, folder).collect()}
    assert got.keys() == want.keys() and abs(sum(r.score for r in got.values()) - 1) < 1e-9
    assert all(abs(got[x].score - s) < 1e-12 for x, s in want.items())
    assert all(r.n_mentioners == sum(b == x for _, b in links) for x, r in list(got.items())[:50])
