"""Machines, campaign phrases, post search and search terms against plain-Python computations."""

from __future__ import annotations

import math
import os
import re
import statistics
from collections import Counter, defaultdict

import duckdb
import pytest

import rules
import words
from compare import as_bag, duck, spark_rows
from postlens.plans import discovery, feed, unified
from postlens.plans.cleaning import CLEAN_INGEST_SQL
from postlens.streaming import feed_jobs as jobs
from postlens.streaming.feed_jobs import FeedRun

TERMS = ["#heatwave", "#metrostrike", "#flu2026", "#citymarathon", "#powercut", "#rentcrisis"]


def _posts(folder):
    """(post_id, author, posted_at in seconds, text, search terms) of every searched post."""
    con = duck(folder)
    con.execute(f"CREATE VIEW unified AS {unified.UNIFIED_POSTS_SQL}")
    return con.execute("""
        SELECT p.post_id, u.author, epoch_us(u.posted_at) / 1e6, u.text, p.terms
        FROM unified u JOIN (SELECT post_id, list(DISTINCT search_term) AS terms FROM raw_posts GROUP BY post_id) p
          ON u.id = CAST(p.post_id AS VARCHAR) WHERE u.source = 'search'""").fetchall()


def _patterns(posts):
    con = duckdb.connect()
    con.execute("CREATE TABLE raw_posts (post_id BIGINT, full_text VARCHAR)")
    con.executemany("INSERT INTO raw_posts VALUES (?, ?)", [(p[0], p[3]) for p in posts])
    return {k: (t or "").strip(" ") for k, t in con.execute(CLEAN_INGEST_SQL).fetchall()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_automated_accounts(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    posts = _posts(folder)
    patterns, accounts = _patterns(posts), defaultdict(list)
    for post, author, at, *_ in posts:
        if author is not None:
            accounts[author].append((at, patterns[post]))
    want, machines = {}, set()
    for author, rows in accounts.items():
        if len(rows) >= 10:
            times = sorted(at for at, _ in rows)
            seen = Counter(p for _, p in rows if p)
            repeated = sum(n for n in seen.values() if n > 1)
            gap = statistics.median(b - a for a, b in zip(times, times[1:]))
            want[author] = (len(rows), len(seen), repeated, round(gap, 5), 2 * repeated >= len(rows))
            machines |= {author} if want[author][-1] else set()
    got = discovery.automated_accounts(spark, folder, out=f"{scratch_dir}/people").collect()
    assert {r.account: (*r[1:4], round(r.median_gap, 5), r.automated) for r in got} == want and len(got) == len(want)
    people = spark.read.parquet(f"{scratch_dir}/people").select("post_id").collect()
    assert sorted(r.post_id for r in people) == sorted(p[0] for p in posts if p[1] not in machines)


def test_a_machine_is_found(spark, tmp_path):
    # posts made up for the test: a machine, a person, a quiet account with equal posts, posts without author
    texts = [("bot", f"Level {k} at https://a.example/{k}") for k in range(6)] + [("bot", f"own words {'x' * k}") for k in range(1, 7)]
    texts += [("ann", "abcdefghijkl"[k] * 3) for k in range(11)] + [("quiet", "same")] * 9 + [(None, "same")] * 12
    rows = [(k, "#a", (a,), t, 1000 * (k // 2), 0) for k, (a, t) in enumerate(texts)]
    (spark.createDataFrame(rows + rows[:9], "post_id long, search_term string, user struct<screen_name: string>, "
                                            "full_text string, at long, fetched long")
     .selectExpr("*", "timestamp_seconds(at) created_at", "timestamp_seconds(fetched) fetched_at")
     .write.parquet(f"{tmp_path}/raw_posts.parquet"))
    got = discovery.automated_accounts(spark, str(tmp_path), out=f"{tmp_path}/people").collect()
    assert {tuple(r) for r in got} == {("bot", 12, 7, 6, 0.0, True), ("ann", 11, 11, 0, 500.0, False)}
    assert spark.read.parquet(f"{tmp_path}/people").count() == len(rows) - 12


@pytest.mark.parametrize("which", ["small", "odd"])
def test_key_phrases(spark, request, which):
    folder = request.getfixturevalue(which)
    w, least = words.load(folder), 5
    sizes, everywhere, inside, n_posts = Counter(), Counter(), defaultdict(Counter), 0
    for *_, text, terms in _posts(folder):
        if text is None:
            continue
        tokens = rules.standard(text, w["stop"], w["lemma"])
        found = {" ".join(tokens[i:i + k]) for k in (1, 2, 3) for i in range(len(tokens) - k + 1)}
        n_posts += 1
        everywhere.update(found)
        sizes.update(terms)
        for term in terms:
            inside[term].update(found)
    want = {}
    for term, counts in inside.items():
        t, r = sizes[term], n_posts - sizes[term]
        kept = {p: (n, everywhere[p] - n) for p, n in counts.items() if n >= least and n * r > (everywhere[p] - n) * t}
        parts = {(part, n) for p, n in kept.items() if " " in p for part in (p.split(" ", 1)[1], p.rsplit(" ", 1)[0])}
        scored = []
        for p, (n, m) in kept.items():
            if (p, (n, m)) not in parts:
                s = (n + m) / (t + r)
                scored.append((-round(2 * (n * math.log(n / (t * s)) + (m * math.log(m / (r * s)) if m else 0)), 4), p, n, m))
        for rank, (score, p, n, m) in enumerate(sorted(scored)[:20], 1):
            want[term, rank] = (p, n, m, -score)
    got = {(r.search_term, r["rank"]): tuple(r)[2:] for r in discovery.key_phrases(spark, folder, min_posts=least).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[k][:3] == want[k][:3] and abs(got[k][3] - want[k][3]) < 2e-4 for k in want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_post_search(spark, request, which, scratch_dir):
    folder = request.getfixturevalue(which)
    w = words.load(folder)
    texts = {p[0]: p[3] for p in _posts(folder) if p[3] is not None}
    tokens = {k: Counter(rules.standard(t, w["stop"], w["lemma"])) for k, t in texts.items()}
    mean, df = sum(c.total() for c in tokens.values()) / len(tokens), Counter(t for c in tokens.values() for t in c)

    def best(question):
        found = {}
        for k, c in tokens.items():
            hit = set(rules.standard(question, w["stop"], w["lemma"])) & c.keys()
            if hit:
                found[k] = round(sum(math.log(1 + (len(tokens) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * c[t]
                                     / (c[t] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for t in hit), 6)
        return [(i, k, s, texts[k]) for i, (k, s) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:10], 1)]

    def check(rows, questions):
        for q in questions:
            assert sorted(tuple(r)[1:] for r in rows if r.question == q) == best(q)
        assert {r.question for r in rows} <= set(questions)

    check(discovery.post_search(spark, folder, index=f"{scratch_dir}/index").collect(), discovery.DEFAULT_QUESTIONS.split(","))
    # further questions read the index alone; one has no known word, one comes twice
    more = discovery.ask_posts(spark, folder, f"{scratch_dir}/index", "TRAIN Delay, qqqq ,the,TRAIN Delay").collect()
    check(more, ["TRAIN Delay", "qqqq", "the"])
    assert [r[1:] for r in sorted(more)] == [(*r[:3], r[3]) for r in best("train delay")]


def _feed_texts(folder):
    return duck(folder).execute(f"SELECT topic, \"partition\", \"offset\", text FROM ({feed.FEED_DECODE_SQL}) f "
                                "WHERE text IS NOT NULL").fetchall()


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_next_search_terms(spark, request, which):
    folder = request.getfixturevalue(which)
    sets = [{t.lower() for t in re.findall(r"#\w+", text)} for text in {r[3] for r in _feed_texts(folder)}]
    sets = [s for s in sets if s and not s & set(TERMS)]
    totals, left, want, reached = Counter(t for s in sets for t in s), sets, [], 0
    while left and len(want) < 20:
        tag, n = min(Counter(t for s in left for t in s).items(), key=lambda x: (-x[1], x[0]))
        left, reached = [s for s in left if tag not in s], reached + n
        want.append((len(want) + 1, tag, n, totals[tag], reached))
    assert sorted(map(tuple, feed.next_search_terms(spark, folder).collect())) == want and want


def test_live_search(spark, medium, scratch_dir):
    terms = "#HeatWave, Train ,#flu2026"
    want = {(*key, term) for *key, text in _feed_texts(medium) for term in ("#heatwave", "train", "#flu2026")
            if term in [m.lower() for m in re.findall(r"#\w+" if term[0] == "#" else r"\w+", text)]}
    rows = feed.live_search(spark, medium, terms, work=scratch_dir).collect()
    assert sorted((r.topic, r.partition, r.offset, r.term) for r in rows) == sorted(want)
    w = words.load(medium)
    assert all(r.clean_text == " ".join(rules.standard(r.text, w["stop"], w["lemma"])) for r in rows)
    assert {r.sentiment for r in rows} == {"Positive", "Negative", "Neutral"}
    assert len(feed.live_search(spark, medium, terms, work=scratch_dir).collect()) == len(rows)  # nothing doubled


def test_search_goes_on_after_a_stop(spark, medium, scratch_dir):
    from postlens.plans.inputs import Inputs
    lex, source = Inputs(spark, medium).lex, f"{scratch_dir}/source"
    os.makedirs(source)
    spark.read.parquet(f"{medium}/feed_messages.parquet").repartition(2).write.parquet(f"{scratch_dir}/parts")
    files = sorted(f for f in os.listdir(f"{scratch_dir}/parts") if f.endswith(".parquet"))
    for name in files:
        os.link(f"{scratch_dir}/parts/{name}", f"{source}/{name}")
        got = jobs.live_search(FeedRun(spark, source, f"{scratch_dir}/work"), TERMS, lex)
        got = as_bag(spark_rows(got))
    assert got == as_bag(spark_rows(feed.live_search(spark, medium)))


def test_a_second_run_doubles_nothing(spark, small, scratch_dir):
    first = as_bag(spark_rows(unified.unified_posts(spark, small, out=scratch_dir)))
    assert as_bag(spark_rows(unified.unified_posts(spark, small, out=scratch_dir))) == first
    assert {"source=search", "source=feed", "source=archive"} <= set(os.listdir(f"{scratch_dir}/posts"))
    assert spark.read.parquet(f"{scratch_dir}/feed/sinks/rejects").where("reason is null").count() == 0
    assert spark.read.parquet(f"{scratch_dir}/archive_rejects").where("reason != 'invalid_date'").count() == 0
