"""Daily hashtag trends, per-author labels and the archive classifier."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import duckdb
from pyspark.sql import functions as F

from postlens.plans import archive, entities, sentiment


def test_hashtag_trends_by_day(spark, small):
    import regex as re
    rows = duckdb.connect().execute(
        "SET TimeZone='UTC'; SELECT post_id, max(full_text), CAST(max(created_at) AS DATE) "
        f"FROM read_parquet('{small}/raw_posts.parquet') GROUP BY 1").fetchall()
    per_day = defaultdict(Counter)
    for _, text, day in rows:
        for tag in {t.lower() for t in re.findall(r"#[\p{L}\p{Nd}_]+", text or "")}:
            per_day[day][tag] += 1
    got = entities.hashtag_trends_by_day(spark, small).collect()
    for r in got:
        ranked = sorted(per_day[r.day].items(), key=lambda kv: (-kv[1], kv[0]))
        assert ranked[r.rank - 1] == (r.hashtag, r.n_posts)
        assert r.prev_n == per_day.get(r.day - timedelta(days=1), Counter()).get(r.hashtag, 0)
    assert len(got) == sum(min(10, len(c)) for c in per_day.values())


def test_sentiment_by_author_adds_up(spark, small):
    scores = sentiment.sentiment_scores(spark, small).where("sentiment IS NOT NULL").count()
    totals = sentiment.sentiment_by_author(spark, small).agg(
        F.sum(F.col("positive") + F.col("negative") + F.col("neutral"))).first()[0]
    assert totals == scores


def test_classifier_beats_the_bar(spark, medium, scratch_dir):
    preds = archive.sentiment_classifier(spark, medium, out=scratch_dir)
    metrics = spark.read.json(f"{scratch_dir}/metrics.json").first()
    assert metrics.accuracy >= 0.70
    bad = preds.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)
                      | ((F.col("p_positive") >= 0.5) != (F.col("predicted") == "Positive")))
    assert bad.count() == 0
    n_posts = duckdb.connect().execute(
        f"SELECT count(DISTINCT post_id) FROM read_parquet('{medium}/raw_posts.parquet') WHERE full_text IS NOT NULL").fetchone()[0]
    assert preds.count() == n_posts


def test_term_and_handle_sentiment_match_plain_python(spark, small):
    import regex as re

    import rules as ref
    from words import load
    w = load(small)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    posts = con.execute(
        "SELECT post_id, max(full_text), CAST(max(created_at) AS DATE) "
        f"FROM read_parquet('{small}/raw_posts.parquet') GROUP BY 1").fetchall()
    terms = con.execute(f"SELECT DISTINCT search_term, post_id FROM read_parquet('{small}/raw_posts.parquet')").fetchall()
    label = {}
    for pid, text, day in posts:
        toks = ref.standard(text, w["stop"], w["lemma"])
        lab = ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])[3]
        if lab is not None:
            label[pid] = (lab, day, text)
    want = Counter()
    for term, pid in terms:
        if pid in label:
            want[(term, label[pid][1], label[pid][0])] += 1
    got = Counter()
    for r in sentiment.term_sentiment_by_day(spark, small).collect():
        for lab in ("Positive", "Negative", "Neutral"):
            if r[lab.lower()]:
                got[(r.search_term, r.day, lab)] += r[lab.lower()]
        assert r.n_posts == r.positive + r.negative + r.neutral
    assert got == want
    want_h = Counter()
    for lab, _, text in label.values():
        for h in {m.lower() for m in re.findall(r"@[\p{L}\p{Nd}_]+", text)}:
            want_h[(h, lab)] += 1
    got_h = Counter()
    for r in sentiment.handle_sentiment(spark, small).collect():
        for lab in ("Positive", "Negative", "Neutral"):
            if r[lab.lower()]:
                got_h[(r.handle, lab)] += r[lab.lower()]
    assert got_h == want_h
