"""Approximate jobs checked against exact answers, and the stemmer."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from postlens.functions.stemmer import stem_tokens
from postlens.plans import activity


def test_distinct_authors_within_five_percent(spark, medium):
    exact = dict(duckdb.connect().execute(
        "SET TimeZone='UTC'; SELECT CAST(created_at AS DATE), count(DISTINCT \"user\".screen_name) "
        f"FROM read_parquet('{medium}/raw_posts.parquet') GROUP BY 1").fetchall())
    got = {r.day: r.authors for r in activity.approx_distinct_authors_by_day(spark, medium).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitters(spark, medium):
    from postlens.plans import entities
    counts = {r.hashtag: r.n for r in entities.hashtag_counts(spark, medium).collect()}
    total = sum(counts.values())
    got = {r.hashtag: r.share for r in activity.approx_top_hashtags(spark, medium).collect()}
    assert {h for h, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[h] >= 0.005 * total and abs(s - counts[h] / total) <= 0.001 for h, s in got.items())


def test_engagement_quantiles(spark, medium):
    con = duckdb.connect()
    likes = con.execute(
        "WITH p AS (SELECT post_id, arg_max(favorite_count, fetched_at) AS v FROM "
        f"read_parquet('{medium}/raw_posts.parquet') GROUP BY 1), "
        f"t AS (SELECT DISTINCT search_term, post_id FROM read_parquet('{medium}/raw_posts.parquet')) "
        "SELECT search_term, list(v) FROM t JOIN p USING (post_id) GROUP BY 1").fetchall()
    got = {r.search_term: r for r in activity.engagement_quantiles(spark, medium).collect()}
    for term, values in likes:
        n = len(values)
        r = got[term]
        assert r.n_posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


# Published Porter2 outputs for a few words.
STEMS = {"consign": "consign", "consigned": "consign", "consistency": "consist", "consolatory": "consolatori",
         "consolidating": "consolid", "conspiracy": "conspiraci", "happiness": "happi", "running": "run",
         "generously": "generous", "dying": "die", "skies": "sky", "news": "news", "ties": "tie", "cries": "cri",
         "caresses": "caress", "generation": "generat", "communication": "communic", "arsenal": "arsenal",
         "hoping": "hope", "hopping": "hop", "kiwis": "kiwi", "gas": "gas", "this": "this", "cry": "cri",
         "by": "by", "say": "say", "innings": "inning", "proceeding": "proceed", "agreed": "agre",
         "abilities": "abil", "relational": "relat", "hopefully": "hope", "mystify": "mystifi", "yay": "yay",
         "abandonment": "abandon", "ability": "abil", "able": "abl", "abnormal": "abnorm", "above": "abov",
         "absence": "absenc", "absolutely": "absolut", "abundance": "abund", "acceptable": "accept",
         "accompanied": "accompani", "accordingly": "accord", "accurate": "accur", "ache": "ach",
         "acquaintance": "acquaint", "activity": "activ", "actually": "actual", "admirable": "admir",
         "agreeable": "agreeabl", "happily": "happili", "knitting": "knit", "kneeling": "kneel", "owed": "owe",
         "exceedingly": "exceed", "succeeding": "succeed", "nationality": "nation", "sensational": "sensat",
         "hopefulness": "hope", "goodness": "good", "electricity": "electr", "adjustment": "adjust",
         "dependent": "depend", "adoption": "adopt"}


def test_stemmer(spark):
    df = spark.createDataFrame([(list(STEMS),)], "w array<string>")
    assert df.select(stem_tokens(F.col("w"))).first()[0] == list(STEMS.values())


def test_stemmer_keeps_nulls_and_digits(spark):
    df = spark.createDataFrame([(["2026", None, "a"],)], "w array<string>")
    assert df.select(stem_tokens(F.col("w"))).first()[0] == ["2026", None, "a"]
