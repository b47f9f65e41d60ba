"""Bursts at their exact limits, and learned word weights against direct counting."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

import rules
import words
from postlens.operators.entities import bursts
from postlens.plans import entities, sentiment

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_equality_is_no_burst(spark):
    # 12 of the 24 hours before have 20 posts: mean 10, deviation 10, so over 40 posts are a burst
    history = [(START + timedelta(hours=k), 20) for k in range(0, 24, 2)]
    for n, expected in ((40, []), (41, [(41, 10.0)])):
        hours = spark.createDataFrame([("#a", at, k) for at, k in [*history, (START + timedelta(hours=24), n)]],
                                      "hashtag string, hour timestamp, n_posts long")
        late = bursts(hours, 10).where("n_posts >= 40").select("n_posts", "usual").collect()
        assert list(map(tuple, late)) == expected
    quiet = spark.createDataFrame([("#b", START, 10), ("#c", START, 11)], "hashtag string, hour timestamp, n_posts long")
    assert [r.hashtag for r in bursts(quiet, 10).collect()] == ["#c"]


def test_first_day_gives_no_bursts(spark, tmp_path):
    # posts made up for the test
    rows = [(k, "#Fire" if k % 2 else "#fire", START + timedelta(hours=hour, minutes=k % 60))
            for hour in (0, 23, 49) for k in range(hour * 100, hour * 100 + 30)]
    spark.createDataFrame(rows + rows[:9], "post_id long, full_text string, created_at timestamp").write.parquet(
        f"{tmp_path}/raw_posts.parquet")
    got = entities.hashtag_bursts(spark, str(tmp_path)).selectExpr("hashtag", "string(hour)", "n_posts", "usual").collect()
    assert list(map(tuple, got)) == [("#fire", "2026-03-03 01:00:00", 30, 0.0)]


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_word_weights_equal_direct_counting(spark, request, which):
    folder = request.getfixturevalue(which)
    w = words.load(folder)
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT * FROM read_parquet('{folder}/archive_rows.parquet') WHERE polarity IN (0, 4)").fetchall()
    totals, counts = Counter(), {0: Counter(), 4: Counter()}
    for polarity, *_, text in rows:
        totals[polarity] += 1
        tokens = set(rules.standard(text, w["stop"], w["lemma"]) or [])
        counts[polarity].update(t for t in tokens if re.fullmatch(r"[^\W\d_]{2,}", t))
    modifiers = {r[0] for r in duckdb.connect().execute(
        f"SELECT token FROM read_parquet('{folder}/modifiers.parquet')").fetchall()}
    want = {t: (counts[4][t], counts[0][t], math.log((counts[4][t] + 1) / (totals[4] + 2)
                                                     / ((counts[0][t] + 1) / (totals[0] + 2))))
            for t in counts[4] | counts[0] if counts[4][t] + counts[0][t] >= 10
            and t not in modifiers and t not in w["valence"] and t not in w["polarity"]}
    got = {r.word: tuple(r)[1:] for r in sentiment.lexicon_candidates(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 20
    assert all(got[t][:2] == want[t][:2] and abs(got[t][2] - want[t][2]) < 1e-12 for t in want)
