"""Sentiment scores: worked examples, plain-Python check, and laws."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import rules as ref
from postlens.functions.lookup import Lexicons
from postlens.operators.sentiment import score_tokens
from postlens.plans import sentiment
from postlens.sources.tables import WordTables
from words import distinct_texts, load


@pytest.fixture(scope="module")
def sample_lex(spark):
    """Made-up word tables for the worked examples."""
    lexicon = spark.createDataFrame(
        [("good", Decimal("2"), Decimal("0.6")), ("bad", Decimal("-2"), Decimal("-0.6")),
         ("love", Decimal("3"), Decimal("0.5")), ("hate", Decimal("-3"), Decimal("-0.8")),
         ("like", Decimal("1.5"), None)],
        "token string, valence decimal(6,3), polarity decimal(6,3)")
    modifiers = spark.createDataFrame(
        [("really", "booster", Decimal("0.293"), Decimal("1.3")),
         ("slightly", "dampener", Decimal("-0.293"), Decimal("0.7")),
         ("not", "negator", None, None), ("never", "negator", None, None), ("dont", "negator", None, None)],
        "token string, kind string, boost decimal(6,3), intensity decimal(6,3)")
    empty = spark.createDataFrame([], "token string, pos_tag string")
    lemmas = spark.createDataFrame([], "token string, pos_tag string, lemma string")
    stop = spark.createDataFrame([], "word string")
    return Lexicons.from_tables(WordTables(lexicon, modifiers, empty, lemmas, stop))


@pytest.mark.parametrize("text,valence,polarity,score,label", [
    ("good day", 0.4588, 0.60, 0.5294, "Positive"),
    ("not good", -0.3570, -0.30, -0.3285, "Negative"),
    ("really good", 0.5095, 0.78, 0.64475, "Positive"),
    ("good food bad music", 0.0, 0.0, 0.0, "Neutral"),
    ("meeting station", 0.0, 0.0, 0.0, "Neutral"),
    ("", 0.0, 0.0, 0.0, "Neutral"),
])
def test_worked_examples(spark, sample_lex, text, valence, polarity, score, label):
    df = spark.createDataFrame([(text,)], "t string").select(
        F.filter(F.split("t", " "), lambda x: x != "").alias("tokens"))
    row = score_tokens(df, "tokens", sample_lex).first()
    assert (row.valence_score, row.polarity_score, row.sentiment_score, row.sentiment) == (
        pytest.approx(valence), pytest.approx(polarity), pytest.approx(score), label)


def test_null_tokens_give_nulls(spark, sample_lex):
    df = spark.createDataFrame([(None,)], "tokens array<string>")
    row = score_tokens(df, "tokens", sample_lex).first()
    assert (row.valence_score, row.polarity_score, row.sentiment_score, row.sentiment) == (None,) * 4


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scores_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    w = load(folder)
    texts = distinct_texts(folder)
    got = {r.post_id: r for r in sentiment.sentiment_scores(spark, folder).collect()}
    assert set(got) == set(texts)
    for pid, text in texts.items():
        toks = ref.standard(text, w["stop"], w["lemma"])
        val, pol, mean, lab = ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])
        r = got[pid]
        if val is None:
            assert (r.valence_score, r.sentiment) == (None, None)
            continue
        assert r.valence_score == float(val), text
        assert r.polarity_score == float(pol), text
        assert r.sentiment_score == float(mean), text
        assert r.sentiment == lab, text


def test_laws(spark, small):
    rows = sentiment.sentiment_scores(spark, small).where("sentiment IS NOT NULL").collect()
    for r in rows:
        assert -1 <= r.valence_score <= 1 and -1 <= r.polarity_score <= 1 and -1 <= r.sentiment_score <= 1
        assert r.sentiment == ("Positive" if r.sentiment_score > 0 else "Negative" if r.sentiment_score < 0 else "Neutral")
    totals = sentiment.sentiment_totals(spark, small).collect()
    assert sum(r.n for r in totals) == len(distinct_texts(small))
    share = sentiment.sentiment_share(spark, small).collect()
    assert sum(r.percent for r in share) == pytest.approx(100.0)


def test_sentiment_tokens_rows_per_post(spark, small):
    toks = sentiment.sentiment_tokens(spark, small)
    per_post = {r.post_id: r.n for r in toks.groupBy("post_id").agg(F.count("*").alias("n")).collect()}
    scores = {r.post_id: r.clean_text for r in sentiment.sentiment_scores(spark, small).where("sentiment IS NOT NULL").collect()}
    for pid, text in scores.items():
        assert per_post.get(pid, 0) == (len(text.split()) if text else 0)


def test_scoring_stays_in_the_jvm(spark, small):
    plan = sentiment.sentiment_scores(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
