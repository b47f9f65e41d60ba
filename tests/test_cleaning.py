"""Cleaning profiles: worked examples and a plain-Python check on every post."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import rules as ref
from postlens.functions.text import ingest_clean, split_spaces, standard_noise
from postlens.plans import cleaning
from words import distinct_texts, load


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t"))).first()[0]


def test_ingest_example(spark):
    text = "I can't go &amp; see http://t.co/x #Covid19"
    assert _one(spark, ingest_clean, text) == "i ca not go  ; see #covid "


def test_ingest_keeps_null(spark):
    assert _one(spark, ingest_clean, None) is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_profiles_match_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    words = load(folder)
    texts = distinct_texts(folder)
    std = {r.post_id: r.tokens for r in cleaning.clean_standard(spark, folder).collect()}
    kw = {r.post_id: r.tokens for r in cleaning.clean_keywords(spark, folder).collect()}
    ing = {r.post_id: r.text for r in cleaning.clean_ingest(spark, folder).collect()}
    assert set(std) == set(texts)
    for pid, text in texts.items():
        assert ing[pid] == ref.ingest(text), text
        assert std[pid] == ref.standard(text, words["stop"], words["lemma"]), text
        assert kw[pid] == ref.keywords(text, words["stop"]), text


def test_standard_example(spark, small):
    from postlens.functions.lookup import Lexicons
    from postlens.operators.cleaning import standard_tokens, stemmed_tokens
    from postlens.sources.tables import WordTables
    lex = Lexicons.from_tables(WordTables.read(spark, small))
    text = "@bob this is a good good day #fun"
    assert _one(spark, lambda c: standard_tokens(c, lex), text) == ["good", "day"]
    assert _one(spark, lambda c: stemmed_tokens(c, lex), text) == ["good", "good", "day", "fun"]
    assert _one(spark, lambda c: standard_tokens(c, lex), "this is not good") == ["not", "good"]


def test_stem_vocabulary_counts(spark, small):
    words = load(small)
    texts = distinct_texts(small)
    want = {}
    for text in texts.values():
        for tok in set(ref.stemmed_raw(text, words["stop"]) or []):
            want[tok] = want.get(tok, 0) + 1
    got = {r.token: r.n_posts for r in cleaning.stem_vocabulary(spark, small).collect()}
    assert got == want


def test_lemmatize_corpus_counts(spark, small):
    words = load(small)
    texts = distinct_texts(small)
    want = {}
    for text in texts.values():
        for tok in (ref.standard(text, words["stop"], {}) or []):
            want[tok] = want.get(tok, 0) + 1
    rows = cleaning.lemmatize_corpus(spark, small).collect()
    assert {r.token: r.n_occurrences for r in rows} == want
    for r in rows:
        assert r.lemma == words["lemma"].get(r.token, r.token)


def test_marks_between_words_are_blanked_in_one_pass(spark):
    text = "Ab @x_1#tag,#@ cd cd  cdé 12 34 x 5a"  # made up for the test
    assert _one(spark, standard_noise, text) == "ab cd cdé 12 34 5a"
    assert _one(spark, lambda t: split_spaces(standard_noise(t)), text) == ["ab", "cd", "cdé", "12", "34", "5a"]
