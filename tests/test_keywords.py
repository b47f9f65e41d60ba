"""Keywords, TF-IDF and the topic factorisation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import keywords as kw
from postlens.operators import topics as tp
from postlens.operators.indexing import dense_index, string_order_key
from postlens.plans import keywords, sentiment
from postlens.plans.inputs import Inputs


def test_idf_example(spark):
    docs = spark.createDataFrame([(1, "Positive", ["aa", "bb"]), (2, "Positive", ["aa"]), (3, "Positive", ["cc"])],
                                 "post_id long, sentiment string, tokens array<string>")
    df = kw.document_frequency(kw.document_terms(docs))
    got = {r.term: r.idf for r in kw.with_idf(kw.bounded(df, kw.label_sizes(docs), kw.VocabularyBounds(1, 10, 2))).collect()}
    assert got == pytest.approx({"aa": 1.2877, "bb": 1.6931, "cc": 1.6931}, abs=1e-4)


def test_terms_of_documents_need_no_shuffle(spark):
    docs = spark.createDataFrame([(1, "Positive", ["aa", "b", "aa", "cc"]), (2, "Neutral", []), (3, "Neutral", None)],
                                 "post_id long, sentiment string, tokens array<string>")
    terms = kw.document_terms(docs)
    assert {tuple(r) for r in terms.collect()} == {("Positive", 1, "aa", 2), ("Positive", 1, "cc", 1)}
    assert "Exchange" not in terms._jdf.queryExecution().executedPlan().toString()


def test_keyword_idf_bounds(spark, small):
    rows = keywords.keyword_idf(spark, small).collect()
    assert rows and all(2 <= r.df <= 10 and len(r.term) >= 2 for r in rows)


def _labelled_words(spark, folder):
    """{post_id: (label, words of two letters or more)} from the scored posts."""
    return {r.post_id: (r.sentiment, [t for t in r.clean_text.split() if len(t) > 1])
            for r in sentiment.sentiment_scores(spark, folder).collect() if r.sentiment}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_vocabularies_and_weights_value_by_value(spark, request, which):
    folder = request.getfixturevalue(which)
    posts = _labelled_words(spark, folder)
    size = Counter(label for label, _ in posts.values())
    df = Counter((label, t) for label, words in posts.values() for t in set(words))
    idf = {(label, t): math.log((1 + size[label]) / (1 + n)) + 1 for (label, t), n in df.items()}
    keywords_df = {key: n for key, n in df.items() if 2 <= n <= 10}
    assert {(r.sentiment, r.term): r.df for r in keywords.bounded_vocabulary(spark, folder).collect()} == keywords_df
    found = {(r.sentiment, r.term): (r.df, r.idf) for r in keywords.keyword_idf(spark, folder).collect()}
    assert {key: n for key, (n, _) in found.items()} == keywords_df
    assert all(value == pytest.approx(idf[key]) for key, (_, value) in found.items())

    bounds = {"Positive": (10, 100, 4), "Negative": (1, 11, 4), "Neutral": (1, 100, 2)}
    expected = {}
    for post_id, (label, words) in posts.items():
        low, high, length = bounds[label]
        raw = {t: n * idf[label, t] for t, n in Counter(words).items()
               if low <= df[label, t] <= high and len(t) >= length}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        expected |= {(post_id, label, t): v / norm for t, v in raw.items()}
    weights = {(r.post_id, r.sentiment, r.term): r.weight for r in keywords.tfidf_weights(spark, folder).collect()}
    assert weights == pytest.approx(expected)


def test_topic_terms_are_the_heaviest_of_the_model(spark, small):
    model = keywords.topic_model(spark, small, k=3, iterations=2).collect()
    entries = keywords.tfidf_weights(spark, small).collect()
    assert len(model) == 3 * (len({(r.sentiment, r.term) for r in entries}) + len({r.post_id for r in entries}))
    by_topic = {}
    for r in model:
        if r.factor == "term":
            by_topic.setdefault((r.sentiment, r.topic), []).append((-r.weight, r.item))
    terms = {}
    for r in keywords.topic_terms(spark, small, k=3, iterations=2).orderBy("rank").collect():
        terms.setdefault((r.sentiment, r.topic), []).append(-r.weight)
    assert terms.keys() == by_topic.keys()
    for key, weights in terms.items():
        assert weights == pytest.approx([w for w, _ in sorted(by_topic[key])[:10]])


def test_tfidf_rows_have_unit_length(spark, small):
    norms = (keywords.tfidf_weights(spark, small).groupBy("post_id")
             .agg(F.sum(F.col("weight") * F.col("weight")).alias("s")).collect())
    assert norms and all(r.s == pytest.approx(1.0) for r in norms)


def test_dense_index(spark):
    ids = list(range(0, 3000, 7))
    df = spark.createDataFrame([("a", i) for i in ids] + [("b", i) for i in ids[:50]], "g string, k long")
    got = {(r.g, r.k): r.idx for r in dense_index(df, ["g"], "k", buckets=8).collect()}
    assert got == {**{("a", k): n for n, k in enumerate(ids)}, **{("b", k): n for n, k in enumerate(ids[:50])}}
    words = ["b", "a", "ab", "abc", "ba", "zz", "é", "aé"]
    wdf = spark.createDataFrame([("x", w) for w in words], "g string, w string")
    got = {r.w: r.idx for r in dense_index(wdf, ["g"], "w", buckets=3, key=string_order_key(F.col("w"))).collect()}
    assert got == {w: n for n, w in enumerate(sorted(words))}


def test_dense_index_leaves_large_groups_spread(spark):
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = dense_index(spark.range(100).selectExpr("'a' AS g", "id AS k"), ["g"], "k", buckets=4)
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert all(r.k == r.idx for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def _dense_start(spark, folder):
    """Per label the ids of all its posts, its terms, and dense X, W and H."""
    x = keywords.tfidf_weights(spark, folder).collect()
    posts = sentiment.sentiment_scores(spark, folder).where("sentiment is not null").collect()
    assert len({r.post_id for r in x}) < len(posts), "some posts have no vocabulary term"
    for label in {r.sentiment for r in x}:
        rows = sorted(r.post_id for r in posts if r.sentiment == label)
        cols = sorted({r.term for r in x if r.sentiment == label})
        X = np.zeros((len(rows), len(cols)))
        for r in x:
            if r.sentiment == label:
                X[rows.index(r.post_id), cols.index(r.term)] = r.weight
        W = np.array([[1 + ((i + j) % 10) / 10 for j in range(10)] for i in range(len(rows))])
        H = np.array([[1 + ((3 * s + j) % 10) / 10 for s in range(len(cols))] for j in range(10)])
        yield label, rows, cols, X, W, H


def test_topic_model_matches_dense(spark, small):
    got = {(r.sentiment, r.topic, r.factor, r.item): r.weight
           for r in keywords.topic_model(spark, small, iterations=3).collect()}
    n = 0
    for label, rows, cols, X, W, H in _dense_start(spark, small):
        for _ in range(3):
            H = H * (W.T @ X) / (W.T @ W @ H + 1e-9)
            W = W * (X @ H.T) / (W @ H @ H.T + 1e-9)
        in_use = [i for i in range(len(rows)) if X[i].any()]
        want = {("term", term): H[:, s] for s, term in enumerate(cols)} | {("post", str(rows[i])): W[i] for i in in_use}
        for (factor, item), weights in want.items():
            for j, weight in enumerate(weights):
                n += 1
                assert got[label, j + 1, factor, item] == pytest.approx(weight if weight >= 1e-9 else 0, rel=1e-7)
    assert n == len(got)


def test_nmf_one_step_matches_dense(spark, small):
    got = {(r.sentiment, r.topic, r.term): r.weight for r in keywords.nmf_one_step(spark, small).collect()}
    for label, _, cols, X, W, H in _dense_start(spark, small):
        H2 = H * (W.T @ X) / (W.T @ W @ H + 1e-9)
        for j in range(10):
            for s, term in enumerate(cols):
                assert got[(label, j + 1, term)] == pytest.approx(H2[j, s], rel=1e-9)


def test_factorisation_recovers_planted_topics(spark, scratch_dir):
    """Sixty made-up posts from three disjoint five-word vocabularies."""
    vocab = [[f"w{t}{i}" for i in range(5)] for t in range(3)]
    rows = []
    for p in range(60):
        t = p % 3
        for i, w in enumerate(vocab[t]):
            rows.append(("Positive", p, w, 1.0 + ((p + i) % 3) / 10))
    x = spark.createDataFrame(rows, "sentiment string, post_id long, term string, x double")
    w, h = tp.factorise(x, scratch_dir, k=3, iterations=6)
    assert h.where("exists(h, v -> v < 0)").count() == 0 and w.where("exists(w, v -> v < 0)").count() == 0
    top = {}
    for r in tp.topic_weights(h, "term", "h").collect():
        top.setdefault(r.topic, []).append((r.weight, r.term))
    groups = {frozenset(t for _, t in sorted(v, reverse=True)[:5]) for v in top.values()}
    assert groups == {frozenset(v) for v in vocab}


def test_rounds_over_many_parts_are_the_plain_updates(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tp, "PART_ENTRIES", 40)
    x = spark.createDataFrame([(("Positive", "Neutral")[p % 2], p, f"w{(p * i) % 23}", 1.0 + i / 10)
                               for p in range(60) for i in (1, 2, 5) if p % 23],
                              "sentiment string, post_id long, term string, x double")
    keys = [x.select("sentiment", key).distinct() for key in ("post_id", "term")]
    w, h = tp.hashed_start(keys[0], "post_id", 3, 1, "w"), tp.hashed_start(keys[1], "term", 3, 2, "h")
    new_w, new_h = tp.factorise(x, scratch_dir, k=3, iterations=2, start=(w, h))
    for i in range(2):
        h = tp.update_h(x, w, h, 3).localCheckpoint()
        w = tp.update_w(x, w, h, 3).localCheckpoint()
    for found, plain in ((new_w, w), (new_h, h)):
        found, plain = ({tuple(r[:2]): r[2] for r in t.collect()} for t in (found, plain))
        assert found.keys() == plain.keys()
        assert all(found[key] == pytest.approx(plain[key], rel=1e-9) for key in plain)


def test_posts_without_terms_leave_after_one_update(spark):
    x = spark.createDataFrame([("Neutral", 1, "a", 1.0)], "sentiment string, post_id long, term string, x double")
    w = spark.createDataFrame([("Neutral", k, [1.0, 2.0]) for k in (1, 2)], "sentiment string, post_id long, w array<double>")
    h = spark.createDataFrame([("Neutral", "a", [1.0, 1.0])], "sentiment string, term string, h array<double>")
    # both posts count in H, only the first has weights of its own afterwards
    assert tp.update_h(x, w, h, 2).first().h == pytest.approx([1 / 6, 2 / 12])
    assert [r.post_id for r in tp.update_w(x, w, h, 2).collect()] == [1]


def test_updates_do_not_raise_the_error(spark, small, scratch_dir):
    table = keywords.tfidf_table(Inputs(spark, small)).select("sentiment", "post_id", "term", F.col("weight").alias("x"))
    errors = []
    for it in (1, 3):
        w, h = tp.factorise(table, f"{scratch_dir}/{it}", k=4, iterations=it)
        errors.append({r.sentiment: r.error for r in tp.reconstruction_error(table, w, h, 4).collect()})
    for label in errors[0]:
        assert errors[1][label] <= errors[0][label] + 1e-6


def test_word_cooccurrence_threshold(spark, small):
    rows = keywords.word_cooccurrence(spark, small).collect()
    assert all(r.n_posts >= 5 and r.word_a < r.word_b for r in rows)
