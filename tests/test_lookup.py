"""Word lookups: bucketed maps in the plan, joins for larger tables, and equal answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import lookup
from postlens.functions.lookup import LookupTooLarge, WordMap, bounded_rows
from postlens.plans import cleaning, feed, sentiment


def test_bucketed_map_finds_every_key(spark):
    # Made-up words and values.
    pairs = {f"w{i:04d}": f"v{i}" for i in range(2000)}
    m = WordMap(pairs, T.StringType(), spark)
    assert m.n_buckets == 250
    probe = list(pairs)[::37] + ["missing", "w99999", None]
    df = spark.createDataFrame([(p,) for p in probe], "t string")
    got = {r.t: r.v for r in df.select("t", m.get(F.col("t")).alias("v")).collect()}
    assert got == {p: pairs.get(p) for p in probe}


def test_lookup_inside_array_functions(spark):
    pairs = {f"k{i}": i for i in range(100)}
    m = WordMap(pairs, T.LongType(), spark)
    df = spark.createDataFrame([(["k1", "x", "k99", "k50"],)], "a array<string>")
    assert df.select(F.transform("a", m.get)).first()[0] == [1, None, 99, 50]


def test_size_bound(spark):
    df = spark.range(20).selectExpr("cast(id as string) AS word")
    assert len(bounded_rows(df, "words", limit=20)) == 20
    with pytest.raises(LookupTooLarge):
        bounded_rows(df, "words", limit=19)


JOBS = [cleaning.clean_standard, cleaning.clean_keywords, cleaning.clean_stemmed, cleaning.stem_vocabulary,
        cleaning.lemmatize_corpus, sentiment.sentiment_scores, sentiment.stemmed_sentiment_scores,
        sentiment.top_words_by_sentiment, feed.stream_sentiment_by_hour, feed.stream_batch_top_words,
        feed.stream_batch_report]


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def padded(spark, tmp_path_factory, request):
    """The small tables, with 60,000 further made-up words in each word table."""
    small, folder = request.getfixturevalue("small"), str(tmp_path_factory.mktemp("padded"))
    more = spark.range(60_000).select(F.concat(F.lit("zzq"), F.col("id").cast("string")).alias("w"))
    score = F.lit(1).cast("decimal(6,3)")
    columns = {"stop_words": {"word": "w"}, "word_classes": {"token": "w", "pos_tag": F.lit("v")},
               "lemmas": {"token": "w", "pos_tag": F.lit("v"), "lemma": F.lit("go")},
               "lexicon": {"token": "w", "valence": score, "polarity": score},
               "modifiers": {"token": "w", "kind": F.lit("negator"), "boost": F.lit(None).cast("decimal(6,3)"),
                             "intensity": score}}
    for name, values in columns.items():
        table = spark.read.parquet(f"{small}/{name}.parquet").select(*values)
        table.unionByName(more.select([(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in values.items()])
                          ).write.parquet(f"{folder}/{name}.parquet")
    for name in ("raw_posts", "feed_messages"):
        spark.read.parquet(f"{small}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_large_word_tables_give_equal_answers(spark, small, padded, job):
    assert _same(job(spark, small), job(spark, padded))


def test_joined_tables_give_equal_answers_on_odd_rows(spark, odd, monkeypatch):
    jobs = [sentiment.sentiment_scores, cleaning.clean_standard]
    shipped = [job(spark, odd).collect() for job in jobs]
    monkeypatch.setattr(lookup, "bounded_rows", lambda df, what, limit=None: bounded_rows(df, what, 5))
    for job, rows in zip(jobs, shipped, strict=True):
        assert sorted(job(spark, odd).collect(), key=repr) == sorted(rows, key=repr)
