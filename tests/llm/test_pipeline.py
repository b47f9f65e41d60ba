"""Every stage of the corpus pipeline on made-up rows: what goes, what stays, and other columns."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages
from made_up import corpus, plain


def _docs(spark):
    """The made-up corpus with columns that are named like results of the stages."""
    return corpus(spark).withColumns({"toxicity": F.lit("own"), "n_removed": F.col("doc_id") * 2, "n_chars": F.length("text").cast("long")})


def _others(frame):
    return Counter(tuple(r) for r in frame.select("doc_id", "source", "kept", "shard", "toxicity", "n_removed").collect())


def test_toxic_documents_go(spark, tmp_path):
    # texts made up for the test: invented words stand for abuse
    draw = random.Random(2)
    words, bad = [f"w{k}" for k in range(200)], ["zug", "brak", "morv"]
    texts = [" ".join(draw.choices(words, k=30) + draw.choices(bad, k=4) * (k % 4 == 0)) for k in range(900)]
    rows = [(k, t, "mine") for k, t in enumerate(texts)] + [(900, None, "mine"), (901, "", None), (1, texts[1], "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    docs.where("doc_id < 700").selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    kept = stages.drop_toxic(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if r[0] % 4 or r[0] == 900)


def test_one_of_each_group_stays(spark):
    docs = _docs(spark)
    kept = stages.drop_near_duplicates(spark, docs, "")
    ids, texts = Counter(r.doc_id for r in kept.collect()), [t for _, t in plain(docs)]
    assert kept.columns == docs.columns and not _others(kept) - _others(docs)
    # exact copies go, except where a text has no words; a repeated row stays once
    assert not set(range(60, 68)) & ids.keys() and ids[3] == 1 and len(texts) > sum(ids.values())
    assert set(range(60)) <= ids.keys() and {r.doc_id for r in docs.where("trim(text) = '' or text is null").collect()} <= ids.keys()


def test_repeated_passages_stay_once(spark):
    docs = _docs(spark)
    passage = docs.where("doc_id = 80").first().text.split("\n")[1].split("\t")[0]
    cut = stages.cut_repeated_passages(spark, docs, "")
    rows = cut.collect()
    assert len(passage.encode()) > 200 and sum(passage in (r.text or "") for r in docs.collect()) == 12
    assert sum(passage in (r.text or "") for r in rows) == 1
    assert cut.columns == docs.columns and not _others(cut) - _others(docs)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert {r.doc_id for r in docs.where("length(text) < 100 or text is null").collect()} <= {r.doc_id for r in rows} | set(range(60, 68))


def test_benchmark_leaks_go(spark, tmp_path):
    docs = spark.createDataFrame([
        (1, "a b c d e f g h i j k", "x"), (2, "a b c d e f g h i", "x"), (3, "z A, B c-d e f g h i j!", None),
        (3, "another text of the same id", "x"), (None, "b c d e f g h i j k", "x"), (5, None, "x"), (6, "", "x")],
        "doc_id long, text string, n_hit string")
    spark.createDataFrame([("q", "a b c d e f g h i j k l"), ("none", None), ("empty", "")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stages.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, (r.text or "")[:7], r.n_hit) for r in kept.collect()) == [
        (2, "a b c d", "x"), (3, "another", "x"), (5, "", "x"), (6, "", "x")]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")
def test_tokens_decode_to_the_same_text(spark):
    docs = _docs(spark)
    tokens = stages.tokenize(spark, docs, "")
    assert plain(tokens) == plain(docs) and _others(tokens) == _others(docs)
    assert tokens.where("not restored").count() == 0
