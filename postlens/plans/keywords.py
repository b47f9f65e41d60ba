"""Keyword, TF-IDF, topic and word co-occurrence jobs over labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import entities as ent
from postlens.operators import keywords as kw
from postlens.operators import topics as tp
from postlens.operators.cleaning import add_standard_tokens
from postlens.operators.indexing import dense_index, string_order_key
from postlens.plans.inputs import Inputs
from postlens.plans.sentiment import labelled_posts
from postlens.session import cut_lineage, work_folder

N_TOPICS = 10
TOP_TERMS = 10


def _documents(inputs: Inputs) -> DataFrame:
    """Labelled posts with their tokens, written once to the checkpoint
    folder: vocabularies, label sizes and weights all read this table, and
    cleaning and scoring would otherwise run again for each of them."""
    return cut_lineage(labelled_posts(inputs).select("post_id", "sentiment", "tokens"))


def bounded_vocabulary(spark: SparkSession, folder: str,
                       bounds: kw.VocabularyBounds = kw.KEYWORD_BOUNDS) -> DataFrame:
    docs = _documents(Inputs(spark, folder))
    df = kw.document_frequency(kw.document_terms(docs, min_length=bounds.min_length))
    return kw.bounded(df, kw.label_sizes(docs), bounds).select("sentiment", "term", "df")


def keyword_idf(spark: SparkSession, folder: str,
                bounds: kw.VocabularyBounds = kw.KEYWORD_BOUNDS) -> DataFrame:
    docs = _documents(Inputs(spark, folder))
    df = kw.document_frequency(kw.document_terms(docs, min_length=bounds.min_length))
    return kw.with_idf(kw.bounded(df, kw.label_sizes(docs), bounds)).select("sentiment", "term", "df", "idf")


def _weights(docs: DataFrame, bounds=None) -> DataFrame:
    terms = kw.document_terms(docs, min_length=2)
    df = cut_lineage(kw.document_frequency(terms), "term-counts")
    return kw.tfidf(terms, df, kw.with_idf(kw.bounded(df, kw.label_sizes(docs), bounds or kw.TOPIC_BOUNDS)))


def tfidf_table(inputs: Inputs, bounds=None) -> DataFrame:
    return _weights(_documents(inputs), bounds)


def _matrix(inputs: Inputs, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """X and the starting factors W and H of all labels.

    Within a label all posts are numbered r = 0, 1, ... by id, also those without any
    vocabulary term, and terms s = 0, 1, ... by code point; topics are j = 0, 1, ...
    W[r][j] = 1 + ((r + j) mod 10) / 10 and H[j][s] = 1 + ((3s + j) mod 10) / 10.
    """
    docs = _documents(inputs)
    x = cut_lineage(_weights(docs).select("sentiment", "post_id", "term", F.col("weight").alias("x")))
    rows = dense_index(docs.select("sentiment", "post_id"), ["sentiment"], "post_id", "r")
    cols = dense_index(x.select("sentiment", "term").distinct(), ["sentiment"], "term", "s",
                       key=string_order_key(F.col("term")))
    w = rows.select("sentiment", "post_id", tp.by_topic(
        k, lambda topic: 1 + F.pmod(F.col("r") + topic, F.lit(10)) / 10.0).alias("w"))
    h = cols.select("sentiment", "term", tp.by_topic(
        k, lambda topic: 1 + F.pmod(3 * F.col("s") + topic, F.lit(10)) / 10.0).alias("h"))
    return x, w, h


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf_table(Inputs(spark, folder))


def nmf_one_step(spark: SparkSession, folder: str, k: int = N_TOPICS) -> DataFrame:
    """The topics' term weights after one update from the fixed start (see ``_matrix``)."""
    x, w, h = _matrix(Inputs(spark, folder), k)
    return tp.topic_weights(tp.update_h(x, w, h, k), "term", "h").select("sentiment", "topic", "term", "weight")


def _fitted(spark: SparkSession, folder: str, k: int, iterations: int):
    """Factors after the given rounds; posts without vocabulary terms only take part in them."""
    x, w, h = _matrix(Inputs(spark, folder), k)
    w, h = tp.factorise(x, work_folder(spark, "topics"), k=k, iterations=iterations, start=(w, h))
    return w.join(x, ["sentiment", "post_id"], "left_semi"), h


def topic_model(spark: SparkSession, folder: str, k: int = N_TOPICS, iterations: int = 20) -> DataFrame:
    """Ten topics per label: topic-term weights (factor 'term', item the
    term) and post-topic weights (factor 'post', item the post id), topics
    numbered from 1. Weights below 1e-9 are given as 0."""
    w, h = _fitted(spark, folder, k, iterations)
    terms = tp.topic_weights(h, "term", "h").select(
        "sentiment", "topic", F.lit("term").alias("factor"), F.col("term").alias("item"), "weight")
    posts = tp.topic_weights(w, "post_id", "w").select(
        "sentiment", "topic", F.lit("post").alias("factor"), F.col("post_id").cast("string").alias("item"), "weight")
    return terms.unionByName(posts).withColumn(
        "weight", F.when(F.col("weight") >= 1e-9, F.col("weight")).otherwise(0.0))


def topic_terms(spark: SparkSession, folder: str, k: int = N_TOPICS, iterations: int = 20,
                top: int = TOP_TERMS) -> DataFrame:
    """The ten heaviest terms of each topic, rank 1 the heaviest."""
    _, h = _fitted(spark, folder, k, iterations)
    ranked = ent.ranked_within(tp.topic_weights(h, "term", "h"), ["sentiment", "topic"], "term", top, by="weight")
    return ranked.select("sentiment", "topic", F.col("rank").cast("int").alias("rank"), "term", "weight")


def word_cooccurrence(spark: SparkSession, folder: str, min_posts: int = 5) -> DataFrame:
    """Pairs of distinct standard-profile words found together in at least
    ``min_posts`` posts. Words in fewer posts cannot be in such a pair, so
    they are dropped from each post's set first."""
    inputs = Inputs(spark, folder)
    posts = inputs.posts.where(F.col("full_text").isNotNull()).select("post_id", "full_text")
    # Read twice below (word counts, then pairs), so cleaned once and cut.
    words = cut_lineage(add_standard_tokens(posts, "full_text", inputs.lex, "words").select(
        "post_id", F.array_distinct("words").alias("words")))
    frequent = (words.select(F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
                .groupBy("word")
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_posts))
    kept = (words.select("post_id", F.explode_outer("words").alias("word")).where(F.col("word").isNotNull())
            .join(frequent.select("word"), "word", "left_semi")
            .groupBy("post_id").agg(F.array_sort(F.collect_list("word")).alias("words")))
    return ent.pair_counts(kept, "words", "word_a", "word_b", min_count=min_posts)

