"""Keyword statistics per sentiment label: document frequency, bounded
vocabularies, IDF and L2-normalised TF-IDF, all as grouped aggregates.

Documents are labelled posts with a token array. Bounds are inclusive; an
integer bound is an absolute count of documents, a float in (0, 1] is a
fraction of the label's documents, so presets stay meaningful at scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VocabularyBounds:
    min_df: float = 2
    max_df: float = 10
    min_length: int = 2


# Keyword clouds use one bound for every label.
KEYWORD_BOUNDS = VocabularyBounds(2, 10, 2)
# Topic vocabularies differ by label.
TOPIC_BOUNDS = {
    "Positive": VocabularyBounds(10, 100, 4),
    "Negative": VocabularyBounds(1, 11, 4),
    "Neutral": VocabularyBounds(1, 100, 2),
}


def _bound(value: float, n_docs: Column) -> Column:
    if isinstance(value, float) and 0 < value <= 1:
        return F.lit(value) * n_docs
    return F.lit(value)


# Common terms outside the vocabulary that are dropped before the join with it.
COMMON_TERMS = 10_000


def document_terms(docs: DataFrame, tokens: str = "tokens", min_length: int = 2) -> DataFrame:
    """(sentiment, post_id, term, tf): occurrences of each term of two or
    more characters in each document, which is one row of ``docs``."""
    terms = F.array_distinct(F.filter(tokens, lambda t: F.length(t) >= min_length))
    others = F.size(F.array_remove(F.col(tokens), F.col("term")))
    return (docs.select("sentiment", "post_id", tokens, F.explode_outer(terms).alias("term"))
            .where(F.col("term").isNotNull())
            .select("sentiment", "post_id", "term", (F.size(tokens) - others).cast("long").alias("tf")))


def label_sizes(docs: DataFrame) -> DataFrame:
    """Documents per label, terms or not; one row per label (three at most)."""
    return docs.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_docs"))


def document_frequency(terms: DataFrame) -> DataFrame:
    return terms.groupBy("sentiment", "term").agg(F.count(F.lit(1)).alias("df"))


def bounded(df: DataFrame, sizes: DataFrame, bounds: VocabularyBounds | dict) -> DataFrame:
    """Rows of ``df`` whose document frequency lies within the bounds of
    their label (and whose term is long enough)."""
    joined = df.join(F.broadcast(sizes), "sentiment")
    if isinstance(bounds, VocabularyBounds):
        cond = ((F.col("df") >= _bound(bounds.min_df, F.col("n_docs")))
                & (F.col("df") <= _bound(bounds.max_df, F.col("n_docs")))
                & (F.length("term") >= bounds.min_length))
    else:
        cond = F.lit(False)
        for lab, b in bounds.items():
            cond = cond | ((F.col("sentiment") == lab)
                           & (F.col("df") >= _bound(b.min_df, F.col("n_docs")))
                           & (F.col("df") <= _bound(b.max_df, F.col("n_docs")))
                           & (F.length("term") >= b.min_length))
    return joined.where(cond)


def with_idf(vocab: DataFrame) -> DataFrame:
    """Smoothed IDF: ln((1 + N) / (1 + df)) + 1."""
    return vocab.withColumn("idf", F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1)


def tfidf(terms: DataFrame, df: DataFrame, vocab_idf: DataFrame) -> DataFrame:
    """(post_id, sentiment, term, weight) with each post's row scaled to unit
    L2 length over its vocabulary terms.

    Most words of a text are common ones, which a bounded vocabulary lacks. The commonest
    of them (by ``df``) are dropped where they are read, so that only the rest is shuffled.
    """
    key = ["sentiment", "term"]
    common = df.join(vocab_idf, key, "left_anti").orderBy(F.desc("df")).limit(COMMON_TERMS).select(key)
    raw = (terms.join(F.broadcast(common), key, "left_anti")
           .join(vocab_idf.select(*key, "idf"), key)
           .withColumn("raw", F.col("tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("post_id")))
    return raw.select("post_id", "sentiment", "term", (F.col("raw") / norm).alias("weight"))
