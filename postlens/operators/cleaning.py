"""Cleaning profiles: text to token arrays as column expressions.

Each profile is a regex chain (``functions.text``), a white-space split, and
array functions for stop words and lemmas. Small word tables travel inside the
plan (``functions.lookup``), larger ones are joined to the texts' distinct words
(``functions.word_join``). Stemming is always done once for each distinct word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.lookup import Lexicons
from postlens.functions.stemmer import stem_tokens, stem_word
from postlens.functions.text import (ingest_clean, keyword_noise, split_spaces, split_ws, standard_noise,
                                     stemmed_noise)
from postlens.functions.word_join import SCORES, look_up, numbered, word_scores
from postlens.operators.sentiment import add_scores, mean_scores, score_features, token_features
from postlens.session import cut_lineage


def without(tokens: Column, words) -> Column:
    return F.filter(tokens, lambda t: ~words.contains(t))


def standard_raw_tokens(text: Column, lex: Lexicons) -> Column:
    """Standard tokens before the lemma step (stop words removed)."""
    return without(split_spaces(standard_noise(text)), lex.stop_words)


def lemmatize(tokens: Column, lex: Lexicons) -> Column:
    return F.transform(tokens, lambda t: F.coalesce(lex.lemma.get(t), t))


def standard_tokens(text: Column, lex: Lexicons) -> Column:
    """Standard-profile tokens as one column expression, for word tables that travel in
    the plan; ``add_standard_tokens`` takes any."""
    return lemmatize(standard_raw_tokens(text, lex), lex)


def _entry(token: Column) -> Column:
    return F.element_at(F.col("_words"), token)


def _without_stop_words(tokens: str) -> Column:
    return F.filter(tokens, lambda t: ~F.coalesce(_entry(t)["stop"], F.lit(False)))


def _lemma_scores(token: Column) -> Column:
    entry = _entry(token)
    return score_features(F.when(entry["lemma"].isNotNull(), entry["of_lemma"]).otherwise(entry["own"]))


def add_standard_tokens(df: DataFrame, text: str, lex: Lexicons, out: str = "tokens", scored: bool = False,
                        keywords: str | None = None) -> DataFrame:
    """Add standard-profile tokens of column ``text`` as ``out``.

    With ``scored`` also their sentiment (see ``operators.sentiment.add_scores``), and
    with ``keywords`` the text's keywords under that name. Small word tables make this a
    projection; larger ones are joined, once for everything.
    """
    if lex.entries is None:
        df = df.withColumn(out, standard_tokens(F.col(text), lex))
        df = df.withColumn(keywords, keyword_tokens(F.col(text), lex)) if keywords else df
        return add_scores(df, token_features(F.col(out), lex)) if scored else df
    raw = {out: split_spaces(standard_noise(F.col(text)))}
    if keywords:
        raw[keywords] = split_spaces(keyword_noise(F.col(text)))
    asked = F.concat(*[F.coalesce(F.col(name), F.array()) for name in raw])
    rows = look_up(numbered(df.withColumns(raw)), asked, lex.entries)
    rows = rows.withColumn(out, _without_stop_words(out))
    rows = rows.withColumn(keywords, long_words(_without_stop_words(keywords))) if keywords else rows
    rows = add_scores(rows, F.transform(out, _lemma_scores)) if scored else rows
    lemmas = F.transform(out, lambda t: F.coalesce(_entry(t)["lemma"], t))
    return rows.withColumn(out, lemmas).drop("_words", "_row")


def stemmed_raw_tokens(text: Column, lex: Lexicons) -> Column:
    """Stemmed-profile tokens before stemming: stop words and 'not' removed."""
    return F.filter(split_ws(stemmed_noise(text)),
                    lambda t: ~lex.stop_words.contains(t) & (t != F.lit("not")))


def stemmed_tokens(text: Column, lex: Lexicons) -> Column:
    return stem_tokens(stemmed_raw_tokens(text, lex))


def long_words(tokens: Column, min_length: int = 4) -> Column:
    return F.array_distinct(F.filter(tokens, lambda t: F.length(t) >= min_length))


def keyword_tokens(text: Column, lex: Lexicons) -> Column:
    """Distinct long words of a post in order of first appearance, for word tables that
    travel in the plan; ``add_keywords`` takes any."""
    return long_words(without(split_spaces(keyword_noise(text)), lex.stop_words))


def add_keywords(df: DataFrame, text: str, lex: Lexicons, out: str = "words") -> DataFrame:
    """Add the distinct long words of column ``text``, in order of first appearance."""
    if lex.entries is None:
        return df.withColumn(out, keyword_tokens(F.col(text), lex))
    rows = look_up(numbered(df.withColumn(out, split_spaces(keyword_noise(F.col(text))))), F.col(out), lex.entries)
    return rows.withColumn(out, long_words(_without_stop_words(out))).drop("_words", "_row")


def flag_stop_words(words: DataFrame, lex: Lexicons) -> DataFrame:
    """Add ``stop`` to a table of words (token, ...)."""
    if lex.entries is None:
        return words.withColumn("stop", lex.stop_words.contains(F.col("token")))
    return (words.join(lex.entries.select("token", "stop"), "token", "left")
            .withColumn("stop", F.coalesce("stop", F.lit(False))))


def _stem_scores(lex: Lexicons) -> DataFrame:
    """(stem, own): scores by stem. Lexicon words that share a stem are averaged; of
    modifiers that do, the first in alphabetical order counts."""
    scores = word_scores(lex.words).withColumn("stem", stem_word(F.col("token")))
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct("token", c)))[c].alias(c)
    return (scores.groupBy("stem").agg(*mean_scores("v", "p"), first("b"), first("m"), F.max("n").alias("n"))
            .select("stem", F.struct(*SCORES).alias("own")))


def add_stemmed_tokens(df: DataFrame, text: str, lex: Lexicons, out: str = "tokens",
                       scored: bool = False) -> DataFrame:
    """Add stemmed-profile tokens of column ``text``: stop words and 'not' removed, the rest
    stemmed; with ``scored`` also their sentiment, from scores by stem.

    Every distinct word of all texts is stemmed once.
    """
    rows = numbered(df.withColumn(out, split_ws(stemmed_noise(F.col(text)))))
    words = rows.select(F.explode_outer(out).alias("token")).where(F.col("token").isNotNull()).distinct()
    # few bytes but much work: a fixed number of parts, which Spark doesn't merge into one
    words = words.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "token")
    stems = (flag_stop_words(words, lex).withColumn("stop", F.col("stop") | (F.col("token") == "not"))
             .withColumn("stem", stem_word(F.col("token"))))
    if scored:
        stems = stems.join(_stem_scores(lex), "stem", "left")
    rows = look_up(rows, F.col(out), cut_lineage(stems, "stems"))
    rows = rows.withColumn(out, _without_stop_words(out))
    if scored:
        rows = add_scores(rows, F.transform(out, lambda t: score_features(_entry(t)["own"])))
    return rows.withColumn(out, F.transform(out, lambda t: _entry(t)["stem"])).drop("_words", "_row")


def joined(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def clean_ingest(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", ingest_clean(F.col("full_text")).alias("text"))


def clean_standard(posts: DataFrame, lex: Lexicons) -> DataFrame:
    return (add_standard_tokens(posts.select("post_id", "full_text"), "full_text", lex)
            .select("post_id", "tokens", joined(F.col("tokens")).alias("clean_text")))


def clean_stemmed(posts: DataFrame, lex: Lexicons) -> DataFrame:
    return (add_stemmed_tokens(posts.select("post_id", "full_text"), "full_text", lex)
            .select("post_id", "tokens", joined(F.col("tokens")).alias("clean_text")))


def clean_keywords(posts: DataFrame, lex: Lexicons) -> DataFrame:
    return add_keywords(posts.select("post_id", "full_text"), "full_text", lex, "tokens").select("post_id", "tokens")


def stem_vocabulary(posts: DataFrame, lex: Lexicons) -> DataFrame:
    """Each distinct unstemmed token of the stemmed profile, its stem and the
    number of posts using it. Stemming runs once per distinct token, after
    the aggregate."""
    vocab = (posts.select(F.explode_outer(F.array_distinct(split_ws(stemmed_noise(F.col("full_text"))))).alias("token"))
             .where(F.col("token") != "not").groupBy("token").agg(F.count(F.lit(1)).alias("n_posts")))
    return flag_stop_words(vocab, lex).where("not stop").select(
        "token", stem_word(F.col("token")).alias("stem"), "n_posts")


def lemmatize_corpus(posts: DataFrame, lex: Lexicons, word_classes: DataFrame,
                     lemmas: DataFrame) -> DataFrame:
    """Each distinct token of the standard profile (before lemmas), its word
    class (noun when unknown), its lemma (itself when none) and how often it
    occurs. The small word tables join the aggregated vocabulary."""
    vocab = (posts.select(F.explode_outer(split_ws(standard_noise(F.col("full_text")))).alias("token"))
             .where(F.col("token").isNotNull()).groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences")))
    vocab = flag_stop_words(vocab, lex).where("not stop").drop("stop")
    classes = word_classes.select("token", F.col("pos_tag").alias("_cls"))
    tagged = (vocab.join(classes, "token", "left")
              .withColumn("pos_tag", F.coalesce(F.col("_cls"), F.lit("n"))).drop("_cls"))
    lem = lemmas.select("token", "pos_tag", "lemma").dropDuplicates(["token", "pos_tag"])
    return (tagged.join(lem, ["token", "pos_tag"], "left")
            .select("token", "pos_tag", F.coalesce(F.col("lemma"), F.col("token")).alias("lemma"),
                    "n_occurrences"))
