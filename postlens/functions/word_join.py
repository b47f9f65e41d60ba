"""What the word tables say about the words of a text, for tables of any size.

Stop words, lemmas, lexicon and modifiers are first combined into one table with a row for
every word that any of them knows. The texts' distinct words are joined to it, and what was
found comes back to its text as a small map, which array functions then read token by
token. Spark broadcasts the word table if it is small and sorts both sides if not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage
from postlens.sources.tables import WordTables

# Parts into which every word of the texts is dealt, so that a common one isn't a single join key.
SPREAD = 8
SCORES = ["v", "p", "b", "m", "n"]


def word_scores(words: WordTables) -> DataFrame:
    """(token, v, p, b, m, n): valence, polarity, boost of a booster or dampener, intensity
    and whether it is a negator, for every token of the lexicon and the modifiers."""
    lexicon = words.lexicon.select("token", F.col("valence").alias("v"), F.col("polarity").alias("p"))
    modifiers = words.modifiers.select(
        "token", F.when(F.col("kind").isin("booster", "dampener"), F.col("boost")).alias("b"),
        F.col("intensity").alias("m"), (F.col("kind") == "negator").alias("n"))
    return (lexicon.unionByName(modifiers, allowMissingColumns=True).where(F.col("token").isNotNull())
            .groupBy("token").agg(*[F.max(c).alias(c) for c in SCORES]))


def lemma_frame(words: WordTables) -> DataFrame:
    """(token, lemma) for each word whose own class has a lemma.

    A word is classed alone: its class comes from word_classes, else noun
    ('n'); the lemma is the lemmas row for (token, class) when there is one.
    """
    classes = words.word_classes.select("token", F.col("pos_tag").alias("cls"))
    return (words.lemmas.join(classes, "token", "left")
            .where(F.col("pos_tag") == F.coalesce(F.col("cls"), F.lit("n")))
            .groupBy("token").agg(F.min("lemma").alias("lemma")))


def word_entries(words: WordTables) -> DataFrame:
    """One row for every word that any table knows (token, stop, lemma, own, of_lemma), where
    ``own`` and ``of_lemma`` have the scores of the word itself and of its lemma.

    It is written once, so that the planner knows its size in every join."""
    scored = word_scores(words).select("token", F.struct(*SCORES).alias("own"))
    stop = words.stop_words.select(F.col("word").alias("token"), F.lit(True).alias("stop"))
    known = (stop.unionByName(lemma_frame(words), allowMissingColumns=True)
             .unionByName(scored, allowMissingColumns=True).where(F.col("token").isNotNull())
             .groupBy("token").agg(F.max("stop").alias("stop"), F.max("lemma").alias("lemma"),
                                   F.max("own").alias("own")))
    return cut_lineage(known.join(scored.select(F.col("token").alias("lemma"), F.col("own").alias("of_lemma")),
                                  "lemma", "left"), "word-entries")


def numbered(df: DataFrame) -> DataFrame:
    """``df`` written as a table with a number for each row (``_row``), which a lost task
    can't change any more."""
    return cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()), "token-rows")


def look_up(rows: DataFrame, tokens: Column, entries: DataFrame, out: str = "_words") -> DataFrame:
    """Add ``out``: a map from the row's tokens to their ``entries`` (token, ...), null if it
    has none. ``rows`` come from ``numbered``; ``tokens`` is an array, null counts as empty."""
    part = lambda row: F.pmod(row, F.lit(SPREAD)).cast("int")
    asked = (rows.select("_row", F.explode_outer(F.array_distinct(tokens)).alias("token"))
             .where(F.col("token").isNotNull()).withColumn("_part", part(F.col("_row"))))
    entry = F.struct(*[c for c in entries.columns if c != "token"])
    answers = entries.select("token", entry.alias("_entry"),
                             F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    found = (asked.join(answers, ["token", "_part"]).groupBy("_row")
             .agg(F.map_from_entries(F.collect_list(F.struct("token", "_entry"))).alias(out)))
    return rows.join(found, "_row", "left")
