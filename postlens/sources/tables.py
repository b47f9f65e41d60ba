"""Readers for the post tables and word resources stored as parquet.

A folder holds one ``<name>.parquet`` per table. Every reader selects only the
columns it declares, so the parquet scan reads those columns alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_POSTS = "raw_posts"
FEED_MESSAGES = "feed_messages"
ARCHIVE_ROWS = "archive_rows"
LEXICON = "lexicon"
MODIFIERS = "modifiers"
WORD_CLASSES = "word_classes"
LEMMAS = "lemmas"
STOP_WORDS = "stop_words"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Search results: one row per (post, search term, fetch)."""
    return read_table(spark, folder, RAW_POSTS)


def feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_MESSAGES)


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE_ROWS).select(
        "polarity", "id", "date", "query", "user", "text")


class WordTables:
    """The five word resources that cleaning and scoring read.

    They are small reference tables; the lookups built from them check their
    size before they are shipped to tasks (see ``functions.lookup``).
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame, word_classes: DataFrame,
                 lemmas: DataFrame, stop_words: DataFrame):
        self.lexicon = lexicon.select("token", "valence", "polarity")
        self.modifiers = modifiers.select("token", "kind", "boost", "intensity")
        self.word_classes = word_classes.select("token", "pos_tag")
        self.lemmas = lemmas.select("token", "pos_tag", "lemma")
        self.stop_words = stop_words.select(F.col("word"))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WordTables":
        return cls(*(read_table(spark, folder, n) for n in
                     (LEXICON, MODIFIERS, WORD_CLASSES, LEMMAS, STOP_WORDS)))
