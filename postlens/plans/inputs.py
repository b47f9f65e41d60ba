"""Inputs shared by the jobs of one folder: tables, distinct posts, word lookups."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.lookup import Lexicons
from postlens.operators.posts import DEFAULT_TERMS, distinct_posts, search_ingest
from postlens.sources import tables
from postlens.sources.tables import WordTables


class Inputs:
    """Lazily read tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def raw(self) -> DataFrame:
        return tables.raw_posts(self.spark, self.folder)

    @cached_property
    def posts(self) -> DataFrame:
        """One row per post_id: post_id, full_text, screen_name, created_at."""
        return distinct_posts(self.raw)

    @cached_property
    def words(self) -> WordTables:
        return WordTables.read(self.spark, self.folder)

    @cached_property
    def lex(self) -> Lexicons:
        """Word lookups, from the word tables as they are now."""
        return Lexicons.from_tables(self.words)

    def post_table(self, terms: str = DEFAULT_TERMS) -> DataFrame:
        """The clean post table (search_ingest) for ``terms``."""
        return search_ingest(self.raw, terms)

    def archive(self) -> DataFrame:
        return tables.archive_rows(self.spark, self.folder)

    def feed(self) -> DataFrame:
        return tables.feed_messages(self.spark, self.folder)
