"""Cleaning jobs over the distinct searched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import cleaning as clean
from postlens.plans.inputs import Inputs

CLEAN_INGEST_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text FROM raw_posts GROUP BY post_id),
s1 AS (SELECT post_id, lower(regexp_replace(full_text, '[^\x00-\x7F]', '', 'g')) AS t FROM posts),
s2 AS (SELECT post_id, replace(t, 'n''t', ' not') AS t FROM s1),
s3 AS (SELECT post_id, regexp_replace(t, '(?:www\.|https?://)[^\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g') AS t FROM s2),
s4 AS (SELECT post_id, regexp_replace(t, '<[^\n]*?>', ' ', 'g') AS t FROM s3),
s5 AS (SELECT post_id, regexp_replace(t, '[A-Za-z0-9_.\-]+@[A-Za-z0-9_.\-]+', ' ', 'g') AS t FROM s4),
s6 AS (SELECT post_id, regexp_replace(t, '[\t\n\x0B\f\r\x1C-\x1F ]*[0-9]+[\t\n\x0B\f\r\x1C-\x1F ]*', ' ', 'g') AS t FROM s5),
s7 AS (SELECT post_id, regexp_replace(t, '[\t\n\x0B\f\r\x1C-\x1F ]+', ' ', 'g') AS t FROM s6)
SELECT post_id, replace(t, '&amp', ' ') AS text FROM s7
"""


def clean_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_ingest(Inputs(spark, folder).posts)


def clean_standard(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return clean.clean_standard(inputs.posts, inputs.lex)


def clean_stemmed(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return clean.clean_stemmed(inputs.posts, inputs.lex)


def clean_keywords(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return clean.clean_keywords(inputs.posts, inputs.lex)


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return clean.stem_vocabulary(inputs.posts, inputs.lex)


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return clean.lemmatize_corpus(inputs.posts, inputs.lex, inputs.words.word_classes,
                                  inputs.words.lemmas)
