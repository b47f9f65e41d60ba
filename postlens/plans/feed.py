"""Feed jobs: the message feed table read as a stream.

Each job runs its own checkpointed streaming query until the feed is drained
and returns what its sinks hold. ``work`` names the folder for checkpoints
and sinks; reusing it resumes a stopped run, and by default every call
starts a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import hashtags
from postlens.operators.coverage import greedy_cover
from postlens.operators.posts import DEFAULT_TERMS, parse_terms
from postlens.plans.inputs import Inputs
from postlens.session import cut_lineage, work_folder
from postlens.sources.tables import FEED_MESSAGES, table_path
from postlens.streaming import feed_jobs as jobs
from postlens.streaming.feed_jobs import FeedRun


# Reference SQL (DuckDB dialect): the batch answer the streams must reach.
_CLASSIFIED_FEED_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_messages),
d AS (SELECT *, try(decode(value)) AS body FROM r)
SELECT *, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN octet_length(value) = 0 THEN 'empty_value'
    WHEN body IS NULL THEN 'invalid_utf8'
    WHEN NOT json_valid(body) THEN 'invalid_json'
    WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(body, '$.text') IS NOT NULL AND json_type(body, '$.text') NOT IN ('VARCHAR', 'NULL')
      THEN 'text_not_string'
  END AS reason
FROM d
"""

FEED_DECODE_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", json_extract_string(body, '$.text') AS text
FROM ({_CLASSIFIED_FEED_SQL}) c WHERE reason IS NULL
"""

FEED_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", reason, value AS raw
FROM ({_CLASSIFIED_FEED_SQL}) c WHERE reason IS NOT NULL
"""

STREAM_HASHTAG_TOTALS_SQL = f"""
SELECT tag AS hashtag, count(*) AS n
FROM ({FEED_DECODE_SQL}) p, unnest(regexp_extract_all(text, '#[\\p{{L}}\\p{{Nd}}_]+')) AS u(tag)
GROUP BY tag
"""

STREAM_HASHTAG_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, lower(tag) AS hashtag, count(*) AS n
FROM ({FEED_DECODE_SQL}) p, unnest(regexp_extract_all(text, '#[\\p{{L}}\\p{{Nd}}_]+')) AS u(tag)
GROUP BY 1, 2
"""

STREAM_BATCH_AUDIT_SQL = f"""
SELECT "partition", CAST(floor("offset" / 10000) AS BIGINT) AS batch_no, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NULL) AS n_decoded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason IS NULL AND try(json_extract_string(body, '$.text')) IS NULL) AS n_null_text,
       min("offset") AS first_offset, max("offset") AS last_offset
FROM ({_CLASSIFIED_FEED_SQL}) c GROUP BY 1, 2
"""

FEED_DEDUP_STREAM_SQL = f"""
SELECT text, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp", count(*) AS n_copies
FROM ({FEED_DECODE_SQL}) p WHERE text IS NOT NULL GROUP BY text
"""


def _run(spark: SparkSession, folder: str, name: str, work: str | None) -> FeedRun:
    return FeedRun(spark, table_path(folder, FEED_MESSAGES), work or work_folder(spark, name))


def feed_decode(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.decode_feed(_run(spark, folder, "feed_decode", work))


def feed_rejects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.feed_rejects(_run(spark, folder, "feed_rejects", work))


def stream_batch_audit(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.batch_audit(_run(spark, folder, "stream_batch_audit", work))


def stream_batch_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.batch_report(_run(spark, folder, "stream_batch_report", work), Inputs(spark, folder).lex)


def stream_batch_top_words(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.batch_top_words(_run(spark, folder, "stream_batch_top_words", work), Inputs(spark, folder).lex)


def stream_sentiment_by_hour(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.sentiment_by_hour(_run(spark, folder, "stream_sentiment_by_hour", work), Inputs(spark, folder).lex)


def feed_dedup_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.dedup_texts(_run(spark, folder, "feed_dedup_stream", work))


def stream_hashtag_totals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.hashtag_totals(_run(spark, folder, "stream_hashtag_totals", work))


def stream_hashtag_by_hour(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return jobs.hashtag_by_hour(_run(spark, folder, "stream_hashtag_by_hour", work))


def live_search(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS, work: str | None = None) -> DataFrame:
    """Follow search terms on the feed: every matching post with its clean text, score and
    label, one row per post and term, appended to a table as posts arrive."""
    return jobs.live_search(_run(spark, folder, "live_search", work), parse_terms(terms), Inputs(spark, folder).lex)


def next_search_terms(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS, picks: int = 20,
                      work: str | None = None) -> DataFrame:
    """Which hashtags to search next: those that together reach the most feed posts that
    ``terms`` miss.

    Every distinct text counts once, and the case of tags doesn't matter. ``n_new`` posts are
    reached by a tag and by none before it, ``n_posts`` hold it at all, and ``n_reached`` is
    the sum so far. Posts with the same tags are counted together before the search.
    """
    posts = jobs.dedup_texts(_run(spark, folder, "next_search_terms", work))
    tags = F.array_sort(F.array_distinct(F.transform(hashtags(F.col("text")), F.lower)))
    wanted = F.array(*map(F.lit, parse_terms(terms))).cast("array<string>")
    sets = (posts.select(tags.alias("tags")).groupBy("tags").agg(F.count(F.lit(1)).alias("n"))
            .where((F.size("tags") > 0) & ~F.arrays_overlap("tags", wanted)))
    return greedy_cover(cut_lineage(sets, "tag-sets"), "tags", "n", picks).withColumnRenamed("item", "hashtag")
