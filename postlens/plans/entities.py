"""Jobs over hashtags and mentions of the searched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import utc_hour
from postlens.operators import entities as ent
from postlens.operators.posts import DEFAULT_TERMS, parse_terms
from postlens.plans.inputs import Inputs

# Reference SQL (DuckDB dialect) over tables registered under their names.
HASHTAG_COUNTS_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text FROM raw_posts GROUP BY post_id)
SELECT tag AS hashtag, count(*) AS n
FROM posts, unnest(regexp_extract_all(full_text, '#[\p{L}\p{Nd}_]+')) AS t(tag)
GROUP BY tag
"""

MENTION_COUNTS_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text FROM raw_posts GROUP BY post_id)
SELECT m AS mention, count(*) AS n
FROM posts, unnest(regexp_extract_all(full_text, '@[\p{L}\p{Nd}_]+')) AS t(m)
GROUP BY m
"""

TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, hashtag) AS INTEGER) AS rank, hashtag, n
FROM ({HASHTAG_COUNTS_SQL}) c ORDER BY n DESC, hashtag LIMIT 5
"""

TOP_MENTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, mention) AS INTEGER) AS rank, mention, n
FROM ({MENTION_COUNTS_SQL}) c ORDER BY n DESC, mention LIMIT 5
"""

MENTION_EDGES_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text, max("user".screen_name) AS author
               FROM raw_posts GROUP BY post_id),
h AS (SELECT DISTINCT post_id, author, lower(m) AS handle
      FROM posts, unnest(regexp_extract_all(full_text, '@[\p{L}\p{Nd}_]+')) AS t(m)
      WHERE full_text IS NOT NULL)
SELECT author, handle, count(*) AS n_posts FROM h GROUP BY author, handle
"""

HASHTAG_COOCCURRENCE_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text FROM raw_posts GROUP BY post_id),
t AS (SELECT DISTINCT post_id, lower(tag) AS tag
      FROM posts, unnest(regexp_extract_all(full_text, '#[\p{L}\p{Nd}_]+')) AS u(tag))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag
"""


HASHTAG_TRENDS_BY_DAY_SQL = r"""
WITH posts AS (SELECT post_id, max(full_text) AS full_text, max(created_at) AS created_at
               FROM raw_posts GROUP BY post_id),
t AS (SELECT DISTINCT post_id, CAST(created_at AS DATE) AS day, lower(tag) AS hashtag
      FROM posts, unnest(regexp_extract_all(full_text, '#[\p{L}\p{Nd}_]+')) AS u(tag)),
d AS (SELECT day, hashtag, count(*) AS n_posts FROM t GROUP BY day, hashtag),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS rank FROM d)
SELECT r.day, CAST(r.rank AS INTEGER) AS rank, r.hashtag, r.n_posts, coalesce(p.n_posts, 0) AS prev_n
FROM r LEFT JOIN d p ON p.hashtag = r.hashtag AND p.day = r.day - INTERVAL 1 DAY
WHERE r.rank <= 10
"""


HASHTAG_BURSTS_SQL = r"""
WITH t AS (SELECT DISTINCT post_id, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, lower(tag) AS hashtag
           FROM raw_posts, unnest(regexp_extract_all(full_text, '#[\p{L}\p{Nd}_]+')) AS u(tag)),
h AS (SELECT hashtag, hour, count(*) AS n_posts FROM t GROUP BY hashtag, hour),
s AS (SELECT a.hashtag, a.hour, a.n_posts, coalesce(sum(b.n_posts), 0)::HUGEINT AS s,
             coalesce(sum(b.n_posts * b.n_posts), 0)::HUGEINT AS q
      FROM h a LEFT JOIN h b ON a.hashtag = b.hashtag AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR
      GROUP BY ALL)
SELECT hashtag, hour, n_posts, s / 24 AS usual FROM s
WHERE n_posts > 10 AND 24 * n_posts > s AND (24 * n_posts - s) * (24 * n_posts - s) > 9 * (24 * q - s * s)
  AND hour >= (SELECT date_trunc('hour', min(created_at AT TIME ZONE 'UTC')) FROM raw_posts) + INTERVAL 24 HOUR
"""


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every hashtag occurrence over distinct posts, case kept."""
    return ent.hashtag_counts(Inputs(spark, folder).posts)


def top_hashtags(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ent.ranked(hashtag_counts(spark, folder), "hashtag", k)


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ent.mention_counts(Inputs(spark, folder).posts)


def top_mentions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ent.ranked(mention_counts(spark, folder), "mention", k)


def related_hashtags(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS, skip: int = 0) -> DataFrame:
    """Tags found beside the searched ones; ``skip`` leaves out the first ranked."""
    inputs = Inputs(spark, folder)
    return ent.related_hashtags(inputs.post_table(terms), parse_terms(terms), skip)


def related_mentions(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS, skip: int = 0) -> DataFrame:
    """Accounts mentioned most; skip=1 leaves out the rank that posts without mentions take."""
    return ent.related_mentions(Inputs(spark, folder).post_table(terms), skip)


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return ent.hashtag_cooccurrence(Inputs(spark, folder).posts)


def mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    return ent.mention_edges(Inputs(spark, folder).posts)


def hashtag_trends_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's top tags (case ignored, once per post) with the previous
    calendar day's count of the same tag (0 when none)."""
    from postlens.functions.text import hashtags, utc_day
    posts = Inputs(spark, folder).posts
    tags = F.array_distinct(F.transform(hashtags(F.col("full_text")), F.lower))
    daily = (posts.select(utc_day(F.col("created_at")).alias("day"), F.explode(tags).alias("hashtag"))
             .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts")))
    top = ent.ranked_within(daily, ["day"], "hashtag", k, by="n_posts")
    prev = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("n_posts").alias("prev_n"))
    return (top.join(prev, ["day", "hashtag"], "left")
            .select("day", F.col("rank").cast("int").alias("rank"), "hashtag", "n_posts",
                    F.coalesce(F.col("prev_n"), F.lit(0)).cast("long").alias("prev_n")))


def hashtag_bursts(spark: SparkSession, folder: str, min_posts: int = 10) -> DataFrame:
    """Events: hours in which a hashtag is used far more than in the 24 hours before, by
    over ``min_posts`` posts. The table's first 24 hours have no full history and give none."""
    raw = Inputs(spark, folder).raw
    first = raw.select(F.min("created_at").alias("first")).select(utc_hour(F.col("first"))).scalar()
    return ent.bursts(ent.tags_by_hour(raw), min_posts).where(F.col("hour") >= first + F.expr("INTERVAL 24 HOURS"))
