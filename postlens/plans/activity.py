"""Activity figures: the clean post table and KPIs over it, authors, terms,
reposts, snapshots and the approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import utc_day, utc_wall
from postlens.operators import entities as ent
from postlens.operators import posts as ops
from postlens.operators.posts import DEFAULT_TERMS, parse_terms
from postlens.plans.inputs import Inputs
from postlens.session import cut_lineage, work_folder
from postlens.sources.csv_files import read_post_table_csv, write_post_table_csv

SEARCH_TERM_OVERLAP_SQL = """
WITH t AS (SELECT DISTINCT search_term, post_id FROM raw_posts)
SELECT a.search_term AS term_a, b.search_term AS term_b, count(*) AS n_posts
FROM t a JOIN t b ON a.post_id = b.post_id AND a.search_term < b.search_term
GROUP BY a.search_term, b.search_term
"""

AUTHOR_ACTIVITY_SQL = """
WITH p AS (
  SELECT "user".screen_name AS screen_name, post_id,
         bool_or(retweeted_status IS NOT NULL) AS is_repost,
         max(full_text) AS full_text,
         arg_max(favorite_count, fetched_at) AS fav,
         min(created_at) AS first_post, max(created_at) AS last_post
  FROM raw_posts GROUP BY 1, 2)
SELECT screen_name, count(*) AS n_posts, count(*) FILTER (WHERE is_repost) AS n_reposts,
       count(DISTINCT full_text) AS n_texts, sum(fav)::BIGINT AS favourites,
       min(first_post) AS first_post, max(last_post) AS last_post
FROM p GROUP BY screen_name
"""

TERM_DAILY_VOLUME_SQL = """
SELECT search_term, CAST(created_at AS DATE) AS day, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT "user".screen_name) AS n_authors
FROM raw_posts GROUP BY 1, 2
"""

TOP_REPOSTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_reposts DESC, original_id) AS INTEGER) AS rank, *
FROM (SELECT retweeted_status.id AS original_id, count(DISTINCT post_id) AS n_reposts,
             count(DISTINCT "user".screen_name) AS n_authors
      FROM raw_posts WHERE retweeted_status IS NOT NULL GROUP BY 1) r
ORDER BY n_reposts DESC, original_id LIMIT 10
"""


POST_SNAPSHOT_UPSERT_SQL = """
SELECT post_id, max(fetched_at) AS fetched_at, max(created_at) AS created_at,
       max("user".screen_name) AS screen_name, max(full_text) AS full_text,
       arg_max(retweet_count, fetched_at) AS retweet_count, arg_max(favorite_count, fetched_at) AS favorite_count,
       list_sort(list_distinct(list(search_term))) AS search_terms, count(DISTINCT fetched_at) AS n_fetches
FROM raw_posts GROUP BY post_id
"""

_WS_SQL = r"[\t\n\x0B\f\r\x1C-\x1F ]"


def ingest_clean_sql(expr: str) -> str:
    """Ingest cleaning as a DuckDB expression over ``expr`` (text is ASCII
    once the first step has run)."""
    t = f"lower(regexp_replace({expr}, '[^\\x00-\\x7F]', '', 'g'))"
    t = f"replace({t}, 'n''t', ' not')"
    t = f"regexp_replace({t}, '(?:www\\.|https?://)[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F ]+', ' ', 'g')"
    t = f"regexp_replace({t}, '<[^\\n]*?>', ' ', 'g')"
    t = f"regexp_replace({t}, '[A-Za-z0-9_.\\-]+@[A-Za-z0-9_.\\-]+', ' ', 'g')"
    t = f"regexp_replace({t}, '{_WS_SQL}*[0-9]+{_WS_SQL}*', ' ', 'g')"
    t = f"regexp_replace({t}, '{_WS_SQL}+', ' ', 'g')"
    return f"replace({t}, '&amp', ' ')"


_TERMS_SQL = ", ".join(f"'{t}'" for t in parse_terms(DEFAULT_TERMS))

SEARCH_INGEST_SQL = f"""
WITH r AS (SELECT * FROM raw_posts
           WHERE search_term IN ({_TERMS_SQL}) AND lang = 'en'
             AND retweeted_status IS NULL AND full_text IS NOT NULL),
k AS (SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY search_term
                                                  ORDER BY created_at DESC, post_id DESC) AS rk FROM r)
      WHERE rk <= 100000),
f AS (SELECT post_id, {ingest_clean_sql('full_text')} AS text, source, source_url AS url, created_at,
             CASE WHEN coalesce("user".location, '') = '' THEN 'Not specified'
                  ELSE lower("user".location) END AS location,
             "user".screen_name AS user_name, retweet_count AS retweets, favorite_count AS favourites
      FROM k)
SELECT min(post_id) AS post_id, text, source, url, created_at, location, user_name, retweets, favourites
FROM f GROUP BY text, source, url, created_at, location, user_name, retweets, favourites
"""

KPI_SUMMARY_SQL = f"""
WITH p AS ({SEARCH_INGEST_SQL}),
a AS (SELECT user_name, count(*) AS n, count(DISTINCT text) AS t FROM p GROUP BY user_name)
SELECT sum(n)::BIGINT AS n_posts, count(*) AS n_authors, sum(t) / count(*) AS avg_texts_per_author FROM a
"""

POSTS_BY_LOCATION_SQL = f"""
SELECT location, count(DISTINCT text) AS n_texts FROM ({SEARCH_INGEST_SQL}) p GROUP BY location
"""

POSTS_PER_DAY_SQL = f"""
SELECT strftime(created_at, '%Y/%m/%d') AS day, count(*) AS n FROM ({SEARCH_INGEST_SQL}) p GROUP BY 1
"""


def _related_sql(pattern: str, key: str, empty: str, exclude: str) -> str:
    return f"""
WITH p AS ({SEARCH_INGEST_SQL}),
t AS (SELECT CASE WHEN len(m) = 0 THEN ['{empty}'] ELSE m END AS tags
      FROM (SELECT list_distinct(regexp_extract_all(text, '{pattern}')) AS m FROM p)),
c AS (SELECT tag AS {key}, count(*) AS n FROM t, unnest(tags) AS u(tag) GROUP BY tag),
r AS (SELECT {key}, n, n / (SELECT min(n) FROM c) AS ratio FROM c WHERE {exclude})
SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INTEGER) AS rank, {key}, n, ratio
FROM r ORDER BY n DESC, {key} LIMIT 7
"""


_CLEAN_TERMS_SQL = ", ".join(
    f"trim({ingest_clean_sql(repr(t))})" for t in parse_terms(DEFAULT_TERMS))
RELATED_HASHTAGS_SQL = _related_sql("#[A-Za-z0-9_]*", "hashtag", "no hashtag",
                                    f"hashtag NOT IN ({_CLEAN_TERMS_SQL})")
RELATED_MENTIONS_SQL = _related_sql("@[A-Za-z0-9_]*", "handle", "no user", "TRUE")


def search_ingest(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS,
                  out: str | None = None, cap: int | None = ops.SEARCH_CAP) -> DataFrame:
    """Build the clean post table from the ``cap`` newest posts of each term, write it as
    UTF-8 CSV with a header row (to ``out``, or a fresh folder under the checkpoint root),
    and return the table as read back from that CSV."""
    path = out or work_folder(spark, "post_table")
    write_post_table_csv(ops.search_ingest(Inputs(spark, folder).raw, terms, cap), path)
    return read_post_table_csv(spark, path)


def kpi_summary(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS) -> DataFrame:
    """Posts, distinct authors and mean distinct texts per author."""
    per_author = (Inputs(spark, folder).post_table(terms).groupBy("user_name")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("text").alias("texts")))
    return per_author.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_posts"),
        F.count(F.lit(1)).alias("n_authors"),
        (F.sum("texts") / F.count(F.lit(1))).cast("double").alias("avg_texts_per_author"))


def posts_by_location(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS,
                      above: int = 0) -> DataFrame:
    """Distinct texts per location, for locations with more than ``above``."""
    return (Inputs(spark, folder).post_table(terms).groupBy("location")
            .agg(F.count_distinct("text").alias("n_texts")).where(F.col("n_texts") > above))


def posts_per_day(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS) -> DataFrame:
    return (Inputs(spark, folder).post_table(terms)
            .groupBy(F.date_format(utc_wall(F.col("created_at")), "yyyy/MM/dd").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def search_term_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts shared by each pair of search terms.

    Each post's sorted term set is counted once per distinct set, and pairs
    are expanded from those few sets only.
    """
    sets = (Inputs(spark, folder).raw.groupBy("post_id")
            .agg(F.array_sort(F.collect_set("search_term")).alias("terms")))
    return ent.pair_counts(sets, "terms", "term_a", "term_b")


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: posts, reposts, distinct texts, latest likes summed over
    their posts, and first and last post times. Rows fold to one per
    (author, post) first, so a prolific account is pre-aggregated map-side."""
    raw = Inputs(spark, folder).raw
    per_post = raw.groupBy(F.col("user.screen_name").alias("screen_name"), "post_id").agg(
        F.max(F.col("retweeted_status").isNotNull()).alias("is_repost"),
        F.max("full_text").alias("full_text"),
        F.max_by("favorite_count", "fetched_at").alias("fav"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"))
    return per_post.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("is_repost")).alias("n_reposts"),
        F.count_distinct("full_text").alias("n_texts"),
        F.sum("fav").cast("long").alias("favourites"),
        F.min("first_post").alias("first_post"),
        F.max("last_post").alias("last_post"))


def term_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).raw
    return raw.groupBy("search_term", utc_day(F.col("created_at")).alias("day")).agg(
        F.count_distinct("post_id").alias("n_posts"),
        F.count_distinct(F.col("user.screen_name")).alias("n_authors"))


def top_reposted(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    raw = Inputs(spark, folder).raw.where(F.col("retweeted_status").isNotNull())
    counts = raw.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.count_distinct("post_id").alias("n_reposts"),
        F.count_distinct(F.col("user.screen_name")).alias("n_authors"))
    return ent.ranked(counts, "original_id", k, by="n_reposts")


def approx_distinct_authors_by_day(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct authors per UTC day (relative standard error
    ``rsd``); the sketch merges map-side, so a day never gathers its authors."""
    raw = Inputs(spark, folder).raw
    return raw.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.approx_count_distinct(F.col("user.screen_name"), rsd).alias("authors"))


def approx_top_hashtags(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``min_share`` of all occurrences, with their share.

    Counts come from a partial-aggregated group-by, whose size is the number
    of distinct tags, so the shares are exact; the total is a scalar subquery.
    """
    counts = cut_lineage(ent.hashtag_counts(Inputs(spark, folder).posts))
    total = counts.select(F.sum("n")).scalar()
    return (counts.withColumn("share", (F.col("n") / total).cast("double"))
            .where(F.col("share") >= min_share).select("hashtag", "share"))


def engagement_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of each term's post likes (latest fetch of
    each post), by mergeable quantile sketches."""
    raw = Inputs(spark, folder).raw
    per_post = raw.groupBy("post_id").agg(
        F.max_by("favorite_count", "fetched_at").alias("likes"),
        F.collect_set("search_term").alias("terms"))
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    return (per_post.select(F.explode("terms").alias("search_term"), "likes")
            .groupBy("search_term")
            .agg(F.count(F.lit(1)).alias("n_posts"), q.alias("_q"))
            .select("search_term", "n_posts", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def post_snapshot_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge each UTC day of fetches, in day order, into a snapshot table
    keyed by post_id and partitioned by creation day.

    A day's increment touches few creation days, so each merge rewrites only
    those partitions (dynamic partition overwrite). The merge keeps sets of
    terms and fetch times, so replaying an increment leaves the table as it
    was.
    """
    from postlens.operators.snapshots import upsert_increments
    path = out or work_folder(spark, "post_snapshot")
    upsert_increments(spark, Inputs(spark, folder).raw, path)
    return ops.snapshot_view(spark.read.parquet(path))
