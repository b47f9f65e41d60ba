"""Post selection: distinct posts, the clean post table, and snapshots.

Search results repeat a post once per search term and fetch. Jobs that count
posts first collapse rows to one per ``post_id`` with a hash aggregate; the
map-side partial aggregate removes most copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ingest_clean, location_label

DEFAULT_TERMS = "#heatwave,#metrostrike,#flu2026,#citymarathon,#powercut,#rentcrisis"
SEARCH_CAP = 100_000
POST_TABLE_COLUMNS = ["text", "source", "url", "created_at", "location", "user_name",
                      "retweets", "favourites"]


def parse_terms(terms: str) -> list[str]:
    """Search terms: lowercased, split on commas, trimmed, blanks dropped."""
    return [t.strip() for t in terms.lower().split(",") if t.strip()]


def distinct_posts(raw: DataFrame) -> DataFrame:
    """One row per post_id: text, author and creation time, which all rows of
    a post share; ``max`` keeps the choice deterministic."""
    return raw.groupBy("post_id").agg(
        F.max("full_text").alias("full_text"),
        F.max(F.col("user.screen_name")).alias("screen_name"),
        F.max("created_at").alias("created_at"),
    )


def searched_posts(raw: DataFrame) -> DataFrame:
    """(post_id, posted_at, author, text): one row per post. Of texts that differ, the one
    fetched last counts, then that of the smallest search term; a missing text never does."""
    newest = F.struct(-F.unix_micros("fetched_at"), "search_term")
    return raw.groupBy("post_id").agg(
        F.max("created_at").alias("posted_at"), F.max("user.screen_name").alias("author"),
        F.min_by("full_text", F.when(F.col("full_text").isNotNull(), newest)).alias("text"))


def latest_favourites(raw: DataFrame) -> DataFrame:
    """Per post: favorite_count on its row with the latest fetch."""
    return raw.groupBy("post_id").agg(
        F.max_by("favorite_count", "fetched_at").alias("favourites"))


def newest_per_group(rows: DataFrame, group: str, cap: int | None, salt_buckets: int = 64) -> DataFrame:
    """Rows of the ``cap`` newest distinct posts of each group, all their rows kept;
    without a cap, all rows.

    Only (group, created_at, post_id) is ranked, to find each group's last post
    within the cap; texts are never sorted. One search term may hold a third of all
    rows, so the rank runs within (group, hash bucket of post_id) first.
    """
    if cap is None:
        return rows
    post = F.struct("created_at", "post_id")
    posts = rows.select(group, post.alias("_post")).distinct()
    for salt in ([F.pmod(F.xxhash64("_post"), F.lit(salt_buckets))], []):
        newest = Window.partitionBy(group, *salt).orderBy(F.desc("_post"))
        posts = posts.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= cap)
    last = posts.where(F.col("_rank") == cap).select(F.col(group).alias("_group"), F.col("_post").alias("_last"))
    return (rows.join(last, F.col(group).eqNullSafe(F.col("_group")), "left")
            .where(F.col("_last").isNull() | (post >= F.col("_last"))).drop("_group", "_last"))


def search_ingest(raw: DataFrame, terms: str = DEFAULT_TERMS, cap: int | None = SEARCH_CAP) -> DataFrame:
    """The clean post table from search results.

    English originals with text, found by one of the terms; the ``cap``
    newest posts per term (None for all); flattened to eight columns with ingest-cleaned
    text; rows equal in all eight kept once under their smallest post_id.
    """
    wanted = parse_terms(terms)
    rows = (raw.where(F.col("search_term").isin(wanted) & (F.col("lang") == "en")
                      & F.col("retweeted_status").isNull() & F.col("full_text").isNotNull())
            .select("post_id", "search_term", "full_text", "source", "source_url", "created_at",
                    "user", "retweet_count", "favorite_count"))
    kept = newest_per_group(rows, "search_term", cap)
    flat = kept.select(
        "post_id",
        ingest_clean(F.col("full_text")).alias("text"),
        "source",
        F.col("source_url").alias("url"),
        "created_at",
        location_label(F.col("user.location")).alias("location"),
        F.col("user.screen_name").alias("user_name"),
        F.col("retweet_count").alias("retweets"),
        F.col("favorite_count").alias("favourites"),
    )
    return flat.groupBy(*POST_TABLE_COLUMNS).agg(F.min("post_id").alias("post_id")).select(
        "post_id", *POST_TABLE_COLUMNS)


# --- snapshot of the latest state of each post -------------------------------

SNAPSHOT_COLUMNS = ["post_id", "fetched_at", "created_at", "screen_name", "full_text",
                    "retweet_count", "favorite_count", "search_terms", "fetch_times"]


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """Fold search rows into one snapshot row per post.

    The state keeps the set of fetch times (not just their number) so that
    merging the same rows twice changes nothing.
    """
    latest = F.max_by(F.struct("retweet_count", "favorite_count"), "fetched_at")
    return raw.groupBy("post_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max("created_at").alias("created_at"),
        F.max(F.col("user.screen_name")).alias("screen_name"),
        F.max("full_text").alias("full_text"),
        latest.alias("_latest"),
        F.array_sort(F.collect_set("search_term")).alias("search_terms"),
        F.array_sort(F.collect_set("fetched_at")).alias("fetch_times"),
    ).select("post_id", "fetched_at", "created_at", "screen_name", "full_text",
             F.col("_latest.retweet_count").alias("retweet_count"),
             F.col("_latest.favorite_count").alias("favorite_count"),
             "search_terms", "fetch_times")


def merge_snapshots(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert snapshot rows: per post, counts from the latest fetch, the union
    of terms and fetch times. Associative, commutative and idempotent."""
    both = current.select(*SNAPSHOT_COLUMNS).unionByName(increment.select(*SNAPSHOT_COLUMNS))
    latest = F.max_by(F.struct("retweet_count", "favorite_count"), "fetched_at")
    return both.groupBy("post_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max("created_at").alias("created_at"),
        F.max("screen_name").alias("screen_name"),
        F.max("full_text").alias("full_text"),
        latest.alias("_latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("search_terms")))).alias("search_terms"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fetch_times")))).alias("fetch_times"),
    ).select("post_id", "fetched_at", "created_at", "screen_name", "full_text",
             F.col("_latest.retweet_count").alias("retweet_count"),
             F.col("_latest.favorite_count").alias("favorite_count"),
             "search_terms", "fetch_times")


def snapshot_view(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("post_id", "fetched_at", "created_at", "screen_name", "full_text",
                           "retweet_count", "favorite_count", "search_terms",
                           F.size("fetch_times").cast("long").alias("n_fetches"))
