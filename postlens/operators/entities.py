"""Hashtag and mention rankings, co-occurrence pairs and mention edges.

Counting is ``explode`` of regex matches followed by a hash aggregate whose
partial step runs before the shuffle, so a hot tag costs one row per map task.
Rankings use a global ``orderBy().limit(k)``, which Spark plans as a per-task
top-k and a single small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import (ASCII_HASHTAG, ASCII_MENTION, extract_all, hashtags,
                                     ingest_clean, mentions, utc_hour)
from postlens.session import cut_lineage


def occurrence_counts(posts: DataFrame, matches: Column, key: str) -> DataFrame:
    """Every match counted, repeats within a post included."""
    return (posts.select(F.explode(matches).alias(key))
            .groupBy(key).agg(F.count(F.lit(1)).alias("n")))


def hashtag_counts(posts: DataFrame, text: str = "full_text") -> DataFrame:
    return occurrence_counts(posts, hashtags(F.col(text)), "hashtag")


def mention_counts(posts: DataFrame, text: str = "full_text") -> DataFrame:
    return occurrence_counts(posts, mentions(F.col(text)), "mention")


def ranked(counts: DataFrame, key: str, k: int, by: str = "n", skip: int = 0) -> DataFrame:
    """The ``k`` rows after the first ``skip``, by ``by`` descending then ``key`` ascending,
    with their ranks, which count skipped rows too.

    The limit runs first, so the numbering window sees at most ``k`` rows.
    """
    order = [F.desc(by), F.asc(key)]
    top = counts.orderBy(*order).offset(skip).limit(k) if skip else counts.orderBy(*order).limit(k)
    return top.select((F.row_number().over(Window.orderBy(*order)) + skip).alias("rank"), *counts.columns)


def ranked_within(counts: DataFrame, group: list[str], key: str, k: int | None, by: str = "n") -> DataFrame:
    """Top ``k`` per group, ranked 1..k, or all if None; the window group limit keeps only
    ``k`` rows per group and task before the shuffle."""
    w = Window.partitionBy(*group).orderBy(F.desc(by), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def relative_to_rarest(counts: DataFrame) -> Column:
    """n divided by the smallest n of the table, as a scalar subquery: one
    small aggregate job instead of a single-partition window."""
    return F.col("n") / counts.select(F.min("n")).scalar()


def related_entities(post_table: DataFrame, pattern: str, key: str, empty_label: str,
                     exclude: list[str], k: int = 7, skip: int = 0) -> DataFrame:
    """Per row of the clean post table, the distinct matches of ``pattern``
    (or ``empty_label`` when none); rows per entity, ratio to the rarest
    entity (computed before exclusions), then the top ``k``."""
    found = F.array_distinct(extract_all(F.col("text"), pattern))
    tags = F.when(F.size(found) == 0, F.array(F.lit(empty_label))).otherwise(found)
    counts = post_table.select(F.explode(tags).alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # The rarest count and the ranking both read the counts: compute them once.
    counts = cut_lineage(counts)
    with_ratio = counts.withColumn("ratio", relative_to_rarest(counts).cast("double"))
    if exclude:
        with_ratio = with_ratio.where(~F.col(key).isin(exclude))
    return ranked(with_ratio, key, k, skip=skip).select("rank", key, "n", "ratio")


def cleaned_terms(spark: SparkSession, search_terms: list[str]) -> list[str]:
    """Search terms as they stand in the clean post table: ingest-cleaned and trimmed."""
    terms = spark.createDataFrame([(t,) for t in search_terms], "t string")
    return [r[0] for r in terms.select(F.trim(ingest_clean(F.col("t")))).collect()]


def related_hashtags(post_table: DataFrame, search_terms: list[str], skip: int = 0) -> DataFrame:
    """Tags used alongside the searched ones, which are removed."""
    return related_entities(post_table, ASCII_HASHTAG, "hashtag", "no hashtag",
                            cleaned_terms(post_table.sparkSession, search_terms), skip=skip)


def related_mentions(post_table: DataFrame, skip: int = 0) -> DataFrame:
    return related_entities(post_table, ASCII_MENTION, "handle", "no user", [], skip=skip)


def pair_counts(sets: DataFrame, items: str, a: str, b: str, min_count: int = 1) -> DataFrame:
    """Posts holding both items of each unordered pair.

    ``sets`` has one row per post with a sorted, distinct array ``items``.
    Posts with the same set are counted together first, so identical sets
    (templated posts) emit their pairs once; pairs come from array indices
    with i < j, and their counts are summed with a partial aggregate.
    """
    signatures = (sets.where(F.size(items) >= 2)
                  .groupBy(items).agg(F.count(F.lit(1)).alias("_posts")))
    n = F.size(items)
    idx = F.sequence(F.lit(0), n - 2)
    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.sequence(i + 1, n - 1),
        lambda j: F.struct(F.get(F.col(items), i).alias(a), F.get(F.col(items), j).alias(b)))))
    out = (signatures.select(F.explode(pairs).alias("_p"), "_posts")
           .groupBy(F.col(f"_p.{a}").alias(a), F.col(f"_p.{b}").alias(b))
           .agg(F.sum("_posts").alias("n_posts")))
    return out.where(F.col("n_posts") >= min_count) if min_count > 1 else out


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    tags = F.array_sort(F.array_distinct(F.transform(hashtags(F.col("full_text")), F.lower)))
    sets = posts.select(tags.alias("tags"))
    return pair_counts(sets, "tags", "tag_a", "tag_b")


def tags_by_hour(raw: DataFrame) -> DataFrame:
    """(hashtag, hour, n_posts): distinct posts with the tag, case ignored, by the UTC hour
    in which they were written. A tag counts if any row of the post has it."""
    tags = F.array_distinct(F.transform(hashtags(F.col("full_text")), F.lower))
    return (raw.select("post_id", utc_hour(F.col("created_at")).alias("hour"), F.explode(tags).alias("hashtag")).distinct()
            .groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("n_posts")))


def bursts(hourly: DataFrame, min_posts: int, history: int = 24) -> DataFrame:
    """Rows of ``hourly`` (hashtag, hour, n_posts) with over ``min_posts`` posts and more than
    the mean plus three standard deviations of the tag's ``history`` hours before.

    Hours without the tag are absent from the table and count as 0: the sums over the
    hours that are there, divided by the number of all hours, are those of the full
    history. With k hours of sum s and sum of squares q, n > s/k + 3 sqrt(q/k - s^2/k^2)
    exactly if k n > s and (k n - s)^2 > 9 (k q - s^2), which whole numbers decide.
    """
    before = (Window.partitionBy("hashtag").orderBy((F.unix_seconds("hour") / 3600).cast("long"))
              .rangeBetween(-history, -1))
    whole = F.col("n_posts").cast("decimal(18,0)")
    seen = hourly.select("*", F.coalesce(F.sum(whole).over(before), F.lit(0)).cast("decimal(18,0)").alias("_s"),
                         F.coalesce(F.sum(F.col("n_posts") * F.col("n_posts")).over(before), F.lit(0))
                         .cast("decimal(18,0)").alias("_q"))
    above = (whole * history - F.col("_s")).cast("decimal(18,0)")
    return (seen.where((F.col("n_posts") > min_posts) & (above > 0)
                       & (above * above > 9 * (F.col("_q") * history - F.col("_s") * F.col("_s"))))
            .select("hashtag", "hour", "n_posts", (F.col("_s").cast("double") / history).alias("usual")))


def mention_edges(posts: DataFrame) -> DataFrame:
    """(author, handle) -> posts of the author mentioning the handle."""
    handles = F.array_distinct(F.transform(mentions(F.col("full_text")), F.lower))
    return (posts.where(F.col("full_text").isNotNull())
            .select(F.col("screen_name").alias("author"), F.explode(handles).alias("handle"))
            .groupBy("author", "handle").agg(F.count(F.lit(1)).alias("n_posts")))
