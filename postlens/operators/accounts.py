"""Signs that an account posts by machine: repeated wording and regular timing.

One automated account can hold a large part of all posts, so its posts are counted by
pattern, hour and gap before they meet under the account's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import ingest_clean
from postlens.session import cut_lineage

_HOUR = 3_600_000_000


def posting_habits(posts: DataFrame, min_posts: int) -> DataFrame:
    """(account, n_posts, n_patterns, n_repeated) of accounts with at least ``min_posts`` of
    ``posts`` (author, text, ...). Posts that differ only in whole numbers, links or case share
    a pattern; ``n_repeated`` posts share theirs with another post of the account."""
    pattern = F.coalesce(F.trim(ingest_clean(F.col("text"))), F.lit(""))
    counts = (posts.where(F.col("author").isNotNull()).select(F.col("author").alias("account"), pattern.alias("pattern"))
              .groupBy("account", "pattern").agg(F.count(F.lit(1)).alias("n")))
    worded = F.col("pattern") != ""
    return counts.groupBy("account").agg(
        F.sum("n").alias("n_posts"), F.count_if(worded).alias("n_patterns"),
        F.sum(F.when(worded & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("n_repeated"),
    ).where(F.col("n_posts") >= min_posts)


def median_gaps(posts: DataFrame) -> DataFrame:
    """(account, median_gap): the median of the seconds between an account's successive posts.

    Gaps are taken within each hour, then between the hours that have posts. The median is
    exact: it reads how often each gap occurs, and an account's gaps can't take many
    different values within the time that the posts span.
    """
    times = cut_lineage(
        posts.where(F.col("author").isNotNull())
        .groupBy(F.col("author").alias("account"), F.unix_micros("posted_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("n")).withColumn("hour", F.floor(F.col("at") / _HOUR)), "posting-times")
    within = Window.partitionBy("account", "hour").orderBy("at")
    between = Window.partitionBy("account").orderBy("hour")
    hours = times.groupBy("account", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    one = F.lit(1).cast("long").alias("n")
    gaps = (times.select("account", (F.col("at") - F.lag("at").over(within)).alias("gap"), one)
            .unionByName(hours.select("account", (F.col("first") - F.lag("last").over(between)).alias("gap"), one))
            .unionByName(times.where("n > 1").select("account", F.lit(0).cast("long").alias("gap"), F.col("n") - 1)
                         .toDF("account", "gap", "n"))
            .where(F.col("gap").isNotNull()).groupBy("account", "gap").agg(F.sum("n").alias("n")))
    return gaps.groupBy("account").agg(F.percentile(F.col("gap") / 1e6, F.lit(0.5), F.col("n")).alias("median_gap"))
