"""Phrases that set one group of posts apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def phrases(tokens: str, longest: int = 3) -> Column:
    """The distinct runs of one to ``longest`` successive tokens, joined by spaces."""
    def runs(size: int) -> Column:
        starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(1), F.size(tokens) - size + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda at: F.array_join(F.slice(tokens, at, size), " "))
    return F.array_distinct(F.concat(F.col(tokens), *[runs(size) for size in range(2, longest + 1)]))


def telling_phrases(posts: DataFrame, tokens: str, groups: str, min_posts: int) -> DataFrame:
    """(group, phrase, n_posts, n_others, score) of phrases that are more frequent in a group
    than outside it.

    ``posts`` is a written table with an array of ``tokens`` and an array of the distinct
    ``groups`` that each post belongs to. The score is the log-likelihood ratio of two
    frequencies against one. A phrase that only occurs inside a longer one is left out.
    """
    size = posts.groupBy(groups).agg(F.count(F.lit(1)).alias("n"))
    inside = size.select(F.explode(groups).alias("group"), "n").groupBy("group").agg(F.sum("n").alias("inside"))
    everywhere = size.select(F.sum("n")).scalar()
    # posts of the same groups are added up before a phrase is counted for each of them
    counts = (posts.select(groups, F.explode(phrases(tokens)).alias("phrase"))
              .groupBy(groups, "phrase").agg(F.count(F.lit(1)).alias("n")))
    total = counts.groupBy("phrase").agg(F.sum("n").alias("total")).where(F.col("total") >= min_posts)
    found = (counts.select(F.explode(groups).alias("group"), "phrase", "n")
             .groupBy("group", "phrase").agg(F.sum("n").alias("n_posts")).where(F.col("n_posts") >= min_posts)
             .join(total, "phrase").join(inside, "group")
             .select("group", "phrase", "n_posts", (F.col("total") - F.col("n_posts")).alias("n_others"),
                     "inside", (everywhere - F.col("inside")).alias("outside")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    found = found.where(wide("n_posts") * wide("outside") > wide("n_others") * wide("inside"))

    words = F.split("phrase", " ")
    parts = (found.where(F.size(words) > 1)
             .select("group", "n_posts", "n_others", F.explode(F.array(
                 F.array_join(F.slice(words, F.lit(1), F.size(words) - 1), " "),
                 F.array_join(F.slice(words, F.lit(2), F.size(words) - 1), " "))).alias("phrase")))
    kept = found.join(parts, ["group", "phrase", "n_posts", "n_others"], "left_anti")
    share = (F.col("n_posts") + F.col("n_others")) / (F.col("inside") + F.col("outside"))
    part = lambda n, all_: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (F.col(all_) * share))).otherwise(0.0)
    score = F.round(2 * (part("n_posts", "inside") + part("n_others", "outside")), 4)
    return kept.select("group", "phrase", "n_posts", "n_others", score.alias("score"))
