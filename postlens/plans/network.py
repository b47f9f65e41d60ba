"""Jobs over the networks that posts form: who reposts what, and who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import entities as ent
from postlens.operators.graph import connected_components, pagerank
from postlens.plans.inputs import Inputs
from postlens.session import cut_lineage


def repost_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """How far and how long each post spread, reposts of reposts included.

    A cascade is a group of posts connected by reposts over any number of steps. Its root
    is the smallest id that is no repost (the smallest of all if every post is one); the
    original itself may be absent from the table.

    Most reposts have one original and are not reposted themselves. They follow their
    original, so groups are searched among originals alone, and reposts are added up by
    original and author before they meet their group.
    """
    reposts = cut_lineage(
        Inputs(spark, folder).raw.groupBy("post_id").agg(
            F.array_sort(F.collect_set("retweeted_status.id")).alias("originals"),
            F.max("user.screen_name").alias("author"), F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"))
        .where(F.size("originals") > 0).withColumn("original", F.col("originals")[0]), "reposts")
    linked = cut_lineage(reposts.select(F.explode("originals").alias("id"), "original")
                         .groupBy("id").agg(F.count(F.lit(1)).alias("n_direct"),
                                            F.min("original").alias("beside")), "originals")
    repeated = reposts.join(linked.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    several = reposts.where(F.size("originals") > 1).select(F.explode("originals").alias("a"),
                                                            F.col("original").alias("b"))
    groups = connected_components(repeated.select(F.col("post_id").alias("a"), F.col("original").alias("b"))
                                  .unionByName(several))
    originals = cut_lineage(
        linked.join(groups, "id", "left").join(repeated.select(F.col("post_id").alias("id"), F.lit(True).alias("again")),
                                               "id", "left")
        .select("id", "n_direct", F.coalesce("component", "id").alias("component"),
                F.col("again").isNull().alias("is_source")), "cascades")

    by_author = reposts.groupBy("original", "author").agg(
        F.count(F.lit(1)).alias("n"), F.min("post_id").alias("least"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    spread = (by_author.join(originals.select(F.col("id").alias("original"), "component"), "original")
              .groupBy("component").agg(
                  F.sum("n").alias("n_reposts"), F.count_distinct("author").alias("n_authors"),
                  F.min("least").alias("least"), F.min("first_at").alias("first_repost"),
                  F.max("last_at").alias("last_repost")))
    roots = originals.groupBy("component").agg(F.min(F.when(F.col("is_source"), F.col("id"))).alias("source"),
                                               F.min("id").alias("least_original"))
    direct = originals.select(F.col("id").alias("root_id"), "n_direct")
    return (spread.join(roots, "component")
            .withColumn("root_id", F.coalesce("source", F.least("least", "least_original")))
            .join(direct, "root_id", "left")
            .select("root_id", "n_reposts", F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
                    "n_authors", "first_repost", "last_repost"))


def influential_accounts(spark: SparkSession, folder: str, rounds: int = 30) -> DataFrame:
    """Every account's influence in the mention network: a mention counts for more if it
    comes from an influential account, and for less if that account mentions many.

    Accounts are authors and mentioned handles, in lower case; mentions of oneself don't
    count. ``score`` sums to 1; ``n_mentioners`` is how many accounts mention this one.
    """
    inputs = Inputs(spark, folder)
    edges = (ent.mention_edges(inputs.posts).where(F.col("author").isNotNull())
             .groupBy(F.lower("author").alias("src"), F.lower(F.substr("handle", F.lit(2))).alias("dst"))
             .agg(F.sum("n_posts").alias("weight")))
    edges = cut_lineage(edges, "mentions")
    authors = inputs.raw.select(F.lower("user.screen_name").alias("node")).where(F.col("node").isNotNull())
    accounts = cut_lineage(authors.distinct().unionByName(edges.select(F.col("dst").alias("node"))).distinct(),
                           "accounts")
    links = edges.where("src != dst")
    mentioners = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n_mentioners"))
    return (pagerank(accounts, links, rounds).join(mentioners, "node", "left")
            .select(F.col("node").alias("account"), "score",
                    F.coalesce("n_mentioners", F.lit(0)).cast("long").alias("n_mentioners")))
