"""Graphs as tables of links: connected groups, and influence by PageRank.

Both are rounds of joins and grouped sums or minima. Every round's table is written to
the shared folder before the next one reads it, so plans stay short and a lost executor
costs one round at most. A node with very many links is one large join key, which
adaptive execution splits; sums and minima shrink before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b): the least id connected to it.

    Two steps alternate until nothing changes. First every id hands the least id around
    it to its larger neighbours; then every id joins its smaller neighbours to the least
    of them. Links turn into stars around the least id of each group, in a number of
    rounds that grows with the logarithm of the longest chain, not with its length. The
    number of links never grows. An id linked only to itself is its own group.
    """
    pairs = cut_lineage(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
                        "links")
    stars = pairs.where("hi != lo")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        ends = F.array(F.struct(F.col("hi").alias("id"), F.col("lo").alias("near")),
                       F.struct(F.col("lo").alias("id"), F.col("hi").alias("near")))
        least = (stars.select(F.inline(ends)).groupBy("id")
                 .agg(F.least(F.min("near"), F.first("id")).alias("least")))
        handed = cut_lineage(stars.join(least, stars.lo == least.id)
                             .select("hi", F.col("least").alias("lo")).distinct(), "links")
        lowest = handed.groupBy("hi").agg(F.min("lo").alias("least"))
        joined = F.array(F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"),
                                                                              F.col("least").alias("lo")))
        stars = cut_lineage(handed.join(lowest, "hi").select(F.inline(joined)).where("hi != lo").distinct(), "links")
    found = stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    ids = pairs.select(F.explode(F.array("hi", "lo")).alias("id")).distinct()
    return ids.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def pagerank(nodes: DataFrame, links: DataFrame, rounds: int = 30, damping: float = 0.85) -> DataFrame:
    """(node, score) for every row of ``nodes`` (node), by ``links`` (src, dst, weight).

    Scores start equal. In every round a node passes ``damping`` of its score on along its
    links, in proportion to their weights, or evenly to all nodes if it has none; the rest
    is shared evenly. Scores always sum to 1. ``links`` has at most one row for each pair
    and none from a node to itself.
    """
    total = links.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = (links.join(total, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    # every round joins the shares by source: keep them sorted out that way
    shares = cut_lineage(shares, "link-shares").repartition("src").persist()
    table = cut_lineage(nodes.join(total.select(F.col("src").alias("node"), F.lit(False).alias("idle")), "node", "left")
                        .select("node", F.coalesce("idle", F.lit(True)).alias("idle")), "nodes")
    n = table.count()
    scores = table.withColumn("score", F.lit(1.0 / max(n, 1)))
    for _ in range(rounds):
        received = (shares.join(scores, shares.src == scores.node).groupBy("dst")
                    .agg(F.sum(F.col("score") * F.col("share")).alias("received")))
        idle = scores.where("idle").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("idle")).select("idle").scalar()
        score = (1 - damping) / max(n, 1) + damping * (idle / max(n, 1) + F.coalesce("received", F.lit(0.0)))
        scores = cut_lineage(table.join(received, table.node == received.dst, "left")
                             .select("node", "idle", score.alias("score")), "scores")
    shares.unpersist()
    return scores.select("node", "score")
