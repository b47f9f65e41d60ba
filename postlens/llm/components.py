"""Connected components of a graph of integer ids, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges`` (a, b): the least id it can reach.

    Each round takes the least label among an id's neighbours, then the label of that
    label, so a chain of length n needs about log n rounds.
    """
    # one pass over the edges, which may be costly to find; a union would find them twice
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(edges.where("a != b").select(F.inline(ways)).distinct(), "graph-edges")
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
                         .select("id", F.least("id", "least").alias("component")), "graph-labels")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        closer = labels.join(near, labels.id == near.a).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("far"))
        moved = cut_lineage(closer.join(jump, "via", "left").select(
            "id", "old", F.least("via", F.coalesce("far", "via")).alias("component")), "graph-labels")
        done = moved.where("component != old").isEmpty()
        labels = moved.select("id", "component")
        if done:
            return labels
