"""Choosing few items that together reach most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greedy_cover(sets: DataFrame, items: str, weight: str, picks: int) -> DataFrame:
    """(rank, item, n_new, n_posts, n_reached): items picked one by one from ``sets``, which
    has arrays of distinct ``items`` and how many posts have each (``weight``).

    A pick is the item in the most posts not reached yet, at a tie the smallest. Every pick
    is one pass over ``sets``, which should be a written table; only picks reach the driver.
    """
    def counts(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode(items).alias("item"), weight).groupBy("item").agg(F.sum(weight).alias("n"))

    chosen: dict[str, int] = {}
    for _ in range(picks):
        reached = F.arrays_overlap(items, F.array(*map(F.lit, chosen)).cast("array<string>"))
        best = counts(sets.where(~reached)).orderBy(F.desc("n"), "item").first()
        if best is None:
            break
        chosen[best["item"]] = best["n"]
    totals = dict(counts(sets).where(F.col("item").isin([*chosen])).collect()) if chosen else {}
    rows, so_far = [], 0
    for rank, (item, new) in enumerate(chosen.items(), 1):
        so_far += new
        rows.append((rank, item, new, totals[item], so_far))
    return sets.sparkSession.createDataFrame(
        rows, "rank int, item string, n_new long, n_posts long, n_reached long")
