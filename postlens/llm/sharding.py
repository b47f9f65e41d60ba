"""Shuffled shards whose layout can be computed: a Feistel permutation of row numbers.

Rows get gapless numbers by a distributed rank. A keyed permutation of 0..n-1 then
gives each row its place in the shuffled corpus; place mod shards is the shard and
place div shards the slot in it, so shard sizes differ by one row at most.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from postlens.session import cut_lineage

ROUNDS = 6
#: Rows that are ranked together, and the most such buckets: the table of their sizes is broadcast.
BUCKET_ROWS = 50_000
MAX_BUCKETS = 100_000
_COPIES = 10_000


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to rows - 1) in a permutation of that range.

    The network works on pairs of numbers below a side whose square just covers the
    range. A place beyond the range is permuted again until one inside is met. There
    are at most ``2 * sqrt(rows)`` places beyond, so the walk has an end, and so few
    numbers take it that it costs a constant number of steps per row on average.
    """
    side = isqrt(max(rows - 1, 0)) + 1
    beyond = side * side - rows

    def network(value: Column) -> Column:
        halves = F.struct(F.floor(value / side).alias("a"), F.pmod(value, F.lit(side)).alias("b"))
        turn = lambda s, k: F.struct(
            s.b.alias("a"), F.pmod(s.a + F.pmod(F.xxhash64(s.b, k, F.lit(seed)), F.lit(side)), F.lit(side)).alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda s: s.a * side + s.b)

    place = network(number.cast("long"))
    if not beyond:
        return place
    inside = lambda p: p < F.lit(rows)
    walk = lambda p: F.when(inside(p), p).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.lit(beyond)), p, lambda q, _: F.when(inside(q), q).otherwise(network(q))))
    return F.transform(F.array(place), walk)[0]


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with columns ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0).

    Meant for narrow rows, such as ids and sizes. The layout depends on the rows'
    values, ``shards`` and ``seed``, not on how the rows are partitioned. Equal rows
    are counted first and numbered together, so a value that most rows share is no
    more work than others. Nulls are values like others; no rows give no rows.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    named = lambda name: F.col(f"`{name}`")
    rows = cut_lineage(rows.select(*map(named, columns)), "shard-rows")
    total = rows.count()
    buckets = min(total // BUCKET_ROWS + 1, MAX_BUCKETS)
    kinds = (rows.groupBy(*map(named, columns)).agg(F.count("*").alias("__copies"))
             .withColumn("__bucket", F.pmod(F.xxhash64(*map(named, columns)), F.lit(buckets))))
    within = Window.partitionBy("__bucket").orderBy(*map(named, columns))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (kinds.groupBy("__bucket").agg(F.sum("__copies").alias("__size"))
             .select("__bucket", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")))
    numbered = (kinds.withColumn("__last", F.sum("__copies").over(within))
                .join(F.broadcast(sizes), "__bucket")
                .withColumn("__from", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1, F.lit(_COPIES))))
                .withColumn("__copy", F.explode(F.sequence(
                    "__from", F.least(F.col("__from") + _COPIES, F.col("__copies")) - 1)))
                .withColumn("__number", F.col("__offset") + F.col("__last") - 1 - F.col("__copy")))
    return (numbered.withColumn("__place", permuted(F.col("__number"), total, seed))
            .select(*map(named, columns), F.pmod("__place", F.lit(shards)).cast("int").alias("shard"),
                    F.floor(F.col("__place") / shards).alias("slot")))
