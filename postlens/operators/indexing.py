"""Dense 0-based positions in sort order without a single-task global sort.

A window ``row_number()`` over a whole group sorts the group in one task. For
large groups this deals the rows out by ranges of their order, sorts each range
in a task of its own, counts the rows of each group there (a tiny table), and
turns the counts into starting offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import cut_lineage


def string_order_key(col: Column) -> Column:
    """A long that never decreases as strings increase in code-point order:
    the first seven UTF-8 bytes, big-endian."""
    head = F.rpad(F.hex(F.substring(F.encode(col, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(head, 16, 10).cast("long")


def dense_index(df: DataFrame, group: list[str], order: str, out: str = "idx",
                buckets: int = 64, key: Column | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group when
    sorted by ``order`` ascending (values of ``order`` unique per group).

    ``key`` is a numeric column that never decreases along ``order`` (the
    order column itself by default); buckets split its range.
    """
    # Written once, as ranges found by sampling may differ when they are computed again.
    rows = cut_lineage(df.repartitionByRange(buckets, *group, F.col(order) if key is None else key)
                       .sortWithinPartitions(*group, order)
                       .withColumn("_at", F.monotonically_increasing_id()), "sorted")
    # the upper bits of the generated id number the partition, the lower 33 the row in it
    rows = rows.withColumn("_bucket", F.shiftright("_at", 33))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, "_bucket").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select(*group, "_bucket", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (rows.join(F.broadcast(starts), [*group, "_bucket"])
            .withColumn(out, F.col("_at") + F.col("_shift")).drop("_at", "_bucket", "_shift"))
