"""Which offsets of a feed were read before, as merged ranges.

Dumps of a topic may overlap, and the same record must not count twice. Remembering every
record would grow with the feed. Successive offsets merge into one range instead, so what is
kept grows with the gaps between offsets, plus one row for every ``BLOCK`` of them.

A micro-batch reads what earlier ones wrote and writes the blocks that it touched under its
own id, so a repeated micro-batch finds the same state and replaces its own rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import is_missing_path
from postlens.sources.feed import RECORD_KEY

#: Offsets that share a row; ranges end at its borders, so that a join by block finds them.
BLOCK = 1_000_000
_KEY = ["topic", "partition", "block"]
_SCHEMA = ("topic string, partition int, block long, ranges array<struct<first: long, last: long>>, batch_id long")


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.floor(F.col("offset") / BLOCK).cast("long"))


class SeenOffsets:
    """The state under ``path`` as the micro-batch ``batch_id`` finds it."""

    def __init__(self, path: str, batch_id: int):
        self.path = path
        self.batch_id = batch_id

    def ranges(self, spark) -> DataFrame:
        """(topic, partition, block, ranges) from all earlier micro-batches, newest rows only."""
        try:
            rows = spark.read.schema(_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            rows = spark.createDataFrame([], _SCHEMA)
        return (rows.where(F.col("batch_id") < self.batch_id)
                .groupBy(*_KEY).agg(F.max_by("ranges", "batch_id").alias("ranges")))

    def unseen(self, records: DataFrame) -> DataFrame:
        """Every record once, without those of earlier micro-batches."""
        seen = F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"]))
        fresh = _with_block(records.dropDuplicates(RECORD_KEY))
        if self.batch_id == 0:
            return fresh.drop("block")
        return (fresh.join(self.ranges(records.sparkSession), _KEY, "left")
                .where(~F.coalesce(seen, F.lit(False))).select(records.columns))

    def remember(self, records: DataFrame) -> None:
        """Add the offsets of ``records`` to the blocks that hold them."""
        new = _with_block(records).select(*_KEY, F.col("offset").alias("first"), F.col("offset").alias("last"))
        if self.batch_id:
            old = self.ranges(records.sparkSession).join(new.select(_KEY).distinct(), _KEY, "left_semi")
            new = new.unionByName(old.select(*_KEY, F.inline("ranges")))
        order = Window.partitionBy(*_KEY).orderBy("first", "last")
        before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int")
        merged = (new.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
                  .groupBy(*_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("ranges")))
        merged.write.mode("overwrite").parquet(f"{self.path}/batch_id={self.batch_id}")
