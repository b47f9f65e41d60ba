"""Keyed upsert of post snapshots into a parquet table partitioned by the
post's creation day.

Without a table format that supports MERGE, an upsert reads the partitions an
increment touches, merges them with it, writes the result to a staging table
(so the final write no longer reads its own target) and overwrites just those
partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import utc_day
from postlens.operators.posts import SNAPSHOT_COLUMNS, merge_snapshots, snapshot_rows
from postlens.session import cut_lineage, is_missing_path, work_folder

PARTITION = "created_day"


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def merge_increment(spark: SparkSession, increment: DataFrame, path: str) -> None:
    """Upsert one increment of snapshot rows into the table at ``path``."""
    inc = increment.select(*SNAPSHOT_COLUMNS)
    current = _existing(spark, path)
    if current is not None:
        touched = [r[0] for r in inc.select(utc_day(F.col("created_at"))).distinct().collect()]
        current = current.where(F.col(PARTITION).isin(touched)).select(*SNAPSHOT_COLUMNS)
        if not current.isEmpty():
            # Cut from its inputs so the overwrite no longer reads its own target.
            inc = cut_lineage(merge_snapshots(current, inc))
    (inc.withColumn(PARTITION, utc_day(F.col("created_at")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def upsert_increments(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Merge raw search rows into the table one UTC fetch day at a time.

    A day's own posts go to its partition. Fetches of older posts are few but concern many
    partitions, and each day would rewrite these whole. They are merged day by day into a
    table of their own, which is merged into the main one after the last day.
    """
    work = work_folder(spark, "increments")
    day = utc_day(F.col("fetched_at"))
    # dealt out by day in one pass, however the files are ordered
    (raw.select("post_id", "fetched_at", "created_at", F.struct("user.screen_name").alias("user"), "full_text",
                "retweet_count", "favorite_count", "search_term",
                day.alias("_day"), (~utc_day(F.col("created_at")).eqNullSafe(day)).cast("int").alias("_older"))
     .write.partitionBy("_day", "_older").parquet(f"{work}/rows"))
    rows = spark.read.parquet(f"{work}/rows")
    increments = rows.select("_day", "_older").distinct().orderBy("_day", "_older").collect()
    for d, older in increments:
        increment = rows.where((F.col("_day") == F.lit(d)) & (F.col("_older") == F.lit(older)))
        merge_increment(spark, snapshot_rows(increment), f"{work}/older" if older else path)
    if any(older for _, older in increments):
        merge_increment(spark, spark.read.parquet(f"{work}/older"), path)
