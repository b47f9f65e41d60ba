"""One dated table of the posts of all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import utc_day
from postlens.operators.posts import searched_posts
from postlens.plans.archive import archive_timestamp
from postlens.plans.feed import FEED_DECODE_SQL, feed_decode
from postlens.plans.inputs import Inputs
from postlens.session import cut_lineage, work_folder

# Reference SQL (DuckDB dialect) over tables registered under their names.
UNIFIED_POSTS_SQL = rf"""
WITH s AS (SELECT post_id, any_value(created_at) AS posted_at, any_value("user".screen_name) AS author,
                  first(full_text ORDER BY fetched_at DESC, search_term) FILTER (full_text IS NOT NULL) AS text
           FROM raw_posts GROUP BY post_id),
a AS (SELECT DISTINCT * FROM archive_rows),
d AS (SELECT *, regexp_extract(date, '^[A-Za-z]{{3}} ([A-Za-z]{{3}} \d{{2}} \d{{2}}:\d{{2}}:\d{{2}}) (UTC|PDT) (\d{{4}})$',
                               ['core', 'zone', 'year']) AS p FROM a),
u AS (SELECT 'search' AS source, CAST(post_id AS VARCHAR) AS id, CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at,
             author, text, NULL AS polarity FROM s
      UNION ALL
      SELECT 'feed', topic || '/' || "partition" || '/' || "offset", CAST("timestamp" AT TIME ZONE 'UTC' AS TIMESTAMP),
             NULL, text, NULL FROM ({FEED_DECODE_SQL}) f
      UNION ALL
      SELECT 'archive', CAST(id AS VARCHAR), try_strptime(p.core || ' ' || p.year, '%b %d %H:%M:%S %Y')
             + CASE p.zone WHEN 'PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 0 HOUR END, "user", text, polarity FROM d)
SELECT source, id, posted_at, CAST(posted_at AS DATE) AS day, author, text, CAST(polarity AS INTEGER) AS polarity
FROM u WHERE posted_at IS NOT NULL
"""

SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("posted_at", T.TimestampType()), T.StructField("day", T.DateType()),
    T.StructField("author", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])


def _dated(posts: DataFrame, source: str, **columns) -> DataFrame:
    """``posts`` in the shape of the table; ``columns`` are those that differ from their names."""
    have = {"source": F.lit(source), "day": utc_day(F.col("posted_at")), "author": F.col("author"),
            "polarity": F.lit(None), **columns}
    return posts.select([have.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMA])


def unified_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Searched posts, the message feed and the labelled archive as one table of dated posts.

    Searched posts appear once each, feed records and different archive rows too; texts stay
    as they are. The table is written to ``posts`` under ``out``, divided by source and day.
    What can't be read is set aside with a reason: feed records in ``feed/sinks/rejects``,
    archive rows without a valid date in ``archive_rejects``. A further run over grown tables
    with the same ``out`` reads only new feed files and replaces the days that it writes, so
    nothing is doubled.
    """
    out = out or work_folder(spark, "unified_posts")
    inputs = Inputs(spark, folder)
    feed = feed_decode(spark, folder, work=f"{out}/feed")
    archive = cut_lineage(inputs.archive().distinct().withColumn("posted_at", archive_timestamp(F.col("date"))),
                          "archive")
    (archive.where(F.col("posted_at").isNull()).drop("posted_at").withColumn("reason", F.lit("invalid_date"))
     .write.mode("overwrite").parquet(f"{out}/archive_rejects"))
    posts = (_dated(searched_posts(inputs.raw), "search", id=F.col("post_id"))
             .unionByName(_dated(feed, "feed", id=F.concat_ws("/", "topic", "partition", "offset"),
                                 posted_at=F.col("timestamp"), day=utc_day(F.col("timestamp")), author=F.lit(None)))
             .unionByName(_dated(archive.where(F.col("posted_at").isNotNull()), "archive", author=F.col("user"),
                                 polarity=F.col("polarity"))))
    # few files a day, and several tasks for a day that holds much
    (posts.hint("rebalance", F.col("source"), F.col("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source", "day").parquet(f"{out}/posts"))
    return spark.read.schema(SCHEMA).parquet(f"{out}/posts").select(SCHEMA.fieldNames())
