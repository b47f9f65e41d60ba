"""CSV sources and sinks: the headerless Latin-1 post archive, the clean post
table and the scored post table.

Schemas are declared, never inferred, and the archive is read line by line, so that
one large file splits across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import cut_lineage

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("polarity", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
])

ARCHIVE_DDL = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in ARCHIVE_SCHEMA)

POST_TABLE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("favourites", T.LongType()),
])

# Microsecond timestamps with an explicit offset survive a CSV round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Written for a missing value, so that an empty string stays an empty string.
NULL_MARK = r"\N"


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files as bytes, with their place: the file, the part of it that a task
    read, and a number that grows within the part. Written as a table, so places last."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"), F.col("value").cast("binary").alias("value"))
    quotes = F.length(F.regexp_replace(F.decode("value", "ISO-8859-1"), '[^"]', ""))
    return cut_lineage(lines.withColumn("quotes", quotes), "csv-lines")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record): every record of ISO-8859-1 CSV files as text, line breaks in quotes kept.

    A line begins a record if an even number of quotes stands before it in its file. Parts
    of a file count their quotes on their own; the sums of earlier parts, one row for each,
    then tell a part whether it begins inside a quoted text. So a large file is read by many
    tasks, and only lines of the same record meet.
    """
    lines = _numbered_lines(spark, path)
    inside = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes"))
             .select("file", "part", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("open")))
    before = F.col("open") + F.coalesce(F.sum("quotes").over(inside), F.lit(0))
    placed = lines.join(parts, ["file", "part"]).withColumn("first", F.when(before % 2 == 0, F.col("line")))
    # lines that go on with a record take its first line, if need be from an earlier part
    so_far = Window.partitionBy("file", "part").orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    placed = cut_lineage(placed.withColumn("first", F.last("first", ignorenulls=True).over(so_far)), "csv-lines")
    carried = (placed.groupBy("file", "part").agg(F.max_by("first", "line").alias("last"))
               .select("file", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    pieces = F.array_sort(F.collect_list(F.struct("part", "line", F.decode("value", "ISO-8859-1").alias("text"))))
    return (placed.join(carried, ["file", "part"])
            .groupBy("file", F.coalesce("first", "carried").alias("first")).agg(pieces.alias("pieces"))
            .select(F.regexp_replace(F.array_join("pieces.text", "\n"), "\r$", "").alias("record"))
            .where(F.col("record") != ""))


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headerless ISO-8859-1 archive: double-quote quoting with
    doubled embedded quotes, six declared columns. Leading spaces and
    backslashes are kept; an empty text field reads as null. Quoted texts may
    hold line breaks, and one large file is still parsed by many tasks.
    """
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true"}
    row = F.from_csv("record", ARCHIVE_DDL, options)
    return (csv_records(spark, path).select(row.alias("row")).select("row.*")
            .withColumn("text", F.nullif(F.col("text"), F.lit(""))))


def _write_csv(df: DataFrame, path: str, header: bool) -> None:
    (df.write.mode("overwrite").option("header", str(header).lower())
     .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", NULL_MARK).option("quoteAll", "true")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .csv(path))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("encoding", "UTF-8")
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            .option("nullValue", NULL_MARK).option("multiLine", "true")
            .option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def write_post_table_csv(df: DataFrame, path: str) -> None:
    """Write the clean post table as UTF-8 CSV with a header row."""
    _write_csv(df.select([f.name for f in POST_TABLE_SCHEMA.fields]), path, header=True)


def read_post_table_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_csv(spark, path, POST_TABLE_SCHEMA)


def write_scored_csv(df: DataFrame, path: str) -> None:
    """Write scored posts as CSV with a header; post_id stands in for a row index."""
    _write_csv(df, path, header=True)


def read_scored_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read_csv(spark, path, schema)
