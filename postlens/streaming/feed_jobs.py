"""Feed jobs run as Structured Streaming queries over the message feed.

Every job is one streaming query:

    file (or Kafka) source -> micro-batch: drop records seen before -> decode
      -> rows, or counts of this micro-batch -> sink

The sink writes each micro-batch under ``batch_id=<n>`` with overwrite, so a
retried or replayed micro-batch replaces its own output instead of adding to
it; a stopped job resumes where it left off with nothing lost or counted twice.
Counts are added up when the sink is read, so late records still land in their
own window and the stream keeps no aggregation state.

Rankings (top five per batch) need complete counts, so they are taken when the
sink is read, over these sums.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.lookup import Lexicons
from postlens.functions.text import WORD, extract_all, hashtags, mentions
from postlens.operators import entities as ent
from postlens.operators.cleaning import add_standard_tokens, joined
from postlens.session import is_missing_path
from postlens.sources import feed as fd
from postlens.sources.feed import FEED_SCHEMA
from postlens.streaming.seen_offsets import SeenOffsets


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """File sources stream folders: a table stored as one file is streamed
    from its folder, filtered to that file name."""
    path = path.rstrip("/")
    name = path.rsplit("/", 1)[-1]
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return path.rsplit("/", 1)[0] or "/", name
    return path, None


class FeedRun:
    """Where one feed job keeps its checkpoint and sinks."""

    def __init__(self, spark: SparkSession, source: str | None, work: str,
                 max_files_per_trigger: int | None = None,
                 kafka_options: dict | None = None):
        """``source`` is a folder (or single file) of feed records; or leave
        it None and give ``kafka_options`` (``kafka.bootstrap.servers``,
        ``subscribe`` and so on) to read the topic itself from its earliest
        offsets, which needs Spark's Kafka connector on the classpath."""
        if source is None and not kafka_options:
            raise ValueError("give a source folder or kafka_options")
        self.spark = spark
        self.source = source
        self.work = work.rstrip("/")
        self.max_files = max_files_per_trigger
        self.kafka_options = kafka_options

    def records(self) -> DataFrame:
        """Raw feed records as a stream: topic, partition, offset, timestamp, key, value."""
        if self.kafka_options:
            options = {"startingOffsets": "earliest", **self.kafka_options}
            return (self.spark.readStream.format("kafka").options(**options).load()
                    .select(*FEED_SCHEMA.fieldNames()))
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        folder, pattern = stream_location(self.spark, self.source)
        if pattern:
            reader = reader.option("pathGlobFilter", pattern)
        return reader.parquet(folder)

    def sink(self, name: str) -> str:
        return f"{self.work}/sinks/{name}"

    def run(self, name: str, sinks: dict) -> None:
        """Read the source until it is drained. Each of ``sinks`` (name: function) is written
        with what its function makes of a micro-batch of new, classified records.

        A topic holds each offset once, but dumps of it may overlap, so their records are
        checked against the offsets that earlier micro-batches had."""
        def write(batch: DataFrame, batch_id: int) -> None:
            seen = None if self.kafka_options else SeenOffsets(f"{self.work}/seen/{name}", batch_id)
            records = fd.decoded(seen.unseen(batch) if seen else batch).persist()
            try:
                for sink, make in sinks.items():
                    make(records).write.mode("overwrite").parquet(f"{self.sink(sink)}/batch_id={batch_id}")
                if seen:
                    seen.remember(records)
            finally:
                records.unpersist()

        query = (self.records().writeStream.option("checkpointLocation", f"{self.work}/checkpoints/{name}")
                 .foreachBatch(write).trigger(availableNow=True).start())
        query.awaitTermination()

    def rows(self, name: str, schema: T.StructType) -> DataFrame:
        """All rows written to an append sink."""
        try:
            return self.spark.read.schema(schema).parquet(self.sink(name)).select(schema.fieldNames())
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)

    def totals(self, name: str, schema: T.StructType, count, merge: dict) -> DataFrame:
        """Figures over the whole feed: ``count`` makes a table of ``schema`` from each
        micro-batch, and the columns in ``merge`` (name: aggregate) are merged over all."""
        self.run(name, {name: count})
        keys = [c for c in schema.fieldNames() if c not in merge]
        merged = self.rows(name, schema).groupBy(*keys).agg(*[how(c).alias(c) for c, how in merge.items()])
        return merged.select(schema.fieldNames())


# --- the jobs -----------------------------------------------------------------

DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("raw", T.BinaryType()),
])


def decode_feed(run: FeedRun) -> DataFrame:
    """Append decoded posts to the post sink and rejected records, with their
    reason, to the rejects sink, from one pass over the feed."""
    run.run("decode", {"posts": fd.accepted, "rejects": fd.rejected})
    return run.rows("posts", DECODED_SCHEMA)


def feed_rejects(run: FeedRun) -> DataFrame:
    decode_feed(run)
    return run.rows("rejects", REJECTS_SCHEMA)


AUDIT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("batch_no", T.LongType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_decoded", T.LongType()),
    T.StructField("n_rejected", T.LongType()), T.StructField("n_null_text", T.LongType()),
    T.StructField("first_offset", T.LongType()), T.StructField("last_offset", T.LongType()),
])


def batch_audit(run: FeedRun, size: int = fd.BATCH_SIZE) -> DataFrame:
    ok = F.col("reason").isNull()

    def count(records: DataFrame) -> DataFrame:
        return records.groupBy("partition", fd.batch_no(size).alias("batch_no")).agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(ok).alias("n_decoded"),
            F.count_if(~ok).alias("n_rejected"),
            F.count_if(ok & F.col("text").isNull()).alias("n_null_text"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"))

    return run.totals("audit", AUDIT_SCHEMA, count, {
        "n_records": F.sum, "n_decoded": F.sum, "n_rejected": F.sum, "n_null_text": F.sum,
        "first_offset": F.min, "last_offset": F.max})


def _texts(records: DataFrame) -> DataFrame:
    return fd.accepted(records).where(F.col("text").isNotNull())


COUNT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("batch_no", T.LongType()),
    T.StructField("report", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("n", T.LongType()),
])


def batch_report(run: FeedRun, lex: Lexicons, size: int = fd.BATCH_SIZE, k: int = 5) -> DataFrame:
    """Per fixed-size batch: hashtag and mention counts (top ``k`` kept) and
    posts per sentiment label, counted together."""
    text = F.col("text")
    entries = F.concat(
        F.transform(F.coalesce(hashtags(text), F.array()), lambda t: F.struct(F.lit("hashtag").alias("report"), t.alias("item"))),
        F.transform(F.coalesce(mentions(text), F.array()), lambda t: F.struct(F.lit("mention").alias("report"), t.alias("item"))),
        F.when(text.isNotNull(), F.array(F.struct(F.lit("sentiment").alias("report"), F.col("sentiment").alias("item"))))
        .otherwise(F.array().cast("array<struct<report:string,item:string>>")))

    def count(records: DataFrame) -> DataFrame:
        return (add_standard_tokens(_texts(records), "text", lex, scored=True)
                .select("partition", fd.batch_no(size).alias("batch_no"), F.explode(entries).alias("e"))
                .groupBy("partition", "batch_no", F.col("e.report").alias("report"), F.col("e.item").alias("item"))
                .agg(F.count(F.lit(1)).alias("n")))

    final = run.totals("report_counts", COUNT_SCHEMA, count, {"n": F.sum})
    ranked = ent.ranked_within(final, ["partition", "batch_no", "report"], "item", None)
    return (ranked.where((F.col("report") == "sentiment") | (F.col("rank") <= k))
            .select("partition", "batch_no", "report", F.col("rank").cast("int").alias("rank"), "item", "n"))


WORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("batch_no", T.LongType()),
    T.StructField("sentiment", T.StringType()), T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])


def batch_top_words(run: FeedRun, lex: Lexicons, size: int = fd.BATCH_SIZE, k: int = 5) -> DataFrame:
    def count(records: DataFrame) -> DataFrame:
        return (add_standard_tokens(_texts(records), "text", lex, scored=True, keywords="words")
                .select("partition", fd.batch_no(size).alias("batch_no"), "sentiment",
                        F.explode_outer("words").alias("word"))
                .where(F.col("word").isNotNull())
                .groupBy("partition", "batch_no", "sentiment", "word").agg(F.count(F.lit(1)).alias("n")))

    final = run.totals("word_counts", WORD_SCHEMA, count, {"n": F.sum})
    return (ent.ranked_within(final, ["partition", "batch_no", "sentiment"], "word", k)
            .select("partition", "batch_no", "sentiment", F.col("rank").cast("int").alias("rank"), "word", "n"))


HOUR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("negative", T.LongType()),
    T.StructField("positive", T.LongType()), T.StructField("neutral", T.LongType()),
])


def sentiment_by_hour(run: FeedRun, lex: Lexicons) -> DataFrame:
    """Label counts per hourly event-time window (epoch-aligned, so UTC)."""
    labels = ["Negative", "Positive", "Neutral"]

    def count(records: DataFrame) -> DataFrame:
        return (add_standard_tokens(_texts(records), "text", lex, scored=True)
                .groupBy(F.window("timestamp", "1 hour").start.alias("window_start"))
                .agg(*[F.count_if(F.col("sentiment") == name).alias(name.lower()) for name in labels]))

    return run.totals("sentiment_by_hour", HOUR_SCHEMA, count, {name.lower(): F.sum for name in labels})


DEDUP_SCHEMA = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("n_copies", T.LongType()),
])


def dedup_texts(run: FeedRun) -> DataFrame:
    """One row per distinct text: its earliest copy (timestamp, then
    partition, then offset) and the number of copies."""
    first = F.struct("timestamp", "partition", "offset")
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("first", T.StructType(
        [DEDUP_SCHEMA["timestamp"], DEDUP_SCHEMA["partition"], DEDUP_SCHEMA["offset"]])), DEDUP_SCHEMA["n_copies"]])

    def count(records: DataFrame) -> DataFrame:
        return _texts(records).groupBy("text").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("n_copies"))

    return (run.totals("dedup_texts", schema, count, {"first": F.min, "n_copies": F.sum})
            .select("text", "first.partition", "first.offset", "first.timestamp", "n_copies"))


TAG_TOTAL_SCHEMA = T.StructType([T.StructField("hashtag", T.StringType()), T.StructField("n", T.LongType())])


def hashtag_totals(run: FeedRun) -> DataFrame:
    def count(records: DataFrame) -> DataFrame:
        return (_texts(records).select(F.explode(hashtags(F.col("text"))).alias("hashtag"))
                .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))

    return run.totals("hashtag_totals", TAG_TOTAL_SCHEMA, count, {"n": F.sum})


TAG_HOUR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("hashtag", T.StringType()),
    T.StructField("n", T.LongType()),
])


def hashtag_by_hour(run: FeedRun) -> DataFrame:
    def count(records: DataFrame) -> DataFrame:
        tags = F.explode(F.transform(hashtags(F.col("text")), F.lower)).alias("hashtag")
        return (_texts(records).select("timestamp", tags)
                .groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "hashtag")
                .agg(F.count(F.lit(1)).alias("n")))

    return run.totals("hashtag_by_hour", TAG_HOUR_SCHEMA, count, {"n": F.sum})


MATCH_SCHEMA = T.StructType([
    *DECODED_SCHEMA.fields[:3], T.StructField("term", T.StringType()), *DECODED_SCHEMA.fields[3:],
    T.StructField("clean_text", T.StringType()), T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
])


def matching_terms(text: Column, terms: list[str]) -> Column:
    """Those of ``terms`` (lower case) that a text holds: as a whole hashtag if they start
    with '#', else as a whole word."""
    tags = [t for t in terms if t.startswith("#")]
    words = [t for t in terms if not t.startswith("#")]
    found = [F.array_intersect(F.array(*map(F.lit, wanted)), F.transform(matches, F.lower))
             for wanted, matches in ((tags, hashtags(text)), (words, extract_all(text, WORD + "+"))) if wanted]
    return F.concat(*found) if found else F.array().cast("array<string>")


def live_search(run: FeedRun, terms: list[str], lex: Lexicons) -> DataFrame:
    """Append every post that holds one of ``terms`` to a table, one row per term, cleaned
    and scored. Only matching posts are cleaned."""
    def find(records: DataFrame) -> DataFrame:
        hits = _texts(records).withColumn("terms", matching_terms(F.col("text"), terms)).where(F.size("terms") > 0)
        return (add_standard_tokens(hits, "text", lex, scored=True).withColumn("clean_text", joined(F.col("tokens")))
                .withColumn("term", F.explode_outer("terms")).select(MATCH_SCHEMA.fieldNames()))

    run.run("live_search", {"matches": find})
    return run.rows("matches", MATCH_SCHEMA)
