"""Decoding of message-feed records (``topic, partition, offset, timestamp,
key, value``) into posts, with a reason for every record that cannot be used.

The same column expressions serve the batch reader and the stream, so a
stream's final result equals the batch answer. Parsing uses Spark's native JSON
parser with a declared schema, so other keys are ignored, repeated ones too.

A record is accepted when its value is non-empty valid UTF-8 holding exactly
one JSON object whose key "text" (exact case) is a string, null or absent.
Otherwise the first reason that applies is reported:
null_value, empty_value, invalid_utf8, invalid_json, not_object, text_not_string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
RECORD_KEY = ["topic", "partition", "offset"]
BATCH_SIZE = 10_000
# Spark's reader also takes single quotes, NaN and infinities, which are no JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped(body: Column) -> tuple[Column, Column]:
    """The body as the only element of an array and as the only value of an object:
    it is one complete JSON value exactly if both parse and the array has one element."""
    return F.concat(F.lit("["), body, F.lit("]")), F.concat(F.lit('{"v":'), body, F.lit("}"))


def decoded(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and ``text`` to feed records."""
    body = F.col("value").cast("string")
    listed, named = _wrapped(body)
    message = F.from_json(named, "v struct<text: variant>", STRICT_JSON)["v"]
    is_object = message.isNotNull() & (F.size(F.from_json(listed, "array<struct<text: variant>>", STRICT_JSON)) == 1)
    elements = F.try_variant_get(F.try_parse_json(listed), "$", "array<variant>")
    is_value = F.try_parse_json(named).isNotNull() & (F.size(elements) == 1)
    text_kind = F.schema_of_variant(message["text"])
    no = F.lit(False)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.length(F.col("value")) == 0, "empty_value")
              .when(~F.is_valid_utf8(body), "invalid_utf8")
              .when(F.coalesce(is_object, no), F.when(~text_kind.isin("STRING", "VOID"), "text_not_string"))
              .when(F.coalesce(is_value, no), "not_object")
              .otherwise("invalid_json"))
    return (records.withColumn("reason", reason)
            .withColumn("text", F.when(F.col("reason").isNull(),
                                       F.try_variant_get(message["text"], "$", "string"))))


def accepted(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "timestamp", "text"))


def rejected(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", F.col("value").alias("raw")))


def batch_no(size: int = BATCH_SIZE) -> Column:
    """Fixed-size batch of a record within its partition: floor(offset / size)."""
    return F.floor(F.col("offset") / F.lit(size)).cast("long")


def distinct_records(records: DataFrame) -> DataFrame:
    """A record repeated in overlapping dumps counts once."""
    return records.dropDuplicates(RECORD_KEY)
