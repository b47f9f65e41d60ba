"""Publishing rows as JSON messages, one per row.

A message is keyed by the row id and carries ``{"text": ...}`` as UTF-8 JSON;
a missing text is published as ``null`` rather than dropped. Messages go to a
Kafka topic when a broker is given, else to a folder as Kafka-shaped records
(key, value) that the feed readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_messages(rows: DataFrame, key: str = "id", text: str = "text") -> DataFrame:
    """(id, value): the JSON message body for each row."""
    body = F.to_json(F.struct(F.col(text).alias("text")), {"ignoreNullFields": "false"})
    return rows.select(F.col(key).alias("id"), body.alias("value"))


def publish_to_folder(messages: DataFrame, folder: str) -> None:
    (messages.select(F.col("id").cast("string").alias("key"), "value")
     .write.mode("overwrite").parquet(folder))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    (messages.select(F.col("id").cast("string").alias("key"), "value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def read_folder_messages(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select(F.col("key").cast("long").alias("id"), "value")
