"""Jobs over the labelled post archive: daily volume, CSV reading and
publishing, and the classifier trained on it."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import utc_day
from postlens.operators import classifier as clf
from postlens.plans.inputs import Inputs
from postlens.session import work_folder
from postlens.sources.csv_files import read_archive_csv
from postlens.sources.messages import publish_to_folder, read_folder_messages, text_messages

# Offsets of the zone names the archive uses.
ZONE_OFFSETS = {"UTC": "+0000", "PDT": "-0700"}
_DATE = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+) (\d{4})$"

ARCHIVE_DAILY_LABELS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM archive_rows),
p AS (SELECT polarity,
             regexp_extract(date, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+) (\d{4})$', 1) AS core,
             regexp_extract(date, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+) (\d{4})$', 2) AS zone,
             regexp_extract(date, '^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+) (\d{4})$', 3) AS yr
      FROM r)
SELECT CAST(CAST(try_strptime(core || ' ' || yr, '%b %d %H:%M:%S %Y') AS TIMESTAMP)
            - CASE zone WHEN 'UTC' THEN INTERVAL 0 HOUR WHEN 'PDT' THEN INTERVAL (-7) HOUR END AS DATE) AS day,
       polarity, count(*) AS n
FROM p GROUP BY 1, 2
"""


def archive_timestamp(date: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss zone yyyy' (zone UTC or PDT) to an instant;
    null when the text does not parse."""
    core = F.regexp_extract(date, _DATE, 1)
    zone = F.regexp_extract(date, _DATE, 2)
    year = F.regexp_extract(date, _DATE, 3)
    offset = F.lit(None).cast("string")
    for name, off in ZONE_OFFSETS.items():
        offset = F.when(zone == name, F.lit(off)).otherwise(offset)
    text = F.concat_ws(" ", core, year, offset)
    return F.when(offset.isNotNull() & (core != ""),
                  F.try_to_timestamp(text, F.lit("MMM dd HH:mm:ss yyyy Z")))


def archive_daily_labels(spark: SparkSession, folder: str) -> DataFrame:
    rows = Inputs(spark, folder).archive().distinct()
    return (rows.groupBy(utc_day(archive_timestamp(F.col("date"))).alias("day"), "polarity")
            .agg(F.count(F.lit(1)).alias("n")))


def csv_archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """The archive read from its headerless Latin-1 CSV file(s) at ``path``."""
    return read_archive_csv(spark, path)


def archive_to_feed(spark: SparkSession, csv_path: str, topic_folder: str) -> DataFrame:
    """Read the archive CSV and publish each row's text as one JSON message
    to ``topic_folder``; returns the published (id, value) records."""
    publish_to_folder(text_messages(read_archive_csv(spark, csv_path)), topic_folder)
    return read_folder_messages(spark, topic_folder)


def sentiment_classifier(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train on the archive, report held-out accuracy, save the model, and
    label every distinct searched post with text.

    Writes ``model/`` (the fitted pipeline) and ``metrics.json`` (held-out
    accuracy) under ``out`` (a fresh folder under the checkpoint root by
    default).
    """
    inputs = Inputs(spark, folder)
    path = out or work_folder(spark, "sentiment_classifier")
    train, test = clf.split(clf.labelled_rows(inputs.archive()))
    model = clf.fit(clf.with_tokens(train, "text", inputs.lex))
    model.write().overwrite().save(f"{path}/model")
    metrics = clf.accuracy(model, clf.with_tokens(test, "text", inputs.lex)).first()
    report = {"n_test": metrics["n_test"], "accuracy": metrics["accuracy"]}
    spark.createDataFrame([(json.dumps(report),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/metrics.json")
    posts = clf.with_tokens(inputs.posts.where(F.col("full_text").isNotNull()), "full_text", inputs.lex)
    return clf.predict(model, posts)
