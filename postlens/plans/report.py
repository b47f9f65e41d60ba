"""The whole search report in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import ASCII_HASHTAG, ASCII_MENTION, extract_all, utc_wall
from postlens.operators import entities as ent
from postlens.operators.posts import DEFAULT_TERMS, parse_terms
from postlens.plans.inputs import Inputs
from postlens.plans.sentiment import LABELS, SCORED_EXPORT_SCHEMA, place_label, scored_rows
from postlens.session import cut_lineage, work_folder
from postlens.sources.csv_files import write_post_table_csv, write_scored_csv

TOP_REPORTS = ["hashtag", "user"]
TIME_REPORTS = ["day", *(f"{label.lower()}_hour" for label in LABELS)]


def _entry(report: str | Column, item: Column, n: Column | int = 1) -> Column:
    return F.struct(F.lit(report).alias("report") if isinstance(report, str) else report.alias("report"),
                    item.alias("item"), F.lit(n).cast("long").alias("n"))


def _entries(terms: list[str]) -> Column:
    """What one row of the scored post table adds to every counted report."""
    used = lambda report, pattern: F.transform(F.array_distinct(extract_all(F.col("text"), pattern)),
                                               lambda item: _entry(report, item))
    place, label, written = place_label(F.col("location")), F.col("sentiment"), utc_wall(F.col("created_at"))
    hour = F.date_format(written, "yyyy/MM/dd HH")
    single = F.array(
        F.when((place != "") & (place != "not specified"), _entry(F.concat(F.lower(label), F.lit("_place")), place)),
        _entry("sentiment", label), _entry("day", F.date_format(written, "yyyy/MM/dd")),
        *(_entry(f"{name.lower()}_hour", hour, (label == name).cast("long")) for name in LABELS))
    return F.concat(F.filter(used("hashtag", ASCII_HASHTAG), lambda e: ~e["item"].isin(terms)),
                    used("user", ASCII_MENTION), F.array_compact(single))


def search_report(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS, k: int = 7,
                  texts_above: int = 20, posts_above: int = 10, out: str | None = None) -> DataFrame:
    """What an analyst reads about a search, as rows (report, rank, item, n).

    Reports: the ``k`` hashtags and users found beside the searched tags; places with over
    ``texts_above`` different texts; places with over ``posts_above`` positive, negative or
    neutral posts; posts by sentiment; posts by day; and by hour and sentiment. Days and
    hours are ranked by time, everything else by count.

    Posts are selected, cleaned and scored once, into a table that all reports read. Two
    CSV exports go to ``out`` (a fresh folder by default): ``posts``, the clean post table,
    and ``scored``.
    """
    path = out or work_folder(spark, "search_report")
    rows = cut_lineage(scored_rows(Inputs(spark, folder), terms), "scored-posts")
    write_post_table_csv(rows, f"{path}/posts")
    write_scored_csv(rows.select(SCORED_EXPORT_SCHEMA.names), f"{path}/scored")

    searched = ent.cleaned_terms(spark, parse_terms(terms))
    counted = (rows.select(F.explode_outer(_entries(searched)).alias("e")).where("e is not null")
               .groupBy("e.report", "e.item").agg(F.sum("e.n").alias("n"))
               .where(~F.endswith("report", F.lit("_place")) | (F.col("n") > posts_above)))
    places = (rows.where("location != 'Not specified'").groupBy(F.lit("location").alias("report"),
                                                                F.col("location").alias("item"))
              .agg(F.count_distinct("text").alias("n")).where(F.col("n") > texts_above))
    found = cut_lineage(counted.unionByName(places), "report-counts").withColumn(
        "_by", F.when(F.col("report").isin(TIME_REPORTS), 0).otherwise(F.col("n")))
    is_top = F.col("report").isin(TOP_REPORTS)
    return (ent.ranked_within(found.where(is_top), ["report"], "item", k, by="_by")
            .unionByName(ent.ranked_within(found.where(~is_top), ["report"], "item", None, by="_by"))
            .select("report", F.col("rank").cast("int").alias("rank"), "item", "n"))
