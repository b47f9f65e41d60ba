"""Feed decoding and the streaming jobs: reasons, batch equality, restarts."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_bag, diff, spark_rows
from postlens.operators.entities import hashtag_counts
from postlens.plans import feed
from postlens.sources import feed as fd
from postlens.sources.feed import FEED_SCHEMA
from postlens.streaming import feed_jobs as jobs
from postlens.streaming.feed_jobs import FeedRun
from postlens.streaming.seen_offsets import BLOCK, SeenOffsets


def _records(spark, values):
    ts = datetime(2026, 3, 1, 12, 0, 0)
    rows = [("public_posts", 0, i, ts, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_reasons(spark):
    # Made-up message bodies covering each outcome.
    values = [None, b"", b"\xe9t\xe9", b'{"text": "cut', b"[1, 2]", b'{"text": 5}', b'{"text": true}',
              b'{"text": "caf\\u00e9"}', b"{}", b'{"text": null}', b'{"TEXT": "x", "a": 1}',
              b'  {"text": "  two  spaces "}  ', b'{"text": "a"} trailing', b'"just a string"']
    got = [(r.reason, r.text) for r in fd.decoded(_records(spark, values)).orderBy("offset").collect()]
    assert got == [
        ("null_value", None), ("empty_value", None), ("invalid_utf8", None), ("invalid_json", None),
        ("not_object", None), ("text_not_string", None), ("text_not_string", None),
        (None, "café"), (None, None), (None, None), (None, None), (None, "  two  spaces "),
        ("invalid_json", None), ("not_object", None)]


def test_exactly_one_json_value(spark):
    # Made-up message bodies: several values, rubbish after one, repeated keys.
    cases = {b'{"text":"a"}{"text":"b"}': "invalid_json", b'{"text":"a"} junk}': "invalid_json",
             b"[1] [2]": "invalid_json", b"1] [2": "invalid_json", b'{"text":"a"},{"text":"b"}': "invalid_json",
             b'{"text":"a"}]': "invalid_json", b'{"t":1}}': "invalid_json", b'1,"x":2': "invalid_json",
             b" ": "invalid_json", b"[1]": "not_object", b"null": "not_object", b"7": "not_object",
             b'{"a":1,"a":2,"text":"x"}': None}
    decoded = fd.decoded(_records(spark, [*cases])).orderBy("offset")
    assert [r.reason for r in decoded.collect()] == [*cases.values()]
    assert fd.accepted(decoded).first().text == "x"
    assert fd.rejected(decoded).count() == len(cases) - 1


def test_what_is_almost_json_is_rejected(spark):
    # made-up message bodies
    values = [b"{'text':'a'}", b'{"text":"a","x":NaN}', b'{"text":Infinity}', b'{"text":"a","x":-Infinity}',
              b'{text:"a"}', b'{"text":"it\'s NaN"}']
    decoded = fd.decoded(_records(spark, values)).orderBy("offset")
    assert [r.reason for r in decoded.collect()] == ["invalid_json"] * 5 + [None]


def test_unreadable_sink_is_an_error(spark, small, scratch_dir):
    run = FeedRun(spark, f"{small}/feed_messages.parquet", scratch_dir)
    schema = fd.FEED_SCHEMA
    assert run.rows("never_written", schema).count() == 0
    path = run.sink("broken")
    os.makedirs(path)
    with open(f"{path}/part-0.parquet", "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception):
        run.rows("broken", schema).collect()


def _batch_decoded(spark, folder):
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet")
    return fd.decoded(fd.distinct_records(raw))


def test_stream_equals_batch(spark, medium, scratch_dir):
    got = feed.feed_decode(spark, medium, work=scratch_dir)
    want = fd.accepted(_batch_decoded(spark, medium))
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))
    rejects = feed.feed_rejects(spark, medium, work=scratch_dir)
    want_rej = fd.rejected(_batch_decoded(spark, medium))
    assert as_bag(spark_rows(rejects)) == as_bag(spark_rows(want_rej))
    distinct = spark.read.parquet(f"{medium}/feed_messages.parquet").select(*fd.RECORD_KEY).distinct().count()
    assert got.count() + rejects.count() == distinct


def _split_feed(spark, folder, target, parts=3):
    """Write the feed as several files, oldest offsets first, so a stream sees
    several micro-batches; repeated records stay repeated."""
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet")
    bucket = F.ntile(parts).over(Window.orderBy("partition", "offset"))
    tagged = raw.withColumn("_part", bucket)
    for i in range(1, parts + 1):
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/part{i}")
    return [f"{target}/part{i}" for i in range(1, parts + 1)]


def _stage(spark, parts, source, upto):
    for p in parts[:upto]:
        name = os.path.basename(p)
        if not os.path.exists(f"{source}/{name}.parquet"):
            files = [f for f in os.listdir(p) if f.endswith(".parquet")]
            os.link(f"{p}/{files[0]}", f"{source}/{name}.parquet")


def test_restart_neither_loses_nor_repeats(spark, medium, scratch_dir):
    parts = _split_feed(spark, medium, f"{scratch_dir}/parts")
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    work = f"{scratch_dir}/work"
    _stage(spark, parts, source, 2)
    first = FeedRun(spark, source, work, max_files_per_trigger=1)
    jobs.hashtag_totals(first)
    jobs.batch_audit(first)
    _stage(spark, parts, source, 3)
    again = FeedRun(spark, source, work, max_files_per_trigger=1)
    totals = jobs.hashtag_totals(again)
    audit = jobs.batch_audit(again)
    # a replay of a finished run changes nothing
    totals_again = jobs.hashtag_totals(FeedRun(spark, source, work, max_files_per_trigger=1))
    decoded = fd.accepted(_batch_decoded(spark, medium))
    want = hashtag_counts(decoded, text="text")
    assert as_bag(spark_rows(totals)) == as_bag(spark_rows(want)), diff(as_bag(spark_rows(totals)), as_bag(spark_rows(want)))
    assert as_bag(spark_rows(totals_again)) == as_bag(spark_rows(want))
    a = audit.agg(F.sum("n_records"), F.sum("n_decoded"), F.sum("n_rejected")).first()
    assert a[1] + a[2] == a[0] == spark.read.parquet(f"{medium}/feed_messages.parquet").select(*fd.RECORD_KEY).distinct().count()


def test_windowed_counts_equal_batch(spark, medium, scratch_dir):
    got = feed.stream_hashtag_by_hour(spark, medium, work=scratch_dir)
    posts = fd.accepted(_batch_decoded(spark, medium))
    from postlens.functions.text import hashtags
    want = (posts.select(F.window("timestamp", "1 hour").start.alias("w"),
                         F.explode(F.transform(hashtags(F.col("text")), F.lower)).alias("h"))
            .groupBy("w", "h").count())
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_dedup_keeps_earliest_copy(spark, medium, scratch_dir):
    got = {r.text: r for r in feed.feed_dedup_stream(spark, medium, work=scratch_dir).collect()}
    posts = fd.accepted(_batch_decoded(spark, medium)).where("text IS NOT NULL").collect()
    best = {}
    for p in posts:
        key = (p.timestamp, p.partition, p.offset)
        if p.text not in best or key < best[p.text][0]:
            best[p.text] = (key, 0)
    counts = {}
    for p in posts:
        counts[p.text] = counts.get(p.text, 0) + 1
    assert set(got) == set(best)
    for text, (key, _) in best.items():
        r = got[text]
        assert (r.timestamp, r.partition, r.offset) == key and r.n_copies == counts[text]


@pytest.mark.parametrize("report", ["hashtag", "mention"])
def test_batch_report_top_five(spark, medium, scratch_dir, report):
    got = feed.stream_batch_report(spark, medium, work=scratch_dir).where(F.col("report") == report)
    assert got.groupBy("partition", "batch_no").count().where("count > 5").count() == 0
    assert got.where("rank < 1").count() == 0


def test_seen_offsets_are_merged_ranges(spark, scratch_dir):
    # offsets made up for the test: even ones first, then everything with repeats
    def records(offsets):
        return spark.createDataFrame([("t", 0, k, datetime(2026, 3, 1), None, b"{}") for k in offsets], FEED_SCHEMA)

    def step(batch_id, offsets):
        seen = SeenOffsets(f"{scratch_dir}/seen", batch_id)
        fresh = seen.unseen(records(offsets)).persist()
        seen.remember(fresh)
        return sorted(r.offset for r in fresh.collect())

    def kept(batch_id):
        return [tuple(r) for row in SeenOffsets(f"{scratch_dir}/seen", batch_id).ranges(spark).orderBy("block").collect()
                for r in row.ranges]
    assert step(0, [0, 2, 4, 4, 9]) == [0, 2, 4, 9] and kept(1) == [(0, 0), (2, 2), (4, 4), (9, 9)]
    for _ in range(2):  # a repeated micro-batch finds the same state
        assert step(1, range(6)) == [1, 3, 5] and kept(2) == [(0, 5), (9, 9)]
    edge = BLOCK - 1
    assert step(2, [5, 6, 7, 8, edge, BLOCK]) == [6, 7, 8, edge, BLOCK]
    assert kept(3) == [(0, 9), (edge, edge), (BLOCK, BLOCK)]


def test_repeated_records_count_once_across_files(spark, medium, scratch_dir):
    source = f"{scratch_dir}/source"
    os.makedirs(source)
    feed_rows = spark.read.parquet(f"{medium}/feed_messages.parquet")
    for k in range(2):  # the second dump repeats the first
        feed_rows.coalesce(1).write.parquet(f"{scratch_dir}/dump{k}")
        name = next(f for f in os.listdir(f"{scratch_dir}/dump{k}") if f.endswith(".parquet"))
        os.link(f"{scratch_dir}/dump{k}/{name}", f"{source}/dump{k}.parquet")
    totals = jobs.hashtag_totals(FeedRun(spark, source, f"{scratch_dir}/work", max_files_per_trigger=1))
    want = hashtag_counts(fd.accepted(_batch_decoded(spark, medium)), text="text")
    assert as_bag(spark_rows(totals)) == as_bag(spark_rows(want))
