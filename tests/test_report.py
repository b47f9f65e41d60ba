"""Every part of the search report against the job that computes it alone."""

from __future__ import annotations

import pytest

from postlens.plans import activity, entities, sentiment
from postlens.plans.report import search_report
from postlens.sources.csv_files import read_post_table_csv, read_scored_csv


def _ranked(items, by_time=False):
    order = sorted(items, key=(lambda x: x[0]) if by_time else (lambda x: (-x[1], x[0])))
    return [(rank + 1, *item) for rank, item in enumerate(order)]


@pytest.mark.parametrize("which,above", [("medium", (20, 10)), ("odd", (1, 0))])
def test_reports_equal_their_own_jobs(spark, request, scratch_dir, which, above):
    folder = request.getfixturevalue(which)
    result = search_report(spark, folder, texts_above=above[0], posts_above=above[1], out=scratch_dir)
    assert "raw_posts" not in result._jdf.queryExecution().toString(), "reports read the scored table alone"
    got = {}
    for report, *row in sorted(map(tuple, result.collect())):
        got.setdefault(report, []).append(tuple(row))
    tags = entities.related_hashtags(spark, folder).collect()
    users = entities.related_mentions(spark, folder, skip=1).collect()
    hours = sentiment.sentiment_by_hour(spark, folder).collect()
    places = sentiment.sentiment_by_location(spark, folder, above=above[1]).collect()
    want = {
        "location": _ranked((r.location, r.n_texts) for r in activity.posts_by_location(
            spark, folder, above=above[0]).collect() if r.location != "Not specified"),
        "sentiment": _ranked(tuple(r) for r in sentiment.scored_posts_export(spark, folder).groupBy("sentiment").count().collect()),
        "day": _ranked(map(tuple, activity.posts_per_day(spark, folder).collect()), by_time=True),
    }
    for label in ("Positive", "Negative", "Neutral"):
        name = label.lower()
        want[f"{name}_hour"] = _ranked(((r.hour, r[name]) for r in hours), by_time=True)
        want[f"{name}_place"] = _ranked((r.place, r.n) for r in places if r.sentiment == label)
    assert {k: v for k, v in got.items() if k not in ("hashtag", "user")} == {k: v for k, v in want.items() if v}
    assert got["user"] == [(r.rank - 1, r.handle, r.n) for r in users], "the first rank is 'no user'"
    beside = [(r.hashtag, r.n) for r in tags if r.hashtag != "no hashtag"]
    assert [t[1:] for t in got["hashtag"]][:len(beside)] == beside and len(got["hashtag"]) == 7
    posts = read_post_table_csv(spark, f"{scratch_dir}/posts")
    assert posts.exceptAll(activity.search_ingest(spark, folder)).isEmpty() and not posts.isEmpty()
    assert read_scored_csv(spark, f"{scratch_dir}/scored", sentiment.SCORED_EXPORT_SCHEMA).count() == posts.count()


def test_skipped_ranks(spark, small):
    everything = entities.related_mentions(spark, small).collect()
    later = entities.related_mentions(spark, small, skip=2).collect()
    assert later[:5] == everything[2:] and later[0].rank == 3
