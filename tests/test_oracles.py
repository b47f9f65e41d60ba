"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import as_bag, diff, duck, spark_rows
from postlens.plans import activity, archive, cleaning, entities, feed, unified

CASES = [
    ("hashtag_counts", entities.hashtag_counts, entities.HASHTAG_COUNTS_SQL),
    ("top_hashtags", entities.top_hashtags, entities.TOP_HASHTAGS_SQL),
    ("mention_counts", entities.mention_counts, entities.MENTION_COUNTS_SQL),
    ("top_mentions", entities.top_mentions, entities.TOP_MENTIONS_SQL),
    ("mention_edges", entities.mention_edges, entities.MENTION_EDGES_SQL),
    ("hashtag_cooccurrence", entities.hashtag_cooccurrence, entities.HASHTAG_COOCCURRENCE_SQL),
    ("search_term_overlap", activity.search_term_overlap, activity.SEARCH_TERM_OVERLAP_SQL),
    ("author_activity", activity.author_activity, activity.AUTHOR_ACTIVITY_SQL),
    ("term_daily_volume", activity.term_daily_volume, activity.TERM_DAILY_VOLUME_SQL),
    ("top_reposted", activity.top_reposted, activity.TOP_REPOSTED_SQL),
    ("clean_ingest", cleaning.clean_ingest, cleaning.CLEAN_INGEST_SQL),
    ("archive_daily_labels", archive.archive_daily_labels, archive.ARCHIVE_DAILY_LABELS_SQL),
    ("hashtag_trends_by_day", entities.hashtag_trends_by_day, entities.HASHTAG_TRENDS_BY_DAY_SQL),
    ("hashtag_bursts", entities.hashtag_bursts, entities.HASHTAG_BURSTS_SQL),
    ("search_ingest", activity.search_ingest, activity.SEARCH_INGEST_SQL),
    ("kpi_summary", activity.kpi_summary, activity.KPI_SUMMARY_SQL),
    ("posts_by_location", activity.posts_by_location, activity.POSTS_BY_LOCATION_SQL),
    ("posts_per_day", activity.posts_per_day, activity.POSTS_PER_DAY_SQL),
    ("related_hashtags", entities.related_hashtags, activity.RELATED_HASHTAGS_SQL),
    ("related_mentions", entities.related_mentions, activity.RELATED_MENTIONS_SQL),
    ("feed_decode", feed.feed_decode, feed.FEED_DECODE_SQL),
    ("feed_rejects", feed.feed_rejects, feed.FEED_REJECTS_SQL),
    ("stream_hashtag_totals", feed.stream_hashtag_totals, feed.STREAM_HASHTAG_TOTALS_SQL),
    ("stream_hashtag_by_hour", feed.stream_hashtag_by_hour, feed.STREAM_HASHTAG_BY_HOUR_SQL),
    ("stream_batch_audit", feed.stream_batch_audit, feed.STREAM_BATCH_AUDIT_SQL),
    ("feed_dedup_stream", feed.feed_dedup_stream, feed.FEED_DEDUP_STREAM_SQL),
    ("post_snapshot_upsert", activity.post_snapshot_upsert, activity.POST_SNAPSHOT_UPSERT_SQL),
    ("unified_posts", unified.unified_posts, unified.UNIFIED_POSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = as_bag(spark_rows(job(spark, folder)), 6)
    want = as_bag(duck(folder).execute(sql).fetchall(), 6)
    assert got == want, diff(got, want)
