"""The clean post table and the activity figures, checked with pandas."""

from __future__ import annotations

from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

import rules as ref
from compare import as_bag, spark_rows
from postlens.operators.posts import DEFAULT_TERMS, parse_terms
from postlens.plans import activity, entities
from postlens.plans.inputs import Inputs


def _pandas_post_table(folder, cap=100_000):
    raw = duckdb.connect().execute(
        f"SELECT post_id, search_term, full_text, lang, source, source_url, created_at, "
        f"\"user\".location AS place, \"user\".screen_name AS user_name, retweet_count, favorite_count, "
        f"retweeted_status IS NULL AS original FROM read_parquet('{folder}/raw_posts.parquet')").df()
    terms = parse_terms(DEFAULT_TERMS)
    rows = raw[raw.search_term.isin(terms) & (raw.lang == "en") & raw.original & raw.full_text.notna()]
    keep = []
    for _, g in rows.groupby("search_term"):
        posts = g[["post_id", "created_at"]].drop_duplicates().sort_values(
            ["created_at", "post_id"], ascending=False).head(cap)
        keep.append(g[g.post_id.isin(posts.post_id)])
    rows = pd.concat(keep)
    flat = pd.DataFrame({
        "post_id": rows.post_id, "text": rows.full_text.map(ref.ingest), "source": rows.source,
        "url": rows.source_url, "created_at": rows.created_at,
        "location": rows.place.map(lambda v: "Not specified" if v is None or v == "" else v.lower()),
        "user_name": rows.user_name, "retweets": rows.retweet_count, "favourites": rows.favorite_count})
    cols = ["text", "source", "url", "created_at", "location", "user_name", "retweets", "favourites"]
    return flat.groupby(cols, dropna=False, as_index=False).post_id.min()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_post_table(spark, request, which):
    folder = request.getfixturevalue(which)
    want = _pandas_post_table(folder)
    got = Inputs(spark, folder).post_table().toPandas()
    cols = ["post_id", "text", "source", "url", "location", "user_name", "retweets", "favourites"]
    def key(df):
        return Counter(map(tuple, df[cols].astype(object).where(df[cols].notna(), None).values.tolist()))
    assert key(got) == key(want)


def test_post_table_csv_round_trip(spark, small, scratch_dir):
    got = activity.search_ingest(spark, small, out=f"{scratch_dir}/posts")
    want = Inputs(spark, small).post_table()
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_kpis(spark, small):
    want = _pandas_post_table(small)
    k = activity.kpi_summary(spark, small).first()
    per_author = want.groupby("user_name").text.nunique()
    assert k.n_posts == len(want) and k.n_authors == want.user_name.nunique()
    assert k.avg_texts_per_author == pytest.approx(per_author.sum() / len(per_author))
    loc = {r.location: r.n_texts for r in activity.posts_by_location(spark, small).collect()}
    assert loc == want.groupby("location").text.nunique().to_dict()
    often = activity.posts_by_location(spark, small, above=2).collect()
    assert {r.location: r.n_texts for r in often} == {place: n for place, n in loc.items() if n >= 3}


def test_related_hashtags_small_ratio_and_exclusion(spark, small):
    rows = entities.related_hashtags(spark, small).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.hashtag not in ("#heatwave", "#flu") for r in rows)
    assert all(r.ratio >= 1 for r in rows)


def test_snapshot_upsert_laws(spark, small, scratch_dir):
    from postlens.operators import posts as ops
    from postlens.operators.snapshots import merge_increment
    raw = Inputs(spark, small).raw
    by_day = activity.post_snapshot_upsert(spark, small, out=f"{scratch_dir}/a")
    once = ops.snapshot_view(ops.snapshot_rows(raw))
    assert as_bag(spark_rows(by_day)) == as_bag(spark_rows(once))
    # merging an increment again changes nothing
    first_day = raw.where(F.to_date("fetched_at") == F.lit("2026-03-01"))
    merge_increment(spark, ops.snapshot_rows(first_day), f"{scratch_dir}/a")
    again = ops.snapshot_view(spark.read.parquet(f"{scratch_dir}/a"))
    assert as_bag(spark_rows(again)) == as_bag(spark_rows(once))


def test_late_fetches_rewrite_each_day_once(spark, scratch_dir, monkeypatch):
    from postlens.operators import posts as ops, snapshots
    # a post a day, fetched again on every later day
    raw = spark.sql("""
        SELECT c AS post_id, timestamp_seconds(86400 * f + 60) AS fetched_at, timestamp_seconds(86400 * c) AS created_at,
               struct('ann' AS screen_name) AS user, 'text' AS full_text, f AS retweet_count, c AS favorite_count,
               concat('#', f % 2) AS search_term
        FROM (SELECT id AS c FROM range(5)) JOIN (SELECT id AS f FROM range(5)) ON f >= c""")
    merged, merge = Counter(), snapshots.merge_increment

    def counted(spark, increment, path):
        if path == f"{scratch_dir}/posts":
            merged.update(r.post_id for r in increment.select("post_id").collect())
        merge(spark, increment, path)

    monkeypatch.setattr(snapshots, "merge_increment", counted)
    snapshots.upsert_increments(spark, raw, f"{scratch_dir}/posts")
    assert merged == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1}
    got = ops.snapshot_view(spark.read.parquet(f"{scratch_dir}/posts"))
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(ops.snapshot_view(ops.snapshot_rows(raw))))


def test_search_cap_keeps_newest(spark, small):
    from postlens.operators.posts import newest_per_group
    raw = Inputs(spark, small).raw.select("post_id", "search_term", "created_at")
    kept = newest_per_group(raw, "search_term", 3, salt_buckets=4)
    got = {(r.search_term, r.post_id) for r in kept.collect()}
    pdf = raw.distinct().toPandas().sort_values(["created_at", "post_id"], ascending=False)
    want = {(t, p) for t, g in pdf.groupby("search_term") for p in g.post_id.drop_duplicates().head(3)}
    assert got == want
