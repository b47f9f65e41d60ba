"""Physical plans: scans read only needed columns, filters reach the scan,
no Python evaluation in the jobs that are pure expressions, rankings trim
per task before the shuffle."""

from __future__ import annotations

import re

import pytest

from postlens.plans import activity, cleaning, entities, keywords, sentiment


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    spark.conf.set("spark.sql.maxPlanStringLength", str(1 << 30))
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize("job,columns", [
    (entities.hashtag_counts, {"post_id", "full_text"}),
    (entities.top_mentions, {"post_id", "full_text"}),
    (activity.term_daily_volume, {"search_term", "post_id", "created_at", "user"}),
    (cleaning.clean_ingest, {"post_id", "full_text"}),
])
def test_scans_read_only_needed_columns(spark, small, job, columns):
    schemas = _read_schemas(_plan(job(spark, small)))
    assert schemas
    for schema in schemas:
        names = set(re.findall(r"(\w+):", schema.removeprefix("struct<")))
        assert names <= columns | {"location", "screen_name"}, schema


def test_post_table_filters_reach_the_scan(spark, small):
    plan = _plan(activity.kpi_summary(spark, small))
    assert "PushedFilters: [IsNotNull(lang), In(search_term" in plan


@pytest.mark.parametrize("job", [
    entities.hashtag_counts, cleaning.clean_standard, cleaning.clean_stemmed, cleaning.clean_keywords,
    sentiment.sentiment_scores, sentiment.top_words_by_sentiment, keywords.word_cooccurrence])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_per_group_trims_before_the_shuffle(spark, small):
    plan = _plan(sentiment.top_words_by_sentiment(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_a_per_task_top_k(spark, small):
    plan = _plan(entities.top_hashtags(spark, small))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_counts_aggregate_before_the_shuffle(spark, small):
    plan = _plan(entities.hashtag_counts(spark, small))
    assert "partial_count" in plan


def test_word_lookups_are_hash_sets(spark, small):
    plan = cleaning.clean_standard(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()


@pytest.mark.parametrize("job,marker", [
    (sentiment.top_words_by_sentiment, "won't"),
    (sentiment.sentiment_tokens, "aggregate(transform("),
    (keywords.word_cooccurrence, "#[\\p{L}\\p{Nd}_]*"),
])
def test_text_chains_are_evaluated_once(spark, small, job, marker):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(marker) <= 1
