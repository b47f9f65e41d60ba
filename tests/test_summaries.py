"""Sentiment summaries and word pairs against plain-Python answers, the
scored export against its in-memory table, and scoring streams against the
batch answer."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

import rules as ref
from compare import as_bag, spark_rows
from postlens.plans import feed, keywords, sentiment
from postlens.plans.inputs import Inputs
from postlens.sources import feed as fd
from words import distinct_texts, load


def _labels(folder):
    w = load(folder)
    out = {}
    for pid, text in distinct_texts(folder).items():
        toks = ref.standard(text, w["stop"], w["lemma"])
        out[pid] = (ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])[3],
                    text, toks)
    return w, out


def test_top_words_by_sentiment(spark, small):
    w, labels = _labels(small)
    counts = defaultdict(Counter)
    for lab, text, _ in labels.values():
        if lab is not None:
            for word in ref.keywords(text, w["stop"]):
                counts[lab][word] += 1
    want = {(lab, i + 1, word, n) for lab, c in counts.items()
            for i, (word, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5])}
    got = {tuple(r) for r in sentiment.top_words_by_sentiment(spark, small).collect()}
    assert got == want


def test_word_cooccurrence(spark, small):
    w, labels = _labels(small)
    pairs = Counter()
    for _, _, toks in labels.values():
        if toks is not None:
            pairs.update(combinations(sorted(set(toks)), 2))
    want = {(a, b, n) for (a, b), n in pairs.items() if n >= 5}
    got = {tuple(r) for r in keywords.word_cooccurrence(spark, small).collect()}
    assert got == want


def test_lexicon_accuracy(spark, small):
    w = load(small)
    rows = duckdb.connect().execute(f"SELECT DISTINCT * FROM read_parquet('{small}/archive_rows.parquet')").fetchall()
    want = Counter()
    for polarity, _, _, _, _, text in rows:
        toks = ref.standard(text, w["stop"], w["lemma"])
        want[(polarity, ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])[3])] += 1
    got = {(r.polarity, r.sentiment): r.n for r in sentiment.lexicon_accuracy(spark, small).collect()}
    assert got == dict(want)


def test_scored_export_round_trip_and_summaries(spark, small, scratch_dir):
    inputs = Inputs(spark, small)
    table = sentiment.scored_post_table(inputs)
    exported = sentiment.scored_posts_export(spark, small, out=scratch_dir)
    assert as_bag(spark_rows(exported)) == as_bag(spark_rows(table))
    rows = table.collect()
    hours = defaultdict(Counter)
    for r in rows:
        hours[r.created_at.strftime("%Y/%m/%d %H")][r.sentiment] += 1
    got = {r.hour: (r.negative, r.positive, r.neutral) for r in sentiment.sentiment_by_hour(spark, small).collect()}
    assert got == {h: (c["Negative"], c["Positive"], c["Neutral"]) for h, c in hours.items()}
    places = Counter()
    for r in rows:
        place = ref.standard_noise(r.location).strip()
        if place not in ("not specified", ""):
            places[(place, r.sentiment)] += 1
    got = {(r.place, r.sentiment): r.n for r in sentiment.sentiment_by_location(spark, small).collect()}
    assert got == dict(places)


def test_stemmed_lexicon_means(spark, small):
    from postlens.functions.stemmer import stem_word
    lex = spark.read.parquet(f"{small}/lexicon.parquet")
    stems = {r.token: r.stem for r in lex.select("token", stem_word(F.col("token")).alias("stem")).collect()}
    groups = defaultdict(list)
    for r in lex.collect():
        groups[stems[r.token]].append(r)
    got = {r.stem: r for r in sentiment.stemmed_lexicon(spark, small).collect()}
    assert set(got) == set(groups)
    for stem, members in groups.items():
        vals = [float(m.valence) for m in members if m.valence is not None]
        assert got[stem].n_tokens == len(members)
        assert got[stem].valence == (pytest.approx(sum(vals) / len(vals)) if vals else None)


@pytest.fixture(scope="module")
def batch_feed(spark, request):
    folder = request.getfixturevalue("small")
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet")
    posts = fd.accepted(fd.decoded(fd.distinct_records(raw))).where("text IS NOT NULL")
    return folder, posts


def test_stream_sentiment_by_hour_equals_batch(spark, batch_feed, scratch_dir):
    from postlens.operators.cleaning import add_standard_tokens
    from postlens.operators.sentiment import score_tokens
    folder, posts = batch_feed
    lex = Inputs(spark, folder).lex
    scored = score_tokens(add_standard_tokens(posts, "text", lex), "tokens", lex)
    want = (scored.groupBy(F.window("timestamp", "1 hour").start.alias("w"))
            .agg(*[F.count_if(F.col("sentiment") == lab) for lab in ("Negative", "Positive", "Neutral")]))
    got = feed.stream_sentiment_by_hour(spark, folder, work=scratch_dir)
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_stream_top_words_equals_batch(spark, batch_feed, scratch_dir):
    from postlens.operators import entities as ent
    from postlens.operators.cleaning import add_standard_tokens, keyword_tokens
    from postlens.operators.sentiment import score_tokens
    folder, posts = batch_feed
    lex = Inputs(spark, folder).lex
    scored = score_tokens(add_standard_tokens(posts, "text", lex), "tokens", lex)
    counts = (scored.select("partition", fd.batch_no().alias("batch_no"), "sentiment",
                            F.explode(keyword_tokens(F.col("text"), lex)).alias("word"))
              .groupBy("partition", "batch_no", "sentiment", "word").agg(F.count(F.lit(1)).alias("n")))
    want = ent.ranked_within(counts, ["partition", "batch_no", "sentiment"], "word", 5).select(
        "partition", "batch_no", "sentiment", F.col("rank").cast("int"), "word", "n")
    got = feed.stream_batch_top_words(spark, folder, work=scratch_dir)
    assert as_bag(spark_rows(got)) == as_bag(spark_rows(want))


def test_stream_batch_report_equals_batch(spark, batch_feed, scratch_dir):
    import regex as re
    folder, _ = batch_feed
    raw = spark.read.parquet(f"{folder}/feed_messages.parquet")
    posts = fd.accepted(fd.decoded(fd.distinct_records(raw))).collect()
    w = load(folder)
    counts = defaultdict(Counter)
    for p in posts:
        key = (p.partition, p.offset // 10_000)
        for tag in re.findall(r"#[\p{L}\p{Nd}_]+", p.text or ""):
            counts[key + ("hashtag",)][tag] += 1
        for m in re.findall(r"@[\p{L}\p{Nd}_]+", p.text or ""):
            counts[key + ("mention",)][m] += 1
        if p.text is not None:
            toks = ref.standard(p.text, w["stop"], w["lemma"])
            lab = ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])[3]
            counts[key + ("sentiment",)][lab] += 1
    want = set()
    for (part, batch, report), c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))
        if report != "sentiment":
            ranked = ranked[:5]
        want |= {(part, batch, report, i + 1, item, n) for i, (item, n) in enumerate(ranked)}
    got = {tuple(r) for r in feed.stream_batch_report(spark, folder, work=scratch_dir).collect()}
    assert got == want


def test_stemmed_scores_match_plain_python(spark, small):
    from decimal import Decimal

    from postlens.functions.stemmer import stem_word
    from postlens.plans import cleaning
    w = load(small)
    tables = spark.read.parquet(f"{small}/lexicon.parquet").select("token").unionByName(
        spark.read.parquet(f"{small}/modifiers.parquet").select("token"))
    stem_of = {r.token: r.s for r in tables.select("token", stem_word(F.col("token")).alias("s")).collect()}

    def by_stem(d):
        groups = defaultdict(list)
        for k, v in d.items():
            groups[stem_of[k]].append(v)
        return {s: (sum(v) / len(v)).quantize(Decimal(1).scaleb(-18)) for s, v in groups.items()}
    val, pol = by_stem(w["valence"]), by_stem(w["polarity"])
    boost = {stem_of[k]: v for k, v in w["boost"].items()}
    inten = {stem_of[k]: v for k, v in w["intensity"].items()}
    neg = {stem_of[k] for k in w["negators"]}
    tokens = {r.post_id: r.tokens for r in cleaning.clean_stemmed(spark, small).collect()}
    got = {r.post_id: r for r in sentiment.stemmed_sentiment_scores(spark, small).collect()}
    for pid, toks in tokens.items():
        v, p, mean, lab = ref.scores(toks, val, pol, boost, inten, neg)
        r = got[pid]
        assert r.sentiment == lab
        if v is not None:
            assert (r.valence_score, r.polarity_score) == (float(v), float(p))


def test_hashtag_sentiment(spark, small):
    import regex as re
    _, labels = _labels(small)
    counts, sums = defaultdict(Counter), defaultdict(list)
    w = load(small)
    for lab, text, toks in labels.values():
        if lab is None:
            continue
        score = ref.scores(toks, w["valence"], w["polarity"], w["boost"], w["intensity"], w["negators"])[2]
        for tag in {t.lower() for t in re.findall(r"#[\p{L}\p{Nd}_]+", text)}:
            counts[tag][lab] += 1
            sums[tag].append(float(score))
    got = {r.hashtag: r for r in sentiment.hashtag_sentiment(spark, small).collect()}
    assert set(got) == set(counts)
    for tag, c in counts.items():
        r = got[tag]
        assert (r.positive, r.negative, r.neutral) == (c["Positive"], c["Negative"], c["Neutral"])
        assert r.mean_score == pytest.approx(sum(sums[tag]) / len(sums[tag]))
