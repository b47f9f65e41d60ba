"""Kneser-Ney probabilities against direct computation, and labels without words."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from postlens.llm.toxicity import (_PAIRS, _count_labelled, _count_pairs, _count_words, fit_toxicity, kneser_ney,
                                   score_toxicity)


def test_pair_counts(spark):
    # texts made up for the test
    draw = random.Random(3)
    texts = [(" ".join(draw.choices("abc", k=draw.randrange(9))), k % 2) for k in range(40)] + [(None, 1), ("", 0)]
    want = defaultdict(lambda: [0, 0, set(), set()])
    for row, (text, toxic) in enumerate(texts):
        words = (text or "").split()
        for pair in zip([None, *words], words):
            want[pair][1 - toxic] += 1
            want[pair][3 - toxic].add(row)
    got = (spark.createDataFrame(texts, "text string, toxic int").mapInArrow(_count_pairs, _PAIRS)
           .groupBy("pair").sum("bad", "good", "bad_texts", "good_texts").collect())
    assert Counter(tuple(r)[1:] for r in got) == Counter((a, b, len(c), len(d)) for a, b, c, d in want.values())


def test_probabilities_equal_direct_computation(spark):
    # words are numbers, made up for the test: a word's beginnings are its tens and its hundreds
    draw = random.Random(5)
    words = draw.sample(range(1000, 1400), 60)
    counts = {(draw.choice(words), draw.choice(words)): (draw.choice([0, 0, 1, 2, 9]), draw.choice([0, 1, 3])) for _ in range(700)}
    counts = {k: v for k, v in counts.items() if any(v)}
    six, four = (lambda w: w // 10 + 10_000), (lambda w: w // 100 + 20_000)
    n = {w: draw.randrange(1, 50) for w in {w for _, w in counts}}
    corpus = Counter(n)
    for w, k in n.items():
        corpus[six(w)] += k
        corpus[four(w)] += k
    rows = [(a * 10_000 + b, a, b, six(b), four(b), *c, 1, 1) for (a, b), c in counts.items()]
    seen = spark.createDataFrame([(w, 1, 1, k) for w, k in corpus.items()], "word long, bad_texts long, good_texts long, n long")
    levels, pairs = (x.collect() for x in kneser_ney(spark.createDataFrame(rows, _PAIRS), seen, 0.75))

    for c, column in enumerate(("p_bad", "p_good")):
        types = [k for k, v in counts.items() if v[c]]
        p = {}
        for level, above in ((four, None), (six, four), (lambda w: w, six)):
            follows = Counter(level(w) for _, w in types)
            for w in n:
                lower = corpus[four(w)] / sum(n.values()) if above is None else p[above(w)] * corpus[level(w)] / corpus[above(w)]
                p[level(w)] = (max(follows[level(w)] - 0.75, 0) + 0.75 * len(follows) * lower) / len(types)
        assert abs(sum(p[w] for w in n) - 1) < 1e-9  # all words together
        assert {r.key for r in levels} == p.keys() and all(abs(r[column] - p[r.key]) < 1e-12 for r in levels)
        for r in pairs:
            a, b = divmod(r.key, 10_000)
            after = [v[c] for k, v in counts.items() if k[0] == a and v[c]]
            want = (max(counts[a, b][c] - 0.75, 0) + 0.75 * len(after) * p[b]) / sum(after) if after else p[b]
            assert abs(r[column] - want) < 1e-12
        assert len(pairs) == len(counts)


def test_labels_without_words(spark):
    docs = spark.createDataFrame([(k, "fine words" if k % 2 else None) for k in range(40)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(text is null) as toxic")
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    assert scores.where("toxicity between 0 and 0.1").count() == 40


@pytest.mark.parametrize("count", [_count_words, _count_labelled, _count_pairs])
def test_counting_needs_little_memory(count):
    # 11 MB of texts made up for the test
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(50_000)]
    texts = [" ".join(draw.choices(words, k=400)) for _ in range(4000)]
    batch = pa.record_batch({"text": texts, "toxic": [k % 2 for k in range(4000)]})
    tracemalloc.start()
    try:
        assert sum(len(found) for found in count(iter([batch]))) > len(words) / 2
        assert tracemalloc.get_traced_memory()[1] < 80 << 20
    finally:
        tracemalloc.stop()
