"""Secrets, all of them made up for the test, against direct matching and on held-out texts."""

import hashlib
import random
import re

from postlens.llm import secret_scan
from postlens.llm.queries import secret_spans
from postlens.llm.secret_scan import find_candidates, fit_secret_model, score_candidates


def _corpus(seed, texts):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeiourstnl", k=draw.randint(2, 25)))
    for k in range(texts):
        secret = "".join(draw.choices("0123456789abcdef", k=40))
        words = [word() for _ in range(20)]
        if k % 2:
            words.insert(draw.randint(0, 20), draw.choice(['token = "{}"', "API_KEY: {}", "Password={}"]).format(secret))
        yield k, " ".join(words)


def _direct(text):
    spans = []
    keyed = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, least) in enumerate([
            ("assign", re.compile(keyed, re.I | re.A), 8), ("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
            ("hex", re.compile("([0-9a-f]+)"), 32)]):
        spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text)
                  if len(m[1]) >= least]
    return [span for *_, span in sorted(spans)]


def test_patterns_equal_direct_matching(spark, tmp_path):
    odd = ["password: token: abcdefgh", "é日 secret==abcdefgh AKIA" + "A" * 12, "AKIA1 token='x'", "a" * 5000,
           "f" * 31, "f" * 32, "ſecret = abcdefgh1", "TOKEN\n=abcdefgh", "", None]
    rows = list(_corpus(1, 40)) + [(100 + k, text) for k, text in enumerate(odd)] + [(None, odd[0]), (100, odd[0])]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, spans int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(secret_spans(spark, str(tmp_path)).collect(), key=repr)
    want = {(k, text): _direct(text or "") for k, text in rows}
    digest = lambda spans: hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert sorted((r.doc_id, r.base_sha256) for r in got if r.doc_id is not None) == sorted(
        (k, digest(_direct(text or ""))) for k, text in rows if k is not None)
    assert len(got) == len(rows) and sum(r.n_hex for r in got) == sum(
        span.startswith("hex") for (k, text) in rows for span in want[k, text])
    assert all(set(_direct(text or "")) <= set(r.spans.split(",")) | {""} for k, text in rows
               for r in got if r.doc_id == k and k != 100)


def test_model_finds_what_patterns_miss(spark):
    frame = lambda rows: find_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    model = fit_secret_model(frame(list(_corpus(2, 400))))
    draw = random.Random(9)
    bare = [(k, "see " + "".join(draw.choices("0123456789ABCDEF", k=40)) + " there") for k in range(50)]
    plain = [(k, text) for k, text in _corpus(3, 200) if k % 2 == 0]
    found = score_candidates(frame(bare), model).where("size(spans) > 0").count()
    wrong = score_candidates(frame(plain), model).where("size(spans) > 0").count()
    assert found >= 40 and wrong <= 2
    long = score_candidates(frame([(1, "x" * 300_000 + " " + bare[0][1])]), model).collect()
    assert long == score_candidates(frame([(1, "x" * 300_000 + " " + bare[0][1])]), model).collect()


def test_every_finding_trains_or_calibrates_the_model(spark, monkeypatch):
    found = find_candidates(spark.createDataFrame(list(_corpus(4, 300)), "doc_id long, text string"))
    each = {(f.before, f.body, f.after, f.kind != "learned") for r in found.collect() for f in r.findings}
    seen = spark.sparkContext.accumulator(0)
    train, levels = secret_scan._train_part, secret_scan._levels

    def counted_part(state, share, turn, part):
        seen.add(part.num_rows if turn == 0 else 0)
        return train(state, share, turn, part)

    def counted_levels(model, batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield from levels(model, [batch])

    monkeypatch.setattr(secret_scan, "_train_part", counted_part)
    monkeypatch.setattr(secret_scan, "_levels", counted_levels)
    assert fit_secret_model(found, part_size=500, rounds=2) is not None
    assert seen.value == len(each) > 1000


def test_without_findings_there_is_no_model(spark):
    found = find_candidates(spark.createDataFrame([(1, "plain words")], "doc_id long, text string"))
    assert fit_secret_model(found) is None
    assert score_candidates(found, None).collect()[0].spans == []
