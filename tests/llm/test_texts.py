"""Formats, tokens, shards, leaks, rules and toxicity on small made-up rows."""

import random
import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import tiktoken
from made_up import corpus, plain
from tokenizers import Tokenizer

from postlens.llm import decontamination, queries
from postlens.llm.bpe import PIECES, _encode, decode_tokens, encode_texts, read_merges, read_ranks, round_trip
from postlens.llm.chat import chat_digests, format_chats, read_turns
from postlens.llm.decontamination import build_index, contamination, find_near, find_phrases
from postlens.llm.quality_rules import kept_by, learn_rules
from postlens.llm.sharding import shard_rows
from postlens.llm.token_counts import count_tokens
from postlens.llm.toxicity import fit_toxicity, score_toxicity


def _odd_texts():
    draw = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'re", "'", "é", "日", "12", "!", "\x85", " ", "\x1c", "x" * 90,
             "<|endoftext|>", "=" * 300, "tion"]
    return [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(400))]


def test_tokens_equal_the_library_and_decode(spark):
    vocab = read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ranks = {vocab.data[a:b].tobytes(): k for k, (a, b) in
             enumerate(zip(vocab.offsets[:-1], vocab.offsets[1:], strict=True))}
    library = tiktoken.Encoding("own", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(t, 1) for t in _odd_texts()], "text string, token_ids int")
    in_steps, at_once = decode_tokens(encode_texts(docs, vocab), vocab).collect(), round_trip(docs, vocab).collect()
    assert in_steps == at_once
    for row in at_once:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_encoding_needs_little_memory_however_large_a_batch_is():
    draw = random.Random(6)
    # texts made up for the test
    texts = [" ".join("".join(draw.choices("abcdefghij", k=60)) for _ in range(20)) for _ in range(3500)]
    vocab = SimpleNamespace(value=read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken")))
    batch = pa.record_batch({"text": texts})
    tracemalloc.start()
    try:
        assert sum(len(found) for found in _encode(vocab, 0, iter([batch]))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 240 << 20
    finally:
        tracemalloc.stop()


def test_token_counts_of_texts_and_prefixes(spark):
    path = queries.tokenizer_path("byte_bpe_50k.json")
    library, vocab = Tokenizer.from_file(path), read_merges(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    docs = spark.createDataFrame([(t,) for t in [*_odd_texts(), "internationalization"]], "text string")
    for row in count_tokens(docs, vocab, 5, every_prefix=True).collect():
        text = (row.text or "").encode()
        assert row.n_tokens == count(row.text or "") and len(row.prefix_tokens) == len(text)
        assert row.budget_bytes == len(text) or row.prefix_tokens[row.budget_bytes - 1] <= 5 or not row.budget_bytes
        if row.text == "internationalization":
            assert row.prefix_tokens == [count(row.text[:k + 1]) for k in range(len(text))]


def test_chats_read_back(spark):
    # turns made up for the test; some hold the template's own control strings
    hostile = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<", None, "", "é<\\\\|x"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(zip(["user", "assistant", "a\nb<n>", None] * 2, hostile))]
    rows += [(None, 0, "user", "x"), (2, None, "assistant", "y"), (2, None, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_chats(turns)
    texts = {r.conv_id: r.text for r in formatted.collect()}
    assert read_turns(texts[1]) == [(r or "", t or "") for _, _, r, t in rows[:6]]
    digests = {r.conv_id: r for r in chat_digests(formatted).collect()}
    assert digests[2].n_turns == 2 and digests[2].loss_chars == 2 and len(digests) == 3


def test_shards_are_a_reproducible_shuffle(spark):
    rows = corpus(spark).select("doc_id", "source", "shard")
    layout = lambda frame: sorted(map(tuple, shard_rows(frame, 7, seed=3).select("doc_id", "shard", "slot").collect()), key=str)
    found = layout(rows)
    assert found == layout(rows.repartition(5)) and len(found) == rows.count()
    slots = [[slot for _, shard, slot in found if shard == k] for k in range(7)]
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shard_rows(rows.limit(0), 7).count() == 0


def test_benchmark_leaks(spark):
    docs = corpus(spark)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    texts = plain(docs)
    items = [(1, " ".join(words(texts[25][1])[:14])), (2, "Tail"), (3, None), (4, "not in any text"), (5, "")]
    index = build_index(docs)
    found = contamination(index, find_phrases(index, spark.createDataFrame(items, "item_id long, text string")))
    want = []
    for i, text in texts:
        own, hit, ids = words(text), set(), set()
        for item, phrase in items:
            look = words(phrase or "")
            size = min(10, len(look))
            grams = {tuple(look[k:k + size]) for k in range(len(look) - size + 1)} if look else set()
            for k in range(len(own) - size + 1 if look else 0):
                if tuple(own[k:k + size]) in grams:
                    hit |= set(range(k, k + size))
                    ids.add(str(item))
        want.append((i, len(own), len(hit), sorted(ids)))
    got = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_blocks_of_benchmark_items_do_not_stay_in_the_plan(spark, monkeypatch):
    docs = corpus(spark)
    items = spark.createDataFrame([(k, t) for k, t in plain(docs)[:12] if k is not None], "item_id long, text string")
    index = build_index(docs)
    whole = find_phrases(index, items)
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 1)
    found = find_phrases(index, items)
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect())) != []


def test_words_near_each_other(spark):
    index = build_index(spark.createDataFrame([(1, "x b b y"), (2, "y b b b b b x")], "doc_id long, text string"))
    near = find_near(index, spark.createDataFrame([(1, "y x")], "item_id long, text string"), within=4)
    assert [r.doc_id for r in near.collect()] == [1]


def test_rules_separate_labelled_rows(spark):
    rows = spark.range(600).selectExpr("id % 37 as a", "id % 11 as b", "cast(null as int) as c",
                                       "if(id % 37 > 20 and id % 11 <= 4, 0, 1) as good")
    rules = learn_rules(rows.drop("c"), ["a", "b"], "good")
    wrong = rows.withColumn("kept", kept_by(rules)).where("kept != (good = 1)").count()
    assert rules and wrong <= 30
    assert learn_rules(rows, ["c"], "good") == []


def test_toxicity_on_held_out_texts(spark):
    # harmless stand-ins for abusive words
    draw = random.Random(4)
    ordinary = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    text = lambda bad: " ".join(draw.choices(ordinary, k=60) + ["grumble", "snarl", "hiss"] * bad)
    docs = spark.createDataFrame([(k, text(k % 4 == 0)) for k in range(800)] + [(None, None), (900, "")],
                                 "doc_id long, text string")
    labels = docs.where("doc_id < 500").selectExpr("doc_id", "if(doc_id % 4 = 0, 1, 0) as toxic")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id between 500 and 799").collect()
    assert sum((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in scored) >= 0.97 * len(scored)
    assert score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).where("toxicity >= 0.7").count() == 0
