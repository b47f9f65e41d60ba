"""Two words, made up for the test, that plain sums modulo 2^64 can't tell apart."""

import numpy as np
from tokenizers import Tokenizer

from postlens.llm import queries
from postlens.llm.bpe import read_merges, read_ranks, round_trip
from postlens.llm.byte_text import PrefixHashes
from postlens.llm.decontamination import build_index, contamination, find_phrases
from postlens.llm.substring_dedup import remove_known_passages
from postlens.llm.suffix_dedup import remove_repeated_bytes
from postlens.llm.token_counts import count_tokens

FIRST = "".join("ab"[k.bit_count() % 2] for k in range(2048))
SECOND = FIRST.translate(str.maketrans("ab", "ba"))


def test_spans_hash_alike_wherever_they_stand():
    values = np.frombuffer(f"xyz{FIRST}{SECOND}q{FIRST}".encode(), np.uint8)
    hashes = PrefixHashes(values)
    for size in (5, 256, 257, 1024, 2048):
        a, b, c = hashes.of(np.array([3, 2051, 4100]), np.array([3, 2051, 4100]) + size)
        assert a == c != b and hashes.grams(size)[3] == a


def test_tokens_and_counts_of_both_words(spark):
    docs = spark.createDataFrame([(1, FIRST), (2, SECOND)], "doc_id long, text string").coalesce(1)
    vocab = read_ranks(queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert all(bytes(r.decoded).decode() == r.text for r in round_trip(docs, vocab).collect())
    path = queries.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in count_tokens(docs, read_merges(path), 512).collect():
        assert row.n_tokens == len(library.encode(row.text, add_special_tokens=False).ids)


def test_only_the_same_word_matches(spark):
    docs = spark.createDataFrame([(1, f"one {FIRST}"), (2, f"two {SECOND}")], "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([("t", FIRST)], "item_id string, text string")
    index = build_index(docs)
    found = {r.doc_id: r.n_hit for r in contamination(index, find_phrases(index, items)).collect()}
    assert found == {1: 1, 2: 0}


def test_long_passages_are_told_apart(spark):
    # as words and as bytes: the second text has the letters swapped from the first
    rows = [(1, " ".join(FIRST)), (2, " ".join(SECOND)), (3, " ".join(FIRST))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    windows = lambda text: [text[k:k + 50] for k in range(len(text) - 49)]
    before, removed = set(), {}
    for key, text in ((1, FIRST), (2, SECOND), (3, FIRST)):
        hit = [k for k, window in enumerate(windows(text)) if window in before]
        removed[key] = len({k + j for k in hit for j in range(50)})
        before |= set(windows(text))
    assert {r.doc_id: r.n_removed for r in remove_known_passages(docs).collect()} == removed
    kept = {r.doc_id: r.n_removed for r in remove_repeated_bytes(docs.where("doc_id != 2"), 200, keep="none").collect()}
    assert kept == {1: 4095, 3: 4095}
