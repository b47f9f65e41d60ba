"""Jobs over a folder of corpus tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postlens.llm.bpe import read_merges, read_ranks, round_trip
from postlens.llm.chat import chat_digests, format_chats
from postlens.llm.decontamination import build_index, contamination, find_phrases
from postlens.llm.jaccard_join import near_duplicate_groups
from postlens.llm.quality_rules import kept_by, learn_rules, text_statistics, with_features
from postlens.llm.secret_scan import find_candidates, fit_secret_model, score_candidates
from postlens.llm.sharding import shard_rows
from postlens.llm.substring_dedup import remove_known_passages
from postlens.llm.suffix_dedup import remove_repeated_bytes
from postlens.llm.token_counts import count_tokens
from postlens.llm.toxicity import fit_toxicity, score_toxicity
from postlens.llm.whitening import fit_whitening, identity_error, whiten
from postlens.session import cut_lineage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """The third of all ids whose labels are kept for measuring."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels outside the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def chat_formats(turns: DataFrame) -> DataFrame:
    """Counts and digests of every conversation, read back from its training text."""
    return chat_digests(format_chats(turns))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shuffled shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(sizes, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether fixed limits and learned rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", text_statistics(F.col("text")).alias("s"))
    found = cut_lineage(docs, "quality-statistics").select(
        "doc_id", F.col("s.words.n").alias("n_words"), "s.word_chars", "s.n_symbols", "s.n_dup_lines",
        F.col("s.words.repeats").alias("n_repeat_words"))
    found, features = with_features(found.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_rules(found.where("not base_failed").join(labels, "doc_id"), features, "quality")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", (~F.col("base_failed") & kept_by(rules)).alias("kept"))


def tokenizer_path(file: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    index = build_index(_table(spark, folder, "documents"))
    found = contamination(index, find_phrases(index, _table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    vocab = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return round_trip(docs, vocab).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_budgets(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Exact token counts of every document, and where a limit of 512 tokens would cut it."""
    vocab = read_merges(tokenizer_path("byte_bpe_50k.json", tokenizers))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocab, 512).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"), "budget_bytes")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur anywhere else."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs, 200, keep="none").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-word passages of documents with smaller ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_known_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, named by its least id."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the 32 strongest components, each of variance 1."""
    rows = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows, 32)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return (whiten(rows, model)
            .select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, "place").alias("explained"),
                    F.lit(identity_error(rows, model)).alias("identity_error")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: matches of fixed patterns, and what a model adds."""
    found = cut_lineage(find_candidates(_table(spark, folder, "documents")), "secret-candidates")
    spans = score_candidates(found, fit_secret_model(found))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return spans.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
