"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, documents, folder of tables), works on what its predecessor
kept, and is written as a table before the next one reads it. A null text counts as an
empty one and stays null; columns other than doc_id, text and n_chars pass unchanged,
whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from postlens.llm.bpe import read_ranks, round_trip
from postlens.llm.decontamination import build_index, contamination, find_phrases
from postlens.llm.jaccard_join import near_duplicate_groups
from postlens.llm.queries import held_out, tokenizer_path
from postlens.llm.suffix_dedup import remove_repeated_bytes
from postlens.llm.toxicity import fit_toxicity, score_toxicity
from postlens.session import cut_lineage


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, so that no result replaces them."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__packed"), *others).alias("__others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select([c if c in ("doc_id", "text") else F.col("__others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return _unpacked(score_toxicity(_packed(docs), fit_toxicity(docs, labels)).where("toxicity < 0.7"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document with the least id, once."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    again = Window.partitionBy("doc_id", "__text").orderBy("__text")
    return (docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
            .withColumn("__copy", F.row_number().over(again))
            .where("__copy = 1 or doc_id is null").select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without later copies of strings of 200 bytes; a text that is all copy goes."""
    cut = remove_repeated_bytes(_packed(docs), 200, keep="first", whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return (_unpacked(cut.where("n_removed = 0 or n_removed < n_bytes").withColumn("text", text), docs.columns)
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    index = build_index(docs)
    found = contamination(index, find_phrases(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))
    leaks = found.where("n_hit > 0").select(F.struct("doc_id", "text_hash").alias("leak")).distinct()
    own = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    return docs.join(leaks, own.eqNullSafe(F.col("leak")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the same text."""
    vocab = read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return round_trip(docs, vocab).withColumn("restored", F.col("decoded") == text).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), "corpus")
    return docs
