"""A word index of posts as tables, and ranked answers from it.

The index is a folder with three tables: ``words`` (word, post_id, tf, len), sorted by word,
so that a question reads only the parts of the files that hold its words; ``posts`` (post_id,
text), sorted by post; and ``size``, one row with the number of posts and their mean length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.entities import ranked_within


def write_index(posts: DataFrame, path: str) -> None:
    """Index a written table of posts (post_id, text, tokens) under ``path``. The posts of a
    common word are spread over many files, as ranges are cut by word and post."""
    words = (posts.select("post_id", F.size("tokens").alias("len"), F.explode("tokens").alias("word"))
             .groupBy("word", "post_id", "len").agg(F.count(F.lit(1)).alias("tf")))
    words = words.select("word", "post_id", "tf", "len")
    for name, table, order in (("words", words, ["word", "post_id"]), ("posts", posts.select("post_id", "text"), ["post_id"])):
        table.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(f"{path}/{name}")
    (posts.agg(F.count(F.lit(1)).alias("n_posts"), F.avg(F.size("tokens")).alias("mean_len"))
     .write.mode("overwrite").parquet(f"{path}/size"))


def ask_index(spark: SparkSession, path: str, questions: dict[str, list[str]], k: int = 10) -> DataFrame:
    """(question, rank, post_id, score, text): the ``k`` best posts for each of ``questions``
    (the question and its distinct words), by BM25 with k1 = 1.2 and b = 0.75.

    A question finds posts with at least one of its words; equal scores rank by post_id.
    """
    asked = spark.createDataFrame([(q, w) for q, words in questions.items() for w in words],
                                  "question string, word string")
    wanted = sorted({w for words in questions.values() for w in words})
    size = spark.read.parquet(f"{path}/size").first()
    hits = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    rarity = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df")).select(
        "word", F.log(1 + (size["n_posts"] - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("rarity"))
    length = 1.2 * (0.25 + 0.75 * F.col("len") / F.lit(size["mean_len"]))
    scores = (hits.join(F.broadcast(asked.join(rarity, "word")), "word")
              .groupBy("question", "post_id")
              .agg(F.round(F.sum(F.col("rarity") * 2.2 * F.col("tf") / (F.col("tf") + length)), 6).alias("score")))
    # at most k rows a question: their ids tell the scan of the texts which parts to read
    best = ranked_within(scores, ["question"], "post_id", k, by="score").select(
        "question", F.col("rank").cast("int").alias("rank"), "post_id", "score")
    rows = best.collect()
    texts = spark.read.parquet(f"{path}/posts").where(F.col("post_id").isin(sorted({r.post_id for r in rows})))
    return (texts.join(F.broadcast(spark.createDataFrame(rows, best.schema)), "post_id")
            .select("question", "rank", "post_id", "score", "text"))
