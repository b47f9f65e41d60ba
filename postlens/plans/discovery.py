"""Jobs that find things in the searched posts: machines, campaign phrases, answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.accounts import median_gaps, posting_habits
from postlens.operators.cleaning import add_standard_tokens
from postlens.operators.entities import ranked_within
from postlens.operators.phrases import telling_phrases
from postlens.operators.posts import searched_posts
from postlens.operators.word_index import ask_index, write_index
from postlens.plans.inputs import Inputs
from postlens.session import cut_lineage, work_folder

DEFAULT_QUESTIONS = "train delay,hospital without power,broken ticket machine,long queue at the clinic"


def automated_accounts(spark: SparkSession, folder: str, min_posts: int = 10, out: str | None = None) -> DataFrame:
    """Accounts with at least ``min_posts`` posts, and whether they post by machine: at least
    half of their posts repeat another one but for numbers, links and case.

    The posts of all other accounts, and those without an author, are written to ``out``, so
    that rankings and moods can be taken without machines.
    """
    posts = cut_lineage(searched_posts(Inputs(spark, folder).raw), "searched-posts")
    accounts = cut_lineage(
        posting_habits(posts, min_posts).join(median_gaps(posts), "account")
        .select("account", "n_posts", "n_patterns", "n_repeated", "median_gap",
                (2 * F.col("n_repeated") >= F.col("n_posts")).alias("automated")), "accounts")
    machines = accounts.where("automated").select(F.col("account").alias("author"))
    (posts.join(machines, "author", "left_anti").select(posts.columns)
     .write.mode("overwrite").parquet(out or work_folder(spark, "posts_by_people")))
    return accounts


def key_phrases(spark: SparkSession, folder: str, k: int = 20, min_posts: int = 10) -> DataFrame:
    """What each search campaign is about: the ``k`` words and phrases of up to three words
    that set its posts apart from those of the other searches."""
    inputs = Inputs(spark, folder)
    terms = inputs.raw.groupBy("post_id").agg(F.array_sort(F.collect_set("search_term")).alias("terms"))
    posts = searched_posts(inputs.raw).where(F.col("text").isNotNull()).select("post_id", "text")
    tokens = add_standard_tokens(posts, "text", inputs.lex).join(terms, "post_id").select("terms", "tokens")
    found = telling_phrases(cut_lineage(tokens, "campaign-posts"), "tokens", "terms", min_posts)
    return ranked_within(found, ["group"], "phrase", k, by="score").select(
        F.col("group").alias("search_term"), F.col("rank").cast("int").alias("rank"), "phrase", "n_posts",
        "n_others", "score")


def build_post_index(spark: SparkSession, folder: str, index: str) -> None:
    """Write a word index of all searched posts with text to ``index``."""
    inputs = Inputs(spark, folder)
    posts = searched_posts(inputs.raw).where(F.col("text").isNotNull()).select("post_id", "text")
    write_index(cut_lineage(add_standard_tokens(posts, "text", inputs.lex), "post-tokens"), index)


def ask_posts(spark: SparkSession, folder: str, index: str, questions: str, k: int = 10) -> DataFrame:
    """The ``k`` best posts for each of the comma-separated ``questions``, from an index that
    ``build_post_index`` wrote. ``folder`` gives the word tables that clean the questions."""
    asked = [(q,) for q in dict.fromkeys(q.strip() for q in questions.split(",")) if q]
    cleaned = add_standard_tokens(spark.createDataFrame(asked, "question string"), "question", Inputs(spark, folder).lex)
    words = {r.question: r.tokens for r in cleaned.select("question", F.array_distinct("tokens").alias("tokens")).collect()}
    return ask_index(spark, index, words, k)


def post_search(spark: SparkSession, folder: str, questions: str = DEFAULT_QUESTIONS, k: int = 10,
                index: str | None = None) -> DataFrame:
    """Index all searched posts by word and answer free-text questions, best matches first.
    Give ``index`` to keep the index, and put further questions to it with ``ask_posts``."""
    index = index or work_folder(spark, "post_index")
    build_post_index(spark, folder, index)
    return ask_posts(spark, folder, index, questions, k)
