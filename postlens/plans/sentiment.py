"""Sentiment jobs: per-post scores and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.text import standard_noise, utc_wall
from postlens.operators import cleaning as clean
from postlens.operators import entities as ent
from postlens.operators import sentiment as sent
from postlens.operators.posts import DEFAULT_TERMS
from postlens.plans.inputs import Inputs
from postlens.session import work_folder
from postlens.sources.csv_files import read_scored_csv, write_scored_csv

LABELS = ["Negative", "Positive", "Neutral"]
SCORE_COLUMNS = ["valence_score", "polarity_score", "sentiment_score", "sentiment"]

SCORED_EXPORT_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("clean_text", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("retweets", T.LongType()), T.StructField("favourites", T.LongType()),
    T.StructField("valence_score", T.DoubleType()), T.StructField("polarity_score", T.DoubleType()),
    T.StructField("sentiment_score", T.DoubleType()), T.StructField("sentiment", T.StringType()),
])


def scored_posts(inputs: Inputs, keywords: str | None = None) -> DataFrame:
    """Distinct posts with standard tokens, clean_text, scores and label, and with their
    keywords if these get a name."""
    return (clean.add_standard_tokens(inputs.posts, "full_text", inputs.lex, scored=True, keywords=keywords)
            .withColumn("clean_text", clean.joined(F.col("tokens"))))


def labelled_posts(inputs: Inputs, keywords: str | None = None) -> DataFrame:
    """Scored posts that have a label, which is exactly those with text.

    Filtering on the text rather than the label keeps the optimizer from
    pushing a copy of the whole scoring expression into the filter.
    """
    return scored_posts(inputs, keywords).where(F.col("full_text").isNotNull())


def valence_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scored_posts(Inputs(spark, folder)).select("post_id", "valence_score")


def polarity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scored_posts(Inputs(spark, folder)).select("post_id", "polarity_score")


def sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scored_posts(Inputs(spark, folder)).select("post_id", "clean_text", *SCORE_COLUMNS)


def stemmed_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return sent.stemmed_lexicon(Inputs(spark, folder).words.lexicon)


def stemmed_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return (clean.add_stemmed_tokens(inputs.posts, "full_text", inputs.lex, scored=True)
            .select("post_id", *SCORE_COLUMNS))


def scored_rows(inputs: Inputs, terms: str = DEFAULT_TERMS) -> DataFrame:
    """The clean post table, cleaned again by the standard profile and scored."""
    return (clean.add_standard_tokens(inputs.post_table(terms), "text", inputs.lex, scored=True)
            .withColumn("clean_text", clean.joined(F.col("tokens"))).drop("tokens"))


def scored_post_table(inputs: Inputs, terms: str = DEFAULT_TERMS) -> DataFrame:
    """``scored_rows`` with the columns of the scored export."""
    return scored_rows(inputs, terms).select([f.name for f in SCORED_EXPORT_SCHEMA.fields])


def place_label(location: Column) -> Column:
    """A location without noise, so that spellings of one place agree."""
    return F.trim(standard_noise(location))


def scored_posts_export(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS,
                        out: str | None = None) -> DataFrame:
    """Score the clean post table, write it as CSV with a header and the
    post_id column, and return it as read back."""
    path = out or work_folder(spark, "scored_posts")
    write_scored_csv(scored_post_table(Inputs(spark, folder), terms), path)
    return read_scored_csv(spark, path, SCORED_EXPORT_SCHEMA)


def sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return (scored_posts(Inputs(spark, folder)).groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    counts = (labelled_posts(Inputs(spark, folder)).groupBy("sentiment")
              .agg(F.count(F.lit(1)).alias("n")))
    # One row per label (three at most), so the total is a window over that
    # tiny table rather than a second pass over the posts.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("percent", (F.col("n") * 100 / total).cast("double"))


def _label_counts(label_col: str = "sentiment") -> list:
    return [F.count_if(F.col(label_col) == lab).alias(lab.lower())
            for lab in LABELS]


def sentiment_by_hour(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS) -> DataFrame:
    # Every row of the clean post table has text, hence a label.
    rows = scored_post_table(Inputs(spark, folder), terms)
    hour = F.date_format(utc_wall(F.col("created_at")), "yyyy/MM/dd HH")
    return rows.groupBy(hour.alias("hour")).agg(*_label_counts())


def sentiment_by_location(spark: SparkSession, folder: str, terms: str = DEFAULT_TERMS,
                          above: int = 0) -> DataFrame:
    """Posts by place and label, for those with more than ``above`` posts."""
    # Every row of the clean post table has text, hence a label.
    rows = scored_post_table(Inputs(spark, folder), terms)
    return (rows.select(place_label(F.col("location")).alias("place"), "sentiment")
            .where((F.col("place") != "not specified") & (F.col("place") != ""))
            .groupBy("place", "sentiment").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above))


def sentiment_by_author(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_posts(Inputs(spark, folder))
    return rows.groupBy(F.col("screen_name").alias("author")).agg(
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
        F.avg("sentiment_score").alias("mean_score"))


def top_words_by_sentiment(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    rows = labelled_posts(Inputs(spark, folder), keywords="words")
    counts = (rows.select("sentiment", F.explode_outer("words").alias("word"))
              .where(F.col("word").isNotNull())
              .groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("n")))
    return (ent.ranked_within(counts, ["sentiment"], "word", k)
            .select("sentiment", F.col("rank").cast("int").alias("rank"), "word", "n"))


def sentiment_tokens(spark: SparkSession, folder: str) -> DataFrame:
    rows = labelled_posts(Inputs(spark, folder))
    return (rows.select("sentiment", "post_id", F.posexplode_outer("tokens").alias("pos", "token"))
            .where(F.col("pos").isNotNull())
            .select("sentiment", "post_id", F.col("pos").cast("int").alias("pos"), "token"))


def lexicon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion of lexicon labels against the archive's human labels; each
    distinct archive row counts once."""
    inputs = Inputs(spark, folder)
    rows = inputs.archive().distinct()
    # the table's polarity is the human label; scores have other names
    scored = clean.add_standard_tokens(rows, "text", inputs.lex, scored=True)
    return scored.groupBy("polarity", "sentiment").agg(F.count(F.lit(1)).alias("n"))


def lexicon_candidates(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    """Words that the lexicon lacks, weighted by the archive's human labels.

    Different positive and negative archive rows count once each. Their words are the
    distinct standard tokens of two or more letters; modifiers and words with a score in
    the lexicon are left out. A weight above 0 speaks for a positive post.
    """
    inputs = Inputs(spark, folder)
    rows = inputs.archive().where(F.col("polarity").isin(0, 4)).distinct()
    tokens = clean.add_standard_tokens(rows, "text", inputs.lex)
    words = F.array_distinct(F.filter("tokens", lambda t: t.rlike(r"^\p{L}{2,}$")))
    labelled = tokens.select(words.alias("words"), (F.col("polarity") == 4).alias("positive"))
    known = (inputs.words.lexicon.where(F.coalesce("valence", "polarity").isNotNull()).select("token")
             .unionByName(inputs.words.modifiers.select("token")))
    return sent.word_weights(labelled, "words", "positive", min_rows).join(
        known, F.col("word") == F.col("token"), "left_anti")


def term_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Mood of each search campaign over time: per search term and UTC day,
    the distinct posts it returned by sentiment label and their mean score.

    Each post is scored once; the (term, post) pairs join the scored posts on
    post_id.
    """
    from postlens.functions.text import utc_day
    inputs = Inputs(spark, folder)
    found = inputs.raw.select("search_term", "post_id").distinct()
    scored = labelled_posts(inputs).select("post_id", "created_at", "sentiment", "sentiment_score")
    return (found.join(scored, "post_id")
            .groupBy("search_term", utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"), *_label_counts(),
                 F.avg("sentiment_score").alias("mean_score")))


def handle_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How posts that mention an account feel: per mentioned handle
    (lowercased, '@' kept, counted once per post), labelled posts mentioning
    it by label and their mean sentiment score."""
    from postlens.functions.text import mentions
    inputs = Inputs(spark, folder)
    handles = F.array_distinct(F.transform(mentions(F.col("full_text")), F.lower))
    rows = labelled_posts(inputs).select(F.explode(handles).alias("handle"), "sentiment", "sentiment_score")
    return rows.groupBy("handle").agg(F.count(F.lit(1)).alias("n_posts"), *_label_counts(),
                                      F.avg("sentiment_score").alias("mean_score"))


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mood carried by each hashtag: per hashtag (lowercased, counted once
    per post), labelled posts using it by sentiment label and their mean
    score."""
    from postlens.functions.text import hashtags
    inputs = Inputs(spark, folder)
    tags = F.array_distinct(F.transform(hashtags(F.col("full_text")), F.lower))
    rows = labelled_posts(inputs).select(F.explode(tags).alias("hashtag"), "sentiment", "sentiment_score")
    return rows.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"), *_label_counts(),
                                       F.avg("sentiment_score").alias("mean_score"))
