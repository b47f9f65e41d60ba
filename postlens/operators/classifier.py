"""A positive-versus-negative text classifier learned from the labelled archive.

An MLlib pipeline, so training and scoring run on executors: standard-profile
tokens (negations kept), hashed term frequencies, IDF and L2-regularised
logistic regression. (Adding word pairs over-fitted the noisy labels and
lowered held-out accuracy.) Rows are split by id into training (id mod 5 <= 3) and
held-out test (id mod 5 = 4) before anything is fitted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.lookup import Lexicons
from postlens.operators.cleaning import add_standard_tokens

NUM_FEATURES = 1 << 18


def labelled_rows(archive: DataFrame) -> DataFrame:
    """Distinct archive rows with a positive (4) or negative (0) label."""
    return (archive.where(F.col("polarity").isin(0, 4)).distinct()
            .withColumn("label", (F.col("polarity") == 4).cast("double")))


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    fold = F.pmod(F.col("id"), F.lit(5))
    return rows.where(fold <= 3), rows.where(fold == 4)


def with_tokens(df: DataFrame, text: str, lex: Lexicons) -> DataFrame:
    return (add_standard_tokens(df, text, lex, "words")
            .withColumn("words", F.coalesce(F.col("words"), F.array().cast("array<string>"))))


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05,
                           elasticNetParam=0.0, maxIter=100),
    ])


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def positive_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn("p_positive", vector_to_array(F.col("probability"))[1])


def accuracy(model: PipelineModel, test: DataFrame) -> DataFrame:
    """One row: held-out rows and the share predicted correctly."""
    scored = positive_probability(model, test)
    hit = ((F.col("p_positive") >= 0.5).cast("double") == F.col("label"))
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit.cast("double")).alias("accuracy"))


def predict(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """post_id, predicted ('Positive' exactly when p_positive >= 0.5), p_positive."""
    scored = positive_probability(model, posts)
    return scored.select(
        "post_id",
        F.when(F.col("p_positive") >= 0.5, "Positive").otherwise("Negative").alias("predicted"),
        "p_positive")
