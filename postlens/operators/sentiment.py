"""Lexicon sentiment: valence, polarity, their mean and a label.

Scores are computed per post over its token array with ``transform`` and
``aggregate``; each token looks back at most three positions, so no window or
explode is needed and posts never leave their partition.

Arithmetic is in decimals (``ACC``) so that a sum that should be exactly zero
is zero, since the label depends on the sign alone; only the final valence
curve goes through a double.

Valence: a token with lexicon valence v contributes v, moved by
sign(v) * boost * (1, 0.95, 0.9) for a booster or dampener one, two or three
tokens earlier, and multiplied by -0.74 for each negator in those positions;
with S the sum, the score is S / sqrt(S^2 + 15), half-up to 4 decimals.

Polarity: each token with lexicon polarity p yields p, times the intensity of
an intensifier right before it (clamped to [-1, 1]), times -0.5 when a negator
precedes the word (or its intensifier); the score is the mean, half-up to 2
decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.lookup import Lexicons
from postlens.functions.word_join import look_up, numbered
from postlens.session import cut_lineage

ACC = T.DecimalType(30, 18)
# Booster weight by distance 1, 2, 3 before the scored word.
BOOST_DECAY = [(1, Decimal("1")), (2, Decimal("0.95")), (3, Decimal("0.9"))]
VALENCE_NEGATION = Decimal("-0.74")
POLARITY_NEGATION = Decimal("-0.5")
VALENCE_ALPHA = 15


def _d(value: Decimal, precision: int = 4, scale: int = 2) -> Column:
    return F.lit(value).cast(T.DecimalType(precision, scale))


def _acc(col: Column) -> Column:
    return col.cast(ACC)


SCALE6 = T.DecimalType(12, 6)
FEATURES = T.StructType([
    T.StructField("v", ACC), T.StructField("p", ACC), T.StructField("b", SCALE6),
    T.StructField("m", SCALE6), T.StructField("n", T.BooleanType()),
])


def token_features(tokens: Column, lex: Lexicons) -> Column:
    """Per token, every lookup the rules need, each evaluated once: valence v, polarity p,
    boost b, intensity m and negator flag n. For word tables that travel in the plan."""
    return F.transform(tokens, lambda t: F.struct(
        _acc(lex.valence.get(t)).alias("v"),
        _acc(lex.polarity.get(t)).alias("p"),
        lex.boost.get(t).cast(SCALE6).alias("b"),
        lex.intensity.get(t).cast(SCALE6).alias("m"),
        lex.negators.contains(t).alias("n")))


def score_features(scores: Column) -> Column:
    """What the rules need to know about a token, from its scores (null if unknown):
    valence v, polarity p, boost b, intensity m and negator flag n."""
    return F.struct(_acc(scores["v"]).alias("v"), _acc(scores["p"]).alias("p"), scores["b"].cast(SCALE6).alias("b"),
                    scores["m"].cast(SCALE6).alias("m"), F.coalesce(scores["n"], F.lit(False)).alias("n"))


def mean_scores(*columns: str) -> list[Column]:
    """Exact means of grouped scores, to as many places as the rules compute with."""
    return [_acc(F.sum(_acc(F.col(c))) / F.count(c).cast("decimal(10,0)")).alias(c) for c in columns]


def _fold_step(st: Column, f: Column) -> Column:
    """Consume one token: ``st`` holds the running sums and the features of
    the three previous tokens (f1 nearest)."""
    zero = F.lit(0).cast(ACC)
    prev = [st["f1"], st["f2"], st["f3"]]
    # valence
    v = f["v"]
    sign = F.when(v > 0, 1).when(v < 0, -1).otherwise(0).cast(T.DecimalType(1, 0))
    boost = zero
    negation = _d(Decimal(1), 10, 8)
    for (d, decay), pf in zip(BOOST_DECAY, prev):
        boost = _acc(boost + F.coalesce(pf["b"] * _d(decay, 3, 2), zero))
        negation = (negation * F.when(F.coalesce(pf["n"], F.lit(False)), _d(VALENCE_NEGATION, 3, 2))
                    .otherwise(_d(Decimal(1), 3, 2))).cast(T.DecimalType(10, 8))
    contribution = _acc(_acc(v + sign * boost) * negation)
    # polarity
    p = f["p"]
    m = prev[0]["m"]
    boosted = F.when(m.isNotNull(), _acc(F.least(F.greatest(p * m, F.lit(-1)), F.lit(1)))).otherwise(p)
    negated = F.coalesce(F.when(m.isNotNull(), prev[1]["n"]).otherwise(prev[0]["n"]), F.lit(False))
    value = F.when(p.isNotNull(), _acc(
        boosted * F.when(negated, _d(POLARITY_NEGATION, 2, 1)).otherwise(_d(Decimal(1), 2, 1))))
    # most tokens have no scores, and decimals are slow
    return F.struct(
        F.when(v.isNull(), st["vs"]).otherwise(_acc(st["vs"] + F.coalesce(contribution, zero))).alias("vs"),
        F.when(p.isNull(), st["ps"]).otherwise(_acc(st["ps"] + F.coalesce(value, zero))).alias("ps"),
        (st["pn"] + F.when(p.isNotNull(), 1).otherwise(0)).alias("pn"),
        f.alias("f1"), prev[0].alias("f2"), prev[1].alias("f3"))


def _finish(st: Column) -> Column:
    """Valence and polarity from the final sums, their exact mean and the label.

    The polarity quotient keeps 26 decimal places, far finer than any gap
    between a mean of these values and a rounding boundary, so half-up is exact.
    """
    s = st["vs"].cast("double")
    valence = F.round(s / F.sqrt(s * s + F.lit(float(VALENCE_ALPHA))), 4).cast(T.DecimalType(10, 4))
    polarity = F.when(st["pn"] > 0, F.round(st["ps"] / st["pn"].cast(T.DecimalType(10, 0)), 2)
                      ).otherwise(F.lit(0)).cast(T.DecimalType(10, 2))
    mean = (valence + polarity) / 2
    return F.struct(valence.alias("valence"), polarity.alias("polarity"),
                    mean.alias("score"), label(mean).alias("sentiment"))


def _score_struct(features: Column) -> Column:
    """struct(valence, polarity, score, sentiment) for an array of token features, in one
    left-to-right fold; null for a null array."""
    no_features = F.lit(None).cast(FEATURES)
    start = F.struct(F.lit(0).cast(ACC).alias("vs"), F.lit(0).cast(ACC).alias("ps"),
                     F.lit(0).alias("pn"), no_features.alias("f1"), no_features.alias("f2"),
                     no_features.alias("f3"))
    return F.aggregate(features, start, _fold_step, _finish)


def label(score: Column) -> Column:
    """Positive above zero, Negative below, Neutral at exactly zero."""
    return (F.when(score > 0, "Positive").when(score < 0, "Negative")
            .when(score == 0, "Neutral"))


def add_scores(df: DataFrame, features: Column) -> DataFrame:
    """Add valence_score, polarity_score, sentiment_score (doubles) and sentiment of an array
    of token features: 0 and Neutral when nothing scores, nulls for a null array."""
    return (df.withColumn("_r", _score_struct(features))
            .withColumn("valence_score", F.col("_r.valence").cast("double"))
            .withColumn("polarity_score", F.col("_r.polarity").cast("double"))
            .withColumn("sentiment_score", F.col("_r.score").cast("double"))
            .withColumn("sentiment", F.col("_r.sentiment"))
            .drop("_r"))


def score_tokens(df: DataFrame, tokens: str, lex: Lexicons) -> DataFrame:
    """Add the scores of a column of tokens that are final already. Texts are cleaned and
    scored together by ``operators.cleaning.add_standard_tokens``."""
    if lex.entries is None:
        return add_scores(df, token_features(F.col(tokens), lex))
    rows = look_up(numbered(df), F.col(tokens), lex.entries)
    features = F.transform(tokens, lambda t: score_features(F.element_at("_words", t)["own"]))
    return add_scores(rows, features).drop("_words", "_row")


def word_weights(rows: DataFrame, words: str, positive: str, min_rows: int = 10) -> DataFrame:
    """(word, n_positive, n_negative, weight) of the words in at least ``min_rows`` rows.

    ``words`` has each row's distinct words and ``positive`` its label. ``weight`` is the
    logarithm of how much likelier a positive row holds the word than a negative one,
    with one row of each sort added to both counts.
    """
    # the empty word stands for the row itself, so one pass also counts all rows
    each = F.concat(F.array(F.lit("")), F.coalesce(words, F.array()))
    counts = cut_lineage(
        rows.select(F.explode_outer(each).alias("word"), F.col(positive).alias("_positive")).groupBy("word")
        .agg(F.count_if("_positive").alias("n_positive"), F.count_if(~F.col("_positive")).alias("n_negative")),
        "word-counts")
    total = lambda column: counts.where("word = ''").select(column).scalar()
    share = lambda column: (F.col(column) + 1) / (total(column) + 2)
    return (counts.where((F.col("word") != "") & (F.col("n_positive") + F.col("n_negative") >= min_rows))
            .withColumn("weight", F.log(share("n_positive") / share("n_negative"))))


def stemmed_lexicon(lexicon: DataFrame) -> DataFrame:
    """Lexicon keyed by Porter2 stem; colliding entries are averaged."""
    from postlens.functions.stemmer import stem_word
    return (lexicon.where(F.col("token").isNotNull())
            .groupBy(stem_word(F.col("token")).alias("stem"))
            .agg(F.avg(F.col("valence").cast("double")).alias("valence"),
                 F.avg(F.col("polarity").cast("double")).alias("polarity"),
                 F.count(F.lit(1)).alias("n_tokens")))
