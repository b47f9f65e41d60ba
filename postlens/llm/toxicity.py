"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Each model gives a word's probability after the word before it. What it hasn't seen often
backs off to how many different words the word follows in that class, then to the same
count of the word's beginnings, which inflected forms share, and at last to the word
frequencies of the whole corpus, which both models share. A text's evidence is the
difference of its two log-likelihoods per word.

Most words are about as usual in either class, and their differences are chance. Added up
over a text they hide the few words that tell, so a difference counts only where the
labelled texts with the word, pair or beginning show it clearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postlens.llm.byte_text import (SPACED_WORDS, U64, PrefixHashes, find_words, lowered, mixed,
                                    text_slices)
from postlens.session import cut_lineage

#: Bytes of the beginnings that words back off to, longest first.
_BEGINNINGS = (6, 4)
_EDGE = b".,;:!?\"'()[]{}*"
_NO_WORD = U64(0)


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_labelled`` labelled texts are used to fit, chosen by a hash of their id, which
    bounds the models; every text of the corpus counts toward the shared frequencies. A
    difference counts if the toxic share of the texts differs from the usual one by a
    likelihood ratio over ``min_ratio`` and the word is at least ``min_odds`` times as likely
    in one class as in the other."""

    max_labelled: int = 30_000
    min_ratio: float = 14.0
    min_odds: float = 3.0
    discount: float = 0.75


def _word_hashes(part) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every lower-case word without its edge punctuation and of its
    beginnings, a row each; and the first word of every text."""
    words = find_words(part, SPACED_WORDS)
    starts, ends = words.starts.copy(), words.ends.copy()
    mark = np.zeros(256, bool)
    mark[np.frombuffer(_EDGE, np.uint8)] = True
    for _ in range(3):
        wide = ends - starts > 1
        starts += wide & mark[part.data[np.minimum(starts, len(part.data) - 1)]]
        wide = ends - starts > 1
        ends -= wide & mark[part.data[ends - 1]]
    spans = PrefixHashes(lowered(part.data))
    levels = [spans.of(starts, ends)]
    levels += [mixed(spans.of(starts, np.minimum(ends, starts + size)) + U64(size)) for size in _BEGINNINGS]
    return np.stack(levels), words.first


def _left(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each word; none at the start of a row."""
    left = np.empty_like(hashes)
    left[1:] = hashes[:-1]
    left[first[:-1][np.diff(first) > 0]] = _NO_WORD
    return left


def _pair(left: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(left * U64(0xC2B2AE3D27D4EB4F) + word)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts in batched(text_slices(batch.column("text")), 8):
            found = [np.unique(_word_hashes(part)[0].ravel(), return_counts=True) for part in parts]
            word, place = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
            count = np.bincount(place, np.concatenate([n for _, n in found]), len(word))
            yield pa.record_batch({"word": word.view(np.int64), "n": count.astype(np.int64)})


_PAIRS = ("pair long, left long, word long, six long, four long, bad long, good long, "
          "bad_texts long, good_texts long")


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring words occurs in toxic and ordinary texts, and in
    how many; with the beginnings of its second word."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for part in text_slices(batch.column("text")):
            levels, first = _word_hashes(part)
            left = _left(levels[0], first)
            row = np.repeat(np.arange(len(part)), np.diff(first))
            label = toxic[part.first + row]
            pair, at, place = np.unique(_pair(left, levels[0]), return_index=True, return_inverse=True)
            once = np.unique(mixed(pair[place] + row.astype(U64)), return_index=True)[1]
            counts = {}
            for name, where in (("", slice(None)), ("_texts", once)):
                for class_, mine in (("bad", label[where]), ("good", ~label[where])):
                    counts[class_ + name] = np.bincount(place[where][mine], minlength=len(pair))
            keys = dict(zip(("pair", "left", "word", "six", "four"), (pair, *(k[at] for k in (left, *levels))), strict=True))
            yield pa.record_batch({k: v.view(np.int64) for k, v in keys.items()} | counts)


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and ordinary texts that hold each word or beginning."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for part in text_slices(batch.column("text")):
            word, first = _word_hashes(part)
            row = np.tile(np.repeat(np.arange(len(part)), np.diff(first)), len(word))
            word = word.ravel()
            once = np.unique(mixed(word + row.astype(U64)), return_index=True)[1]
            label = toxic[part.first + row[once]]
            word, place = np.unique(word[once], return_inverse=True)
            bad = np.bincount(place[label], minlength=len(word))
            yield pa.record_batch({"word": word.view(np.int64), "bad": bad,
                                   "good": np.bincount(place, minlength=len(word)) - bad})


class _Table:
    """Weights by 64-bit key."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], weights[order]

    def get(self, keys: np.ndarray, otherwise: np.ndarray | float = 0.0) -> np.ndarray:
        if not len(self.keys):
            return np.broadcast_to(otherwise, len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.weights[at], otherwise)


@dataclass
class ToxicityModel:
    """Log-likelihood differences, toxic minus ordinary, by word or beginning and by pair,
    and the logistic curve from evidence to score."""

    words: _Table
    pairs: _Table
    curve: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def evidence(self, part) -> tuple[np.ndarray, np.ndarray]:
        """Mean difference per word, and the number of words, of every row."""
        levels, first = _word_hashes(part)
        count = np.diff(first)
        if not first[-1]:
            return np.zeros(len(part)), count
        value = 0.0
        for keys in levels[::-1]:
            value = self.words.get(keys, value)
        value = self.pairs.get(_pair(_left(levels[0], first), levels[0]), value)
        total = np.concatenate(([0.0], np.cumsum(value)))
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(count, 1), count

    def scores(self, evidence: np.ndarray, count: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(evidence, count) @ np.array(self.curve), -30, 30)))


_NOTHING = _Table(np.zeros(0, U64), np.zeros(0))


def _features(evidence: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Evidence beyond some point says no more: a few copied texts can have any amount."""
    return np.stack([np.ones_like(evidence), 20 * np.clip(evidence, -0.1, 0.2),
                     1 / np.sqrt(1.0 + count)], axis=1)


def _fit_curve(evidence, count, label) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a little ridge."""
    x, w = _features(evidence, count), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (label - p) - 0.1 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w = w + np.clip(np.linalg.solve(bend, slope), -5, 5)
    return tuple(w)


def fit_toxicity(docs: DataFrame, labelled: DataFrame,
                 settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, toxic 0/1) and the texts of ``docs``.

    Null labels and ids are left out; an id labelled twice takes its larger label.
    Four fifths of the labelled texts fit the word models, one fifth the curve.
    Without labelled texts of both classes, with words in them, every text scores 0.
    """
    chosen = (labelled.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_labelled)
              .withColumn("held", F.pmod(F.xxhash64(F.lit("curve"), "doc_id"), F.lit(5)) == 0))
    texts = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                        .select("text", "toxic", "held"), "toxicity-labelled")
    fitted = texts.where("not held").select("text", "toxic")
    size = fitted.agg(F.count_if(F.col("toxic") > 0).alias("bad"),
                      F.count_if(F.col("toxic") <= 0).alias("good")).first()
    if not size.bad or not size.good:
        return ToxicityModel(_NOTHING, _NOTHING, (-30.0, 0.0, 0.0))
    corpus = (docs.select("text").mapInArrow(_count_words, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")))
    seen = cut_lineage(fitted.mapInArrow(_count_labelled, "word long, bad long, good long")
                       .groupBy("word").agg(F.sum("bad").alias("bad_texts"), F.sum("good").alias("good_texts"))
                       .join(corpus, "word"), "toxicity-words")
    pairs = cut_lineage(fitted.mapInArrow(_count_pairs, _PAIRS)
                        .groupBy("pair", "left", "word", "six", "four")
                        .agg(*[F.sum(c).alias(c) for c in ("bad", "good", "bad_texts", "good_texts")]), "toxicity-pairs")
    found = pairs.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not found.bad or not found.good:
        return ToxicityModel(_NOTHING, _NOTHING, (-30.0, 0.0, 0.0))
    share = size.bad / (size.bad + size.good)
    model = ToxicityModel(*[_clear_differences(table, settings, share) for table in kneser_ney(pairs, seen, settings.discount)])
    held = (texts.where("held").select("text", "toxic")
            .mapInArrow(partial(_weigh, model), "evidence double, n_words long, toxic int").toPandas())
    model.curve = _fit_curve(held.evidence.to_numpy(), held.n_words.to_numpy(), held.toxic.to_numpy())
    return model


def kneser_ney(pairs: DataFrame, seen: DataFrame, discount: float) -> tuple[DataFrame, DataFrame]:
    """(key, p_bad, p_good, bad_texts, good_texts) of words and their beginnings, and of pairs.

    ``pairs`` counts neighbouring words in both classes; ``seen`` has for every word and
    beginning its corpus frequency ``n`` and the labelled texts that hold it. A class that
    never has a pair's left word gives the pair the probability of its word.
    """
    classes = ("bad", "good")
    after = [F.count_if(F.col(c) > 0).alias(c) for c in classes]  # the different words that a word follows
    levels = {"four": [], "six": ["four"], "word": ["six"]}
    follows = cut_lineage(pairs.groupBy("word", "six", "four").agg(*after), "toxicity-follows")
    total = follows.agg(*[F.sum(c).alias(c) for c in classes]).first()
    shared, found = None, []
    for level, above in levels.items():
        counts = follows.groupBy(level, *above).agg(*[F.sum(c).alias(c) for c in classes])
        kinds = counts.agg(*[F.count_if(F.col(c) > 0).alias(c) for c in classes]).first()
        table = counts.join(seen.withColumnRenamed("word", level), level)
        if shared is None:
            words = follows.select("four").distinct().join(seen, F.col("four") == F.col("word")).agg(F.sum("n")).first()[0]
            lower = {c: F.col("n") / F.lit(float(words)) for c in classes}
        else:
            # a level's probability is dealt to what begins with it by corpus frequency
            table = table.join(shared, above[0])
            lower = {c: F.col(f"lower_{c}") * F.col("n") / F.col("lower_n") for c in classes}
        table = cut_lineage(table.select(level, "n", "bad_texts", "good_texts", *[
            ((F.greatest(F.col(c) - discount, F.lit(0.0)) + discount * kinds[c] * lower[c]) / total[c]).alias(f"p_{c}")
            for c in classes]), "toxicity-level")
        shared = table.select(level, F.col("n").alias("lower_n"), *[F.col(f"p_{c}").alias(f"lower_{c}") for c in classes])
        found.append(table.select(F.col(level).alias("key"), "p_bad", "p_good", "bad_texts", "good_texts"))
    before = pairs.groupBy("left").agg(*[f(c) for c in classes for f in (
        lambda c: F.sum(c).alias(f"all_{c}"), lambda c: F.count_if(F.col(c) > 0).alias(f"kinds_{c}"))])

    def after_left(c: str):
        known = F.greatest(F.col(c) - discount, F.lit(0.0)) + discount * F.col(f"kinds_{c}") * F.col(f"lower_{c}")
        return F.when(F.col(f"all_{c}") > 0, known / F.col(f"all_{c}")).otherwise(F.col(f"lower_{c}")).alias(f"p_{c}")

    return found[0].unionByName(found[1]).unionByName(found[2]), (
        pairs.join(shared, "word").join(before, "left")
        .select(F.col("pair").alias("key"), *map(after_left, classes), "bad_texts", "good_texts"))


def _clear_differences(table: DataFrame, settings: ToxicitySettings, share: float) -> _Table:
    """Log-likelihood differences of the entries that tell the classes apart, by the likelihood
    ratio of a toxic share of their own against ``share``, that of all texts."""
    n = F.col("bad_texts") + F.col("good_texts")
    part = lambda c, p: F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * p))).otherwise(0.0)
    rows = (table.where(2 * (part("bad_texts", share) + part("good_texts", 1 - share)) >= settings.min_ratio)
            .select("key", F.log(F.col("p_bad") / F.col("p_good")).alias("difference")).toPandas())
    difference = rows.difference.to_numpy(float)
    return _Table(rows.key.to_numpy(np.int64).view(U64),
                  np.where(np.abs(difference) >= np.log(settings.min_odds), difference, 0.0))


def _weigh(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            evidence, count = model.evidence(part)
            yield pa.record_batch({"evidence": evidence, "n_words": count.astype(np.int64),
                                   "toxic": batch.column("toxic").slice(part.first, len(part))})


def _score(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.scores(*model.evidence(part)) for part in text_slices(batch.column("text"))]
        yield batch.append_column("toxicity", pa.array(np.concatenate(scores or [np.zeros(0)])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1; a null text scores as an
    empty one, and a column of that name is replaced."""
    docs = docs.drop("toxicity")
    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])
    return docs.mapInArrow(partial(_score, model), schema)
