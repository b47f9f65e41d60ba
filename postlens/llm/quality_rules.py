"""Quality rules learned as a decision list over text statistics.

Statistics are SQL expressions on the whole text. Sequential covering then learns
ordered rules such as ``symbols_per_word > 0.41 and repeat_share > 0.2``, each the
reason to reject a text. Every step reads only class counts by feature and bin, which
Spark sums over all labelled rows; the list comes out as one conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from postlens.session import cut_lineage

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 3


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW),
                          lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(_WINDOW))))

    def inside(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        same = lambda by, i, g: F.get(by, i)["gram"].eqNullSafe(g["gram"])
        repeated = F.transform(F.array(ordered), lambda by: F.filter(
            by, lambda g, i: ((i > 0) & same(by, i - 1, g)) | same(by, i + 1, g)))[0]
        return F.aggregate(
            F.array_sort(F.transform(repeated, lambda g: g["at"])),
            F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
            lambda a, at: F.struct((a["total"] + _WINDOW - F.greatest(F.lit(0), a["end"] - at)).alias("total"),
                                   (at + _WINDOW).alias("end")),
            lambda a: a["total"])

    some = F.transform(F.array(windows), lambda grams: F.when(
        F.size(F.array_distinct(grams)) < F.size(grams), inside(grams)).otherwise(0))[0]
    return F.when(F.size(words) > _WINDOW, some).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts: n_words and word_chars (words are runs without ASCII white
    space), n_symbols, n_dup_lines (lines with a word, equal to an earlier one) and
    n_repeat_words. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeat_words(w).cast("long").alias("repeats")))[0]
    dense = reduce(lambda t, c: F.replace(t, F.lit(c)), _SPACE, text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    copies = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    plain = reduce(lambda t, c: F.replace(t, F.lit(c)), _SYMBOLS, text)
    return F.struct(counts.alias("words"), F.char_length(dense).cast("long").alias("word_chars"),
                    (F.char_length(text) - F.char_length(plain)).cast("long").alias("n_symbols"),
                    copies.cast("long").alias("n_dup_lines"))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold``, or ``<=`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class RuleSettings:
    """A rule has up to ``max_conditions`` thresholds out of ``bins`` quantiles of a
    feature, and stays if at least ``min_precision`` of what it rejects on the rows
    kept for pruning is labelled low."""

    max_rules: int = 8
    max_conditions: int = 3
    bins: int = 40
    min_precision: float = 0.85
    min_rows: int = 5


def learn_rules(rows: DataFrame, features: list[str], label: str,
                settings: RuleSettings = RuleSettings()) -> list[list[Condition]]:
    """Ordered rules that reject rows whose ``label`` is 0, from rows labelled 0 or 1.

    Rows with a null label or feature are left out. Two thirds of the rows grow the
    rules, the rest prune them, dealt by a hash of all features. No rows, or rows of
    one class, give no rules.
    """
    s = settings
    known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in [*features, label]))
    rows = rows.where(known).select(*(F.col(c).cast("double").alias(c) for c in features),
                                    (F.col(label) == 0).alias("low"))
    steps = [k / s.bins for k in range(s.bins + 1)]
    cuts = rows.agg(*(F.percentile_approx(c, steps, 10_000).alias(c) for c in features)).first()
    if cuts[features[0]] is None:
        return []
    # thresholds lie midway between quantiles, to leave room for values not seen yet
    cuts = {c: [(a + b) / 2 for a, b in pairwise(sorted(set(cuts[c])))] for c in features}
    # a row's bin is the number of cuts below its value
    bins = F.array(*(reduce(lambda a, b: a + b, ((F.col(c) > t).cast("int") for t in cuts[c]), F.lit(0))
                     for c in features))
    left = cut_lineage(rows.withColumn("bins", bins).withColumn(
        "grow", F.pmod(F.xxhash64(*features), F.lit(3)) != 0), "quality-labelled")

    def split(part: DataFrame) -> dict[Condition | None, list[int]]:
        """Of every further condition, and of none: [low, high] rows that grow, and that prune."""
        found = (part.select("low", "grow", F.posexplode("bins").alias("feature", "bin"))
                 .groupBy("feature", "bin").agg(*(F.count_if((F.col("low") == low) & (F.col("grow") == grow))
                                                  for grow in (True, False) for low in (True, False)))).collect()
        counts: dict[Condition | None, list[int]] = {}
        for k, c in enumerate(features):
            own = [row for row in found if row[0] == k]
            total = lambda some: [sum(row[i] for row in some) for i in range(2, 6)]
            counts[None] = total(own)
            for j, t in enumerate(cuts[c]):
                counts[Condition(c, True, t)] = total([row for row in own if row[1] > j])
                counts[Condition(c, False, t)] = total([row for row in own if row[1] <= j])
        return counts

    def gain(new: list[int], old: list[int]) -> float:
        return new[0] * (log(new[0] / (new[0] + new[1])) - log(old[0] / (old[0] + old[1]))) if new[0] else 0.0

    rules: list[list[Condition]] = []
    while len(rules) < s.max_rules:
        grown, part, prunes = [], left, []
        while len(grown) < s.max_conditions:
            counts = split(part)
            now = counts.pop(None)
            if not counts or not now[0] or not now[1]:
                break
            best = max(counts, key=lambda c: (gain(counts[c], now), str(c)))
            if gain(counts[best], now) <= 0:
                break
            grown.append(best)
            prunes.append(counts[best][2:])
            part = part.where(best.column())
        worth = [(low - high) / (low + high) if low + high else -1.0 for low, high in prunes]
        if not worth:
            break
        keep = worth.index(max(worth))
        low, high = prunes[keep]
        if low < s.min_rows or low < s.min_precision * (low + high):
            break
        rules.append(grown[:keep + 1])
        left = left.where(~reduce(lambda a, b: a & b, (c.column() for c in rules[-1])))
    return rules


def kept_by(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression: the first that holds rejects the row."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def with_features(statistics: DataFrame) -> tuple[DataFrame, list[str]]:
    """The counts as rates per word, which rules compare across texts of any length."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    rates = {"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
             "dup_lines_per_word": F.col("n_dup_lines") / words, "repeat_share": F.col("n_repeat_words") / words}
    return statistics.withColumns(rates), ["n_words", *rates]
