"""The Snowball English (Porter2) stemmer as Spark array expressions.

``stem_tokens(array_col)`` stems every element of an array of lowercase
tokens. Each rule step is its own ``transform`` over the array, carrying a
struct of the word and its R1/R2 marks, so the expression grows with the
number of rules rather than multiplying across steps, and nothing leaves the
JVM. The steps follow the published algorithm (Porter, "Snowball: A language
for stemming algorithms", 2001; the English stemmer description):

prelude     special forms, remove a leading apostrophe, mark consonant 'y' as 'Y'
regions     R1 after the first non-vowel that follows a vowel (gener-, commun-,
            arsen- excepted), R2 the same inside R1
steps       0, 1a, (special forms after 1a), 1b, 1c, 2, 3, 4, 5
postlude    'Y' back to 'y'

In every step the longest matching suffix is chosen first; when its condition
fails the step leaves the word alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"
NON_VOWEL = "[^aeiouy]"

# Whole words with a fixed stem, checked before any rule (Porter2 exceptions).
SPECIAL_STEMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe",
    "atlas": "atlas", "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left as they are once step 1a has run (Porter2 exceptions).
STOP_AFTER_1A = ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]

# Step 2 suffixes (R1): suffix, replacement, extra condition on the word.
STEP2 = [
    ("ization", "ize", None), ("ational", "ate", None), ("fulness", "ful", None),
    ("ousness", "ous", None), ("iveness", "ive", None),
    ("tional", "tion", None), ("biliti", "ble", None), ("lessli", "less", None),
    ("entli", "ent", None), ("ation", "ate", None), ("alism", "al", None),
    ("aliti", "al", None), ("ousli", "ous", None), ("iviti", "ive", None), ("fulli", "ful", None),
    ("enci", "ence", None), ("anci", "ance", None), ("abli", "able", None),
    ("izer", "ize", None), ("ator", "ate", None), ("alli", "al", None),
    ("bli", "ble", None), ("ogi", "og", "logi$"),
    ("li", "", "[cdeghkmnrt]li$"),
]
# Step 3 suffixes (R1; 'ative' needs R2).
STEP3 = [
    ("ational", "ate", False), ("tional", "tion", False), ("alize", "al", False),
    ("icate", "ic", False), ("iciti", "ic", False), ("ative", "", True),
    ("ical", "ic", False), ("ness", "", False), ("ful", "", False),
]
# Step 4 suffixes deleted in R2; 'ion' only after 's' or 't'.
STEP4 = ["ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate",
         "iti", "ous", "ive", "ize", "ion", "al", "er", "ic"]


def _drop(w: Column, n: int) -> Column:
    return w.substr(F.lit(1), F.length(w) - n)


def _swap(w: Column, n: int, tail: str) -> Column:
    return F.concat(_drop(w, n), F.lit(tail)) if tail else _drop(w, n)


def _region_start(w: Column) -> Column:
    """Length of the shortest prefix ending in a non-vowel after a vowel; 0 if none."""
    return F.length(F.regexp_extract(w, f"^{NON_VOWEL}*{VOWEL}+{NON_VOWEL}", 0))


def _short_syllable_end(w: Column) -> Column:
    return w.rlike("[^aeiouy][aeiouy][^aeiouywxY]$") | w.rlike("^[aeiouy][^aeiouy]$")


def _longest(w: Column, cases: list[tuple[str, Column]]) -> Column:
    """Pick the branch of the longest suffix ``w`` ends with; cases are given
    longest first as (suffix, result)."""
    out = None
    for suffix, result in cases:
        cond = w.endswith(suffix)
        out = F.when(cond, result) if out is None else out.when(cond, result)
    return out.otherwise(w)


def _step(arr: Column, fn: Callable[[Column], dict]) -> Column:
    """Rewrite some fields of each struct element, keeping the others."""
    fields = ["orig", "w", "p1", "p2", "w1a"]

    def body(x: Column) -> Column:
        new = fn(x)
        return F.struct(*[(new[f] if f in new else x[f]).alias(f) for f in fields])
    return F.transform(arr, body)


def _step0(w):
    return _longest(w, [("'s'", _drop(w, 3)), ("'s", _drop(w, 2)), ("'", _drop(w, 1))])


def _step1a(w):
    n = F.length(w)
    return _longest(w, [
        ("sses", _drop(w, 2)),
        ("ied", F.when(n > 4, _drop(w, 2)).otherwise(_drop(w, 1))),
        ("ies", F.when(n > 4, _drop(w, 2)).otherwise(_drop(w, 1))),
        ("ss", w), ("us", w),
        ("s", F.when(_drop(w, 2).rlike(VOWEL), _drop(w, 1)).otherwise(w)),
    ])


def _after_1b_delete(x: Column, p1: Column) -> Column:
    return (F.when(x.endswith("at") | x.endswith("bl") | x.endswith("iz"), F.concat(x, F.lit("e")))
            .when(x.rlike("(bb|dd|ff|gg|mm|nn|pp|rr|tt)$"), _drop(x, 1))
            .when((p1 >= F.length(x)) & _short_syllable_end(x), F.concat(x, F.lit("e")))
            .otherwise(x))


def _step1b(w, p1):
    n = F.length(w)

    def delete(k):
        stem = _drop(w, k)
        return F.when(stem.rlike(VOWEL), _after_1b_delete(stem, p1)).otherwise(w)

    return _longest(w, [
        ("eedly", F.when(n - 5 >= p1, _swap(w, 5, "ee")).otherwise(w)),
        ("ingly", delete(5)),
        ("edly", delete(4)),
        ("eed", F.when(n - 3 >= p1, _drop(w, 1)).otherwise(w)),
        ("ing", delete(3)),
        ("ed", delete(2)),
    ])


def _step1c(w):
    ends_y = w.endswith("y") | w.endswith("Y")
    return F.when(ends_y & (F.length(w) > 2) & w.rlike("[^aeiouy][yY]$"), _swap(w, 1, "i")).otherwise(w)


def _step2(w, p1):
    n = F.length(w)
    cases = []
    for suffix, tail, extra in STEP2:
        cond = n - len(suffix) >= p1
        if extra:
            cond = cond & w.rlike(extra)
        cases.append((suffix, F.when(cond, _swap(w, len(suffix), tail)).otherwise(w)))
    return _longest(w, cases)


def _step3(w, p1, p2):
    n = F.length(w)
    cases = []
    for suffix, tail, needs_r2 in STEP3:
        cond = n - len(suffix) >= (p2 if needs_r2 else p1)
        cases.append((suffix, F.when(cond, _swap(w, len(suffix), tail)).otherwise(w)))
    return _longest(w, cases)


def _step4(w, p2):
    n = F.length(w)
    cases = []
    for suffix in STEP4:
        cond = n - len(suffix) >= p2
        if suffix == "ion":
            cond = cond & w.rlike("[st]ion$")
        cases.append((suffix, F.when(cond, _drop(w, len(suffix))).otherwise(w)))
    return _longest(w, cases)


def _step5(w, p1, p2):
    n = F.length(w)
    keep_e = (n - 1 >= p2) | ((n - 1 >= p1) & ~_short_syllable_end(_drop(w, 1)))
    return _longest(w, [
        ("e", F.when(keep_e, _drop(w, 1)).otherwise(w)),
        ("l", F.when((n - 1 >= p2) & w.rlike("ll$"), _drop(w, 1)).otherwise(w)),
    ])


def stem_tokens(tokens: Column) -> Column:
    """Porter2 stem of every token of an array of lowercase strings."""
    def mark(t: Column) -> Column:
        # Only words holding a 'y' or an apostrophe can change here.
        chain = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "^'", ""), "^y", "Y"),
                                 "([aeiouy])y", "$1Y")
        return F.when(t.contains("y") | t.contains("'"), chain).otherwise(t)

    marked = F.transform(tokens, lambda t: F.struct(
        t.alias("orig"),
        mark(t).alias("w"),
        F.lit(0).alias("p1"), F.lit(0).alias("p2"), F.lit(None).cast("string").alias("w1a")))

    def regions(x):
        w = x["w"]
        m1 = _region_start(w)
        p1 = (F.when(w.startswith("gener") | w.startswith("arsen"), F.lit(5))
              .when(w.startswith("commun"), F.lit(6))
              .when(m1 > 0, m1).otherwise(F.length(w)))
        return {"p1": p1}

    def regions2(x):
        w, p1 = x["w"], x["p1"]
        m2 = _region_start(w.substr(p1 + 1, F.length(w) + 1))
        return {"p2": F.when(m2 > 0, p1 + m2).otherwise(F.length(w))}

    arr = _step(marked, regions)
    arr = _step(arr, regions2)
    arr = _step(arr, lambda x: {"w": _step0(x["w"])})
    arr = _step(arr, lambda x: {"w": _step1a(x["w"])})
    arr = _step(arr, lambda x: {"w1a": x["w"]})
    arr = _step(arr, lambda x: {"w": _step1b(x["w"], x["p1"])})
    arr = _step(arr, lambda x: {"w": _step1c(x["w"])})
    arr = _step(arr, lambda x: {"w": _step2(x["w"], x["p1"])})
    arr = _step(arr, lambda x: {"w": _step3(x["w"], x["p1"], x["p2"])})
    arr = _step(arr, lambda x: {"w": _step4(x["w"], x["p2"])})
    arr = _step(arr, lambda x: {"w": _step5(x["w"], x["p1"], x["p2"])})

    special_keys = list(SPECIAL_STEMS)
    special = F.map_from_arrays(F.array(*[F.lit(k) for k in special_keys]),
                                F.array(*[F.lit(SPECIAL_STEMS[k]) for k in special_keys]))

    def finish(x):
        orig = x["orig"]
        return (F.when(orig.isNull(), F.lit(None).cast("string"))
                .when(orig.isin(special_keys), F.element_at(special, orig))
                .when(F.length(orig) <= 2, orig)
                .when(x["w1a"].isin(STOP_AFTER_1A), F.replace(x["w1a"], F.lit("Y"), F.lit("y")))
                .otherwise(F.replace(x["w"], F.lit("Y"), F.lit("y"))))
    return F.transform(arr, finish)


def stem_word(word: Column) -> Column:
    """Porter2 stem of one lowercase word."""
    return F.element_at(stem_tokens(F.array(word)), 1)
