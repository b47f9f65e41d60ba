"""Plain-Python statements of the cleaning and scoring rules, one post at a
time, used to check the Spark jobs on small tables."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import regex as re

W = r"[\p{L}\p{Nd}_]"
NW = r"[^\p{L}\p{Nd}_]"
_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
WS = "[" + re.escape(_SPACE) + "]"
REPEAT = rf"(?<!{W})({W}+)( \1(?!{W}))+"
CONTRACTIONS = [("won't", "will not"), ("can't", "can not"), ("n't", " not"), ("'re", " are"),
                ("'s", " is"), ("'d", " would"), ("'ll", " will"), ("'t", " not"),
                ("'ve", " have"), ("'m", " am")]


def ingest(text):
    if text is None:
        return None
    t = re.sub(r"[^\x00-\x7F]", "", text).lower().replace("n't", " not")
    t = re.sub(r"(?:www\.|https?://)[^" + re.escape(_SPACE) + "]+", " ", t)
    t = re.sub(r"<[^\n]*?>", " ", t)
    t = re.sub(r"[A-Za-z0-9_.\-]+@[A-Za-z0-9_.\-]+", " ", t)
    t = re.sub(WS + r"*\d+" + WS + "*", " ", t)
    t = re.sub(WS + "+", " ", t)
    return t.replace("&amp", " ")


def standard_noise(text):
    t = text.lower()
    t = re.sub("@" + W + "*", " ", t)
    t = re.sub("#" + W + "*", " ", t)
    t = re.sub(NW + "+", " ", t)
    t = re.sub("^[^a-zA-Z]", " ", t)
    t = re.sub(REPEAT, r"\1", t)
    return re.sub(WS + "[a-zA-Z]" + WS, " ", t)


def standard(text, stop, lemma):
    if text is None:
        return None
    return [lemma.get(x, x) for x in standard_noise(text).split() if x not in stop]


def stemmed_raw(text, stop):
    if text is None:
        return None
    t = re.sub("@" + W + "+", " ", text)
    t = re.sub("^[^a-zA-Z]", " ", t)
    t = re.sub(WS + "[a-zA-Z]" + WS, " ", t)
    t = re.sub(W + "+://[^" + re.escape(_SPACE) + "]+|[^0-9A-Za-z \t]", " ", t).lower()
    return [x for x in t.split() if x not in stop and x != "not"]


def keywords(text, stop):
    if text is None:
        return None
    t = text.lower()
    for a, b in CONTRACTIONS:
        t = t.replace(a, b)
    t = re.sub("@" + W + "*", " ", t)
    t = re.sub("#" + W + "*", " ", t)
    t = re.sub(WS + r"*\p{Nd}+" + WS, " ", t)
    t = re.sub(NW + "+", " ", t)
    t = re.sub("^[^a-zA-Z]", " ", t)
    t = re.sub(REPEAT, r"\1", t)
    t = re.sub(WS + "[a-zA-Z]" + WS, " ", t)
    t = re.sub(W + "+://[^" + re.escape(_SPACE) + "]+|[^0-9A-Za-z \t]", " ", t)
    out = []
    for x in t.split():
        if x not in stop and len(x) > 3 and x not in out:
            out.append(x)
    return out


def half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def scores(tokens, valence, polarity, boost, intensity, negators):
    """(valence_score, polarity_score, sentiment_score, label) as Decimals."""
    if tokens is None:
        return None, None, None, None
    s = Decimal(0)
    for i, t in enumerate(tokens):
        v = valence.get(t)
        if v is None:
            continue
        c = Decimal(v)
        sign = (v > 0) - (v < 0)
        for d, f in ((1, Decimal(1)), (2, Decimal("0.95")), (3, Decimal("0.9"))):
            if i - d >= 0 and tokens[i - d] in boost:
                c += sign * boost[tokens[i - d]] * f
        for d in (1, 2, 3):
            if i - d >= 0 and tokens[i - d] in negators:
                c *= Decimal("-0.74")
        s += c
    val = half_up(Decimal(repr(float(s) / math.sqrt(float(s) ** 2 + 15))), 4)
    values = []
    for i, t in enumerate(tokens):
        p = polarity.get(t)
        if p is None:
            continue
        p = Decimal(p)
        before = i - 1
        if i >= 1 and tokens[i - 1] in intensity:
            p = min(max(p * intensity[tokens[i - 1]], Decimal(-1)), Decimal(1))
            before = i - 2
        if before >= 0 and tokens[before] in negators:
            p *= Decimal("-0.5")
        values.append(p)
    pol = half_up(sum(values) / len(values), 2) if values else Decimal(0)
    mean = (val + pol) / 2
    label = "Positive" if mean > 0 else "Negative" if mean < 0 else "Neutral"
    return val, pol, mean, label
