"""Secrets in texts: fixed patterns, and a small convolutional network for what they miss.

What the patterns find serves as labelled findings. The network sees the characters of a
candidate and of its surroundings; as its input is one character at a time, a filter is a
table of weights by place and character, and a convolution adds up looked-up rows. It
learns from all findings: in every round each part of them trains a copy of the network in
a task of its own, and the copies' mean starts the next round.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postlens.session import cut_lineage

KINDS = ["assign", "access", "hex", "learned"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: What may be a secret without a known form: a run of 16 or more characters of keys and tokens.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=]")

#: Characters of context before and after a candidate.
BEFORE, AFTER = 24, 8
FILTERS, WIDTH = 24, 5
_CONTEXT, _OUTSIDE = 128, 256
#: The training state is added up in units of 1 / _UNIT, held-out scores counted in steps of 1 / _STEPS.
_UNIT, _STEPS = 1 << 32, 100
_FOUND = ("array<struct<kind: string, start: int, end: int, before: string, body: string, after: string>>")
_FOUND_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("before", pa.string()), ("body", pa.string()), ("after", pa.string())]))


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, order of the kind, kind, end, start of the secret itself) of all pattern matches."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), 0, "assign", m.end(), m.start(2)) for m in _ASSIGN.finditer(text)
                  if m.end() - m.start(2) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, "access", m.end(), m.start()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, "hex", m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _findings(text: str) -> list[dict]:
    known = pattern_spans(text)
    spans, covered, at = list(known), 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][3])
            at += 1
        if covered <= m.start():
            spans.append((m.start(), 3, "learned", m.end(), m.start()))
    return [{"kind": kind, "start": start, "end": end, "before": text[max(0, body - BEFORE):body],
             "body": text[body:end], "after": text[end:end + AFTER]}
            for start, _, kind, end, body in sorted(spans)]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_findings(text) if text else [] for text in batch.column("text").to_pylist()]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "findings": pa.array(found, _FOUND_TYPE)})


def find_candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, findings) for every row of ``docs`` (doc_id, text), in order of start.

    A finding of kind assign, access or hex matches a pattern; ``learned`` marks a
    candidate that overlaps none, which ``score_candidates`` judges. Places count code
    points. A null text has no findings; repeated rows and null ids stay; other columns
    are ignored.
    """
    ids = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_find, f"doc_id {ids}, findings {_FOUND}")


def _codes(text: str, context: bool) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.minimum(codes, 127).astype(np.int16) + (_CONTEXT if context else 0)


def _windows(findings: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """All windows as one row of character codes, kept apart by codes for 'outside', and
    their starts; a filter that begins in a window never reaches the next one's text."""
    gap = np.full(WIDTH - 1, _OUTSIDE, np.int16)
    parts = [np.concatenate((_codes(before, True), _codes(body, False), _codes(after, True), gap))
             for before, body, after in findings]
    lengths = np.array([len(part) for part in parts])
    return np.concatenate([*parts, gap]), np.cumsum(lengths) - lengths


@dataclass
class SecretModel:
    """Filter weights by place and character, output weights, and the least score that counts."""

    table: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def respond(self, codes: np.ndarray) -> np.ndarray:
        """The filters' answers at every place but the last few."""
        size = len(codes) - WIDTH + 1
        return np.maximum(self.bias + sum(self.table[k][codes[k:k + size]] for k in range(WIDTH)), 0)

    def logits(self, findings: list[tuple[str, str, str]], block: int = 1 << 16) -> np.ndarray:
        """Raw scores. Answers are pooled block by block, so a candidate may have any length."""
        codes, starts = _windows(findings)
        size = len(codes) - WIDTH + 1
        top = np.zeros((len(starts), FILTERS))
        total = np.zeros((len(starts), FILTERS))
        for first in range(0, size, block):
            answers = self.respond(codes[first:first + block + WIDTH - 1])
            low = np.searchsorted(starts, first, side="right") - 1
            high = np.searchsorted(starts, first + len(answers))
            cuts = np.maximum(starts[low:high] - first, 0)
            top[low:high] = np.maximum(top[low:high], np.maximum.reduceat(answers, cuts))
            total[low:high] += np.add.reduceat(answers, cuts)
        means = total / np.diff(np.append(starts, size))[:, None]
        return np.hstack((top, means, np.ones((len(top), 1)))) @ self.out

    def scores(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Calibrated probabilities."""
        return _sigmoid(self.scale[0] * self.logits(findings) + self.scale[1]) if findings else np.zeros(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _arrays(weights: np.ndarray) -> list[np.ndarray]:
    """Views of the filter table, the bias and the output weights in one flat array."""
    table, bias, out = np.split(weights, np.cumsum((WIDTH * (_OUTSIDE + 1) * FILTERS, FILTERS)))
    return [table.reshape(WIDTH, _OUTSIDE + 1, FILTERS), bias, out]


def _train(state: np.ndarray, findings: list[tuple[str, str, str]], labels: np.ndarray, share: float,
           turn: int, draw: np.random.Generator, batch: int = 128) -> None:
    """Change ``state``, the rows of which are the weights, their mean slopes and the roots of
    the mean squared slopes, by one pass of Adam on the log loss, in which secrets, a ``share`` of all findings, weigh
    as much as the others. Every other finding is shown without its surroundings and every
    fourth in capitals, so that the characters of a secret count as well as the words beside
    it, in either case."""
    state[2] **= 2
    weights, *moments = map(_arrays, state)
    model = SecretModel(*weights)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    order = draw.permutation(len(findings))
    for step, rows in enumerate(np.split(order, range(batch, len(order), batch)),
                                1 + turn * -(-len(order) // batch)):
        shown = [findings[k] for k in rows]
        bare, capitals = draw.random(len(rows)) < 0.5, draw.random(len(rows)) < 0.25
        shown = [("", text[1], "") if b else text for text, b in zip(shown, bare, strict=True)]
        codes, starts = _windows([(text[0], text[1].upper(), text[2]) if c else text
                                  for text, c in zip(shown, capitals, strict=True)])
        answers = model.respond(codes)
        lengths = np.diff(np.append(starts, len(answers)))
        window = np.repeat(np.arange(len(rows)), lengths)
        top = np.maximum.reduceat(answers, starts)
        means = np.add.reduceat(answers, starts) / lengths[:, None]
        features = np.hstack((top, means, np.ones((len(rows), 1))))
        error = (_sigmoid(features @ model.out) - labels[rows]) * balance[rows] / len(rows)
        back = error[:, None] * model.out[:FILTERS]
        slope = (answers == top[window]) * back[window]
        slope += (error[:, None] * model.out[FILTERS:-1] / lengths[:, None])[window]
        slope *= answers > 0
        table = np.zeros_like(model.table)
        for k in range(WIDTH):
            seen = codes[k:k + len(answers)]
            by_code = np.argsort(seen, kind="stable")
            firsts = np.flatnonzero(np.diff(seen[by_code], prepend=-1))
            table[k][seen[by_code][firsts]] = np.add.reduceat(slope[by_code], firsts)
        for w, g, m, v in zip(weights, (table, slope.sum(axis=0), features.T @ error), *moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    state[2] **= 0.5


def _train_part(state: np.ndarray, share: float, turn: int, part: pa.Table) -> pa.Table:
    """The training state after one pass over a part of the findings, as whole numbers: their sums
    don't depend on the order of adding."""
    part = part.sort_by([(c, "ascending") for c in ("body", "before", "after", "secret")])
    state = state.copy()
    _train(state, list(zip(*(part[c].to_pylist() for c in ("before", "body", "after")), strict=True)),
           part["secret"].to_numpy().astype(float), share, turn, np.random.default_rng((turn, part["part"][0].as_py())))
    value = np.rint(state.ravel() * _UNIT).astype(np.int64)
    return pa.table({"place": np.arange(len(value), dtype=np.int32), "value": value})


def _trainer(state: np.ndarray, share: float, turn: int) -> Callable[[pa.Table], pa.Table]:
    def train(part: pa.Table) -> pa.Table:
        return _train_part(state, share, turn, part)
    return train


def _levels(model: SecretModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Raw scores in steps of ``1 / _STEPS``, secrets without their surroundings."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("before", "body", "after", "secret")), strict=True)
        shown = [("", body, "") if secret else (before, body, after) for before, body, after, secret in rows]
        if shown:
            level = np.floor(np.clip(model.logits(shown), -40, 40) * _STEPS).astype(np.int32)
            yield pa.record_batch({"kind": batch.column("kind"), "level": level})


def _calibrate(logits: np.ndarray, labels: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and shift that fit a logistic curve to held-out scores, each found ``n`` times,
    slightly smoothed."""
    x = np.column_stack((logits, np.ones(len(logits))))
    secrets, others = n[labels == 1].sum(), n[labels == 0].sum()
    goal = np.where(labels == 1, (secrets + 1) / (secrets + 2), 1 / (others + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(100):
        p = _sigmoid(x @ fit)
        bend = x.T @ (x * (n * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(bend, x.T @ (n * (p - goal))), -0.5, 0.5)
    return float(max(fit[0], 1e-3)), float(fit[1])


def fit_secret_model(found: DataFrame, recall: float = 0.95, part_size: int = 20_000, piece: int = 256,
                     rounds: int = 6) -> SecretModel | None:
    """A model from all pattern matches and all other candidates in ``found``.

    Every different finding counts once. A fourth of them, chosen by a hash of their text, is
    held out to calibrate the model; the others train it in parts of about ``part_size``,
    those of more than ``piece`` characters piece by piece. The threshold keeps ``recall`` of
    the held-out findings of every kind, shown without their surroundings: secrets that the
    patterns miss lack the telling words too. Of all such thresholds from 0.5 on it is the
    lowest that lets the fewest other candidates through. Without findings of both sorts there
    is no model (None).
    """
    texts = cut_lineage(
        found.select(F.inline("findings"))
        .groupBy("before", "body", "after", (F.col("kind") != "learned").alias("secret"))
        .agg(F.min("kind").alias("kind"))
        .withColumn("held", F.pmod(F.xxhash64("body", "before", "after"), F.lit(4)) == 3), "secret-texts")
    sizes = {(r.held, r.secret): r.n for r in texts.groupBy("held", "secret").agg(
        F.sum(F.ceil(F.length("body") / piece)).alias("n")).collect()}
    if len(sizes) < 4:
        return None
    size = sizes[False, True] + sizes[False, False]
    parts = -(-size // part_size)
    part = F.pmod(F.xxhash64("body", "before", "after", "at"), F.lit(parts)).cast("int")
    shown = (texts.where("not held").withColumn("at", F.explode(F.sequence(F.lit(1), F.length("body"), F.lit(piece))))
             .select("before", F.substring("body", F.col("at"), F.lit(piece)).alias("body"), "after", "secret",
                     part.alias("part"))
             .repartition(parts, "part"))  # few bytes but much work, which Spark would put into one task
    draw = np.random.default_rng(0)
    state = np.zeros((3, WIDTH * (_OUTSIDE + 1) * FILTERS + 3 * FILTERS + 1))
    table, _, out = _arrays(state[0])
    table[:], out[:] = draw.normal(0, 0.1, table.shape), draw.normal(0, 0.1, out.shape)
    for turn in range(rounds):
        train = _trainer(state, sizes[False, True] / size, turn)
        means = (shown.groupBy("part").applyInArrow(train, "place int, value long")
                 .groupBy("place").agg((F.sum("value") / F.count("value")).alias("mean")).toPandas())
        state = means.sort_values("place")["mean"].to_numpy().reshape(state.shape) / _UNIT
    model = SecretModel(*_arrays(state[0]))
    levels = (texts.where("held").mapInArrow(partial(_levels, model), "kind string, level int")
              .groupBy("kind", "level").agg(F.count("level").alias("n")).orderBy("kind", "level").toPandas())
    model.scale = _calibrate(levels.level.to_numpy() / _STEPS, (levels.kind != "learned").to_numpy().astype(float),
                             levels.n.to_numpy())
    lowest = []
    for _, same in levels[levels.kind != "learned"].groupby("kind"):
        missed = same.n.cumsum() <= (1 - recall) * (same.n.sum() - 1)
        lowest.append(same.level[~missed].min())
    others = levels.level[(levels.kind == "learned") & (levels.level < min(lowest))]
    model.threshold = max(0.5, float(_sigmoid(model.scale[0] * (others.max() + 1) / _STEPS + model.scale[1]))
                          if len(others) else 0.5)
    return model


def _score(model: SecretModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = batch.column("findings")
        flat = findings.flatten()
        kind, start, end, *texts = flat.flatten()
        judged = np.flatnonzero(np.array(kind.to_pylist(), object) == "learned")
        score = np.ones(len(flat))
        score[judged] = model.scores(list(zip(*(t.take(pa.array(judged)).to_pylist() for t in texts), strict=True)))
        offsets = np.concatenate(([0], np.cumsum(findings.value_lengths().to_numpy())))
        spans = pa.StructArray.from_arrays([kind, start, end, pa.array(score)], ["kind", "start", "end", "score"])
        yield pa.record_batch({"doc_id": batch.column("doc_id"),
                               "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)})


def score_candidates(found: DataFrame, model: SecretModel | None) -> DataFrame:
    """(doc_id, spans) for every row of ``found``: kind, start, end and score of all pattern
    matches (score 1) and of the other candidates that reach the model's threshold."""
    ids = dict(found.dtypes)["doc_id"]
    if model is None:
        spans = F.transform("findings", lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"),
                                                           f["end"].alias("end"), F.lit(1.0).alias("score")))
        return found.select("doc_id", F.filter(spans, lambda s: s["kind"] != "learned").alias("spans"))
    scored = found.mapInArrow(partial(_score, model), f"doc_id {ids}, spans array<struct<kind: string, start: int, "
                                                      "end: int, score: double>>")
    return scored.withColumn("spans", F.filter(
        "spans", lambda s: (s["kind"] != "learned") | (s["score"] >= model.threshold)))
