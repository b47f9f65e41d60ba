"""Whitening of embeddings with components found by spectral divide and conquer.

Sums and covariances are added up inside tasks and then over tasks; only matrices of
dimension by dimension reach Spark's driver. There a polar decomposition of the shifted
covariance (QR-based dynamically weighted Halley steps) gives the projector on all
directions above the shift. Its range and complement are split further until every
subspace is one component. The projection then travels to the tasks as a small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Entries are kept as whole steps of 1 / STEPS, moved up by SHIFT.
STEPS, SHIFT = 64, 1_000_000
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """``sums`` of ``n`` whole vectors; ``axes`` has a scaled component in every column."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray


def _whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is complete, with ``x``: its entries as whole numbers."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + SHIFT)
    return rows.where(F.coalesce(usable, F.lit(False)) & (F.size(vector) > 0)).withColumn("x", whole)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), flat.dtype)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's distance from the mean, exact in whole numbers."""
    return n * x - sums


def _scatter(view, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum over a partition of v v' for the vectors v that ``view`` makes of a batch."""
    total = 0
    for batch in batches:
        if len(batch):
            v = view(_matrix(batch.column(0)))
            total = total + v.T @ v
    if not np.isscalar(total):
        yield pa.record_batch({"sums": pa.array([total.tobytes()])})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for part in batch.column(0):
            part = np.frombuffer(part.as_py())
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch({"sums": pa.array([total.tobytes()])})


def _covariance(vectors: DataFrame, n: int, view) -> np.ndarray:
    """The mean of v v' over all rows; at most 16 matrices reach the driver."""
    parts = (vectors.mapInArrow(partial(_scatter, view), "sums binary")
             .repartition(16).mapInArrow(_add_up, "sums binary").collect())
    total = sum(np.frombuffer(row.sums) for row in parts) / n
    size = round(len(total) ** 0.5)
    return total.reshape(size, size)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign function."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # a lower bound for the least singular value; directions below it may take either side
    while abs(1 - low) > 4 * EPS:
        d = (4 * (1 - low ** 2) / low ** 4) ** (1 / 3)
        root = (1 + d) ** 0.5
        wa = root + 0.5 * (8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) ** 0.5
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack((wc ** 0.5 * x, np.eye(size))))
        x = wb / wc * x + (wa - wb / wc) / wc ** 0.5 * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (wa + wb * low ** 2) / (1 + wc * low ** 2))
    return 1.5 * x - 0.5 * x @ x @ x


def _range_basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span the range of a projector."""
    start = np.random.default_rng(0).standard_normal((len(projector), rank))
    basis = np.linalg.qr(projector @ start)[0]
    return np.linalg.qr(projector @ basis)[0]


def spectral_components(a: np.ndarray, tolerance: float | None = None) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, in no set order.

    The shift is the mean eigenvalue, so both sides of a split hold some. A matrix that
    equals a multiple of the identity up to rounding has any basis as components.
    """
    size = len(a)
    tolerance = 4 * size * EPS * np.linalg.norm(a) if tolerance is None else tolerance
    shifted = a - np.trace(a) / size * np.eye(size)
    if size == 1 or np.linalg.norm(shifted) <= tolerance:
        return np.eye(size)
    above = (np.eye(size) + polar_factor(shifted)) / 2
    rank = min(size - 1, max(1, round(np.trace(above))))
    parts = []
    for basis in (_range_basis(above, rank), _range_basis(np.eye(size) - above, size - rank)):
        inner = basis.T @ a @ basis
        parts.append(basis @ spectral_components((inner + inner.T) / 2, tolerance))
    return np.linalg.qr(np.hstack(parts))[0]


def fit_whitening(rows: DataFrame, components: int = 32, vector: str = "embedding") -> Whitening | None:
    """The strongest components of all usable vectors; None if there are none.

    Vectors that are null, empty or hold null or non-finite entries don't count. All
    others must have one length. Directions without variance give no component.
    """
    x = _whole_vectors(rows, vector).select("x")
    # the outer form keeps the optimizer from computing x before unusable rows are gone
    sums = (x.select(F.posexplode_outer("x")).where("pos is not null").groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count("col").alias("n"))
            .orderBy("pos").collect())
    if not sums:
        return None
    n = sums[0].n
    if any(row.n != n for row in sums):
        raise ValueError(f"the vectors in {vector!r} have different lengths")
    s = np.array([int(row.s) for row in sums])
    v = _covariance(x, n, lambda x: _centred(x, n, s) / n)
    axes = spectral_components(v)
    strength = np.einsum("ij,ij->j", axes, v @ axes)
    order = np.argsort(-strength, kind="stable")[:components]
    order = order[strength[order] > len(v) * EPS * np.trace(v)]
    return Whitening(n, s, axes[:, order] / strength[order] ** 0.5, strength[order] / np.trace(v))


def _whiten(model: Whitening, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        far = _centred(_matrix(batch.column("x")), model.n, model.sums)
        white = far / model.n @ model.axes
        # squares that could leave 64 bits are added up as Python's own whole numbers
        wide = far if float(np.abs(far).max()) ** 2 * far.shape[1] < 2 ** 62 else far.astype(object)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
        yield pa.record_batch({
            "vec_id": batch.column("vec_id"),
            "deviation": pa.array([str(k) for k in (wide * wide).sum(axis=1).tolist()]),
            "whitened": pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))})


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Rows (vec_id, deviation, whitened) of all usable vectors, repeated ones too.

    ``whitened`` has the vector's distance from the mean along every component, over that
    component's standard deviation. ``deviation`` is the exact sum over dimensions of
    (n x - sum of x) squared, as a decimal number.
    """
    ids = dict(rows.dtypes)["vec_id"]
    return (_whole_vectors(rows, vector).select("vec_id", "x")
            .mapInArrow(partial(_whiten, model), f"vec_id {ids}, deviation string, whitened array<double>")
            .withColumn("deviation", F.col("deviation").cast("decimal(38,0)")))


def identity_error(rows: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    x = _whole_vectors(rows, vector).select("x")
    found = _covariance(x, model.n, lambda x: _centred(x, model.n, model.sums) / model.n @ model.axes)
    return float(np.abs(found - np.eye(len(found))).max())
