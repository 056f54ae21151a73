"""Whitening of embedding vectors.

Whitened components are uncorrelated and have unit variance. Entries are first cut to whole
multiples of 1/256, so that sums are exact whatever the order of the rows. Each task reduces its centred
rows to a triangular factor by blockwise QR, and factors merge in a tree down to one matrix as wide as the
vectors. From there on the work depends on the dimension only: Householder reflections make the factor
bidiagonal, the shifted quotient-difference iteration finds its singular values, and twisted
factorisations recover the directions. The covariance matrix itself is never formed, which would
square the condition number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from repolens.session import ScratchTables

_EPS = np.finfo(float).eps
_BLOCK_VALUES = 1 << 20  # matrix entries that a task turns into doubles at a time
_MERGED = 32  # triangular factors that one task merges


class Whitening(NamedTuple):
    """What whitens a vector: its fit list's size and sums, directions as columns, and their variances."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of UᵀAP for a square A, with the orthogonal P."""
    a = np.array(matrix, float)
    size = len(a)
    right = np.eye(size)

    def reflector(x):
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(size):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < size:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first, by the shifted qd iteration.

    Every shift is a Newton step towards the smallest remaining value and never passes it, so no step has to
    be taken back but for rounding. Blocks split where the upper diagonal has vanished.
    """
    found: list[float] = []
    blocks = [([float(d) ** 2 for d in diagonal], [float(u) ** 2 for u in upper], 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        cut = next((k for k, off in enumerate(e) if off <= _EPS**2 * (shifted + max(q[k], q[k + 1]))), None)
        if len(q) == 1:
            found.append(shifted + q[0])
        elif cut is not None:
            blocks += [(q[: cut + 1], e[:cut], shifted), (q[cut + 1 :], e[cut + 1 :], shifted)]
        else:
            _, _, rests = _qd_step(q, e, 0.0)
            shift = 0.0 if min(rests) <= 0 else 1 / sum(1 / d for d in rests)
            while True:
                new_q, new_e, rests = _qd_step(q, e, shift)
                if shift == 0 or min(rests) >= 0:
                    break
                shift = shift / 2 if shift > _EPS * (shifted + max(q)) else 0.0
            blocks.append((new_q, new_e, shifted + shift))
    return np.sort(np.maximum(found, 0))[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference transform, with the rests it leaves on the way."""
    rest = q[0] - shift
    new_q, new_e, rests = [], [], [rest]
    for off, following in zip(e, q[1:]):
        pivot = rest + off
        ratio = following / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        rest = (rest * ratio if pivot else following) - shift
        rests.append(rest)
    return [*new_q, rest], new_e, rests


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of BᵀB for ``values``, as columns, B being bidiagonal.

    BᵀB less the eigenvalue is factorised from the top and from the bottom; where the two meet with the
    smallest pivot, the vector has a large entry and follows from there both ways. Equal values share a
    subspace: a vector is made orthogonal to those before it and refined by inverse iteration.
    """
    size = len(diagonal)
    main = diagonal**2 + np.append(0.0, upper**2)
    off = diagonal[:-1] * upper
    tiny = _EPS**2 * max(main.max(), 1e-300)
    full = np.diag(main) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((size, 0))
    for value in values:
        down, up = main - value, main - value
        for i in range(1, size):
            down[i] -= off[i - 1] ** 2 / (down[i - 1] or tiny)
            up[-i - 1] -= off[-i] ** 2 / (up[-i] or tiny)
        for twist in np.argsort(np.abs(down + up - (main - value)), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in range(twist, 0, -1):
                z[i - 1] = -off[i - 1] / (down[i - 1] or tiny) * z[i]
            for i in range(twist, size - 1):
                z[i + 1] = -off[i] / (up[i + 1] or tiny) * z[i]
            z /= np.linalg.norm(z)
            z -= vectors @ (vectors.T @ z)
            if np.linalg.norm(z) > 0.1:
                break
            z = np.eye(size)[twist] - vectors @ vectors[twist]
            if np.linalg.norm(z) > 0.1:
                break
        nudged = full - (value + 8 * _EPS * main.max()) * np.eye(size)
        for _ in range(3):
            z = np.linalg.solve(nudged, z)
            z /= np.linalg.norm(z)
            z -= vectors @ (vectors.T @ z)
        vectors = np.column_stack([vectors, z / np.linalg.norm(z)])
    return vectors


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors in whole multiples of 1/256, rounded down → ``(vec_id, x)``.

    Rows whose vector is NULL, empty, or holds NULL or non-finite entries are left out. If lengths
    differ, only vectors of the most frequent length stay (the longer one on a tie).
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = embeddings.select("vec_id", "embedding").where(finite & (F.size(value) > 0))
    lengths = rows.groupBy(F.size(value).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size(value) == (usual["length"] if usual else 0))
    return rows.select("vec_id", F.transform(value, lambda v: F.floor(v.cast("double") * 256)).alias("x"))


def _matrices(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of bounded size with their list column as a matrix."""
    for batch in batches:
        if not batch.num_rows:
            continue
        width = max(1, len(batch.column(column).flatten()) // batch.num_rows)
        step = max(1, _BLOCK_VALUES // width)
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _sum_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0
    for _, x in _matrices(batches):
        n, sums = n + len(x), sums + x.sum(0)
    if n:
        values = np.append(sums, n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["at", "total"])


def _triangle(batches: Iterable[pa.RecordBatch], n: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Reduce a task's rows, centred unless ``n`` is 0, to one triangular factor."""
    factor = None
    for _, x in _matrices(batches):
        rows = (n * x - sums) / n if n else x.reshape(-1, len(sums))
        factor = np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")
    if factor is not None:
        yield pa.RecordBatch.from_arrays([pa.array([factor.ravel()], pa.list_(pa.float64()))], ["factor"])


def fit_whitening(fit: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the ``components`` directions of largest variance from all rows of ``fit``'s column ``x``.

    Only sums and one triangular factor reach the driver; both depend on the dimension alone. Directions without
    variance are left out. Returns ``None`` for an empty table.
    """
    totals = fit.select("x").mapInArrow(_sum_rows, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    values = np.array([r["total"] for r in totals.orderBy("at").collect()], np.int64)
    if not len(values):
        return None
    sums, n = values[:-1], int(values[-1])
    factors = fit.select("x").mapInArrow(partial(_triangle, n=n, sums=sums), "factor array<double>")
    left = fit.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // _MERGED)
        factors = factors.repartition(left).mapInArrow(partial(_triangle, n=0, sums=sums), "factor array<double>")
    factor = np.zeros((len(sums), len(sums)))
    rows = np.array(factors.first()["factor"]).reshape(-1, len(sums))
    factor[: len(rows)] = rows

    diagonal, upper, right = bidiagonal(factor)
    squares = squared_singular_values(diagonal, upper)
    kept = squares[:components][squares[:components] > len(sums) * _EPS * squares[0]]
    directions = right @ _twisted_vectors(diagonal, upper, kept)
    directions *= np.sign(directions[np.abs(directions).argmax(0), np.arange(len(kept))]) if len(kept) else 1
    return Whitening(n, sums, directions, kept / n, float((factor**2).sum()) / n)


def _whitened(x: np.ndarray, model: Whitening) -> np.ndarray:
    return (model.n * x - model.sums) / model.n @ model.directions / np.sqrt(model.variances)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened covariance over ``fit`` minus the identity."""
    size = len(model.variances)

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, x in _matrices(batches):
            y = _whitened(x, model)
            total += np.vstack([y.T @ y, y.sum(0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    sums = fit.select("x").mapInArrow(moments, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    values = np.array([r["total"] for r in sums.orderBy("at").collect()]).reshape(size + 1, size) / model.n
    covariance = values[:-1] - np.outer(values[-1], values[-1])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Whiten every vector; one row per vector and component.

    Directions are learned from each distinct vector once, so copies do not weigh more. Returns
    ``(vec_id, component, n, deviation, whitened, explained, identity_error)``: the number of distinct vectors; the sum
    over dimensions of the squares of n times the entry less the entries' sum, NULL beyond a long; the
    whitened coordinate; the component's share of the variance; and the largest error of the whitened covariance.

    Vectors that :func:`whole_vectors` leaves out have no rows, and components without variance
    neither. Rows without a ``vec_id`` and repeated rows are kept.
    """
    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    vectors, tables = whole_vectors(embeddings), ScratchTables()
    fit = tables.save(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    if model is None or not len(model.variances):
        tables.drop(fit)
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(fit, model)
    tables.drop(fit)
    explained, size = model.variances / model.total_variance, len(model.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, column=1):
            spread = model.n * x - model.sums
            fits = (spread.astype(float) ** 2).sum(1) < 2.0**63
            deviation = pa.array((spread**2).sum(1), mask=~fits)
            count = part.num_rows
            each = pa.array(np.repeat(np.arange(count), size))
            yield pa.RecordBatch.from_arrays([
                part.column(0).cast(pa.int64()).take(each),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                pa.array(np.full(count * size, model.n)),
                deviation.take(each),
                pa.array(_whitened(x, model).ravel()),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * size, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
