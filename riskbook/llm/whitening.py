"""Whitening embeddings: leading principal components with unit variance and no correlation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Eigenvalues closer than this share of the largest form a cluster, whose vectors are made orthogonal to each other.
CLUSTER = 1e-3
#: Components that carry less than this share of all variance are rounding noise.
NOISE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``axes`` has one column per component, by falling ``variances``."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates on the components, each with mean 0 and variance 1 over the fitted vectors."""
        return (vectors - self.sums / self.rows) @ self.axes / np.sqrt(self.variances)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and rotation ``q`` of a symmetric matrix, by Householder reflections.

    ``q.T @ matrix @ q`` is tridiagonal.
    """
    a, n = np.array(matrix, np.float64), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    term = diagonal[0] - points
    below = (term < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        term = np.where(np.abs(term) < tiny, -tiny, term)
        term = d - points - e * e / term
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    radius = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    wanted = n - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix, one column per value, by inverse iteration.

    Vectors of values that lie close together are made orthogonal in every step.
    """
    n, scale = len(diagonal), max(np.abs(values).max(), np.finfo(np.float64).tiny)
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors, first = np.zeros((n, len(values))), 0
    start = np.random.default_rng(1)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * scale:
            first = k
        # A shift beside the value keeps the system solvable; those of equal values differ.
        shifted = matrix - (value + scale * 1e-15 * (k - first + 1)) * np.eye(n)
        v = start.standard_normal(n)
        for _ in range(5):
            try:
                v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            except np.linalg.LinAlgError:
                v = np.linalg.lstsq(shifted + scale * 1e-14 * np.eye(n), v, rcond=None)[0]
            for _ in range(2):
                v -= vectors[:, first:k] @ (vectors[:, first:k].T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return vectors


def summed(vectors: DataFrame, column: str, width: int, product: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``product(matrix)`` over all rows, where each batch of rows is a matrix.

    Every partition adds up its own and hands on one row per line of the result, so no
    task and not the driver ever holds more than some lines of every partition.
    """

    def partial(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = product(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64))
                total = part if total is None else total + part
        if total is not None:
            lines = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lines], ["line", "part"])

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("part").combine_chunks()
        total = parts.flatten().to_numpy().reshape(len(parts), -1).sum(axis=0)
        return table.slice(0, 1).set_column(1, "part", pa.array([total], pa.list_(pa.float64())))

    lines = vectors.select(column).mapInArrow(partial, "line int, part array<double>")
    return np.array([r.part for r in lines.groupBy("line").applyInArrow(add, "line int, part array<double>").orderBy("line").collect()])


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is finite throughout and as long as most of them (of equally frequent lengths, the greatest).

    Null and empty vectors, and those with null or non-finite entries, are dropped.
    """
    value = F.col(vector_col).cast("array<double>")
    sound = vectors.where(F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(value) > 0))
    sizes = sound.groupBy(F.size(vector_col).alias("size")).count()
    return sound.where(F.size(vector_col) == sizes.agg(F.max_by("size", F.struct("count", "size"))).scalar())


def fit_whitening(vectors: DataFrame, components: int, vector_col: str = "embedding") -> Whitening | None:
    """Mean, leading principal components and their variances over all of ``vectors``.

    The vectors must be :func:`usable`; None without any.  Repeated rows count each time.  The data are read
    twice: for the sums, and for products of the centred vectors.  Components without
    variance are left out.  The driver holds matrices of the vectors' length squared.
    """
    first = vectors.select(F.size(vector_col).alias("n")).first()
    if first is None:
        return None
    width = first.n
    counted = summed(vectors, vector_col, width, lambda x: np.array([np.append(x.sum(axis=0), len(x))]))[0]
    sums, rows = counted[:-1], int(counted[-1])
    mean = sums / rows
    covariance = summed(vectors, vector_col, width, lambda x: (x - mean).T @ (x - mean)) / rows
    diagonal, off, rotation = tridiagonal((covariance + covariance.T) / 2)
    values = leading_eigenvalues(diagonal, off, min(components, width))
    total = float(np.trace(covariance))
    values = values[values > NOISE * total]
    axes = rotation @ eigenvectors(diagonal, off, values) if len(values) else np.zeros((width, 0))
    return Whitening(rows, sums, axes, values, total)


def whiten(vectors: DataFrame, fit: Whitening, vector_col: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with their coordinates on the components as an array ``into``, which replaces a column of that name."""
    width = len(fit.sums)

    @F.pandas_udf("array<double>")
    def coordinates(column):
        import pandas as pd

        values = np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, width))
        return pd.Series(list(fit.project(values)), dtype=object)

    return vectors.withColumn(into, coordinates(vector_col))


def identity_error(whitened: DataFrame, components: int, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute difference."""
    if not components:
        return 0.0
    both = summed(whitened, column, components, lambda w: np.vstack([w.T @ w, w.sum(axis=0), np.full(components, len(w))]))
    mean, rows = both[-2] / both[-1, 0], both[-1, 0]
    return float(np.abs(both[:-2] / rows - np.outer(mean, mean) - np.eye(components)).max())
