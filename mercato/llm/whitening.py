"""Whitening of embedding vectors: principal components of equal variance.

The covariance of all vectors is factored by Cholesky with pivoting.  One-sided
Jacobi then turns pairs of columns of the triangular factor until all columns are
orthogonal: their squared norms are the eigenvalues of the covariance, and the
normalised columns its components.  Only sums of the size of the covariance leave
the tasks, so the driver holds dimensions x dimensions numbers whatever the input.

Vectors are whole numbers (scale fractions first), so sums do not depend on how the
rows are spread.  Entries are centred by the rounded means before they are multiplied.

Vectors that are null or hold a null have no result.  Shorter vectors count as if
zeros followed.  Repeated rows count and return as often as they occur.  Components
without variance are left out, so equal vectors or none give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import bounded_batches

COMPONENTS = 8
#: Rows multiplied at once; their products are exact for centred entries below 2**20.
ROWS = 4096


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of ``column`` as rows of ``width`` whole numbers, filled up with zeros."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    sizes = np.diff(offsets)
    if len(sizes) and width and (sizes == width).all():
        return values[offsets[0]: offsets[-1]].reshape(-1, width)
    rows = np.zeros((len(sizes), width), np.int64)
    filled = np.arange(width) < sizes[:, None]
    rows[filled] = values[offsets[0]: offsets[-1]]
    return rows


def sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            column = batch.column("vector")
            rows = matrix(column, max(len(total), int(np.diff(column.offsets.to_numpy()).max(initial=0))))
            n += len(rows)
            total = rows.sum(axis=0) + np.pad(total, (0, rows.shape[1] - len(total)))
        yield pa.RecordBatch.from_pydict({"i": np.arange(-1, len(total)), "total": np.r_[n, total]})

    found = vectors.select("vector").mapInArrow(add, "i long, total long").groupBy("i").agg(F.sum("total").alias("total"))
    by_dimension = {r["i"]: r["total"] for r in found.collect()}
    return by_dimension.pop(-1, 0), np.array([by_dimension[i] for i in sorted(by_dimension)], np.int64)


def covariance(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The covariance of all vectors, with divisor ``n``."""
    middle = np.rint(total / n).astype(np.int64)
    at = np.triu_indices(len(total))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((len(total), len(total)), np.int64)
        for batch in batches:
            rows = (matrix(batch.column("vector"), len(total)) - middle).astype(float)
            for i in range(0, len(rows), ROWS):
                scatter += np.rint(rows[i: i + ROWS].T @ rows[i: i + ROWS]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"i": at[0], "j": at[1], "total": scatter[at]})

    found = vectors.select("vector").mapInArrow(multiply, "i long, j long, total long").groupBy("i", "j").agg(
        F.sum("total").alias("total")).toArrow()
    upper = np.zeros((len(total), len(total)))
    upper[found.column("i").to_numpy(), found.column("j").to_numpy()] = found.column("total").to_numpy() / n
    rest = (total - n * middle) / n
    return upper + np.triu(upper, 1).T - np.outer(rest, rest)


def triangular_factor(v: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == v``: Cholesky, taking the largest remaining variance first.

    Its rows stay in the order of ``v``; in the order of the pivots it is triangular.
    """
    rest, factor = v.diagonal().copy(), np.zeros_like(v)
    least, done = len(v) * np.finfo(float).eps * rest.max(initial=0), np.zeros(len(v), bool)
    for k in range(len(v)):
        pivot = int(np.argmax(np.where(done, -np.inf, rest)))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = (v[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0
        factor[:, k] = column
        rest -= column**2
        done[pivot] = True
    return factor


def orthogonal_columns(a: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``a`` after rotations of its columns that make all of them orthogonal.

    Each turn takes disjoint pairs; after a sweep of turns every pair has met.
    """
    a = np.pad(a, ((0, 0), (0, a.shape[1] % 2)))
    columns, half = np.arange(a.shape[1]), a.shape[1] // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(columns) - 1):
            i, j = columns[:half], columns[half:][::-1]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turned = np.abs(xy) > np.finfo(float).eps * np.sqrt(xx * yy)
            worst = max(worst, (np.abs(xy[turned]) / np.sqrt(xx * yy)[turned]).max(initial=0))
            ratio = (yy - xx) / np.where(turned, 2 * xy, 1)
            tangent = np.where(turned, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.sqrt(1 + ratio**2)), 0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            a[:, i], a[:, j] = cosine * x - cosine * tangent * y, cosine * tangent * x + cosine * y
            columns = np.r_[columns[:1], columns[-1:], columns[1:-1]]
        if worst <= len(a) * np.finfo(float).eps:
            break
    return a


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a covariance, falling, and their unit eigenvectors as columns."""
    turned = orthogonal_columns(triangular_factor(v))
    values = (turned**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")[: int((values > 0).sum())]
    return values[order], turned[:, order] / np.sqrt(values[order])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each of ``vectors`` (``vec_id``, ``vector`` array of long) and component.

    ``component`` counts from 1 by falling variance, ``whitened`` is the value on it with
    variance 1, ``explained`` its share of all variance.  ``n`` is the number of vectors,
    ``deviation`` the squared distance from the mean times n squared, exact (null beyond a long),
    ``identity_error`` the largest entry of the whitened covariance minus the identity.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    spark = vectors.sparkSession
    bounded_batches(spark)
    used = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    used = used.filter(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    n, total = sums(used)
    if n == 0 or len(total) == 0:
        return spark.createDataFrame([], schema)
    v = covariance(used, n, total)
    values, axes = principal_components(v)
    values, axes = values[:components], axes[:, :components]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ v @ scaled - np.eye(len(values))).max(initial=0))
    explained, k = values / v.trace(), len(values)
    middle = np.rint(total / n).astype(np.int64)
    rest = total - n * middle

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), len(total)) - middle
            apart = n * rows - rest
            fits = (apart.astype(float)**2).sum(axis=1) < 2**63 * 0.999
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows)),
                "n": np.full(len(each), n), "deviation": deviation.take(each), "whitened": ((rows - rest / n) @ scaled).ravel(),
                "explained": np.tile(explained, len(rows)), "identity_error": np.full(len(each), error)})

    return used.mapInArrow(project, schema)
