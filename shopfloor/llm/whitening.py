"""Whitening vectors: uncorrelated components of unit variance.

Spark gathers the covariance in two passes, sums first, then products of centred
vectors; each task sends one small matrix. Its eigenvectors are computed in
single precision, which is fast but rough, and then corrected in extended
precision by iterations of matrix products (Ogita and Aishima), each of which
about doubles the number of right digits. Eigenvalues that lie too close for the
correction to tell their vectors apart form a cluster; the small problem inside
its subspace is solved on its own.

The matrix has as many rows as the vectors have entries, however many vectors
there are. It is the only thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.runtime import materialize

MAX_CORRECTIONS = 20


def _correction(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One step: (corrected vectors, eigenvalues, which pairs of them lie too close to be told apart)."""
    drift = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    values = np.diag(rotated) / (1 - np.diag(drift))
    gaps = values[None, :] - values[:, None]
    off = rotated - np.diag(np.diag(rotated))
    doubt = 2 * (np.linalg.norm(off.astype(float)) + np.abs(values).max() * np.linalg.norm(drift.astype(float)))
    close = np.abs(gaps) <= doubt
    change = np.where(close, drift / 2, (rotated + values[None, :] * drift) / np.where(close, 1, gaps))
    return vectors + vectors @ change, values, close


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Turn the vectors of each cluster of close eigenvalues to the eigenvectors inside their subspace."""
    order = np.argsort(values)
    apart = ~close[order[:-1], order[1:]]
    vectors = vectors.copy()
    for cluster in np.split(order, np.flatnonzero(apart) + 1):
        if len(cluster) > 1:
            # Less its middle, the small matrix only holds the differences within the cluster.
            part = vectors[:, cluster]
            small = part.T @ (matrix @ part) - values[cluster].mean() * (part.T @ part)
            scale = np.abs(small).max()
            if scale > 0:
                vectors[:, cluster] = part @ np.linalg.eigh((small / scale).astype(float))[1].astype(matrix.dtype)
    return vectors


def precise_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, by falling eigenvalue, right to double precision."""
    scale = np.abs(matrix).max() if matrix.size else 0
    if not scale > 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(np.longdouble) / scale
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(MAX_CORRECTIONS):
        corrected, values, close = _correction(exact, vectors)
        moved = np.abs(corrected - vectors).max()
        vectors = corrected
        if moved < np.finfo(float).eps / 16:
            break
        if close.sum() > len(close):
            vectors = _solve_clusters(exact, vectors, values, close)
    for _ in range(2):
        # What is left of the drift from right angles, most of it between close eigenvalues.
        vectors += vectors @ (np.eye(len(exact), dtype=exact.dtype) - vectors.T @ vectors) / 2
    values = (vectors * (exact @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The vectors of each batch as the rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum over all tasks of ``part``, a matrix for each batch of vectors; None without vectors.

    Each task adds up its own batches. Their results are added row by row, the
    rows of the matrix spread over tasks.
    """
    schema = f"i int, row array<{kind}>"

    def rows_of(matrix: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
        rows = pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(matrix), dtype=np.int32)), rows], ["i", "row"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for matrix in _matrices(batches):
            total = part(matrix) if total is None else total + part(matrix)
        if total is not None:
            yield rows_of(total)

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column("i").to_pylist(), batch.column("row")):
                values = row.values.to_numpy(zero_copy_only=False)
                sums[i] = sums[i] + values if i in sums else values
        for i, values in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([values.tolist()], pa.list_(pa.from_numpy_dtype(values.dtype)))], ["i", "row"])

    found = vectors.mapInArrow(of_task, schema).repartition("i").mapInArrow(of_rows, schema).collect()
    return np.array([row["row"] for row in sorted(found, key=lambda row: row["i"])]) if found else None


@dataclass
class Whitening:
    """A fitted transform: the vectors it was fitted on (``n`` with sums ``sums``) and its components by falling variance.

    ``explained`` is each component's share of the total variance.
    ``identity_error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity, measured on all of them.
    """

    n: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        """Rows of whitened components for rows of vectors."""
        return self.centred(matrix) @ (self.components / np.sqrt(self.variances))

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """The vectors less their mean; its whole part goes first, which keeps every digit of large integers."""
        whole = np.array([s // self.n for s in self.sums])
        return (matrix - whole).astype(float) - np.array([s % self.n / self.n for s in self.sums])


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is complete: neither null nor empty, of the usual length, all entries finite.

    The usual length is the most frequent one (ties: the longest).
    """
    number = F.col("vector").isNotNull() & ~F.exists("vector", lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    complete = vectors.where(number & (F.size("vector") > 0))
    usual = complete.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return complete.where(F.size("vector") == (usual["size"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of ``vector`` (arrays of long or double); None without any.

    At most ``components`` are kept, and only those whose variance is not lost in
    rounding, so vectors that are all equal have none.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString().replace("bigint", "long")
    distinct = materialize(vectors.select("vector").distinct())
    n = distinct.count()
    sums = _total(distinct, lambda matrix: matrix.sum(axis=0, keepdims=True), kind)
    if sums is None:
        return None
    fit = Whitening(n, sums[0].tolist(), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = fit.centred(matrix)
        return centred.T @ centred

    covariance = _total(distinct, products, "double") / n
    covariance = (covariance + covariance.T) / 2
    values, found = precise_eigenvectors(covariance)
    kept = min(components, int(np.count_nonzero(values > values[0] * len(values) * 1e-14)))
    fit = Whitening(n, fit.sums, found[:, :kept], values[:kept], values[:kept] / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    if kept:
        # The mean of whitened vectors is 0 but for rounding, which the covariance must not hide.
        means = _total(distinct, lambda matrix: fit.whiten(matrix).sum(axis=0, keepdims=True), "double") / n

        def whitened_products(matrix: np.ndarray) -> np.ndarray:
            white = fit.whiten(matrix) - means
            return white.T @ white

        error = _total(distinct, whitened_products, "double") / n - np.eye(kept)
        fit.identity_error = float(np.abs(error).max())
    return fit


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """(vec_id, vector, whitened) for every row: its components in order, as an array."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in _matrices([batch]):
                white = fit.whiten(matrix)
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, white.ravel())], ["vec_id", "vector", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long"), "vector")
    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInArrow(transform, f"vec_id long, vector {kind}, whitened array<double>")
