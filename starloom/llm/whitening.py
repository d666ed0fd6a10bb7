"""Whitening of vectors by a pivoted Cholesky factor and one-sided Jacobi rotations.

Each task centres its vectors at their own mean before it multiplies them, and the tasks' scatter
matrices are moved to the common mean when they are added, so that vectors far from zero lose no
digits.  The scatter is factored with pivots into a triangle times its transpose.  Rotating pairs of
the triangle's columns until all are orthogonal gives the components: a column's squared length is
the variance along its direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize

COMPONENTS = 16
MERGED_PARTS = 8


@dataclass(frozen=True)
class Whitening:
    """Mean, components (one for each column, by falling variance) and variances of fitted vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / max(np.trace(self.covariance), np.finfo(float).tiny)

    @property
    def projection(self) -> np.ndarray:
        """What takes centred vectors to whitened ones."""
        return self.components / np.sqrt(self.variances)

    @property
    def identity_error(self) -> float:
        """How far the covariance of the whitened vectors is from the identity, at most."""
        own = self.projection.T @ self.covariance @ self.projection
        return float(np.abs(own - np.eye(len(own))).max(initial=0))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix.

    Each step takes the largest diagonal entry that is left as its pivot.  ``L`` has a column for each
    step until what is left is rounding error; up to the order of its rows, it is triangular.
    """
    left, columns = matrix.astype(np.float64), []
    least = len(matrix) * np.finfo(float).eps * np.diag(matrix).max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left = left - np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def orthogonal_columns(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, by falling length.

    A sweep rotates every pair of columns once.  The pairs are taken as in a round-robin tournament, so
    that half as many pairs as there are columns turn at once.
    """
    size = factor.shape[1]
    columns = np.pad(factor.T, ((0, size % 2), (0, 0)))
    turn = np.arange(len(columns))
    for _ in range(most_sweeps):
        largest = 0.0
        for _ in range(max(len(turn) - 1, 0)):
            a, b = turn[: len(turn) // 2], turn[len(turn) // 2 :][::-1]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            scale = np.sqrt(xx * yy)
            turned = np.abs(xy) > 1e-16 * scale
            largest = max(largest, float(np.max(np.abs(xy[turned]) / scale[turned], initial=0)))
            slope = np.divide(yy - xx, 2 * xy, out=np.zeros_like(xy), where=turned)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope * slope)) * turned
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            sine = cosine * tangent
            columns[a], columns[b] = cosine[:, None] * x - sine[:, None] * y, sine[:, None] * x + cosine[:, None] * y
            turn = np.concatenate([turn[:1], turn[-1:], turn[1:-1]])
        if largest <= len(factor) * np.finfo(float).eps:
            break
    order = np.argsort(-(columns * columns).sum(1), kind="stable")[:size]
    return columns[order].T


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors, their sums, and their scatter around their own mean."""
    n, sums, scatter = 0, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _matrix(batch["vector"])
        own = values.sum(0)
        centred = values - own / len(values)
        part = centred.T @ centred
        if n:
            apart = sums / n - own / len(values)
            part += scatter + np.outer(apart, apart) * (n * len(values) / (n + len(values)))
            own = own + sums
        n, sums, scatter = n + len(values), own, part
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([sums.tolist()]), pa.array([scatter.ravel().tolist()])], ["n", "sums", "scatter"])


def _around(mean: np.ndarray):
    """Adds scatter matrices after moving them to a common mean."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(mean) ** 2)
        for batch in batches:
            for row in range(batch.num_rows):
                n = batch["n"][row].as_py()
                apart = _matrix(batch["sums"].slice(row, 1))[0] / n - mean
                total += _matrix(batch["scatter"].slice(row, 1))[0] + n * np.outer(apart, apart).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["scatter"])

    return merge


def usable_vectors(vectors: DataFrame, vector_column: str) -> DataFrame:
    """Rows whose vector has only finite entries, and the length that most vectors have."""
    vector = F.col(vector_column)
    usable = vectors.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))) & (F.size(vector) > 0))
    usual = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(vector) == (usual.size if usual else 0))


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions of greatest variance of the distinct vectors in a column.

    Vectors that :func:`usable_vectors` leaves out do not count, and repeated ones count once.  Sums of
    vectors of whole numbers are exact.  There are fewer components where the vectors vary in fewer
    directions, and none for a table with fewer than two distinct vectors.  Only sums and matrices of the
    vectors' length reach the driver.
    """
    distinct = usable_vectors(vectors, vector_column).select(F.col(vector_column).alias("vector")).distinct()
    kind = "bigint" if distinct.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else "double"
    parts = materialize(
        distinct.select(F.col("vector").cast(f"array<{kind}>")).mapInArrow(_scatter, f"n bigint, sums array<{kind}>, scatter array<double>"), "scatter"
    )
    sums = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    n = parts.agg(F.sum("n")).first()[0] or 0
    sums = np.array([row["sum"] for row in sums])
    merged = parts.repartition(MERGED_PARTS).mapInArrow(_around(sums / max(n, 1)), "scatter array<double>").collect()
    covariance = sum(np.array(row.scatter) for row in merged).reshape(len(sums), -1) / max(n, 1) if n else np.zeros((0, 0))
    rotated = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    lengths = np.sqrt((rotated * rotated).sum(0))
    return Whitening(n, sums, covariance, rotated / lengths, lengths**2)


def whitened(vectors: DataFrame, model: Whitening, vector_column: str = "embedding", out: str = "whitened") -> DataFrame:
    """Add ``out``: each vector centred, turned to the model's components and scaled to variance 1.

    Rows whose vector has another length than the model's, or entries that are null or not finite, go.
    """
    fits = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where((F.size(vector_column) == len(model.sums)) & fits)
    mean, projection = model.sums / max(model.n, 1), model.projection

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        values = np.array(column.tolist(), np.float64).reshape(len(column), -1)
        return pd.Series(list((values - mean) @ projection), index=column.index)

    return rows.withColumn(out, project(vector_column))
