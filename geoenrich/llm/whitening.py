"""Whitening of embeddings: principal components of their covariance, scaled to equal spread.

Spark sums the vectors, then the products of their deviations from the mean. The covariance has one
row and column per dimension, however many vectors there are, so its leading eigenvectors are found
in one place: Householder reflections make it tridiagonal, Sturm counts bracket the eigenvalues, and
inverse iteration gives the eigenvectors, kept at right angles where eigenvalues lie close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become whole numbers: floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
#: Larger scaled components count as this, so that sums over all vectors stay exact.
LARGEST = 2.0 ** 40
#: Eigenvalues closer than this share of the largest one have their vectors made orthogonal.
CLUSTER = 1e-3
#: Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What the fitted vectors have in common. `components` has one unit vector per row."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, whole: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors."""
        return (self.count * whole - self.sums) / self.count @ (self.components / np.sqrt(self.variances)[:, None]).T


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors, shorter ones filled up as if with zeros."""
    values, counts = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy()
    out = np.full((len(vectors), width), OFFSET, np.int64)
    scaled = np.clip(np.floor(SCALE * values.astype(np.float64)), -LARGEST, LARGEST)
    out[np.arange(width) < counts[:, None]] = scaled.astype(np.int64) + OFFSET
    return out


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is there and holds neither null, NaN nor infinite components."""
    return vectors.where("embedding IS NOT NULL").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def _summed(rows: DataFrame, width: int, of_batch) -> np.ndarray:
    """The sum over all vectors of the matrix that `of_batch` makes of a batch of them.

    Each task adds up its own batches; Spark adds up the tasks' matrices entry by entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            part = of_batch(_whole(batch.column("embedding"), width))
            total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    kind = "long" if of_batch is _sums else "double"
    cells = (rows.select("embedding").mapInArrow(run, f"i long, j long, value {kind}")
             .groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow())
    i, j, value = (cells[c].to_numpy() for c in ("i", "j", "value"))
    out = np.zeros((i.max() + 1, j.max() + 1), value.dtype)
    out[i, j] = value
    return out


def _sums(whole: np.ndarray) -> np.ndarray:
    return np.vstack([whole.sum(0), np.full(whole.shape[1], len(whole))])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and Q of Q.T @ matrix @ Q, by Householder reflections."""
    a, n = matrix.astype(np.float64).copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling.

    The signs of the pivots of (T - x) count the eigenvalues below x; halving brackets each one.
    """
    beside = np.abs(np.append(side, 0)) + np.abs(np.insert(side, 0, 0))
    low, high = (diagonal - beside).min(), (diagonal + beside).max()
    least = max(abs(low), abs(high), 1e-300) * np.finfo(float).eps
    lows, highs = np.full(k, low - least), np.full(k, high + least)
    below_wanted = len(diagonal) - np.arange(k)  # the largest has all eigenvalues at or below it
    for _ in range(64):  # as many halvings as a double has digits, and some
        x = (lows + highs) / 2
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, s in zip(diagonal, np.insert(side, 0, 0.0)):
            pivot = d - x - s * s / pivot
            pivot[np.abs(pivot) < least * 1e-3] = -least * 1e-3
            below += pivot < 0
        above = below >= below_wanted
        highs[above], lows[~above] = x[above], x[~above]
    return (lows + highs) / 2


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for falling eigenvalues, one per row."""
    t = np.diag(diagonal) + np.diag(side, -1) + np.diag(side, 1)
    size, found = max(np.abs(values).max(), 1e-300), []
    starts = np.random.default_rng(11).normal(size=(len(values), len(diagonal)))
    for k, value in enumerate(values):
        near = [found[j] for j in range(k) if abs(values[j] - value) <= CLUSTER * size]
        # A slight shift keeps the system solvable; equal eigenvalues get different ones.
        shifted = t - (value + size * np.finfo(float).eps * (2 + k)) * np.eye(len(t))
        x = starts[k]
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                for other in near:
                    x = x - (x @ other) * other
        found.append(x / np.linalg.norm(x))
    return np.array(found)


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading components of all usable `vectors` (embedding), or None without any.

    There are fewer where the vectors are shorter or vary in fewer directions.
    """
    rows = usable(vectors)
    width = rows.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None
    sums, counts = _summed(rows, width, _sums)
    n = int(counts[0])

    def products(whole: np.ndarray) -> np.ndarray:
        away = (n * whole - sums) / n
        return away.T @ away

    covariance = _summed(rows, width, products) / n
    covariance = (covariance + covariance.T) / 2
    diagonal, side, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, side, min(components, width))
    values = values[values > LEAST_VARIANCE * max(values[0], 1e-300)] if values[0] > 0 else values[:0]
    found = eigenvectors(diagonal, side, values) @ q.T if len(values) else np.zeros((0, width))
    return Whitening(n, sums, found, values, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened `vectors` is from the identity matrix, at most."""
    def products(whole: np.ndarray) -> np.ndarray:
        white = model.project(whole)
        return np.vstack([white.T @ white, white.sum(0)])

    cells = _summed(usable(vectors), len(model.sums), products) / model.count
    return float(np.abs(cells[:-1] - np.outer(cells[-1], cells[-1]) - np.eye(len(model.variances))).max())


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of `vectors` (vec_id, embedding).

    One row for every usable vector and component, the strongest component first. `n` is the number
    of vectors; `deviation` is n**2 times the squared distance of the vector's whole numbers from
    their mean, null where 64 bits can't hold it; `explained` is the component's share of all
    variance; `identity_error` says how far the whitened vectors are from having unit covariance.

    Rows whose vector is null or holds null, NaN or infinite components are left out. Shorter vectors
    count as filled up with zeros. Repeated rows count each time; a null vec_id stays null. Other
    columns are ignored. Directions in which the vectors don't vary are no components: an empty
    table, a single vector or equal ones give an empty result.
    """
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    model = fit(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(vectors, model), len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, rows = _whole(batch.column("embedding"), len(model.sums)), len(batch)
            away = model.count * whole - model.sums
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            each = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * k, model.count)), pa.array((away ** 2).sum(1)[each], mask=~fits[each]),
                 pa.array(model.project(whole).ravel()), pa.array(np.tile(model.variances / model.total, rows)),
                 pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return usable(vectors).select("vec_id", "embedding").mapInArrow(run, schema)
