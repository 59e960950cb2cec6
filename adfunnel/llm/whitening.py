"""Whitening of embeddings: principal components and deviations by Golub-Kahan-Lanczos bidiagonalisation.

With X for the centred rows, one per distinct vector, the method alternates products X v and X'u and so builds orthonormal
bases V and U with X V = U B, where B is small and bidiagonal.  Both bases are reorthogonalised in full.  The singular
values and right vectors of B give the components of X.

X and U have a row for each vector and stay in Spark.  A column of U is always X times some coefficients, so it is worked
out again from these whenever it is needed, and a step is one pass over the rows that returns a few sums.  Vectors hold
integers (embeddings in fixed point), so counts, sums and distances to the mean are exact in any order of summation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.shared import SharedTables

#: Singular values below this share of the largest are those of directions in which the vectors don't differ.
NO_DEVIATION = 1e-10
#: A component is settled when its residual falls below this share of the largest singular value.
SETTLED = 1e-14


@dataclass(frozen=True)
class Whitening:
    """The mean (``sums`` over ``n``), unit ``components`` as columns, and the variance along each of them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the difference to the mean, exactly."""
        return vectors * self.n - self.sums

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) / self.n @ self.components / np.sqrt(self.variances)


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite numbers only."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))

    return rows.where(F.col(column).isNotNull() & F.forall(column, finite))


def _matrix(batch: pa.RecordBatch, column: str, dimensions: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, dimensions)


def _sums(vectors: DataFrame, dimensions: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``of`` returns for a block of them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = of(_matrix(batch, "vector", dimensions))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = vectors.mapInArrow(add, f"place long, value {kind}")
    rows = sorted(parts.groupBy("place").agg(F.sum("value").alias("value")).collect())
    return np.array([r["value"] for r in rows])


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if basis else 0):  # the second time removes what rounding left
        vector = vector - np.array(basis).T @ (np.array(basis) @ vector)
    return vector


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, float]], dimensions: int,
                  total: float, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X and their right vectors, as columns.

    ``product(w, known)`` is one pass over the rows with u = X w: it returns X'u, the products of u with the columns of
    X ``known``, and the square of u's length.  ``total`` is the sum of all squares in X.  The steps end when the wanted
    components are settled and what is left of ``total`` is too little for another one among them.
    """
    random = np.random.default_rng(1)
    right, coefficients, images = [], [], []
    bidiagonal = np.zeros((dimensions, dimensions))
    v = random.standard_normal(dimensions)
    v /= np.linalg.norm(v)
    for step in range(dimensions):
        right.append(v)
        w = v - bidiagonal[step - 1, step] * coefficients[-1] if step else v
        image, along, square = product(w, np.array(coefficients).reshape(step, dimensions).T)
        if step:
            w = w - np.array(coefficients).T @ along
            image = image - np.array(images).T @ along
        alpha = np.sqrt(max(0.0, square - along @ along))
        if alpha > NO_DEVIATION * np.sqrt(total):
            bidiagonal[step, step] = alpha
            coefficients.append(w / alpha)
            images.append(image / alpha)
        else:
            coefficients.append(np.zeros(dimensions))
            images.append(np.zeros(dimensions))
        v = _orthogonal(images[-1], right)
        beta = np.linalg.norm(v)
        left, values, turned = np.linalg.svd(bidiagonal[:step + 1, :step + 1])
        wanted = min(components, step + 1)
        settled = np.abs(beta * left[step, :wanted]).max() <= SETTLED * values[0]
        if step + 1 == dimensions or (wanted == components and settled
                                      and total - (bidiagonal ** 2).sum() < 0.5 * values[wanted - 1] ** 2):
            return values[:wanted], np.array(right).T @ turned[:wanted].T
        if beta > NO_DEVIATION * np.sqrt(total):
            bidiagonal[step, step + 1] = beta
        else:  # all that the start vector can reach is known, so go on from another one
            v = _orthogonal(random.standard_normal(dimensions), right)
        v = v / np.linalg.norm(v)
    raise ValueError("vectors without dimensions")


def fit_whitening(rows: DataFrame, *, column: str = "vector", components: int = 16) -> Whitening | None:
    """Learns the whitening from every distinct vector of ``rows``; None if there is no vector.

    Vectors that are null or hold a null are left out.  All others have one length and hold integers.  Directions in which
    the vectors don't differ give no component, so there may be fewer than ``components``.
    """
    tables = SharedTables(rows.sparkSession, "whitening")
    usable = usable_vectors(rows.select(F.col(column).cast("array<bigint>").alias("vector")), "vector")
    vectors = tables.save(usable.distinct())
    shape = vectors.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    if not shape["n"]:
        return None
    if shape["least"] != shape["most"]:
        raise ValueError(f"vectors of {shape['least']} to {shape['most']} dimensions can't be whitened together")
    n, dimensions = shape["n"], shape["most"]
    sums = _sums(vectors, dimensions, "long", lambda x: x.sum(axis=0))
    mean = Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), 0.0)
    total = _sums(vectors, dimensions, "double", lambda x: np.array([((mean.centred(x) / n) ** 2).sum()]))[0]
    if total == 0:
        return mean

    def product(w: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        def of(x: np.ndarray) -> np.ndarray:
            centred = mean.centred(x) / n
            u = centred @ w
            return np.concatenate([centred.T @ u, (centred @ known).T @ u, [u @ u]])

        found = _sums(vectors, dimensions, "double", of)
        return found[:dimensions], found[dimensions:-1], found[-1]

    values, found = bidiagonalise(product, dimensions, total, components)
    enough = values > NO_DEVIATION * np.sqrt(total)
    model = Whitening(n, sums, found[:, enough], values[enough] ** 2 / n, total / n)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()]) / n

    count = len(model.variances)
    first, second = np.split(_sums(vectors, dimensions, "double", moments), [count])
    error = np.abs(second.reshape(count, count) - np.outer(first, first) - np.eye(count)).max()
    return Whitening(n, sums, model.components, model.variances, model.total_variance, float(error))


def _exact_squares(differences: np.ndarray) -> pa.Array:
    """The sum of squares of each row, however large."""
    most = int(np.abs(differences).max(initial=0))
    if most ** 2 * differences.shape[1] < 1 << 63:
        return pa.array((differences ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = (differences.astype(object) ** 2).sum(axis=1)
    return pa.array([int(x) for x in exact], pa.decimal128(38, 0))


def whiten(rows: DataFrame, model: Whitening | None, *, id_column: str = "vec_id", column: str = "vector") -> DataFrame:
    """The whitened vectors, a row for each component: ``vec_id``, ``component`` (from 1) and ``whitened``.

    Also ``n`` (distinct vectors), ``deviation`` (sum of the squares of n times the difference to the mean, exact),
    ``explained`` (the component's share of all variance) and ``identity_error`` (how far the covariance of whitened
    vectors is from the identity, at its worst entry).

    Rows whose vector is null or holds a null are left out; repeated rows are whitened each.  If all vectors are equal,
    there is no component and no row.  Other columns of ``rows`` are ignored.
    """
    own = rows.select(F.col(id_column).alias("vec_id"), F.col(column).cast("array<bigint>").alias("vector"))
    schema = (f"vec_id {own.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], schema)
    count, explained = len(model.variances), model.variances / model.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "vector", len(model.sums))
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(row), model.n)), _exact_squares(model.centred(x)).take(row),
                 pa.array(model(x).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(row), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable_vectors(own, "vector").mapInArrow(apply, schema)
