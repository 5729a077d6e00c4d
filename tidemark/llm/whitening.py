"""Whitening of vectors by the leading components of their covariance.

Spark counts the covariance over all different vectors; its size is that of one vector squared, so
the driver can solve it.  There the leading eigenvalues are enclosed in an interval by counting: the
signs of the pivots of ``V - shift`` tell how many eigenvalues lie above a shift (its inertia).  A
contour around the interval is integrated numerically: every node solves a complex shifted system,
and the sum projects a few random vectors onto the eigenvectors inside.  A small eigenvalue problem
in that subspace (Rayleigh-Ritz) extracts them, and the count confirms that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import kept, read_table

COMPONENTS = 4
SCALE = 256
NODES = 12  # of the contour's upper half; the lower half mirrors it
ROUNDS = 40
SMALLEST = 1e-12  # of the greatest eigenvalue; below it a direction has no variance
JOB = "whitening"


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of ``matrix - shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        i = int(np.argmax(np.abs(np.diag(rest))))
        pivot = rest[i, i]
        if not pivot:  # an exact hit; the next representable shift avoids it
            return eigenvalues_above(matrix, np.nextafter(shift, np.inf) + np.abs(matrix).max() * 1e-15)
        positive += pivot > 0
        others = np.arange(len(rest)) != i
        rest = rest[np.ix_(others, others)] - np.outer(rest[others, i], rest[i, others]) / pivot
    return positive


def _edge(matrix: np.ndarray, inside: int, within: float, beyond: float) -> float:
    """The shift furthest from ``within`` towards ``beyond`` that still has ``inside`` eigenvalues above it."""
    for _ in range(30):
        middle = (within + beyond) / 2
        if eigenvalues_above(matrix, middle) == inside:
            within = middle
        else:
            beyond = middle
    return within


def _interval(matrix: np.ndarray, components: int) -> tuple[float, float, int]:
    """An interval with the greatest eigenvalues, at least ``components`` if so many are positive, and their number.

    It begins half way to the next eigenvalue below, so the contour separates the two well.
    """
    high = float(np.abs(matrix).sum(1).max()) * 1.01
    least = low = high * SMALLEST
    inside, above = eigenvalues_above(matrix, low), high
    while inside > components and above - low > high * 1e-9:
        middle = (low + above) / 2
        count = eigenvalues_above(matrix, middle)
        if count >= components:
            low, inside = middle, count
        else:
            above = middle
    return (_edge(matrix, inside, low, least) + _edge(matrix, inside, low, high)) / 2, high, inside


def leading_eigenpairs(matrix: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest positive eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Fewer than ``components`` are returned if no more directions have variance.
    """
    if not len(matrix) or not np.abs(matrix).max():
        return np.empty(0), np.empty((len(matrix), 0))
    low, high, inside = _interval(matrix, components)
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (places + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    size = min(len(matrix), 2 * inside + 4)
    basis = np.random.default_rng(1).standard_normal((len(matrix), size))
    best, least = None, np.inf
    for _ in range(ROUNDS):
        solved = (np.linalg.solve((centre + radius * turn) * np.eye(len(matrix)) - matrix, basis) * (turn * weight) for turn, weight in zip(turns, weights))
        subspace = np.linalg.qr(sum(s.real for s in solved) * radius / 2)[0]
        values, within = np.linalg.eigh(subspace.T @ matrix @ subspace)
        basis = subspace @ within
        found = np.flatnonzero(values > low)[::-1]
        error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0) / high
        if len(found) == inside and error < least / 2:
            best, least = (values[found], basis[:, found]), error
        elif best is not None and least < 1e-12:
            return best[0][:components], best[1][:, :components]
    raise ArithmeticError(f"{inside} eigenvalues lie above {low}, but the contour did not separate them")


@dataclass
class Whitening:
    """What whitening needs of the different vectors it was fitted on."""

    n: int
    sums: np.ndarray  # per dimension, exact
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - np.array([s / self.n for s in self.sums.tolist()], float)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.vectors / np.sqrt(self.values)


def _summed(fitted: DataFrame, width: int, part) -> np.ndarray:
    """The sum of ``part`` (a matrix for each batch of vectors) over all vectors.

    Tasks add up their own batches, Spark adds up the tasks, and only the matrix reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + part(_matrix(batch["vector"], width))
        if not np.isscalar(total):
            places = np.indices(total.shape).reshape(2, -1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places[0]), pa.array(places[1]), pa.array(total.ravel())], ["i", "j", "value"])

    kind = "long" if part(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    cells = fitted.select("vector").mapInArrow(add, f"i int, j int, value {kind}").groupBy("i", "j")
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    rows = cells.agg(F.sum(value).alias("value")).collect()
    result = np.zeros((1 + max(r["i"] for r in rows), 1 + max(r["j"] for r in rows)), object if kind == "long" else float)
    for row in rows:
        result[row["i"], row["j"]] = int(row["value"]) if kind == "long" else row["value"]
    return result


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the leading components from the different values of ``vector``, arrays of integers.

    None if there is no vector.  Shorter vectors count as filled up with zeros.
    """
    fitted = kept(vectors.select("vector").distinct(), JOB)
    n, width = fitted.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n or not width:
        return None
    halves = _summed(fitted, width, lambda x: np.stack([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]))  # neither half can overflow
    model = Whitening(n, halves[0] * 2**32 + halves[1], np.empty(0), np.empty((width, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _summed(fitted, width, products) / n
    model.trace = float(np.trace(covariance))
    model.values, model.vectors = leading_eigenpairs(covariance, components)
    if len(model.values):

        def moments(x: np.ndarray) -> np.ndarray:
            white = model.whitened(x)
            return np.vstack([white.T @ white, white.sum(0)])

        total = _summed(fitted, width, moments) / n
        model.identity_error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(model.values))).max())
    return model


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the leading components, scaled to unit variance and uncorrelated.

    ``vectors`` has ``vec_id`` and an array of integers, ``vector``; repeated vectors weigh once in the
    fit, but every row is returned, with a row for each component.  ``deviation`` is the squared
    distance from the mean times n squared, exact while it fits 64 bits and null beyond.  Directions
    without variance, or with too little for doubles, are no components: equal vectors give no rows.
    """
    model = fit_whitening(vectors, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    wrapped = np.array([s % 2**64 for s in model.sums], np.uint64).view(np.int64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values)
        for batch in batches:
            x = _matrix(batch["vector"], len(model.sums))
            far = (model.centred(x) ** 2).sum(1) * float(model.n) ** 2 >= 2.0**63
            deviation = ((x * np.int64(model.n) - wrapped) ** 2).sum(1)  # right modulo 2**64 whatever the terms are
            columns = [
                batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * k, model.n)),
                pa.array(np.repeat(deviation, k), mask=np.repeat(far, k)),
                pa.array(model.whitened(x).ravel()),
                pa.array(np.tile(model.values / model.trace, len(x))),
                pa.array(np.full(len(x) * k, model.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, WHITENED.replace(",", "").split()[::2])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(apply, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of all embeddings, in integer steps of 1/256.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.col("embedding").isNotNull() & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(sound)
    return whiten(vectors.select("vec_id", F.transform(wide, lambda x: F.floor(x * SCALE)).alias("vector")))
