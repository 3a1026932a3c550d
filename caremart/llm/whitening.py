"""Embedding whitening: projections on the strongest components, each scaled to variance 1.

Every task keeps the eigenvectors and eigenvalues of its vectors' scatter up to
date: a vector, less the mean so far, adds a matrix of rank one, and the new
eigenvalues are the roots of a secular equation between the old ones.  The
spectra of tasks are combined in the same way, one eigenvector after the other,
a bounded number in each task.  They give a basis in which the covariance is
nearly diagonal.  A last pass over all vectors takes the covariance in that basis
(Rayleigh-Ritz), which leaves eigenvectors as exact as doubles allow.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.sources.tables import materialize

SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0**40
#: So many spectra or matrices meet in one task.
FAN_IN = 32
EPS = np.finfo(np.float64).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - root)), and the distances poles - root (one row for each root).

    ``poles`` ascend and differ, weights are positive.  One root follows each pole.
    A root is sought as its distance from the nearer pole, where no digits cancel,
    by steps of rational interpolation that stay within shrinking bounds."""
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    half = (above - poles) / 2
    left = 1 + (weights / (poles - (poles + half)[:, None])).sum(1) >= 0
    left[-1] = True
    origin = np.where(left, poles, above)
    apart = poles - origin[:, None]
    low, high = np.where(left, 0, -half), np.where(left, half, 0)
    high[-1] = 2 * half[-1]
    root = (low + high) / 2
    own = np.arange(n)
    before = own[None, :] <= own[:, None]
    for _ in range(80):
        gap = apart - root[:, None]
        terms = weights / gap
        value = 1 + terms.sum(1)
        slopes = terms / gap
        low, high = np.where(value < 0, root, low), np.where(value >= 0, root, high)
        found = np.abs(value) <= 4 * EPS * (1 + np.abs(terms).sum(1))
        if found.all():
            break
        here, there = gap[own, own], above - origin - root
        rising, slope = (slopes * before).sum(1), slopes.sum(1)
        a, b = (here + there) * value - here * there * slope, here * there * value
        c = value - here * rising - there * (slope - rising)
        with np.errstate(all="ignore"):
            wide = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            moved = root + np.where(a <= 0, (a - wide) / (2 * c), 2 * b / (a + wide))
        root = np.where(found, root, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return origin + root, apart - root[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding change @ change.T."""
    z = change @ vectors
    total = float(z @ z)
    small = 8 * EPS * max(abs(values[-1]), total)
    if total <= small:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: of equal eigenvalues only one takes part, along the part of the change that lies in their space.
    close = np.flatnonzero(np.diff(values) <= small)
    for group in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1) if len(close) else []:
        own = slice(group[0], group[-1] + 2)
        mirror = z[own].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[-1])
        mirror[-1] += length
        if length:
            vectors[:, own] -= np.outer(vectors[:, own] @ mirror, mirror) * (2 / (mirror @ mirror))
            z[own] = 0
            z[own.stop - 1] = -length
    # Directions that the change hardly touches stay as they are.
    moved = np.abs(z) * np.sqrt(total) > small
    poles, z = values[moved], z[moved]
    roots, apart = secular_roots(poles, z * z)
    # The change of which these roots are exact: with it the new eigenvectors are orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    z = np.copysign(np.sqrt(np.abs((apart / between).prod(0))), z)
    turned = (z / apart).T
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moved] = roots
    vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, exact sums and mean of vectors, and the eigenvalues and eigenvectors of their scatter about the mean."""

    count: int
    sums: list[int]
    mean: np.ndarray
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, [0] * size, np.zeros(size), np.zeros(size), np.eye(size))

    def _shift(self, count: int, mean: np.ndarray) -> None:
        """Take in the mean of ``count`` more vectors, and the scatter between the two means."""
        apart, total = mean - self.mean, self.count + count
        self.values, self.vectors = rank_one_update(self.values, self.vectors, apart * np.sqrt(self.count * count / total))
        self.mean, self.count = self.mean + apart * (count / total), total

    def add(self, rows: np.ndarray) -> None:
        self.sums = [a + b for a, b in zip(self.sums, rows.sum(0).tolist(), strict=True)]
        for row in rows.astype(np.float64):
            self._shift(1, row)

    def join(self, other: Spectrum) -> Spectrum:
        self.sums = [a + b for a, b in zip(self.sums, other.sums, strict=True)]
        self._shift(other.count, other.mean)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, vector * np.sqrt(value))
        return self


@dataclass
class Whitening:
    """Count, sums and covariance's trace of the vectors, and their components (columns) with falling eigenvalues."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float

    @classmethod
    def none(cls) -> Whitening:
        """The model of no vectors."""
        return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 1.0)

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """count * row - sums, exact (Python's integers where 64 bits might not do), and row - mean."""
        if 4.0 * self.count * max(1.0, float(np.abs(rows).max(initial=0))) >= 2.0**63:
            rows = rows.astype(object)
        apart = rows * self.count - self.sums
        return apart, apart.astype(np.float64) / self.count

    def deviations(self, apart: np.ndarray) -> pa.Array:
        """Sum of squares of each row, exact."""
        if apart.dtype != object and apart.shape[1] * float(np.abs(apart).max(initial=0)) ** 2 < 2.0**62:
            return pa.array((apart * apart).sum(1)).cast(pa.decimal128(38, 0))
        return pa.array([Decimal(sum(x * x for x in row)) for row in apart.tolist()], pa.decimal128(38, 0))


def _whole(batch: pa.RecordBatch) -> np.ndarray:
    """One row of whole numbers for each vector of the batch."""
    vectors = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(vectors.reshape(batch.num_rows, -1) * SCALE).astype(np.int64) + SHIFT


def _summed_up(spark: SparkSession, rows: DataFrame, start: Callable, add: Callable, join: Callable, label: str):
    """Fold the rows of each task into one state, then join FAN_IN states at a time until one is left."""

    def fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if batch.num_rows:
                state = add(start() if state is None else state, _whole(batch))
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()), "state": [pickle.dumps(state)]})

    def meet(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        state = pickle.loads(group["state"][0].as_py())
        for other in group["state"][1:]:
            state = join(state, pickle.loads(other.as_py()))
        return pa.table({"part": pa.array([group["part"][0].as_py() // FAN_IN], pa.int64()), "state": [pickle.dumps(state)]})

    states = materialize(spark, rows.select("v").mapInArrow(fold, "part long, state binary"), label)
    while states.agg(F.count("*")).first()[0] > 1:
        states = materialize(spark, states.groupBy(F.expr(f"part div {FAN_IN}")).applyInArrow(meet, "part long, state binary"), label)
    return pickle.loads(states.first()["state"])


def _add_spectrum(state: Spectrum, rows: np.ndarray) -> Spectrum:
    state.add(rows)
    return state


def fit_whitening(spark: SparkSession, rows: DataFrame, size: int, count: int) -> Whitening:
    """Learn from all vectors ``v`` of length ``size``; there must be one at least.

    Directions without any spread are no components, so there may be fewer than ``count``."""
    found = _summed_up(spark, rows, lambda: Spectrum.empty(size), _add_spectrum, Spectrum.join, "spectra")
    sums = np.array(found.sums, object if max(map(abs, found.sums)) >= 2**62 else np.int64)
    model = Whitening(found.count, sums, found.vectors, found.values, 0.0)

    def add(state: np.ndarray, rows: np.ndarray) -> np.ndarray:
        turned = model.centred(rows)[1] @ model.components
        return state + turned.T @ turned

    covariance = _summed_up(spark, rows, lambda: np.zeros((size, size)), add, np.add, "covariances") / found.count
    values, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    own = np.flatnonzero(values > size * EPS * max(values[-1], 0))[::-1][:count]
    return Whitening(found.count, sums, found.vectors @ turn[:, own], values[own], float(np.trace(covariance)))


def whiten(
    spark: SparkSession, vectors: DataFrame, count: int = 8, id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, Whitening]:
    """Each vector's id, ``deviation`` and ``whitened``, its values on the ``count`` strongest components; and the model.

    Components x count as floor(1024 * x) + 100000, which keeps sums exact.
    deviation is the sum over dimensions of (n * x - sum)^2.  Vectors that are null,
    empty or hold null, non-finite or components beyond 2^40 are left out, and so
    are those of another length than most (of several such lengths the largest
    counts).  Repeated rows count each time, null ids stay.  Without any vector
    left the result and the model are empty.
    """
    v = F.col(f"`{vector_column}`")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST))
    rows = vectors.filter(v.isNotNull() & (F.size(v) > 0) & usable).select(F.col(f"`{id_column}`").alias("id"), v.alias("v"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"`{id_column}` {kind}, deviation decimal(38, 0), whitened array<double>"
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], schema), Whitening.none()
    rows = rows.filter(F.size("v") == sizes["size"])
    model = fit_whitening(spark, rows, sizes["size"], count)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        onto = model.components / np.sqrt(model.values)
        for batch in batches:
            if batch.num_rows:
                apart, centred = model.centred(_whole(batch))
                white = pa.array(list(centred @ onto), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), model.deviations(apart), white], names=[id_column, "deviation", "whitened"])

    return materialize(spark, rows.mapInArrow(project, schema), "whitened"), model


def identity_error(white: DataFrame, count: int) -> float:
    """Largest entry of the covariance of ``whitened`` less the identity, measured on all rows."""
    if not count:
        return 0.0
    w = F.col("whitened")
    pairs = [F.abs(F.covar_pop(w[i], w[j]) - int(i == j)).alias(f"c{i}_{j}") for i in range(count) for j in range(i + 1)]
    return max(white.agg(*pairs).first())
