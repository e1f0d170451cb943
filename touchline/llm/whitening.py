"""Whitening of embeddings by an incremental eigendecomposition.

A task starts from nothing and takes its vectors one by one.  Each is a
rank-one change, centred on the mean so far, whose new eigenvalues are the
roots of a secular equation.  Directions that a change leaves alone are
deflated.  Two tasks' spectra are put together in the same way, one
eigenvector after the other.  At the end all vectors are projected on the basis
found; the eigenvectors of what they sum up to there refine it to double
precision.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import map_partition
from touchline.operators.lineage import cut_lineage

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0`` for ascending poles and
    positive weights, and the matrix ``poles[j] - root[i]`` free of cancellation.

    Root ``i`` lies between pole ``i`` and the next, the last one within the sum
    of weights above the last pole.  It is sought as a distance from the nearer
    pole.  Each step assumes that this pole alone bends the curve, and halves
    the bracket if it would leave it.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    far = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(0) < 0
    far[-1] = False
    origin = np.where(far, np.append(poles[1:], 0.0), poles)
    low, high = np.where(far, -gaps / 2, 0.0), np.where(far, 0.0, gaps / 2)
    high[-1] = gaps[-1] * (1 + 4 * EPS)
    offsets = poles[:, None] - origin
    step = (low + high) / 2
    for _ in range(100):
        parts = 1 / (offsets - step)
        terms = weights[:, None] * parts
        value = 1 + terms.sum(0)
        found = np.abs(value) <= 16 * EPS * (1 + np.abs(terms).sum(0))
        if found.all():
            break
        slope = np.einsum("ji,ji->i", terms, parts)
        low, high = np.where(value < 0, step, low), np.where(value > 0, step, high)
        with np.errstate(all="ignore"):
            best = slope * step**2 / (value + slope * step)
        best = np.where((best > low) & (best < high), best, (low + high) / 2)
        step = np.where(found, step, best)
    return origin + step, offsets - step


@dataclass
class Spectrum:
    """Count, exact sum and centred scatter of whole-numbered vectors; the scatter as
    ascending ``values`` and the columns of ``basis``."""

    width: int
    count: int = 0
    total: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    basis: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.total is None:
            self.total, self.values, self.basis = np.zeros(self.width, np.int64), np.zeros(self.width), np.eye(self.width)

    def add(self, vector: np.ndarray) -> None:
        if self.count:
            self.change((vector - self.total / self.count) * np.sqrt(self.count / (self.count + 1)))
        self.count, self.total = self.count + 1, self.total + vector

    def merge(self, other: "Spectrum") -> None:
        if self.count and other.count:
            apart = self.total / self.count - other.total / other.count
            self.change(apart * np.sqrt(self.count * other.count / (self.count + other.count)))
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.change(np.sqrt(value) * direction)
        self.count, self.total = self.count + other.count, self.total + other.total

    def change(self, vector: np.ndarray) -> None:
        """Add the outer product of ``vector`` with itself to the scatter."""
        along = vector @ self.basis
        norm = np.sqrt(along @ along)
        least = 8 * EPS * max(self.values[-1], norm**2)
        if norm**2 <= least:
            return
        self._deflate_equal(along, least)
        active = np.abs(along) * norm > least
        poles, part = self.values[active], along[active]
        roots, apart = secular_roots(poles, part**2)
        # The weights that have exactly these roots keep the new directions orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1.0)
        exact = np.sqrt(np.abs(np.prod(-apart / between, axis=1))) * np.sign(part)
        turned = exact[:, None] / apart
        self.basis[:, active] = self.basis[:, active] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[active] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def _deflate_equal(self, along: np.ndarray, least: float) -> None:
        """Turn directions of equal value so that only one of them meets the change."""
        near = np.diff(self.values) <= least
        if not near.any():
            return
        for group in np.split(np.arange(self.width), np.flatnonzero(~near) + 1):
            size = np.linalg.norm(along[group])
            if len(group) > 1 and size:
                mirror = along[group].copy()
                mirror[-1] += np.copysign(size, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.basis[:, group] -= 2 * np.outer(self.basis[:, group] @ mirror, mirror)
                last = -np.copysign(size, along[group[-1]])
                along[group], along[group[-1]] = 0.0, last


def _points(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, width)


def whole_numbered(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``, the vector times ``scale`` rounded down, of every row
    whose ``embedding`` is not null and has only finite components."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(v.isNotNull() & ~bad).select("vec_id", F.transform(v, lambda c: F.floor(c * scale).cast("long")).alias("x"))


def spectrum_of(points: DataFrame, width: int, fan_in: int = 8) -> Spectrum:
    """The spectrum of the vectors in the only column, ``x``: one for each task,
    then ``fan_in`` of them at a time put together until one is left."""
    schema = "count long, total array<long>, values array<double>, basis array<double>"

    def row(s: Spectrum) -> tuple:
        return s.count, s.total.tolist(), s.values.tolist(), s.basis.ravel().tolist()

    def take(batches):
        found = Spectrum(width)
        for batch in batches:
            for vector in _points(batch, "x", width):
                found.add(vector)
        if found.count:
            yield row(found)

    def combine(batches):
        found = Spectrum(width)
        for batch in batches:
            for count, total, values, basis in zip(*(c.to_pylist() for c in batch.columns)):
                found.merge(Spectrum(width, count, np.array(total), np.array(values), np.array(basis).reshape(width, width)))
        if found.count:
            yield row(found)

    parts = cut_lineage(map_partition(points, take, schema), points.sparkSession, "whitening-spectra")
    while (left := parts.count()) > 1:
        parts = cut_lineage(map_partition(parts.repartition(-(-left // fan_in)), combine, schema), points.sparkSession, "whitening-spectra")
    last = parts.first()
    return Spectrum(width, last["count"], np.array(last["total"]), np.array(last["values"]), np.array(last["basis"]).reshape(width, width))


def projected_scatter(points: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The sum over all points of the outer product of ``(x - centre) @ axes`` with itself."""
    width, size = axes.shape

    def rows_of(batches):
        total = np.zeros((size, size))
        for batch in batches:
            y = (_points(batch, "x", width) - centre) @ axes
            total += y.T @ y
        yield (total.ravel().tolist(),)

    parts = map_partition(points, rows_of, "part array<double>")
    sums = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).collect()
    flat = np.zeros(size * size)
    flat[[r.at for r in sums]] = [r.value for r in sums]
    return flat.reshape(size, size)


def _deviations(n: int, total: np.ndarray) -> Callable[[np.ndarray], list[int]]:
    """Exact squared distances of ``n * x`` from the sum of all vectors."""

    def of(points: np.ndarray) -> list[int]:
        reach = n * int(np.abs(points).max(initial=0)) + int(np.abs(total).max(initial=0))
        exact = np.int64 if reach**2 * len(total) < 2**63 else object
        return ((n * points.astype(exact) - total.astype(exact)) ** 2).sum(1).tolist()

    return of


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, task_rows: int = 2000) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id``, ``embedding``): a row per
    usable row and component with ``vec_id``, ``component`` from 1 by falling
    variance, ``n``, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``.

    Vectors are first brought to whole numbers, ``scale`` to the unit.  Mean and
    covariance are those of the ``n`` different vectors, so copies count once,
    yet every row gets its coordinates.  ``deviation`` is the exact squared
    length of ``n * x`` less the sum of all, ``explained`` the component's share
    of the variance, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity, measured over all of them.

    Rows whose vector is null or holds null or non-finite components have no
    result, nor have components without variance, so equal vectors give no rows.
    Vectors must be of one length, otherwise an error is raised.  A change costs
    the cube of that length and a spectrum its square.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = cut_lineage(whole_numbered(vectors, scale), spark, "whitening-rows")
    sizes = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.count("*")).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors of {sizes[0]} to {sizes[1]} components; whitening needs one length")
    if not sizes[0]:
        return spark.createDataFrame([], schema)
    width = sizes[0]
    points = cut_lineage(rows.select("x").distinct().repartition(-(-sizes[2] // task_rows), "x"), spark, "whitening-points")
    found = spectrum_of(points, width)
    n, total, centre = found.count, found.total, found.total / found.count

    values, turn = np.linalg.eigh(projected_scatter(points, centre, found.basis) / n)
    order = [i for i in np.argsort(-values)[:components] if values[i] > width * EPS * values.max()]
    if not order:
        return spark.createDataFrame([], schema)
    axes = found.basis @ turn[:, order]
    axes *= np.sign(axes[np.abs(axes).argmax(0), range(len(order))]) / np.sqrt(values[order])
    explained = (values[order] / values.sum()).tolist()
    error = float(np.abs(projected_scatter(points, centre, axes) / n - np.eye(len(order))).max())
    deviations = _deviations(n, total)

    def rows_of(batches):
        for batch in batches:
            x = _points(batch, "x", width)
            for vec_id, deviation, white in zip(batch.column("vec_id").to_pylist(), deviations(x), ((x - centre) @ axes).tolist()):
                yield from ((vec_id, i + 1, n, deviation, w, explained[i], error) for i, w in enumerate(white))

    return map_partition(rows, rows_of, schema)
