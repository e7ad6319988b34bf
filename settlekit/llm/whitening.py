"""Whitening of embeddings by an incremental eigendecomposition.

Each task updates the eigenvectors and eigenvalues of its vectors' scatter one
vector at a time: a centred rank-one update, whose new eigenvalues are the
roots of a secular equation. The tasks' spectra are joined by further rank-one
updates. One pass over all vectors then refines the result to full precision."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.common import shuffle_partitions
from settlekit.session import stored

# Spectra that one task or the driver joins.
JOINED = 32
EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(w / (d - x)) for ascending, distinct ``d`` and
    positive ``w``, one above each ``d``. Each root is given as the nearer pole
    and the distance from it, which keeps full precision close to a pole."""
    n = len(d)
    width = np.append(np.diff(d), w.sum())
    middle = d + width / 2
    value = 1 + (w / (d - middle[:, None])).sum(axis=1)
    right = value < 0
    right[-1] = False
    pole = np.arange(n) + right
    gaps = d - d[pole][:, None]
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, width / 2)
    high[-1] = width[-1]
    below = np.arange(n) <= np.arange(n)[:, None]
    left_pole, right_pole = gaps[np.arange(n), np.arange(n)], gaps[np.arange(n), np.minimum(np.arange(n) + 1, n - 1)]
    x = (low + high) / 2
    for _ in range(60):
        apart = gaps - x[:, None]
        terms = w / apart
        value = 1 + terms.sum(axis=1)
        open_ = np.abs(value) > 8 * EPS * (1 + np.abs(terms).sum(axis=1))
        if not open_.any():
            break  # all zero, as far as rounding can tell
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / apart
        # The poles on either side are each replaced by a single one with the
        # same value and slope here; where these balance is the next try.
        slope_left = (slopes * below).sum(axis=1)
        slope_right = slopes.sum(axis=1) - slope_left
        p, q = left_pole - x, right_pole - x
        c = value - p * slope_left - q * slope_right
        a, b = c * (p + q) + p * p * slope_left + q * q * slope_right, p * q * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            last = value[-1] * p[-1] / (value[-1] - p[-1] * slope_left[-1]) if n else 0.0
        if n:
            step[-1] = last
        new = x + step
        x = np.where(open_, np.where((new > low) & (new < high), new, (low + high) / 2), x)
    return pole, x


def updated(values: np.ndarray, basis: np.ndarray, vector: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and their eigenvectors (columns) after
    ``weight * outer(vector, vector)`` is added."""
    z = basis.T @ vector
    size = max(values[-1], weight * (z @ z))
    if not weight * (z @ z) > 0:
        return values, basis
    tiny = 8 * EPS * size
    # Deflation: a direction that the vector hardly has keeps its eigenvalue, and
    # of directions with one eigenvalue, a turn leaves the vector in only one.
    live = np.flatnonzero(weight * np.abs(z) * np.sqrt(z @ z) > tiny)
    close = np.flatnonzero(np.diff(values[live]) <= tiny)
    if len(close):
        basis, kept = basis.copy(), np.ones(len(live), bool)
        for i in close:
            a, b = live[i], live[i + 1]
            r = np.hypot(z[a], z[b])
            c, s = z[b] / r, z[a] / r
            basis[:, a], basis[:, b] = c * basis[:, a] - s * basis[:, b], s * basis[:, a] + c * basis[:, b]
            z[a], z[b], kept[i] = 0.0, r, False
        live = live[kept]
    d = values[live]
    pole, off = secular_roots(d, weight * z[live] ** 2)
    apart = (d - d[pole][:, None]) - off[:, None]  # d[j] - root[i]
    # The vector for which these roots are exact; it gives orthogonal results.
    gaps = d - d[:, None]
    np.fill_diagonal(gaps, 1.0)
    ratios = -apart / np.where(np.eye(len(d), dtype=bool), 1.0, gaps.T)
    near = np.sqrt(np.abs(np.prod(ratios, axis=0))) * np.sign(z[live])
    turn = near / apart
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, out = values.copy(), basis.copy()
    values[live] = d[pole] + off
    out[:, live] = basis[:, live] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], out[:, order]


@dataclass
class Spectrum:
    """Count, mean and scatter of some vectors, the scatter as ascending
    eigenvalues and eigenvectors (columns)."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        self.join(Spectrum(1, vector, np.zeros(0), np.zeros((len(vector), 0))))

    def join(self, other: Spectrum) -> None:
        """Rank-one updates by the other's eigenvectors and by the distance
        between the means."""
        n = self.n + other.n
        for value, vector in zip(other.values, other.basis.T):
            self.values, self.basis = updated(self.values, self.basis, vector, value)
        if self.n and other.n:
            self.values, self.basis = updated(self.values, self.basis, other.mean - self.mean, self.n * other.n / n)
        self.mean = self.mean + (other.mean - self.mean) * (other.n / n) if n else self.mean
        self.n = n


SPECTRUM = "n long, mean array<double>, values array<double>, basis array<double>"


def packed(s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame({"n": [s.n], "mean": [s.mean], "values": [s.values], "basis": [s.basis.ravel()]})


def unpacked(row) -> Spectrum:
    size = len(row.mean)
    return Spectrum(row.n, np.array(row.mean), np.array(row.values), np.array(row.basis).reshape(size, size))


def joined(spectra: Iterator, size: int) -> Spectrum:
    total = Spectrum.empty(size)
    for s in spectra:
        total.join(unpacked(s))
    return total


def spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (vector). Each task gives one spectrum;
    they are joined in groups of ``JOINED``, the last by the driver."""
    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = Spectrum.empty(size)
        for b in batches:
            for v in b["vector"]:
                s.add(v)
        if s.n:
            yield packed(s)

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        s = joined((r for b in batches for r in b.itertuples(index=False)), size)
        if s.n:
            yield packed(s)

    found = stored(vectors.select("vector").mapInPandas(own, SPECTRUM), "spectra")
    while (count := found.count()) > JOINED:
        found = stored(found.repartition(-(-count // JOINED)).mapInPandas(join, SPECTRUM), "spectra")
    return joined(found.toLocalIterator(), size)


@dataclass(frozen=True)
class Whitening:
    """The ``n`` vectors' mean, and the leading components as columns with their
    variances, falling, and the variance in all dimensions together."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def fit(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Fit to all ``vectors`` (vector), arrays of ``size`` finite doubles.

    The refinement is a Rayleigh-Ritz step: the covariance, seen in the basis
    found so far, is summed over all vectors and solved exactly. The driver gets
    one square table per task."""
    s = spectrum(vectors, size)
    basis, mean = np.linalg.qr(s.basis)[0], s.mean

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for b in batches:
            if len(b):
                rows = (np.stack(b["vector"]) - mean) @ basis
                total += rows.T @ rows
        yield pd.DataFrame({"total": [total.ravel()]})

    total = np.zeros(size * size)
    for r in vectors.select("vector").mapInPandas(seen, "total array<double>").toLocalIterator():
        total += r["total"]
    values, turn = np.linalg.eigh(total.reshape(size, size) / max(1, s.n))
    lead = np.argsort(-values, kind="stable")[:components]
    return Whitening(s.n, mean, basis @ turn[:, lead], np.maximum(values[lead], 0.0), float(np.maximum(values, 0.0).sum()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: the leading components of each vector, each
    with mean 0 and variance 1 over all. A component without variance is null."""
    flat = model.variances <= EPS * len(model.mean) * model.total
    scale = model.components / np.sqrt(np.where(flat, 1.0, model.variances))

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        found = (np.stack(rows) - model.mean) @ scale if len(rows) else np.zeros((0, len(flat)))
        return pd.Series([[None if f else x for f, x in zip(flat, row)] for row in found.tolist()], dtype=object)

    return vectors.withColumn("whitened", project("vector"))


def identity_error(whitened: DataFrame, count: int) -> float | None:
    """How far the covariance of ``whitened`` is from the identity: the largest
    difference of an entry. Components without variance are left out."""
    at = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).first()
    errors = [abs(x - (i == j)) for x, (i, j) in zip(found, pairs) if x is not None]
    return max(errors, default=None)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose array has finite numbers alone and the commonest length, of
    several the shortest. No vector of length 0 is usable."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    sound = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(finite)
    sizes = sound.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size(column) == (sizes["size"] if sizes else 0))


def whitened_vectors(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``vectors`` (vec_id, vector): one row per vector and component, the
    component numbered from 1 by falling variance, with ``n`` (the vectors that
    were fitted), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` of the whole result.

    All vectors are fitted, repeated ones each time. Vectors that are null, hold
    null or non-finite numbers or have an unusual length are left out; a missing
    vec_id stays missing. Where all vectors agree, ``whitened`` is null. No
    vectors give no rows, and other columns are ignored."""
    rows = stored(usable(vectors, "vector").select("vec_id", F.col("vector").cast("array<double>").alias("vector")), "vectors")
    first = rows.select(F.size("vector")).first()
    schema = "vec_id long, vector array<double>, component int, n long, whitened double, explained double, identity_error double"
    if first is None:
        return rows.sparkSession.createDataFrame([], schema)
    spread = rows.repartition(shuffle_partitions(rows))
    model = fit(spread, first[0], components)
    found = stored(whiten(rows, model), "whitened")
    shares = F.array(*[F.lit(float(v / model.total) if model.total else None).cast("double") for v in model.variances])
    return found.select("vec_id", "vector", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", "vector", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "whitened",
        shares[F.col("at")].alias("explained"), F.lit(identity_error(found, len(model.variances))).cast("double").alias("identity_error"))
