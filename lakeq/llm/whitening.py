"""Whiten embeddings: centre them and scale their principal components to variance one.

Every task keeps the spectrum (eigenvalues and eigenvectors) of the scatter of
the vectors it has seen and updates it one centred vector at a time: adding a
vector's square moves the eigenvalues to the roots of a secular equation, and
what it doesn't touch is deflated.  Blocks with more vectors than dimensions
are first rotated into as many rows as dimensions, which leaves their scatter
as it is and the number of updates small.  Spectra of tasks merge in the same
way, a few at a time.  One more pass over all vectors, a Rayleigh-Ritz step in
the basis found, then gives components to double precision.  Only matrices of
the size of one spectrum reach Spark's driver.

Equal vectors count once in the fit.

Defined results: vectors that are NULL or hold NULL or non-finite components
are left out of the fit and whitened to NULL; shorter vectors are filled up
with zeros; repeated rows get equal results; directions without variance give
no component, so that an empty table, or one vector alone, has none; an input
column named like the result is replaced.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeq.llm.common import materialise, with_columns

EPS = np.finfo(float).eps
# Directions with a smaller part of the greatest variance count as constant.
FLAT = 1e-10


@dataclasses.dataclass
class Spectrum:
    """Number and sum of the vectors seen, with the eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def add_square(self, vector: np.ndarray) -> None:
        """Update the spectrum for the scatter plus the outer square of ``vector``."""
        z = vector @ self.vectors
        tiny = 8 * EPS * max(self.values[-1], z @ z)
        self._gather_equal(z, tiny)
        live = np.abs(z) * np.linalg.norm(z) > tiny  # the rest is deflated: its eigenpairs stay
        if live.any():
            values, rotation = _secular(self.values[live], z[live])
            self.values[live], self.vectors[:, live] = values, self.vectors[:, live] @ rotation
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather_equal(self, z: np.ndarray, tiny: float) -> None:
        """Where eigenvalues are equal, reflect their eigenvectors such that one alone carries the update."""
        starts = np.flatnonzero(np.diff(self.values, prepend=-np.inf) > tiny)
        for low, high in zip(starts, [*starts[1:], len(z)], strict=True):
            part = z[low:high]
            length = np.copysign(np.linalg.norm(part), part[-1])
            if high - low > 1 and length:
                mirror = part.copy()
                mirror[-1] += length
                group = self.vectors[:, low:high]
                group -= np.outer(group @ mirror, mirror) * (2 / (mirror @ mirror))
                part[:-1], part[-1] = 0, -length

    def absorb(self, count: int, total: np.ndarray, centred: np.ndarray) -> None:
        """Add ``count`` vectors with this sum; ``centred`` has the scatter about their own mean."""
        if not count:
            return
        if len(centred) > centred.shape[1]:
            centred = np.linalg.qr(centred, mode="r")
        for row in centred:
            self.add_square(row)
        if self.count:
            between = total / count - self.total / self.count
            self.add_square(between * np.sqrt(count * self.count / (count + self.count)))
        self.count, self.total = self.count + count, self.total + total

    def merge(self, other: Spectrum) -> None:
        self.absorb(other.count, other.total, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def _secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(poles) + z z'``, for rising poles and no zero in ``z``.

    One root lies above each pole.  What is bisected is the size of its
    distance from the nearer end of its interval, so that differences to the
    poles stay exact.
    """
    squares = z * z
    half = (np.append(poles[1:], poles[-1] + squares.sum()) - poles) / 2
    above = lambda gaps: 1 + (squares / gaps).sum(axis=1) > 0  # the root is lower
    near = above(poles - (poles + half)[:, None])
    near[-1], half[-1] = True, 2 * half[-1]  # the last interval ends at no pole
    nearest = np.arange(len(poles)) + ~near
    gaps, side = poles - poles[nearest][:, None], np.where(near, 1, -1)
    small, large = squares[nearest] * half / (half + squares.sum()) / 2, half
    for _ in range(60):
        middle = np.sqrt(small * large)
        closer = above(gaps - (side * middle)[:, None]) == near
        small, large = np.where(closer, small, middle), np.where(closer, middle, large)
    offset = side * np.sqrt(small * large)
    gaps = gaps - offset[:, None]
    # The update that has exactly these roots: with it the eigenvectors are orthogonal.
    between = np.abs(poles - poles[:, None]) + np.eye(len(poles))
    exact = np.sign(z) * np.exp((np.log(np.abs(gaps)).sum(axis=0) - np.log(between).sum(axis=0)) / 2)
    rotation = exact / gaps
    return poles[nearest] + offset, (rotation / np.linalg.norm(rotation, axis=1, keepdims=True)).T


@dataclasses.dataclass(frozen=True)
class Whitening:
    """A fitted transformation; ``components`` has a column per component, by falling variance.

    ``explained`` is each component's share of the whole variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity.
    """

    count: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(vectors: pd.Series, dimension: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    rows = np.zeros((len(vectors), dimension))
    for i, v in enumerate(vectors):
        rows[i, :len(v)] = v
    return rows


def usable(column: str) -> Column:
    """True for vectors whose components are all numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(F.col(column).cast("array<double>"), finite), F.lit(False))


def _spectrum(vectors: DataFrame, dimension: int, fan_in: int) -> Spectrum:
    """The spectrum of all vectors: one per task, then merged ``fan_in`` at a time."""
    schema = "slot long, count long, total array<double>, eigenvalues array<double>, eigenvectors array<double>"

    def packed(slot: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"slot": [slot], "count": [s.count], "total": [s.total], "eigenvalues": [s.values],
                             "eigenvectors": [s.vectors.ravel()]})

    def unpacked(slot: int, count: int, *arrays: list) -> Spectrum:
        total, values, vectors = map(np.array, arrays)
        return Spectrum(count, total, values, vectors.reshape(dimension, dimension))

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Spectrum.empty(dimension)
        for batch in batches:
            rows = _matrix(batch["vector"], dimension)
            seen.absorb(len(rows), rows.sum(axis=0), rows - rows.mean(axis=0) if len(rows) else rows)
        yield packed(TaskContext.get().partitionId(), seen)

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        merged = Spectrum.empty(dimension)
        for row in rows.sort_values("slot").itertuples(index=False):
            merged.merge(unpacked(*row))
        return packed(key[0], merged)

    spectra = materialise(vectors.mapInPandas(see, schema), "spectra")
    slots = spectra.agg(F.max("slot")).first()[0] + 1
    while slots > 1:
        spectra = spectra.groupBy(F.floor(F.col("slot") / fan_in).alias("group")).applyInPandas(merge, schema)
        slots = -(-slots // fan_in)
    return unpacked(*spectra.first())


def _covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the centred vectors in a basis, summed over all tasks."""
    width = basis.shape[1]
    first, second = (x.ravel() for x in np.indices((width, width)))

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            seen = (_matrix(batch["vector"], len(mean)) - mean) @ basis
            total += seen.T @ seen
        yield pd.DataFrame({"i": first, "j": second, "value": total.ravel()})

    sums = vectors.mapInPandas(squares, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    matrix = np.zeros((width, width))
    matrix[sums["i"], sums["j"]] = sums["value"]
    return matrix / count


def fit(vectors: DataFrame, column: str, components: int = 16, fan_in: int = 16) -> Whitening | None:
    """Fit on every distinct usable vector; None if there is none."""
    distinct = materialise(vectors.where(usable(column)).select(F.col(column).cast("array<double>").alias("vector")).distinct(),
                           "whitening-fit")
    dimension = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not dimension:
        return None
    seen = _spectrum(distinct, dimension, fan_in)
    mean, basis = seen.total / seen.count, np.linalg.qr(seen.vectors)[0]
    values, turn = np.linalg.eigh(_covariance(distinct, mean, basis, seen.count))
    values, turn = values[::-1], turn[:, ::-1]
    kept = min(components, int((values > FLAT * values[0]).sum()) if values[0] > 0 else 0)
    found = (basis @ turn)[:, :kept]
    error = 0.0
    if kept:
        white = _covariance(distinct, mean, found / np.sqrt(values[:kept]), seen.count)
        error = float(np.abs(white - np.eye(kept)).max())
    return Whitening(seen.count, seen.total, found, values[:kept], values[:kept] / max(values.sum(), EPS), error)


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add the whitened vector; vectors that are not usable, or longer than those of the fit, get NULL."""
    mean, scaled = model.total / model.count, model.components / np.sqrt(model.variances)

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        fits = batch.map(lambda v: v is not None and len(v) <= len(mean)).to_numpy(dtype=bool)
        projected = iter((_matrix(batch[fits], len(mean)) - mean) @ scaled)
        return pd.Series([next(projected) if f else None for f in fits])

    packed = vectors.select(F.struct("*").alias("row"), F.when(usable(column), F.col(column).cast("array<double>")).alias("vector"))
    return with_columns(packed.select("row", project("vector").alias(name)), "row", [name])


def whitened_embeddings(spark: SparkSession, data_dir: str, steps: int = 64) -> DataFrame:
    """The components of every embedding, rounded down to multiples of 1/``steps``; one row per embedding and component.

    ``deviation`` is the squared distance from the mean times the squared number
    of fitted vectors, in steps, which makes it a whole number.
    """
    rounded = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable("embedding")).select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * steps)).alias("steps"))
    model = fit(rounded, "steps")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    n = F.lit(model.count).cast("long")
    totals = F.lit([int(t) for t in model.total]).cast("array<bigint>")
    distance = F.aggregate(F.zip_with("steps", totals, lambda x, t: F.coalesce(x, F.lit(0)) * n - t),
                           F.lit(0).cast("long"), lambda total, d: total + d * d)
    return (whiten(rounded, "steps", model).select("vec_id", distance.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                    F.lit(model.explained.tolist()).cast("array<double>")[F.col("at")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))
