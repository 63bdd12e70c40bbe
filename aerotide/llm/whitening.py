"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have components of variance 1 that don't correlate. They
come from the eigenvectors of the covariance, which Spark sums up over all
vectors. The matrix, as large as one vector's dimension squared, is then split
in two by the spectral projector of a shifted copy, and each half again, until
single components remain. A projector comes from the polar factor of the
shifted matrix, which a few weighted Halley steps (QDWH) find.

Vectors are whole numbers, so that sums are exact and every run of a job, on
any cluster, gives the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotide.sources.tables import read_table

COMPONENTS = 32
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# A task turns about so many numbers into arrays at a time.
NUMBERS = 1 << 20
EPS = float(np.finfo(float).eps)


class Whitening(NamedTuple):
    """What whitening needs of the vectors it was fitted on."""

    n: int
    sums: list[int]  # exact, one for each dimension
    axes: np.ndarray  # unit eigenvectors as rows, by falling eigenvalue
    variances: np.ndarray  # their eigenvalues
    total: float  # the trace of the covariance


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by weighted Halley steps with QR."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = EPS  # a lower bound of the singular values of x, below which they don't matter
    for _ in range(20):
        step = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        weight = np.sqrt(1 + step) + 0.5 * np.sqrt(8 - 4 * step + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + step)))
        half = (weight - 1) ** 2 / 4
        last = weight + half - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(last) * x, np.eye(size)]))
        new = half / last * x + (weight - half / last) / np.sqrt(last) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, least = new, min(1.0, least * (weight + half * least ** 2) / (1 + last * least ** 2))
        if moved < np.cbrt(EPS) and least > 1 - 1e-8:
            break
    return x


def eigenvectors(a: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns in no set order.

    Eigenvalues that are equal to double precision share a subspace, any basis of which will do.
    """
    scale = np.linalg.norm(a)

    def split(part: np.ndarray) -> np.ndarray:
        size = len(part)
        level = np.trace(part) / size
        spread = np.linalg.norm(part - level * np.eye(size))
        if size == 1 or spread <= 4 * EPS * scale:
            return np.eye(size)
        # The mean lies strictly between the eigenvalues; a shift that hits one of them is moved on.
        for nudge in (0.0, 1e-3, -1e-3, 3e-3, -3e-3, 1e-2, -1e-2):
            above = (polar_factor(part - (level + nudge * spread / size) * np.eye(size)) + np.eye(size)) / 2
            count = int(round(np.trace(above)))
            if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
                break
        else:
            return np.eye(size)
        # Two rounds of a random sketch give a basis of the projector's range, and its complement.
        start = np.random.default_rng(size).normal(size=(size, count))
        first, _ = np.linalg.qr(above @ start)
        basis, _ = np.linalg.qr(above @ first, mode="complete")
        upper, lower = basis[:, :count], basis[:, count:]
        return np.hstack([upper @ split(symmetric(upper.T @ part @ upper)), lower @ split(symmetric(lower.T @ part @ lower))])

    return split(symmetric(np.asarray(a, float)))


def symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def quantised(embedding: Column, steps: int = STEPS_PER_UNIT, offset: int = OFFSET) -> Column:
    """The vector in whole steps; null where it is null or holds an entry that is null or not finite."""
    sound = F.forall(embedding, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False)))
    return F.when(sound, F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + offset))


def _matrices(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Portions of the batches with their vectors as the rows of a matrix."""
    for batch in batches:
        per_row = width or max(1, len(batch.column("vector").flatten()) // max(1, batch.num_rows))
        rows = max(1, NUMBERS // per_row)
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)


def _summed(partial: DataFrame) -> np.ndarray:
    """Adds the arrays of all tasks place by place; the driver receives one array."""
    cells = partial.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
    found = sorted(cells.collect())
    return np.array([value for _, value in found])


def _second_moments(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sums and summed products of the vectors less ``centre``, after projection on ``axes`` if given."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for _, some in _matrices(batches, len(centre)):
            rest = (some - centre).astype(float)
            if axes is not None:
                rest = rest @ axes.T
            sums = sums + np.append(rest.sum(axis=0), (rest.T @ rest).ravel())
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    found = _summed(vectors.select("vector").mapInArrow(work, "sums array<double>"))
    size = len(centre) if axes is None else len(axes)
    return found[:size], found[size:].reshape(size, size)


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of a vector, the smaller one if tied; 0 without vectors."""
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).count()
    top = lengths.orderBy(F.desc("count"), "length").first()
    return top.length if top else 0


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on every row of ``vector`` (whole numbers, all of one length); None without rows.

    Directions in which the vectors don't vary carry nothing to whiten and give no component.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for _, some in _matrices(batches):
            sums = sums + np.append(len(some), some.sum(axis=0))
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array([sums])], ["sums"])

    first = _summed(vectors.select("vector").mapInArrow(work, "sums array<long>"))
    if not len(first):
        return None
    n, sums = int(first[0]), [int(s) for s in first[1:]]
    # Centred on the whole number next to each mean, products of whole numbers stay exact.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])
    rest, products = _second_moments(vectors, centre)
    covariance = (products - np.outer(rest, rest) / n) / n
    axes = eigenvectors(covariance).T
    variances = np.einsum("ij,jk,ik->i", axes, covariance, axes)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(covariance))
    order = order[variances[order] > total * len(axes) * EPS]
    return Whitening(n, sums, axes[order], variances[order], total)


def _scaled_axes(model: Whitening) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole centres, what the means exceed them by, and axes that give variance 1."""
    whole = np.array([s // model.n for s in model.sums])
    return whole, np.array([s % model.n for s in model.sums]) / model.n, model.axes / np.sqrt(model.variances)[:, None]


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors, summed up over all of them, is from the identity."""
    whole, part, axes = _scaled_axes(model)
    rest, products = _second_moments(vectors, whole + part, axes)
    covariance = products / model.n - np.outer(rest, rest) / model.n ** 2
    return float(np.abs(covariance - np.eye(len(axes))).max(initial=0.0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, component (from 1), deviation, whitened and explained, one row for each vector and component.

    ``deviation`` is the exact sum over the dimensions of (n * x - sum) squared,
    null where that exceeds a 64-bit number; ``explained`` is the component's
    share of the variance. The model is as large as a vector times the
    components and travels with the function.
    """
    whole, part, axes = _scaled_axes(model)
    n, count = model.n, len(axes)
    over = np.array([s % n for s in model.sums])
    explained = model.variances / model.total if count else np.zeros(0)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, some in _matrices(batches, max(len(whole), count)):
            rest = some - whole
            size = ((n * rest.astype(float) - over) ** 2).sum(axis=1)
            deviation = pa.array(((n * rest - over) ** 2).sum(axis=1), mask=size > 9e18)
            each = np.repeat(np.arange(len(some)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(some))),
                 deviation.take(pa.array(each)), pa.array(((rest - part) @ axes.T).ravel()), pa.array(np.tile(explained, len(some)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return vectors.select("vec_id", "vector").mapInArrow(
        work, "vec_id long, component int, deviation long, whitened double, explained double")


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every embedding, with n and identity_error of the fit.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Rows whose vector is null, empty, of another length than most or holds an
    entry that is null or not finite take no part. Repeated rows count each.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("vector"))
    vectors = vectors.where(F.size("vector") == usual_length(vectors)).where(F.size("vector") > 0)
    model = fit_whitening(vectors, components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, model)
    return whiten(vectors, model).select("vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                                         "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whiten_embeddings(read_table(spark, base, "embeddings"))
