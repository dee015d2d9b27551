"""Whiten embeddings along their leading components, found by slicing the spectrum.

Spark sums the covariance; what is left is one small matrix. A shifted matrix
factored as L D L' has as many positive entries in D as it has eigenvalues above
the shift. Such counts close in on one eigenvalue after another until it lies
alone, Rayleigh quotient iteration then converges on it with cubic speed, and
two more counts certify that it is the one of the number sought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.sources.tables import run_folder

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a symmetric matrix turned to tridiagonal form, which keeps its eigenvalues.

    In this form the factors need one pass and no pivoting.
    """
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if not (square := x @ x):
            continue
        p = 2 / square * (a[k + 1 :, k + 1 :] @ x)
        q = p - (p @ x / square) * x
        a[k + 1 :, k + 1 :] -= np.outer(x, q) + np.outer(q, x)
        a[k + 1 :, k] = a[k, k + 1 :] = a[k + 1 :, k] - 2 / square * (x @ a[k + 1 :, k]) * x
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed the shift: the positive entries of D in L D L'."""
    tiny = _EPS * _EPS * (np.abs(diagonal).max() + 1)
    count, d = 0, 1.0
    for a, b in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        d = a - b / d
        d = d if abs(d) > tiny else -tiny
        count += d > 0
    return count


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues of 0 (to rounding) are left out, so there may be fewer than ``most``.
    Equal eigenvalues get vectors at right angles to each other.
    """
    form, size = tridiagonal(matrix), len(matrix)
    scale = float(np.abs(matrix).sum(1).max()) if size else 0.0
    floor, close = size * _EPS * scale, 8 * size * _EPS * scale
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(most, eigenvalues_above(*form, floor) if scale else 0) + 1):
        low, high = floor, scale * (1 + size * _EPS) + close
        above_low, above_high = eigenvalues_above(*form, low), 0
        while True:
            # until the eigenvalue of this number is alone in the slice, or as alone as doubles can tell
            while above_low - above_high > 1 and high - low > close:
                middle = (low + high) / 2
                above = eigenvalues_above(*form, middle)
                low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
            value, vector = _refined(matrix, (low + high) / 2, vectors, close)
            if (eigenvalues_above(*form, value - close) >= number > eigenvalues_above(*form, value + close)) or high - low <= close:
                break
            middle = (low + high) / 2  # it ran to a neighbour: start again from a thinner slice
            above = eigenvalues_above(*form, middle)
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
        values, vectors = [*values, value], np.vstack([vectors, vector])
    return np.array(values), vectors


def _refined(matrix: np.ndarray, shift: float, found: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift, at right angles to the vectors found."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + close / 8) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= close:
            break
        shift = value if turn else shift  # the second step still draws towards the slice
    return value, vector


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


def _packed(sums: np.ndarray) -> pa.RecordBatch:
    """A matrix as one row for each of its rows."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums.tolist(), pa.list_(pa.float64()))], ["i", "sums"])


def _products(mean: np.ndarray, onto: np.ndarray | None = None):
    """Sums of products of every two centred dimensions, or of their images, over one partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = _rows(batch) - mean
            centred = centred if onto is None else centred @ onto
            total = total + centred.T @ centred
        if np.ndim(total):
            yield _packed(total)

    return add


def _covariance(points: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    size = len(mean) if onto is None else onto.shape[1]
    sums = points.select("x").mapInArrow(_products(mean, onto), "i long, sums array<double>")
    total = sums.groupBy("i").agg(*[F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(size)]).orderBy("i")
    return np.array([row[1:] for row in total.collect()]).reshape(size, size) / n


def _whitened(n: int, sums: np.ndarray, onto: np.ndarray):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = onto.shape[1]
        for batch in batches:
            x = _rows(batch)
            centred = x - sums / n
            total = ((n * x - sums) ** 2).sum(1)
            fits = ((n * centred) ** 2).sum(1) < 2**63
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.repeat(total, count), mask=np.repeat(~fits, count)),
                 pa.array((centred @ onto).ravel())], ["vec_id", "component", "deviation", "whitened"])

    return whiten


def whiten(vectors: DataFrame, most: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """Coordinates of each row of ``vec_id, embedding`` on the leading components, scaled to variance 1.

    Entries are first made whole numbers, ``floor(scale * c) + offset``. Returns a
    row for each vector and component: ``vec_id, component`` (1 has the largest
    variance), ``n`` (vectors used), ``deviation`` (sum over dimensions of the
    squares of ``n * x - sum``; null beyond 64 bits), ``whitened``, ``explained``
    (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the results is from the identity at most).

    Left out are null vectors, those with entries that are null, not finite or
    beyond 2**24, and those of another length than most. Components without
    variance are left out too: equal vectors alone give no rows. Rows may repeat
    an id, and each counts.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "whitening")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < 2.0**24, F.lit(False))) & (F.size("embedding") > 0)
    vectors.where(usable).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + offset).alias("x")).write.parquet(
        f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    lengths = points.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not lengths:
        return spark.createDataFrame([], schema)
    size, n = lengths
    points = points.where(F.size("x") == size)
    sums = np.array(points.agg(*[F.sum(F.col("x")[j]) for j in range(size)]).first(), np.int64)
    covariance = _covariance(points, n, sums / n)
    values, components = leading_components(covariance, most)
    if not len(values):
        return spark.createDataFrame([], schema)
    onto = components.T / np.sqrt(values)
    error = float(np.abs(_covariance(points, n, sums / n, onto) - np.eye(len(values))).max())
    shares = F.lit((values / np.trace(covariance)).tolist())
    return points.mapInArrow(_whitened(n, sums, onto), f"vec_id {id_type}, component int, deviation long, whitened double").select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("component") - 1].alias("explained"), F.lit(error).alias("identity_error"))
