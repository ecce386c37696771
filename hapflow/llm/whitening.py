"""Whitening of embedding vectors by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of the centred vectors X are found by alternating products with X and
its transpose, which give two orthonormal bases U and V with ``X V = U B`` for a bidiagonal B.
The singular values of the small B are those of X, and its right singular vectors, carried back
by V, are the components.

Every left vector is X times some vector w of the embedding's own length.  Only w is kept: the
tasks form ``u = X w`` anew for their rows, so one pass over the vectors serves both products and
the inner products for reorthogonalisation, and no column as long as the table is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hapflow.session import scratch_path


class Whitening(NamedTuple):
    """Components (columns, by falling eigenvalue) and what is needed to apply them."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float


def quantised(vector: Column, scale: int) -> Column:
    """The vector's entries times ``scale``, rounded down; null if one is null or not finite."""
    entry = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(sound, F.transform(entry, lambda c: F.floor(c * scale).cast("long")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of lists with ``width`` entries each as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def column_sums(rows: DataFrame, compute, width: int, kind: str) -> np.ndarray:
    """The sum over all rows of what ``compute`` makes of each batch's matrix, added up on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + compute(matrix(batch.column("x"), width)).ravel()
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    found = rows.select("x").mapInArrow(run, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(found.collect(), key=lambda r: r["i"])])


def products(rows: DataFrame, mean: np.ndarray, w: np.ndarray, last: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``X' U`` and ``W' X' U`` for the centred rows X and the ``last`` columns U of ``X W``, in one pass."""
    def compute(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        u = centred @ w
        return np.vstack([centred.T, u.T]) @ u[:, -last:]

    sums = column_sums(rows, compute, len(mean), "double").reshape(-1, last)
    return sums[:len(mean)], sums[len(mean):]


def bidiagonalise(rows: DataFrame, mean: np.ndarray, energy: float, wanted: int, seed: int,
                  precision: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors and singular values of the centred rows.

    ``energy`` is the sum of all squared singular values.  The bases grow until the wanted
    vectors are exact to ``precision`` and no value outside can exceed them, at the latest
    when they span the whole space.
    """
    size, rng = len(mean), np.random.default_rng(seed)
    v, w, images = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    alphas, betas = [], []

    def orthogonal(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - v @ (v.T @ vector)
        return vector

    following, beta = orthogonal(rng.standard_normal(size)), 0.0
    tiny = precision * np.sqrt(energy)
    while True:
        v = np.column_stack([v, following / np.linalg.norm(following)])
        left = v[:, -1] - (beta * w[:, -1] if beta else 0)
        image, overlap = products(rows, mean, np.column_stack([w, left]))
        image, overlap = image[:, 0], overlap[:, 0]
        left, image = left - w @ overlap[:-1], image - images @ overlap[:-1]
        alpha = np.sqrt(max(overlap[-1] - overlap[:-1] @ overlap[:-1], 0))
        if alpha <= tiny:
            alpha, left, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            left, image = left / alpha, image / alpha
        w, images = np.column_stack([w, left]), np.column_stack([images, image])
        alphas.append(alpha)
        b = np.diag(alphas) + np.diag(betas, 1)
        p, values, q = np.linalg.svd(b)
        if len(alphas) == size:
            break
        following = orthogonal(image - alpha * v[:, -1])
        beta = np.linalg.norm(following)
        if beta <= tiny:
            following, beta = orthogonal(rng.standard_normal(size)), 0.0
        outside = energy - (values ** 2).sum()
        if len(values) > wanted and outside < values[wanted - 1] ** 2:
            gaps = -np.diff(values[:wanted + 1])
            gaps = np.minimum(gaps, np.append(np.inf, gaps[:-1]))
            if np.all(beta * np.abs(p[-1, :wanted]) <= precision * gaps):
                break
        betas.append(beta)
    return v @ q[:wanted].T, values[:wanted]


def fit_whitening(vectors: DataFrame, width: int, components: int = 4, seed: int = 7) -> Whitening:
    """Fit on the different rows of ``x``, lists of ``width`` whole numbers.

    Components without variance are left out, so there may be fewer than asked for.
    """
    path = scratch_path(vectors.sparkSession, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    rows = vectors.sparkSession.read.parquet(path)
    sums = column_sums(rows, lambda x: np.append(x.sum(axis=0), len(x)), width, "long")
    n, sums = (int(sums[-1]), sums[:-1]) if len(sums) else (0, np.zeros(width, dtype=np.int64))
    if n < 2 or not width:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)
    mean = sums / n
    energy = float(column_sums(rows, lambda x: ((x - mean) ** 2).sum(keepdims=True), width, "double")[0])
    found, values = bidiagonalise(rows, mean, energy, min(components, width), seed)
    there = values > 1e-7 * values[0]
    found, eigenvalues = found[:, there], values[there] ** 2 / n
    _, gram = products(rows, mean, found / np.sqrt(eigenvalues), last=len(eigenvalues))
    error = float(np.abs(gram / n - np.eye(len(eigenvalues))).max())
    return Whitening(n, sums, found, eigenvalues, eigenvalues * n / energy, error)


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256,
           components: int = 4) -> DataFrame:
    """Every vector's coordinates along the leading components, with unit variance and no correlation.

    Vectors count as whole numbers, ``floor(scale * entry)``; each different one is fitted once.
    Those that are null, hold null or non-finite entries, or differ in length from most others are
    left out.  Repeated rows and null ids stay; other columns are dropped.  Columns: ``vec_id,
    component`` (from 1), ``n`` (vectors fitted), ``deviation`` (the summed squares of n times the vector
    minus all vectors' sum; null beyond 64 bits), ``whitened, explained`` (the component's share of
    the variance) and ``identity_error`` (how far the whitened covariance is from the identity).
    """
    usable = embeddings.select(F.col(id_col).cast("long").alias("vec_id"), quantised(F.col(vector_col), scale).alias("x"))
    lengths = usable.filter("x is not null").groupBy(F.size("x").alias("width")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = most["width"] if most else 0
    usable = usable.filter(F.size("x") == width)
    model = fit_whitening(usable, width, components)
    scaled, limit = model.components / np.sqrt(model.eigenvalues), float(1 << 62)
    mean = model.sums / max(model.n, 1)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = len(model.eigenvalues)
        for batch in batches:
            if not m or not batch.num_rows:
                continue
            x = matrix(batch.column("x"), width)
            if (model.n * (np.abs(x).max() + np.abs(mean).max())) ** 2 * width < limit:
                deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
            else:
                exact = ((model.n * x.astype(object) - model.sums.astype(object)) ** 2).sum(axis=1)
                deviation = [d if d < 1 << 63 else None for d in exact]
            columns = [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), m))),
                       np.tile(np.arange(1, m + 1, dtype=np.int32), len(x)), np.full(len(x) * m, model.n),
                       pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), m))),
                       ((x - mean) @ scaled).ravel(), np.tile(model.explained, len(x)),
                       np.full(len(x) * m, model.identity_error)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return usable.mapInArrow(apply, "vec_id long, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
